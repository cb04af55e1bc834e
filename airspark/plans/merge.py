"""Upserting delivered readings and refreshing the daily report after a merge.

A delivered reading replaces every stored reading with the same time,
station and pollutant; when a delivery holds one key several times, its
last line (largest ``line_id``) wins. The merged table is written as one
new committed copy, so readers see either the old or the new readings,
never a mix.

After a merge only the days the delivery touched can change in the daily
colour-level report, so only those days are recomputed: from the merged
readings of those days alone, which the scan filters early. The refreshed
report (untouched rows as stored plus the recomputed days) is again one
new committed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import schemas
from airspark.functions import calendar_date
from airspark.operators.joins import broadcast_if_bounded
from airspark.plans.reports import daily_color_level
from airspark.sources import feed as feedparse
from airspark.sources.snapshots import latest_copy, write_new_copy
from airspark.sources.tables import load_tables
from airspark.session import checkpointed, job_dir

KEY = list(schemas.READING_KEY)
COLUMNS = list(schemas.READING_COLUMNS)


def _key_complete():
    cond = F.lit(True)
    for c in KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def winners(delivered: DataFrame) -> DataFrame:
    """One row per complete key of the delivery: the one from its largest ``line_id``."""
    best = (delivered.where(_key_complete())
            .groupBy(*KEY)
            .agg(F.max_by(F.struct("average_value", "instrument_status"), "line_id").alias("_w")))
    return best.select(*KEY, "_w.average_value", "_w.instrument_status")


def merge_readings(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored readings with every delivered key replaced by its winning delivered row.

    Stored rows whose key matches a delivered key drop (however many there
    were); the rest keep their repeats. Delivered rows with a NULL key part
    match nothing and are all added.

    A delivery touches few calendar days, so the stored readings are first
    split by those days with a broadcast join (the day list is bounded by
    the calendar): readings of other days pass through without any shuffle,
    and only the touched days meet the anti join against the delivered
    keys.
    """
    win = winners(delivered)
    days = broadcast_if_bounded(checkpointed(
        win.select(calendar_date("measurement_date").alias("_day")).distinct()))
    stored = readings.select(*COLUMNS).withColumn("_day", calendar_date("measurement_date"))
    untouched = stored.join(days, "_day", "left_anti").drop("_day")
    touched = stored.join(days, "_day", "left_semi").drop("_day")
    kept = touched.join(win.select(*KEY), KEY, "left_anti")
    incomplete = delivered.where(~_key_complete()).select(*COLUMNS)
    return (untouched.unionByName(kept).unionByName(win.select(*COLUMNS))
            .unionByName(incomplete))


def staged_delivery(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """The delivery's good rows, parsed once and written to the shared folder.

    All parsed lines are written and the good ones are picked when reading
    the copy back, where the test on ``reason`` becomes a scan filter;
    filtering before the write would copy the whole parse expression into
    the filter. Both the winners and the rows with incomplete keys are read
    from this copy, so the lines are parsed a single time.
    """
    parsed = spark.read.parquet(write_new_copy(feedparse.parse_lines(feed),
                                               job_dir(spark, "delivered")))
    return feedparse.good_rows(parsed, with_line_id=True)


def merge_feed(spark: SparkSession, readings: DataFrame, feed: DataFrame, root: str) -> str:
    """Merge a delivery into the readings and write the result as one new copy under ``root``."""
    return write_new_copy(merge_readings(readings, staged_delivery(spark, feed)), root)


def merge_feed_into_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered readings into the readings table; the merged table."""
    t = load_tables(spark, data_dir)
    root = job_dir(spark, "merged-readings")
    return spark.read.parquet(merge_feed(spark, t.readings, t.feed, root))


def touched_days(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Calendar dates a merge can change: those of delivered rows and of replaced stored rows.

    A delivered row with a NULL time touches the NULL date. Only stored
    readings on the delivered days can be replaced, so the key lookup runs
    on those alone (the day list is bounded by the calendar and broadcast).
    """
    win = winners(delivered)
    days = broadcast_if_bounded(checkpointed(
        win.select(calendar_date("measurement_date").alias("_day")).distinct()))
    candidates = (readings.withColumn("_day", calendar_date("measurement_date"))
                  .join(days, "_day", "left_semi").drop("_day"))
    replaced = candidates.join(win.select(*KEY), KEY, "left_semi")
    days = (delivered.select(calendar_date("measurement_date").alias("dt"))
            .unionByName(replaced.select(calendar_date("measurement_date").alias("dt"))))
    return days.distinct()


def refresh_report_days(report: DataFrame, merged: DataFrame, days: DataFrame,
                        stations: DataFrame, items: DataFrame) -> DataFrame:
    """The daily report with the rows of ``days`` recomputed from the merged readings."""
    days = broadcast_if_bounded(checkpointed(days.withColumnRenamed("dt", "_dt")))
    on_day = F.col("dt").eqNullSafe(F.col("_dt"))
    untouched = report.join(days, on_day, "left_anti")
    merged_days = (merged.withColumn("dt", calendar_date("measurement_date"))
                   .join(days, on_day, "left_semi").drop("dt"))
    return untouched.unionByName(daily_color_level(merged_days, stations, items))


def refresh_color_level_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery, then recompute the daily report only for the days it touched.

    The report table starts as the report over the stored readings. The
    merged readings and the refreshed report are each written as one new
    committed copy; the result is the refreshed report table.
    """
    t = load_tables(spark, data_dir)
    report_root = job_dir(spark, "color-level-table")
    write_new_copy(daily_color_level(t.readings, t.stations, t.items), report_root)
    delivered = staged_delivery(spark, t.feed)
    merged = spark.read.parquet(write_new_copy(merge_readings(t.readings, delivered),
                                               job_dir(spark, "merged-readings")))
    report = spark.read.parquet(latest_copy(spark, report_root))
    days = touched_days(t.readings, delivered)
    refreshed = refresh_report_days(report, merged, days, t.stations, t.items)
    write_new_copy(refreshed, report_root)
    return spark.read.parquet(latest_copy(spark, report_root))
