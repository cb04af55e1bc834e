"""Reports kept up to date while readings stream in.

* ``stream_daily_color_level``: the stored daily report takes in each batch
  of readings, late ones too, and rewrites only the rows they belong to. The
  names and colour bands are those of the tables at its first start.
* ``stream_peak_no2``: keeps the rows at the highest NO2 seen so far; a
  higher value replaces them and an equal value adds to them.
* ``stream_weekend_counts``: running counts of not-good valid readings on
  weekdays and at weekends, a streaming aggregation over the labelled rows.
* ``stream_daily_means_watermark``: final daily means per station and
  pollutant, emitted once the watermark says a day can no longer change;
  readings later than the allowed delay are dropped.

Each job takes the folder that keeps its checkpoint and results (``root``).
A later call with the same folder continues where the last one stopped; a
call without one starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import schemas
from airspark.functions import exact_mean, weekend_flag
from airspark.plans.analysis import classify, not_good
from airspark.plans.reports import peak_measurements
from airspark.session import job_dir
from airspark.sources.tables import load_tables
from airspark.streaming.color_level_stream import COMPACT_EVERY, ColorLevelTables
from airspark.streaming.common import (FILES_PER_BATCH, latest_batch, read_batches, run_until_caught_up, stream_table,
                                       write_batch_once)


def _start(stream: DataFrame, fn, root: str, mode: str = "update"):
    return (stream.writeStream.outputMode(mode)
            .foreachBatch(fn)
            .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
            .trigger(availableNow=True)
            .start())


def _readings_stream(spark: SparkSession, source_folder: str, files_per_batch: int) -> DataFrame:
    return stream_table(spark, source_folder, schemas.READINGS, schemas.READINGS_SCHEMA,
                        files_per_batch)


# ------------------------------------------------------ daily colour level

def start_daily_color_level(spark: SparkSession, source_folder: str, stations: DataFrame, items: DataFrame, root: str,
                            files_per_batch: int = FILES_PER_BATCH, compact_every: int = COMPACT_EVERY):
    """Start (or resume) the maintained daily report over given names; returns the running query."""
    tables = ColorLevelTables(spark, root)

    def take(batch: DataFrame, batch_id: int) -> None:
        names = [df if batch_id == 0 else df.limit(0) for df in (stations, items)]
        tables.apply(batch_id, batch, *names, compact_every)

    return _start(_readings_stream(spark, source_folder, files_per_batch), take, root, mode="append")


def stream_daily_color_level(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the readings until caught up; the daily colour-level report as stored after the last batch."""
    root = root or job_dir(spark, "color-level-stream")
    t = load_tables(spark, data_dir)
    run_until_caught_up(start_daily_color_level(spark, data_dir, t.stations, t.items, root))
    return ColorLevelTables(spark, root).report()


# ---------------------------------------------------------------- peak NO2

_PEAK_SCHEMA = ("station_code bigint, address string, latitude decimal(18,15), "
                "longitude decimal(18,15), no2 decimal(18,6), measurement_date timestamp_ntz")
_PEAK_COLUMNS = ["station_code", "address", "latitude", "longitude", "no2", "measurement_date"]


def peak_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Combine the rows at the maximum so far with one micro-batch's rows, once."""
    spark = batch.sparkSession
    state_root = f"{root.rstrip('/')}/peak"
    _, earlier = latest_batch(spark, state_root, upto=batch_id - 1)
    rows = batch.select(*_PEAK_COLUMNS)
    if earlier:
        rows = spark.read.schema(_PEAK_SCHEMA).parquet(earlier).unionByName(rows)
    top = rows.agg(F.max("no2").alias("_m"))
    at_top = rows.join(F.broadcast(top), F.col("no2") == F.col("_m"), "inner").drop("_m")
    write_batch_once(at_top, state_root, batch_id)


def start_peak_no2(spark: SparkSession, source_folder: str, root: str, files_per_batch: int = FILES_PER_BATCH):
    """Start (or resume) the streaming peak tracker; returns the running query."""
    summary = stream_table(spark, source_folder, schemas.SUMMARY, schemas.SUMMARY_SCHEMA,
                           files_per_batch)
    return _start(summary, lambda df, bid: peak_batch(df, bid, root), root, mode="append")


def tracked_peak(spark: SparkSession, root: str, stations: DataFrame) -> DataFrame:
    """The rows at the highest NO2 seen so far, with station names (known stations only)."""
    _, newest = latest_batch(spark, f"{root.rstrip('/')}/peak")
    rows = (spark.read.schema(_PEAK_SCHEMA).parquet(newest) if newest
            else spark.createDataFrame([], _PEAK_SCHEMA))
    return peak_measurements(rows, stations, "no2")


def stream_peak_no2(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the summary rows until caught up; the rows at the highest NO2."""
    root = root or job_dir(spark, "peak-stream")
    run_until_caught_up(start_peak_no2(spark, data_dir, root))
    return tracked_peak(spark, root, load_tables(spark, data_dir).stations)


# ------------------------------------------------------ weekend counts

def start_weekend_counts(spark: SparkSession, source_folder: str, items: DataFrame, root: str,
                         files_per_batch: int = FILES_PER_BATCH):
    """Start (or resume) the running weekday and weekend counts; returns the running query."""
    labelled = classify(_readings_stream(spark, source_folder, files_per_batch), items)
    counts = (not_good(labelled)
              .groupBy(weekend_flag("measurement_date").alias("weekend"))
              .agg(F.count(F.lit(1)).alias("count")))
    out = f"{root.rstrip('/')}/counts"
    return _start(counts, lambda df, bid: write_batch_once(
        df.withColumn("batch_id", F.lit(bid).cast("long")), out, bid), root)


def running_weekend_counts(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, f"{root.rstrip('/')}/counts",
                           "weekend int, count bigint, batch_id bigint")
    return (changes.groupBy("weekend").agg(F.max_by("count", "batch_id").alias("count"))
            .orderBy(F.desc("count"), "weekend"))


def stream_weekend_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the readings until caught up; not-good valid readings on weekdays and weekends."""
    root = root or job_dir(spark, "weekend-stream")
    items = load_tables(spark, data_dir).items
    run_until_caught_up(start_weekend_counts(spark, data_dir, items, root))
    return running_weekend_counts(spark, root)


# ------------------------------------------------- watermarked daily means

DEFAULT_DELAY = "2 days"


def start_daily_means(spark: SparkSession, source_folder: str, root: str,
                      delay: str = DEFAULT_DELAY, files_per_batch: int = FILES_PER_BATCH):
    """Start (or resume) the final daily means with a watermark of ``delay``."""
    readings = (_readings_stream(spark, source_folder, files_per_batch)
                .where(F.col("measurement_date").isNotNull())
                .withColumn("_ts", F.col("measurement_date").cast("timestamp"))
                .withWatermark("_ts", delay))
    daily = (readings.groupBy(F.window("_ts", "1 day").alias("_day"), "station_code", "item_code")
             .agg(F.sum("average_value").alias("_sum"), F.count("average_value").alias("n_values"))
             .select(F.to_date(F.col("_day.start")).alias("dt"), "station_code", "item_code",
                     exact_mean("_sum", "n_values").alias("avg_val"), "n_values"))
    out = f"{root.rstrip('/')}/final"
    return _start(daily, lambda df, bid: write_batch_once(df, out, bid), root, mode="append")


def final_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/final",
                        "dt date, station_code bigint, item_code bigint, "
                        "avg_val decimal(22,10), n_values bigint")


def stream_daily_means_watermark(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the readings until caught up; the daily means that have become final."""
    root = root or job_dir(spark, "daily-means-stream")
    run_until_caught_up(start_daily_means(spark, data_dir, root))
    return final_daily_means(spark, root)
