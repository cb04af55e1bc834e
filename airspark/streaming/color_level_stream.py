"""The daily colour-level report as a stored table, while readings, stations and pollutants stream in.

One streaming query reads all three tables, so one checkpoint covers them. Every
micro-batch adds its rows to three stored tables: sums and counts by day, station
code and item code, the station rows, and the pollutant rows. These sums are also
the index that leads from a code to the report rows it has a part in.

A report row belongs to a group: a day, a district name and a pollutant name. A
batch touches the groups of its own readings, and a new station or pollutant row
touches every group that its code or name leads to, before or after the change.
Touched groups are computed anew and stored under the batch's number; a reader
takes each group's newest version, and all others stay as they were stored.

Everything a batch stores is one committed copy named after the batch. A batch
that is repeated after a failure finds its copies and does only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark import schemas
from airspark.operators.joins import broadcast_if_bounded, enrich_codes
from airspark.plans.reports import color_level_of_sums, daily_sums
from airspark.session import job_dir
from airspark.streaming.common import (FILES_PER_BATCH, batch_copies, latest_batch, run_until_caught_up, stream_table,
                                       write_batch_once)

CODES = ["dt", "station_code", "item_code"]
GROUP = ["dt", "station_name_district", "item_name"]
#: Batches after which a table's copies are read into one.
COMPACT_EVERY = 20


def _add_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*CODES).agg(F.sum("_sum").cast("decimal(28,6)").alias("_sum"), F.sum("_n").alias("_n"))


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of each group; a group that has no rows any more leaves nothing."""
    order = Window.partitionBy(*GROUP).orderBy(F.desc("batch_id"))
    return versions.withColumn("_age", F.rank().over(order)).where((F.col("_age") == 1) & F.col("present")).drop("_age")


class BatchTable:
    """A table to which batches add rows; ``fold`` turns what they added into its present rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema, fold: Callable[[DataFrame], DataFrame] = lambda df: df):
        self.spark, self.schema, self.fold = spark, schema, fold
        self.changes, self.base = f"{root.rstrip('/')}/{name}", f"{root.rstrip('/')}/{name}_base"

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows, unless they are stored; returns them."""
        write_batch_once(rows, self.changes, batch_id)
        return self._read([path for _, path in batch_copies(self.spark, self.changes, batch_id - 1, batch_id)])

    def rows(self, upto: int | None = None) -> DataFrame:
        """The table after batch ``upto``, or after the last one."""
        since, base = latest_batch(self.spark, self.base, upto)
        paths = [path for _, path in batch_copies(self.spark, self.changes, since, upto)]
        return self.fold(self._read([base] * (base is not None) + paths))

    def compact(self, batch_id: int) -> None:
        """Store the whole table after a batch, so that readers need no earlier copies."""
        write_batch_once(self.rows(batch_id), self.base, batch_id)


def same_group(a: str, b: str, columns: list[str] = GROUP):
    """A join condition under which NULL equals NULL."""
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return condition


class ColorLevelTables:
    """The stored tables behind a maintained report, and the report itself."""

    def __init__(self, spark: SparkSession, root: str):
        self.sums = BatchTable(spark, root, "sums", "dt date, station_code bigint, item_code bigint, _sum decimal(28,6), _n bigint",
                               _add_up)
        self.stations = BatchTable(spark, root, "stations", schemas.STATIONS_SCHEMA)
        self.items = BatchTable(spark, root, "items", schemas.ITEMS_SCHEMA)
        self.touched = BatchTable(spark, root, "touched", "dt date, station_name_district string, item_name string")
        self.versions = BatchTable(
            spark, root, "report", "dt date, station_name_district string, item_name string, avg_val decimal(22,10), lvl string, "
            "present boolean, batch_id bigint", _newest)

    def report(self) -> DataFrame:
        """The report as stored."""
        return self.versions.rows().select(*GROUP, "avg_val", "lvl")

    def _touched_groups(self, batch_id: int, sums: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
        """Groups that lose, gain or keep readings which a batch brought or renamed."""
        now, before = (self.stations.rows(batch_id), self.items.rows(batch_id)), (
            self.stations.rows(batch_id - 1), self.items.rows(batch_id - 1))
        codes = [sums.select(*CODES)]
        every = self.sums.rows(batch_id).select(*CODES)
        if not stations.isEmpty():
            codes.append(every.join(broadcast_if_bounded(stations.select("station_code").distinct()), "station_code", "left_semi"))
        if not items.isEmpty():
            # Thresholds go by name, so a new row concerns all codes that bear its name.
            named = now[1].join(items.select("item_name").distinct(), "item_name", "left_semi").select("item_code")
            codes.append(every.join(broadcast_if_bounded(named.union(items.select("item_code")).distinct()), "item_code", "left_semi"))
        changed = codes[0]
        for more in codes[1:]:
            changed = changed.unionByName(more)
        groups = enrich_codes(changed, *now).select(*GROUP)
        if len(codes) > 1:  # else the names are what they were
            groups = groups.union(enrich_codes(changed, *before).select(*GROUP))
        return groups.distinct()

    def apply(self, batch_id: int, readings: DataFrame, stations: DataFrame, items: DataFrame,
              compact_every: int = COMPACT_EVERY) -> None:
        """Take in the new rows of one micro-batch and bring the stored report up to date."""
        sums = self.sums.add(daily_sums(readings), batch_id)
        stations, items = self.stations.add(stations, batch_id), self.items.add(items, batch_id)
        groups = self.touched.add(self._touched_groups(batch_id, sums, stations, items), batch_id)
        days = broadcast_if_bounded(groups.select("dt").distinct())
        own = self.sums.rows(batch_id).alias("s").join(days.alias("d"), same_group("s", "d", ["dt"]), "left_semi")
        report = color_level_of_sums(own, self.stations.rows(batch_id), self.items.rows(batch_id)).withColumn("present", F.lit(True))
        versions = (groups.alias("g").join(report.alias("r"), same_group("g", "r"), "left")
                    .select("g.*", "r.avg_val", "r.lvl", F.coalesce("r.present", F.lit(False)).alias("present"),
                            F.lit(batch_id).cast("long").alias("batch_id")))
        self.versions.add(versions, batch_id)
        if (batch_id + 1) % compact_every == 0:
            for table in (self.sums, self.stations, self.items, self.versions):
                table.compact(batch_id)


def start(spark: SparkSession, source_folder: str, root: str, files_per_batch: int = FILES_PER_BATCH,
          compact_every: int = COMPACT_EVERY):
    """Start (or resume) the report over the three tables of a folder; returns the running query."""
    whole = None
    for name, table in (("readings", schemas.READINGS), ("stations", schemas.STATIONS), ("items", schemas.ITEMS)):
        rows = stream_table(spark, source_folder, table, schemas.SCHEMAS[table], files_per_batch)
        rows = rows.select(F.lit(name).alias("_table"), F.struct("*").alias(name))
        whole = rows if whole is None else whole.unionByName(rows, allowMissingColumns=True)
    tables = ColorLevelTables(spark, root)

    def take(batch: DataFrame, batch_id: int) -> None:
        part = lambda name: batch.where(F.col("_table") == name).select(f"{name}.*")
        tables.apply(batch_id, part("readings"), part("stations"), part("items"), compact_every)

    return (whole.writeStream.foreachBatch(take)
            .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start())


def daily_color_level_incremental_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream readings, stations and pollutants until caught up; the daily colour-level report as maintained."""
    root = root or job_dir(spark, "color-level-tables")
    run_until_caught_up(start(spark, data_dir, root))
    return ColorLevelTables(spark, root).report()
