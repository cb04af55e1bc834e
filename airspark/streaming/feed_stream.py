"""Continuous loading and upserting of delivered CSV lines.

``stream_ingest_feed`` parses lines as they arrive, with exactly the rules
of the batch load. A file's header may arrive in an earlier micro-batch
than its data lines, so every batch also stores the headers it saw; data
lines bind against all headers stored so far plus the batch's own.

``stream_merge_feed`` applies delivered readings as upserts. Rewriting the
whole readings table for every micro-batch would cost the size of the
table each time, so the stored readings stay as they are and each batch
stores only its own delivered rows. Folding them gives the delta: the
winning delivered row per key (largest ``line_id``) plus the delivered
rows whose key has a NULL part; every few batches the folded delta is
stored as a base, so a read needs the base and the batches after it.
``merged_readings`` applies the delta to the stored readings when the
table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import schemas
from airspark.plans.merge import COLUMNS, KEY, merge_readings
from airspark.session import job_dir
from airspark.sources import feed as feedparse
from airspark.sources.snapshots import write_new_copy
from airspark.sources.tables import load_tables
from airspark.streaming.common import (FILES_PER_BATCH, batch_copies, latest_batch, read_batches,
                                       run_until_caught_up, stream_table, write_batch_once)

READINGS_OUT = "readings"
QUARANTINE_OUT = "quarantine"
HEADERS_OUT = "headers"

_READINGS_SCHEMA = ("file_name string, line_no int, measurement_date timestamp_ntz, "
                    "station_code bigint, item_code bigint, average_value decimal(18,6), "
                    "instrument_status int")
_QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


HEADER_BASE_EVERY = 20


def _headers_upto(spark: SparkSession, root: str, upto: int) -> DataFrame | None:
    """Header lines stored by batches up to ``upto``: the latest base plus later batches."""
    since, base = latest_batch(spark, _out(root, "headers_base"), upto)
    paths = [p for _, p in batch_copies(spark, _out(root, HEADERS_OUT), since, upto)]
    paths = ([base] if base else []) + paths
    if not paths:
        return None
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(*paths)


def store_headers(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store the batch's header lines once; all header lines seen up to this batch.

    Every few batches the headers seen so far are stored as one base, so a
    batch reads the base and a few small files rather than one file per
    earlier batch.
    """
    spark = batch.sparkSession
    write_batch_once(batch.where(F.col("line_no") == 1), _out(root, HEADERS_OUT), batch_id)
    headers = _headers_upto(spark, root, batch_id)
    if (batch_id + 1) % HEADER_BASE_EVERY == 0:
        write_batch_once(headers, _out(root, "headers_base"), batch_id)
    return headers


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Parse one micro-batch of feed lines and store its outputs once."""
    spark = batch.sparkSession
    all_headers = store_headers(batch, batch_id, root)
    staged = spark.read.parquet(write_new_copy(feedparse.parse_lines(batch, all_headers),
                                               _out(root, f"_parsed/batch-{batch_id:012d}")))
    write_batch_once(feedparse.good_rows(staged), _out(root, READINGS_OUT), batch_id)
    write_batch_once(feedparse.bad_lines(staged), _out(root, QUARANTINE_OUT), batch_id)


def start_feed_ingest(spark: SparkSession, source_folder: str, root: str,
                      files_per_batch: int = FILES_PER_BATCH):
    """Start (or resume) the continuous load; returns the running query."""
    lines = stream_table(spark, source_folder, schemas.FEED, schemas.FEED_SCHEMA, files_per_batch)
    return (lines.writeStream
            .foreachBatch(lambda df, bid: ingest_batch(df, bid, root))
            .option("checkpointLocation", _out(root, "_checkpoint"))
            .trigger(availableNow=True)
            .start())


def ingested_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, _out(root, READINGS_OUT), _READINGS_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, _out(root, QUARANTINE_OUT), _QUARANTINE_SCHEMA)


def stream_ingest_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the delivered lines as a stream until caught up; the loaded rows.

    ``root`` keeps the stream's checkpoint and output: a later call with the
    same folder continues where the last one stopped. Without it the run is
    a new one.
    """
    root = root or job_dir(spark, "feed-stream")
    run_until_caught_up(start_feed_ingest(spark, data_dir, root))
    return ingested_readings(spark, root)


# ------------------------------------------------------------- upserts

_DELTA_SCHEMA = ("measurement_date timestamp_ntz, station_code bigint, item_code bigint, "
                 "average_value decimal(18,6), instrument_status int, line_id bigint")


def fold_delta(delta: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The delta after adding ``delivered``: one winner per complete key, plus incomplete keys."""
    rows = delivered.select(*COLUMNS, "line_id")
    if delta is not None:
        rows = delta.unionByName(rows)
    complete = F.lit(True)
    for c in KEY:
        complete = complete & F.col(c).isNotNull()
    winners = (rows.where(complete).groupBy(*KEY)
               .agg(F.max_by(F.struct("average_value", "instrument_status", "line_id"),
                             "line_id").alias("_w"))
               .select(*KEY, "_w.*"))
    return winners.unionByName(rows.where(~complete))


def merged_delta(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame | None:
    """The folded delta: the latest base plus the delivered rows of the batches after it."""
    base_root, rows_root = _out(root, "delta_base"), _out(root, "delta")
    since, base = latest_batch(spark, base_root, upto)
    paths = [p for _, p in batch_copies(spark, rows_root, since, upto)]
    delta = spark.read.schema(_DELTA_SCHEMA).parquet(base) if base else None
    if paths:
        rows = spark.read.schema(_DELTA_SCHEMA).parquet(*paths)
        return fold_delta(delta, rows)
    return delta


def merge_batch(batch: DataFrame, batch_id: int, root: str, compact_every: int) -> None:
    """Store one micro-batch's delivered rows once; every few batches fold them into a base.

    A batch costs what its own lines cost: it parses and stores them, and
    the folding of all deliveries into one winner per key happens when the
    table is read, or when a base is written.
    """
    spark = batch.sparkSession
    all_headers = store_headers(batch, batch_id, root)
    parsed = spark.read.parquet(write_new_copy(
        feedparse.parse_lines(batch, all_headers),
        _out(root, f"_delivered/batch-{batch_id:012d}")))
    delivered = parsed.where(F.col("reason").isNull()).select(*COLUMNS, "line_id")
    write_batch_once(delivered, _out(root, "delta"), batch_id)
    if (batch_id + 1) % compact_every == 0:
        write_batch_once(merged_delta(spark, root, upto=batch_id), _out(root, "delta_base"),
                         batch_id)


def start_feed_merge(spark: SparkSession, source_folder: str, root: str, files_per_batch: int = FILES_PER_BATCH,
                     compact_every: int = 20):
    """Start (or resume) the continuous upsert; returns the running query."""
    lines = stream_table(spark, source_folder, schemas.FEED, schemas.FEED_SCHEMA, files_per_batch)
    return (lines.writeStream
            .foreachBatch(lambda df, bid: merge_batch(df, bid, root, compact_every))
            .option("checkpointLocation", _out(root, "_checkpoint"))
            .trigger(availableNow=True)
            .start())


def merged_readings(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """The stored readings with every delivery so far applied as upserts."""
    delta = merged_delta(spark, root)
    if delta is None:
        return readings.select(*COLUMNS)
    return merge_readings(readings, delta)


def stream_merge_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the delivered lines as a stream until caught up; the merged readings table.

    ``root`` keeps the checkpoint, the deliveries and the merged table, which
    is written as a new copy once the stream has caught up; a later call with
    the same folder continues where the last one stopped.
    """
    root = root or job_dir(spark, "merge-stream")
    run_until_caught_up(start_feed_merge(spark, data_dir, root))
    merged = merged_readings(spark, load_tables(spark, data_dir).readings, root)
    return spark.read.parquet(write_new_copy(merged, _out(root, "merged")))
