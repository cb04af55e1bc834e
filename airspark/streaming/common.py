"""Shared pieces of the streaming jobs.

Every job reads a table folder with Structured Streaming's file source and
keeps its progress in a checkpoint under the job's output folder, so a
stopped job started again with the same folder continues where it stopped.

Sinks are ``foreachBatch`` writers that store each micro-batch's output as
a committed copy in a folder named after the batch id. Spark replays a
batch whose commit it did not record; the replay finds the committed copy
and writes nothing, so every batch lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airspark.sources.snapshots import (committed_copies, is_folder, list_subfolders,
                                        write_new_copy)

BATCH_PREFIX = "batch-"
#: Most files that a micro-batch takes; a stream that is behind catches up in few, large batches.
FILES_PER_BATCH = 1_000


def stream_table(spark: SparkSession, folder: str, table: str, schema,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of one table, at most ``files_per_batch`` per micro-batch.

    When ``<folder>/<table>.parquet`` is a folder (a table written by
    Spark), its part files are streamed in the order they arrive.
    Otherwise ``folder`` holds the table as files named ``<table>.parquet``
    or ``<table>-*.parquet``, delivered over time, in any subfolder.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch))
    table_folder = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, table_folder):
        return reader.parquet(table_folder)
    return (reader.option("pathGlobFilter", f"{table}{{,-*}}.parquet")
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id``'s copy unless one is committed; True when written."""
    folder = batch_folder(root, batch_id)
    if committed_copies(df.sparkSession, folder):
        return False
    write_new_copy(df, folder)
    return True


def _batch_folders(spark: SparkSession, root: str, after: int, upto: int | None) -> list[tuple[int, str]]:
    """(batch id, folder) of the batches in ``(after, upto]``, in batch order, from one listing."""
    found = []
    for folder in list_subfolders(spark, root):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(BATCH_PREFIX):
            batch_id = int(name[len(BATCH_PREFIX):])
            if batch_id > after and (upto is None or batch_id <= upto):
                found.append((batch_id, folder))
    return sorted(found)


def batch_copies(spark: SparkSession, root: str, after: int = -1,
                 upto: int | None = None) -> list[tuple[int, str]]:
    """(batch id, first committed copy) of the batches in ``(after, upto]``, in batch order.

    Only the folders of those batches are opened.
    """
    found = [(b, committed_copies(spark, folder))
             for b, folder in _batch_folders(spark, root, after, upto)]
    return [(b, copies[0]) for b, copies in found if copies]


def latest_batch(spark: SparkSession, root: str, upto: int | None = None) -> tuple[int, str | None]:
    """The newest committed batch (up to ``upto``) and its copy; (-1, None) when there is none."""
    for batch_id, folder in reversed(_batch_folders(spark, root, -1, upto)):
        copies = committed_copies(spark, folder)
        if copies:
            return batch_id, copies[0]
    return -1, None


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch outputs under ``root`` as one DataFrame."""
    paths = [p for _, p in batch_copies(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
