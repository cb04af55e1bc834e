"""Versioned copies of a table folder.

A job that must replace a table (a merge, a partial report refresh, a
rewrite) writes a complete new copy next to the earlier ones, in one Spark
write whose commit marker (``_SUCCESS``) appears only when every file is in
place. Readers take the newest committed copy. Replacing a table therefore
never deletes or edits files in place, a failed write leaves the previous
copy current, and a reader never sees half of a write.

Copy names start with a UTC time stamp, so the newest copy sorts last.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COPY_PREFIX = "copy-"
COMMIT_MARKER = "_SUCCESS"


def new_copy_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{COPY_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders directly under ``root`` (none when it is absent)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    return sorted(f"{root.rstrip('/')}/{st.getPath().getName()}"
                  for st in fs.listStatus(jroot) if st.isDirectory())


def committed_copies(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed copies under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(COPY_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER)):
                names.append(p.getName())
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def latest_copy(spark: SparkSession, root: str) -> str | None:
    """The newest committed copy under ``root``, or None when there is none."""
    copies = committed_copies(spark, root)
    return copies[-1] if copies else None


def write_new_copy(df: DataFrame, root: str, partition_by=None, fmt: str = "parquet",
                   options: dict | None = None) -> str:
    """Write ``df`` as a new committed copy under ``root``; return the copy's path."""
    path = f"{root.rstrip('/')}/{new_copy_name()}"
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed copy under ``root`` as a DataFrame, or None."""
    path = latest_copy(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
