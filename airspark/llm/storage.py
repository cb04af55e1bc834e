"""Intermediate tables, bounded broadcasts and text columns shared by the operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.session import job_dir

BROADCAST_ROWS = 200_000
#: Stands for a null id, after all others.
NO_ID = 2 ** 63 - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read from there.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation of what lies before.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               most: int = BROADCAST_ROWS, values: str = "1") -> DataFrame:
    """Join a stored table of narrow rows: broadcast if it has at most ``most`` rows, else by shuffle.

    A row that holds an array counts as often as the expression ``values`` says.
    """
    held = small.agg(F.sum(F.expr(values))).first()[0] or 0
    return df.join(F.broadcast(small) if held <= most else small, on, how)


def largest(table: DataFrame, column: str, most: int) -> pa.Table:
    """Rows of a stored table with the largest positive values of a column, ``most`` at most.

    They come to the driver, so their number is counted first, in classes by
    powers of two: the last class that would exceed ``most`` stays out as a whole.
    """
    power = F.floor(F.log2(column))
    least, held = 64, 0
    for row in table.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["power"]
    return table.where(power >= least).toArrow()


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` with ``__id_key`` and ``__text_key``, to which results for a text are joined.

    Rows that repeat both id and text share their keys; a null id comes after all others.
    """
    return documents.withColumns({"__id_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                                  "__text_key": F.xxhash64("text")})
