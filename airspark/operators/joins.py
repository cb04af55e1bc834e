"""Joins of readings to the station and pollutant dimensions.

Dimension tables are small next to the readings, but they do grow with the
number of stations. A dimension is broadcast only after a bounded count has
shown it to be within ``DIMENSION_ROW_LIMIT`` rows; a larger one falls back to
an ordinary shuffle join, which adaptive execution may still turn into a
broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.
DIMENSION_ROW_LIMIT = 500_000
# Readings that one task groups or orders in memory.
TASK_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_bounded(df: DataFrame, limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if its row count is proven within ``limit``."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def dealt_by(df: DataFrame, keys: list[str], source: DataFrame, finer: int = 1) -> DataFrame:
    """``df`` dealt by ``keys`` over so many partitions that none gets much more than ``TASK_ROWS`` rows.

    ``source`` is the stored table that ``df`` comes from; its rows are counted,
    which a columnar file answers without being read. The number is given so that
    adaptive execution does not merge partitions: readings compress so well that
    a merged one of moderate size holds millions of groups, all of which an
    aggregation keeps in memory. Large groups fall unevenly; ``finer`` times as many partitions leave room for that.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), finer * source.count() // TASK_ROWS)
    return df.repartition(parts, *keys)


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for the result of a global aggregate, which is one row."""
    return F.broadcast(df)


def station_names(stations: DataFrame) -> DataFrame:
    """(station_code, station_name_district), one row per station row."""
    return stations.select("station_code", "station_name_district")


def item_names(items: DataFrame) -> DataFrame:
    """(item_code, item_name), one row per item row."""
    return items.select("item_code", "item_name")


def thresholds_by_name(items: DataFrame) -> DataFrame:
    """Colour thresholds keyed by item name; NULL names can never match."""
    return items.select("item_name", "good_blue", "normal_green", "bad_yellow")


def enrich_codes(df: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join district and item names onto rows keyed by station and item code.

    A code without a dimension row gets a NULL name; a repeated dimension row
    repeats the row, exactly as a SQL left join does.
    """
    return (df
            .join(broadcast_if_bounded(station_names(stations)), "station_code", "left")
            .join(broadcast_if_bounded(item_names(items)), "item_code", "left"))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` equals its global maximum, ties kept.

    The maximum is a one-row aggregate, joined back as a broadcast. Rows are
    never cut to one, and when the column is NULL everywhere the result is
    empty.
    """
    peak = df.agg(F.max(column).alias("_peak"))
    return (df.join(one_row(peak), F.col(column) == F.col("_peak"), "inner")
            .drop("_peak"))
