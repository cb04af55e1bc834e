"""Exact medians of many groups, none of which has to fit into one task.

Equal values are counted before anything is ordered. The values of a group then
fall into classes that ascend with them, and running totals of the few classes
tell which of them hold the middle values. Only those classes are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Classes for each doubling of a value.
CLASSES = 32


def middle_sums(counted: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """``keys, middle``: twice the exact median of each group, as the sum of its two middle values.

    ``counted`` has a row for each group and value, and how often it occurs.
    Values are decimals and not negative; with an odd number of values the
    middle one counts twice.
    """
    level = F.floor(F.log2(F.col(value).cast("double") + 1e-6) * CLASSES).cast("long")
    rows = counted.select(*keys, F.col(value).alias("_value"), F.col(count).alias("_count"), level.alias("_class"))
    up = lambda *more: (Window.partitionBy(*keys, *more[:-1]).orderBy(more[-1])
                        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    classes = rows.groupBy(*keys, "_class").agg(F.sum("_count").alias("_count"))
    group = Window.partitionBy(*keys)
    ends = classes.select(*keys, "_class", (F.sum("_count").over(up("_class")) - F.col("_count")).alias("_before"), "_count",
                          F.sum("_count").over(group).alias("_all"))
    # The two middle places, counted from 1, are the same for an odd number.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = ends.where((low <= F.col("_before") + F.col("_count")) & (high > F.col("_before"))).drop("_count")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys] + [F.col("r._class") == F.col("m._class")]
    near = rows.alias("r").join(middle.alias("m"), same).select("r.*", "m._before", "m._all")
    last = F.col("_before") + F.sum("_count").over(up("_class", "_value"))
    placed = near.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_count"))
    holds = lambda place: F.max(F.when((place <= F.col("_last")) & (place > F.col("_first")), F.col("_value")))
    return placed.groupBy(*keys).agg((holds(low) + holds(high)).alias("middle"))
