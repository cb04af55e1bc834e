"""Completing a long table to a full row-by-column grid.

A heatmap needs every (row label, column label) cell of a panel, with a
fill value where the data has none. The column labels of each panel are
gathered by an aggregation into one sorted array per panel (months, so the
array grows with the calendar span, not with the data), joined to the
panel's row labels, and exploded; the data then joins back on the full key.
Nothing passes through the driver, and the output has exactly the grid's
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.session import checkpointed


def complete_grid(df: DataFrame, panels: list[str], row: str, column: str,
                  value: str, fill) -> DataFrame:
    """One row per panel, row label and column label; ``fill`` where missing.

    Within a panel, the row labels and column labels are those present in
    ``df`` for that panel. A present cell whose value is NULL also gets
    ``fill``. Panel keys are compared NULL-safe. ``df`` is an aggregate that
    is read three times, so it is computed once and stored.
    """
    df = checkpointed(df)
    panel_cols = [F.col(p) for p in panels] or [F.lit(0).alias("_panel")]
    panel_names = panels or ["_panel"]
    labels = (df.groupBy(*panel_cols)
              .agg(F.array_sort(F.collect_set(column)).alias("_labels")))
    rows = df.select(*panel_cols, row).distinct()
    labels = labels.select(*[F.col(p).alias(f"_l{i}") for i, p in enumerate(panel_names)],
                           "_labels")
    on = [F.col(p).eqNullSafe(F.col(f"_l{i}")) for i, p in enumerate(panel_names)]
    grid = (rows.join(labels, on, "inner")
            .select(*panel_names, row, F.explode("_labels").alias(column)))
    keys = [*panel_names, row, column]
    data = df.select(*panel_cols, row, column, value)
    data = data.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       F.col(value).alias("_value"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = grid.join(data, cond, "left")
    return joined.select(*[k for k in keys if k != "_panel"],
                         F.coalesce(F.col("_value"), F.lit(fill)).alias(value))
