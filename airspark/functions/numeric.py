"""Exact decimal means and related numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airspark.schemas import MEAN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total, count) -> Column:
    """``total / count`` as decimal(22,10), rounded half up; NULL when count is 0.

    ``total`` is a sum of decimal(18,6) readings. This is the same arithmetic
    as Spark's own ``avg`` over decimal(18,6), so a mean built from partial
    sums equals the mean over the raw rows.
    """
    total, count = _col(total), _col(count)
    quotient = total.cast("decimal(28,6)") / count.cast("decimal(20,0)")
    return F.when(count > 0, quotient.cast(MEAN))
