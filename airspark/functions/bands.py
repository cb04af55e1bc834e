"""Colour bands and reading labels from a pollutant's thresholds.

Two classifiers exist and they differ on purpose:

* ``color_band_of_sum`` rates a daily mean for the colour-level report. Bounds are
  inclusive upper bounds; a negative mean is Blue; a NULL threshold fails its
  own test, and a mean that passes no test has no colour.
* ``reading_label`` rates one reading for the analysis. A missing or
  negative value has no label, and a value that passes no threshold test
  (including every value of a pollutant without thresholds) is Worst.

Neither uses the fourth ("very bad") threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour names of the daily report, lowest band first.
BLUE, GREEN, YELLOW, RED = "Blue", "Green", "Yellow", "Red"
# Labels of single readings, best first.
GOOD, AVERAGE, BAD, WORST = "Good", "Average", "Bad", "Worst"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def color_band_of_sum(total, count, good, normal, bad) -> Column:
    """Colour of the mean ``total / count`` without rounding it.

    ``mean <= t`` is tested as ``total <= t * count`` in exact decimals, so
    a mean such as 0.03 computed from 0.029 and 0.031 stays Blue.
    """
    total, count = _col(total), _col(count)
    n = count.cast("decimal(20,0)")
    good, normal, bad = _col(good), _col(normal), _col(bad)
    has = count > 0

    def le(t):
        return has & (total <= t * n)

    def gt(t):
        return has & (total > t * n)

    return (F.when(le(good), F.lit(BLUE))
            .when(le(normal) & gt(good), F.lit(GREEN))
            .when(le(bad) & gt(normal), F.lit(YELLOW))
            .when(gt(bad), F.lit(RED)))


def reading_label(value, good, normal, bad) -> Column:
    """Good, Average, Bad or Worst for one reading; NULL if missing or negative."""
    value, good, normal, bad = map(_col, (value, good, normal, bad))
    return (F.when(value.isNull() | (value < 0), F.lit(None).cast("string"))
            .when(value <= good, F.lit(GOOD))
            .when(value <= normal, F.lit(AVERAGE))
            .when(value <= bad, F.lit(BAD))
            .otherwise(F.lit(WORST)))
