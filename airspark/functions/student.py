"""Probabilities of Student's t distribution."""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Terms of the continued fraction; it needs far fewer before it settles.
_MOST_TERMS = 10_000


def _beta_share(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if not 0 < x < 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction settles faster on the other side
        return 1 - _beta_share(1 - x, b, a)
    front = exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * log(x) + b * log1p(-x)) / a
    tiny = 1e-300
    value, upper, lower = 1.0, 1.0, 0.0
    for term in range(_MOST_TERMS):
        m = term // 2
        if term == 0:
            part = 1.0
        elif term % 2:
            part = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            part = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        lower = 1 / ((1 + part * lower) or tiny)
        upper = (1 + part / upper) or tiny
        value *= upper * lower
        if term and abs(upper * lower - 1) < 1e-15:
            break
    return front * (value - 1)


def two_sided(t: float, df: float) -> float:
    """The probability of a value at least as far from 0 as ``t``, with ``df`` degrees of freedom."""
    return _beta_share(df / (df + t * t), df / 2, 0.5)


@F.pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """``two_sided`` of columns; NULL where either is."""
    return pd.Series([None if pd.isna(a) or pd.isna(b) else two_sided(a, b) for a, b in zip(t, df)], dtype="float64")
