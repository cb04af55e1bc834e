"""Pieces of DuckDB SQL shared by the expected-result queries that test the jobs.

Each job module keeps its own expected-result SQL as a top-level constant; these
helpers only spell out expressions that several of them need.
"""

from __future__ import annotations


def exact_mean(col: str) -> str:
    """Exact mean of a decimal(18,6) column, rounded half up to decimal(22,10)."""
    s = f"SUM(CAST({col} * 1000000 AS HUGEINT))"
    n = f"COUNT({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(SIGN({s}) * ((2 * ABS({s}) * 10000 + {n}) "
            f"// (2 * {n})) AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) "
            f"AS DECIMAL(22,10)) END")


def year_label(col: str) -> str:
    """Four-digit year of a timestamp as text."""
    return f"strftime({col}, '%Y')"


def year_month(col: str) -> str:
    """``yyyy-MM`` of a timestamp."""
    return f"strftime({col}, '%Y-%m')"


def weekend(col: str) -> str:
    """1 on Saturday and Sunday, else 0 (NULL time gives 0)."""
    return f"CAST(COALESCE(isodow({col}) >= 6, false) AS INTEGER)"


def reading_label(v: str, good: str, normal: str, bad: str) -> str:
    """Label of one reading by thresholds (NULL threshold fails its test)."""
    return (f"CASE WHEN {v} IS NULL OR {v} < 0 THEN NULL "
            f"WHEN {v} <= {good} THEN 'Good' WHEN {v} <= {normal} THEN 'Average' "
            f"WHEN {v} <= {bad} THEN 'Bad' ELSE 'Worst' END")


def valid_labelled_readings() -> str:
    """Valid readings with their label and month, as a derived table."""
    return f"""(
        SELECT r.measurement_date, r.station_code, r.item_code, i.item_name, r.average_value,
               {reading_label('r.average_value', 'i.good_blue', 'i.normal_green', 'i.bad_yellow')} AS label,
               {year_month('r.measurement_date')} AS year_month
        FROM measurement_info r JOIN measurement_item_info i ON r.item_code = i.item_code
        WHERE r.instrument_status = 0)"""
