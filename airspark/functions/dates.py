"""Calendar helpers over zone-less timestamps.

All of them work on the calendar date of a ``timestamp_ntz`` value, which
Spark derives without any time zone, so results never depend on the
session's zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text, fmt: str | None = None) -> Column:
    """Text to a zone-less timestamp; ``yyyy-MM-dd HH:mm[:ss]`` when no format is given."""
    text = _col(text)
    if fmt is None:
        return text.cast("timestamp_ntz")
    return F.to_timestamp_ntz(text, F.lit(fmt))


def calendar_date(ts) -> Column:
    """The date of a timestamp, time of day dropped."""
    return F.to_date(_col(ts))


def year_label(ts) -> Column:
    """The four-digit calendar year as text, such as ``'2023'``."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def year_month(ts) -> Column:
    """The calendar month as ``yyyy-MM`` text."""
    ts = _col(ts)
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(ts).cast("string"), 2, "0"))


def month_number(ts) -> Column:
    """Month of the year, 1 to 12."""
    return F.month(_col(ts))


def weekend_flag(ts) -> Column:
    """1 on Saturday and Sunday, else 0; a NULL time counts as a weekday."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts).cast("timestamp_ntz"))


def micros_time(number) -> Column:
    """The zone-less timestamp that lies this many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(number), _epoch())


def hour_number(ts) -> Column:
    """Clock hours since 1970-01-01 00:00, so that neighbouring hours differ by one."""
    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("long")


def hour_time(number) -> Column:
    """The zone-less timestamp at which the hour of this number starts."""
    return F.timestamp_add("HOUR", _col(number), _epoch())


def hour_start(ts) -> Column:
    """The timestamp cut to its clock hour."""
    return hour_time(hour_number(ts))
