"""Small hand-built input tables for tests.

The stations, pollutants and readings here are made up for the tests; the
pollutant thresholds follow the shape of the real item table.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from airspark import schemas

ITEMS = [
    (1, "SO2", "ppm", D("0.02"), D("0.05"), D("0.15"), D("1.0")),
    (3, "NO2", "ppm", D("0.03"), D("0.06"), D("0.2"), D("2.0")),
    (5, "CO", "ppm", D("2.0"), D("9.0"), D("15.0"), D("50.0")),
    (6, "O3", "ppm", D("0.03"), D("0.09"), D("0.15"), D("0.5")),
    (8, "PM10", "ug/m3", D("30.0"), D("80.0"), D("150.0"), D("600.0")),
    (9, "PM2.5", "ug/m3", D("15.0"), D("35.0"), D("75.0"), D("500.0")),
]

STATIONS = [
    (101, "North", '1, Made-up-ro, "Tower", North', D("37.5"), D("127.0")),
    (109, "South", "2, Invented-gil, South", D("37.4"), D("126.9")),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# The edge table: (time, station, item, value, status).
EDGE_READINGS = [
    (ts("2024-01-05 00:00"), 101, 3, D("0.029"), 0),
    (ts("2024-01-05 01:00"), 101, 3, D("0.031"), 0),
    (ts("2024-01-06 00:00"), 101, 3, D("0.06"), 0),
    (ts("2024-01-07 00:00"), 101, 3, D("0.2"), 0),
    (ts("2024-01-08 00:00"), 101, 3, D("2.5"), 0),
    (ts("2024-01-06 00:00"), 109, 9, D("-1"), 0),
    (ts("2024-01-08 00:00"), 109, 9, None, 0),
    (ts("2024-02-01 00:00"), 109, 9, D("100"), 1),
    (ts("2024-12-30 00:00"), 109, 9, D("20"), 0),
    (ts("2024-01-05 00:00"), 998, 1, D("0.01"), 0),
    (ts("2024-01-05 00:00"), 999, 1, D("0.05"), 0),
    (ts("2024-01-05 00:00"), 101, 77, D("5"), 1),
]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def readings(spark, rows):
    return frame(spark, rows, schemas.READINGS_SCHEMA)


def items(spark, rows=ITEMS):
    return frame(spark, rows, schemas.ITEMS_SCHEMA)


def stations(spark, rows=STATIONS):
    return frame(spark, rows, schemas.STATIONS_SCHEMA)


def summary(spark, rows):
    """Summary rows from (time, station, no2) triples; other pollutants NULL."""
    full = [(t, s, None, None, None, None, no2, None, None, None, None) for t, s, no2 in rows]
    return frame(spark, full, schemas.SUMMARY_SCHEMA)


def write_tables(folder: str, **tables) -> str:
    """Write DataFrames as ``<name>.parquet`` files of a data folder; returns the folder."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
