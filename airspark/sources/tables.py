"""Reading the stored input tables.

Each input table is one Parquet dataset named after the table inside a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever query uses them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airspark import schemas
from airspark.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table lazily."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazy handles on the five input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.data_dir, name)

    @property
    def readings(self) -> DataFrame:
        return self._read(schemas.READINGS)

    @property
    def summary(self) -> DataFrame:
        return self._read(schemas.SUMMARY)

    @property
    def stations(self) -> DataFrame:
        return self._read(schemas.STATIONS)

    @property
    def items(self) -> DataFrame:
        return self._read(schemas.ITEMS)

    @property
    def feed(self) -> DataFrame:
        return self._read(schemas.FEED)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Handles on the input tables stored in ``data_dir``."""
    return Tables(spark, data_dir)
