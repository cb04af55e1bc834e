"""Pollution episodes: consecutive hours in which a pollutant stayed in its worst band.

Readings are reduced to one exact mean per station, pollutant and hour before
anything is ordered, so what a window sorts grows with the calendar, however
many readings a busy station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark.functions import exact_mean, hour_start
from airspark.operators.joins import broadcast_if_bounded
from airspark.plans.analysis import valid_readings
from airspark.sources.tables import load_tables

SERIES = ["station_code", "item_code"]


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Sum and count of the valid, non-negative values per station, pollutant and clock hour."""
    return (valid_readings(readings)
            .where("measurement_date is not null and station_code is not null and average_value >= 0")
            .groupBy(*SERIES, hour_start("measurement_date").alias("hour"))
            .agg(F.sum("average_value").alias("total"), F.count("average_value").alias("n")))


def episodes(readings: DataFrame, items: DataFrame) -> DataFrame:
    """The longest runs of consecutive hours whose mean lies above the pollutant's ``bad_yellow``.

    An hour without usable readings ends an episode. Where item rows share a
    code, the smallest threshold counts; a pollutant without one has no
    episodes. The mean is compared before it is rounded.
    """
    limits = items.groupBy("item_code").agg(F.min("bad_yellow").alias("limit")).where("limit is not null")
    polluted = (hourly_levels(readings).join(broadcast_if_bounded(limits), "item_code")
                .where(F.col("total") > F.col("limit") * F.col("n").cast("decimal(20,0)")))
    place = F.row_number().over(Window.partitionBy(*SERIES).orderBy("hour"))
    # Within a run, the hour less its place in the series stays the same.
    return (polluted.withColumn("run", F.timestamp_add("HOUR", -place, F.col("hour")))
            .groupBy(*SERIES, "run")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), F.max(exact_mean("total", "n")).alias("peak_value"))
            .drop("run"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of hours above a pollutant's worst threshold, per station."""
    t = load_tables(spark, data_dir)
    return episodes(t.readings, t.items)
