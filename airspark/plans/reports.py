"""The three stored reports and their variants.

* peak NO2: where and when the summary's highest NO2 value occurred;
* yearly average: mean reading per year, district name and pollutant name;
* daily colour level: mean per day, district name and pollutant name, with
  the colour band of that mean (the flagship report).

Grouping is by names, not codes: stations that share a district name merge,
and every unknown station falls into one NULL group. To keep the expensive
work on the readings small, every report first aggregates the raw readings by
code (a partial sum and count per group, combined map-side before the one
large shuffle) and joins the small dimension tables to those partial
aggregates. Summing partial sums and counts per name then gives exactly the
mean over the raw rows, including the repetition a duplicated dimension row
causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark import schemas
from airspark.functions import (calendar_date, color_band_of_sum, exact_mean,
                                year_label)
from airspark.operators.joins import (broadcast_if_bounded, enrich_codes,
                                      one_row, rows_at_max, thresholds_by_name)
from airspark.plans import sql_snippets as q
from airspark.sources.tables import load_tables

PEAK_COLUMNS = ("station_name_district", "station_code", "address", "latitude",
                "longitude", "no2", "measurement_date")


# ---------------------------------------------------------------- peak NO2

def peak_measurements(summary: DataFrame, stations: DataFrame,
                      pollutant: str = "no2") -> DataFrame:
    """Summary rows holding the global maximum of ``pollutant``, with station names.

    The maximum is taken over every summary row, unknown stations included;
    rows of unknown stations then drop out of the inner join, so the result
    can be empty. Ties and repeated rows are all kept.
    """
    cols = ["station_code", "address", "latitude", "longitude", pollutant,
            "measurement_date"]
    peak_rows = rows_at_max(summary.select(*cols), pollutant)
    names = broadcast_if_bounded(stations.select("station_code", "station_name_district"))
    return (peak_rows.join(names, "station_code", "inner")
            .select("station_name_district", "station_code", "address", "latitude",
                    "longitude", pollutant, "measurement_date"))


def peak_no2_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when the highest NO2 value of the summary table occurred."""
    t = load_tables(spark, data_dir)
    return peak_measurements(t.summary, t.stations, "no2")


def peak_insert_rows(peak: DataFrame) -> DataFrame:
    """Peak rows in the insert table's types: code as text, time cut to a date."""
    return peak.select(
        "station_name_district",
        F.col("station_code").cast("string").alias("station_code"),
        "address", "latitude", "longitude", "no2",
        calendar_date("measurement_date").alias("measurement_date"))


def peak_per_pollutant(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """For each summary pollutant column, the rows at its maximum, ties kept.

    All six maxima come from one aggregate (one row, broadcast). The summary
    is then unpivoted to (pollutant, value) and joined to the maxima on both
    columns, an equi-join that acts as a filter within the scan's stage.
    """
    names = [p for p, _ in schemas.SUMMARY_POLLUTANTS]
    maxima = summary.agg(*[F.max(p).alias(p) for p in names])
    maxima_long = maxima.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("peak")) for p in names
    ])).alias("m")).select("m.*").where(F.col("peak").isNotNull())
    long = summary.select("station_code", "measurement_date", F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("value")) for p in names
    ])).alias("c")).select("station_code", "measurement_date", "c.*")
    at_peak = long.join(one_row(maxima_long),
                        (long.pollutant == maxima_long.pollutant) & (long.value == maxima_long.peak),
                        "inner").select("station_code", "measurement_date", long.pollutant, "value")
    station = broadcast_if_bounded(stations.select("station_code", "station_name_district"))
    return (at_peak.join(station, "station_code", "inner")
            .select("pollutant", "station_name_district", "station_code",
                    "measurement_date", "value"))


def peak_per_pollutant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each summary pollutant's maximum, with district names."""
    t = load_tables(spark, data_dir)
    return peak_per_pollutant(t.summary, t.stations)


def peak_no2_by_station(summary: DataFrame) -> DataFrame:
    """Each station's highest NO2 and every distinct time it was reached.

    Rows are first reduced to one per (station, time) with the highest NO2 at
    that time; the per-station maximum then joins back on the station code
    (NULL-safe, so a NULL code is a group of its own) and the value.
    """
    per_time = (summary.groupBy("station_code", "measurement_date")
                .agg(F.max("no2").alias("no2"))
                .where(F.col("no2").isNotNull()))
    per_station = per_time.groupBy("station_code").agg(F.max("no2").alias("_peak"))
    per_station = per_station.withColumnRenamed("station_code", "_code")
    return (per_time.join(per_station,
                          per_time.station_code.eqNullSafe(per_station._code)
                          & (per_time.no2 == per_station._peak), "inner")
            .select("station_code", "measurement_date", "no2"))


def peak_no2_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's highest summary NO2 value and every time it was reached."""
    return peak_no2_by_station(load_tables(spark, data_dir).summary)


# ---------------------------------------------------------- yearly average

def _partial_by_code(readings: DataFrame, period) -> DataFrame:
    """Sum and count of values per (period, station code, item code)."""
    return (readings
            .groupBy(period, "station_code", "item_code")
            .agg(F.sum("average_value").alias("_sum"),
                 F.count("average_value").alias("_n")))


def _merge_partials(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))


def yearly_average(readings: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
    """Mean reading per calendar year, district name and pollutant name.

    Every reading counts, whatever its status, -1 sentinels included.
    """
    partial = _partial_by_code(readings, year_label("measurement_date").alias("year"))
    named = enrich_codes(partial, stations, items)
    merged = _merge_partials(named, ["year", "station_name_district", "item_name"])
    return merged.select("year", "station_name_district", "item_name",
                         exact_mean("_sum", "_n").alias("avg_val"))


def yearly_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per calendar year, district name and pollutant name."""
    t = load_tables(spark, data_dir)
    return yearly_average(t.readings, t.stations, t.items)


def yearly_average_valid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly average over readings whose instrument status is 0 only."""
    t = load_tables(spark, data_dir)
    return yearly_average(t.readings.where(F.col("instrument_status") == 0),
                          t.stations, t.items)


def yearly_average_codes(readings: DataFrame) -> DataFrame:
    """Mean reading and value count per year, station code and item code."""
    partial = _partial_by_code(readings, year_label("measurement_date").alias("year"))
    return partial.select("year", "station_code", "item_code",
                          exact_mean("_sum", "_n").alias("avg_val"),
                          F.col("_n").alias("n_values"))


def yearly_average_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per year, station code and item code, without name lookups."""
    return yearly_average_codes(load_tables(spark, data_dir).readings)


# ------------------------------------------------------ daily colour level

def daily_sums(readings: DataFrame) -> DataFrame:
    """``dt, station_code, item_code, _sum, _n``: what the daily report needs of the readings."""
    return _partial_by_code(readings, calendar_date("measurement_date").alias("dt"))


def color_level_of_sums(sums: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
    """The daily colour-level report from sums and counts by day and codes."""
    named = enrich_codes(sums, stations, items)
    merged = _merge_partials(named, ["dt", "station_name_district", "item_name"])
    banded = merged.join(broadcast_if_bounded(thresholds_by_name(items)), "item_name", "left")
    return banded.select(
        "dt", "station_name_district", "item_name",
        exact_mean("_sum", "_n").alias("avg_val"),
        color_band_of_sum("_sum", "_n", "good_blue", "normal_green", "bad_yellow").alias("lvl"))


def daily_color_level(readings: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
    """Daily mean per district and pollutant name, with its colour band.

    The thresholds are looked up after aggregation, by item name: a group
    whose name two item rows share appears once per such row, and a NULL
    name finds no thresholds. The band is decided on the exact, unrounded
    mean; ``avg_val`` is that mean rounded half up to 10 decimals.
    """
    return color_level_of_sums(daily_sums(readings), stations, items)


def daily_color_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and colour band per district and pollutant name (flagship)."""
    t = load_tables(spark, data_dir)
    return daily_color_level(t.readings, t.stations, t.items)


def daily_color_level_codes(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Daily mean and colour band per station code and item code.

    Stations sharing a name and unknown codes stay apart. Each group pairs
    with every item row of its code; an unknown code keeps the group with no
    colour.
    """
    partial = _partial_by_code(readings, calendar_date("measurement_date").alias("dt"))
    thresholds = items.select("item_code", "good_blue", "normal_green", "bad_yellow")
    banded = partial.join(broadcast_if_bounded(thresholds), "item_code", "left")
    return banded.select(
        "dt", "station_code", "item_code",
        exact_mean("_sum", "_n").alias("avg_val"),
        color_band_of_sum("_sum", "_n", "good_blue", "normal_green", "bad_yellow").alias("lvl"))


def daily_color_level_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and colour band per station code and item code."""
    t = load_tables(spark, data_dir)
    return daily_color_level_codes(t.readings, t.items)


def color_level_days(report: DataFrame) -> DataFrame:
    """Days per year, district, pollutant and colour, from the daily report."""
    return (report.groupBy(F.year("dt").alias("year"), "station_name_district",
                           "item_name", "lvl")
            .agg(F.count(F.lit(1)).alias("days")))


def color_level_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days each district spent in each colour band per pollutant and year."""
    return color_level_days(daily_color_level_report(spark, data_dir))


# --------------------------------------------------------- worst days

def worst_days(readings: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest daily means per station and pollutant, ties kept.

    Valid readings only. The ranking window runs over daily aggregates, so
    a series contributes one row per day, however many readings it has.
    """
    daily = (readings
             .where((F.col("instrument_status") == 0)
                    & F.col("station_code").isNotNull() & F.col("item_code").isNotNull()
                    & F.col("measurement_date").isNotNull())
             .groupBy("station_code", "item_code",
                      calendar_date("measurement_date").alias("dt"))
             .agg(F.sum("average_value").alias("_sum"),
                  F.count("average_value").alias("_n"))
             .where(F.col("_n") > 0))
    unrounded = F.col("_sum").cast("decimal(28,6)") / F.col("_n").cast("decimal(20,0)")
    w = Window.partitionBy("station_code", "item_code").orderBy(F.desc("_mean"))
    return (daily.withColumn("_mean", unrounded)
            .withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= top)
            .select("station_code", "item_code", "dt",
                    exact_mean("_sum", "_n").alias("avg_val"),
                    F.col("rank").cast("int").alias("rank")))


def worst_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three days with the highest daily mean per station and pollutant."""
    return worst_days(load_tables(spark, data_dir).readings)


# ------------------------------------------------ expected-result SQL

PEAK_NO2_PER_STATION_SQL = """
WITH m AS (SELECT station_code, MAX(no2) AS peak FROM measurement_summary GROUP BY station_code)
SELECT DISTINCT s.station_code, s.measurement_date, s.no2
FROM measurement_summary s JOIN m ON s.station_code IS NOT DISTINCT FROM m.station_code
WHERE s.no2 = m.peak
"""

YEARLY_AVERAGE_BY_CODE_SQL = f"""
SELECT {q.year_label('measurement_date')} AS year, station_code, item_code,
       {q.exact_mean('average_value')} AS avg_val, COUNT(average_value) AS n_values
FROM measurement_info GROUP BY 1, 2, 3
"""

WORST_DAYS_SQL = f"""
SELECT station_code, item_code, dt, avg_val, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, RANK() OVER (PARTITION BY station_code, item_code ORDER BY mean DESC) AS rnk FROM (
    SELECT station_code, item_code, CAST(measurement_date AS DATE) AS dt,
           {q.exact_mean('average_value')} AS avg_val,
           SUM(CAST(average_value * 1000000 AS HUGEINT)) * CAST(1e20 AS HUGEINT)
             // COUNT(average_value) AS mean,
           COUNT(average_value) AS n
    FROM measurement_info
    WHERE instrument_status = 0 AND station_code IS NOT NULL AND item_code IS NOT NULL
      AND measurement_date IS NOT NULL
    GROUP BY 1, 2, 3) d WHERE n > 0) r
WHERE rnk <= 3
"""
