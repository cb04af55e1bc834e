"""Statistical tests of what the analyses suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.functions import calendar_date, weekend_flag
from airspark.functions.student import t_test_p_value
from airspark.plans.analysis import mean_as_double, valid_readings
from airspark.sources.tables import load_tables


def compare_weekends(readings: DataFrame) -> DataFrame:
    """Welch's two-sided t test per pollutant: do daily levels differ between weekdays and weekends?

    A day's level is the mean of its valid readings that are not negative, over
    all stations, and each day counts once. Without two days in both samples, or
    if neither varies, there is no test: ``t_value``, ``df`` and ``p_value`` are NULL.
    """
    levels = (valid_readings(readings).where("measurement_date is not null and item_code is not null and average_value >= 0")
              .groupBy("item_code", calendar_date("measurement_date").alias("_day"))
              .agg(F.sum("average_value").alias("_sum"), F.count("*").alias("_n"))
              .select("item_code", weekend_flag("_day").alias("_weekend"), mean_as_double("_sum", "_n").alias("level")))

    def sample(name: str, flag: int) -> list:
        level = F.when(F.col("_weekend") == flag, F.col("level"))
        # Equal levels have no variance at all, whatever rounding makes of it.
        variance = F.when(F.min(level) < F.max(level), F.var_samp(level)).otherwise(0.0)
        return [F.count(level).alias(f"{name}_days"), F.avg(level).alias(f"{name}_mean"), variance.alias(f"_{name}_var")]

    samples = levels.groupBy("item_code").agg(*sample("weekday", 0), *sample("weekend", 1))
    shares = [F.col(f"_{name}_var") / F.col(f"{name}_days") for name in ("weekday", "weekend")]
    error = shares[0] + shares[1]
    testable = (F.least("weekday_days", "weekend_days") >= 2) & (error > 0)
    freedom = error * error / (shares[0] * shares[0] / (F.col("weekday_days") - 1) + shares[1] * shares[1] / (F.col("weekend_days") - 1))
    tested = samples.withColumns({
        "t_value": F.when(testable, (F.col("weekend_mean") - F.col("weekday_mean")) / F.sqrt(error)),
        "df": F.when(testable, freedom)})
    return tested.select("item_code", "weekday_days", "weekend_days", "weekday_mean", "weekend_mean", "t_value", "df",
                         F.round(t_test_p_value("t_value", "df"), 6).alias("p_value"))


def weekend_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the pollutants' daily levels differ between weekdays and weekends, with the test's p-value."""
    return compare_weekends(load_tables(spark, data_dir).readings)


# ------------------------------------------------ expected-result SQL

#: All but the p-value, for which SQL has no function.
WEEKEND_DIFFERENCE_SQL = """
WITH days AS (
  SELECT item_code, isodow(measurement_date) >= 6 AS weekend,
         SUM(CAST(average_value * 1000000 AS HUGEINT)) / 1e6 / COUNT(*) AS level
  FROM measurement_info
  WHERE instrument_status = 0 AND measurement_date IS NOT NULL AND item_code IS NOT NULL AND average_value >= 0
  GROUP BY item_code, CAST(measurement_date AS DATE), isodow(measurement_date)),
samples AS (
  SELECT item_code, COUNT(*) FILTER (NOT weekend) AS n, COUNT(*) FILTER (weekend) AS m,
         AVG(level) FILTER (NOT weekend) AS x, AVG(level) FILTER (weekend) AS y,
         VAR_SAMP(level) FILTER (NOT weekend) / COUNT(*) FILTER (NOT weekend) AS a,
         VAR_SAMP(level) FILTER (weekend) / COUNT(*) FILTER (weekend) AS b
  FROM days GROUP BY item_code)
SELECT item_code, n AS weekday_days, m AS weekend_days, x AS weekday_mean, y AS weekend_mean,
       CASE WHEN LEAST(n, m) >= 2 AND a + b > 0 THEN (y - x) / sqrt(a + b) END AS t_value,
       CASE WHEN LEAST(n, m) >= 2 AND a + b > 0 THEN (a + b) * (a + b) / (a * a / (n - 1) + b * b / (m - 1)) END AS df
FROM samples
"""
