"""Analyses of valid readings: labels, monthly trends, rank correlation and
weekday/weekend comparisons.

A reading is valid when its instrument status is 0; -1 sentinels with status
0 stay in. Each analysis is a lazy DataFrame; the heatmap, correlation and bar
chart data come out as long tables, ready for any plotting tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark.functions import (calendar_date, reading_label, weekend_flag,
                                year_month)
from airspark.functions.bands import AVERAGE, BAD, GOOD, WORST
from airspark.operators.grids import complete_grid
from airspark.operators.joins import broadcast_if_bounded, dealt_by
from airspark.operators.ranking import approx_spearman, spearman
from airspark.plans import sql_snippets as q
from airspark.session import checkpointed
from airspark.sources.csv_files import normalize_name
from airspark.sources.tables import load_tables


def valid_readings(readings: DataFrame, ok_status: int = 0) -> DataFrame:
    """Readings whose instrument worked normally (NULL status excluded)."""
    return readings.where(F.col("instrument_status") == ok_status)


def mean_as_double(total: str, count: str) -> Column:
    """Exact decimal mean converted to double; NULL when there are no values."""
    exact = F.col(total).cast("decimal(28,6)") / F.col(count).cast("decimal(20,0)")
    return F.when(F.col(count) > 0, exact.cast("double"))


# ------------------------------------------------------------- labels

def check_item_codes_unique(items: DataFrame) -> None:
    """Raise when the item table holds a code more than once.

    Labels depend on the thresholds of a reading's code, so a repeated code
    would make the label ambiguous. The item table is a small dimension;
    the check reads it once and brings back at most one code.
    """
    repeated = (items.where(F.col("item_code").isNotNull()).groupBy("item_code")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("item_code").limit(1).collect())
    if repeated:
        raise ValueError(f"item code repeated in the item table: {repeated[0][0]}")


def classify(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Label every valid reading Good, Average, Bad or Worst.

    The item table must hold each code once and know every valid reading's
    code; otherwise the job fails rather than guess. Repeated codes are
    checked on the item table up front; a reading whose code (NULL
    included) has no item row fails inside the plan, on the row itself.
    """
    check_item_codes_unique(items)
    known = items.select("item_code", "item_name", "good_blue", "normal_green",
                         "bad_yellow", F.lit(True).alias("_known"))
    joined = valid_readings(readings).join(broadcast_if_bounded(known), "item_code", "left")
    unknown = F.raise_error(F.concat(F.lit("unknown item code: "),
                                     F.coalesce(F.col("item_code").cast("string"), F.lit("NULL"))))
    # The partition's number keeps the check in the plan whatever columns are read, and out of the join.
    checked = joined.where(F.when(F.col("_known").isNull() & (F.spark_partition_id() >= 0),
                                  unknown.cast("boolean")).otherwise(True))
    label = reading_label("average_value", "good_blue", "normal_green", "bad_yellow")
    return checked.select("measurement_date", "station_code", "item_code", "item_name",
                          "average_value", label.cast("string").alias("label"),
                          year_month("measurement_date").alias("year_month"))


def classify_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with its label and calendar month."""
    t = load_tables(spark, data_dir)
    return classify(t.readings, t.items)


def not_good(classified: DataFrame) -> DataFrame:
    """Labelled readings whose label is not Good, unlabelled ones included."""
    return classified.where(~F.col("label").eqNullSafe(GOOD))


# ------------------------------------------------------- monthly trends

def station_monthly(readings: DataFrame) -> DataFrame:
    """Mean valid reading per station and month, all pollutants mixed.

    Pollutants in ppm and in micrograms are averaged together, as the trend
    heatmap does; ``item_monthly`` keeps them apart.
    """
    return (valid_readings(readings)
            .where(F.col("station_code").isNotNull() & F.col("measurement_date").isNotNull())
            .groupBy("station_code", year_month("measurement_date").alias("year_month"))
            .agg(F.sum("average_value").alias("_s"), F.count("average_value").alias("_n"))
            .select("station_code", "year_month", mean_as_double("_s", "_n").alias("mean_value")))


def station_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid reading per station and calendar month."""
    return station_monthly(load_tables(spark, data_dir).readings)


def station_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed station by every observed month, 0 where there is no mean."""
    monthly = station_monthly(load_tables(spark, data_dir).readings)
    return complete_grid(monthly, [], "station_code", "year_month", "mean_value", 0.0)


def station_month_matrix(monthly: DataFrame, fill: float = 0.0) -> DataFrame:
    """The trend heatmap as a matrix: a row per station, a column per observed month.

    Month columns are sorted; a station without a mean for a month gets
    ``fill``. The number of columns is that of distinct months, which grows
    with the calendar span, not with the data.
    """
    wide = (monthly.groupBy("station_code").pivot("year_month")
            .agg(F.first("mean_value")))
    months = [c for c in wide.columns if c != "station_code"]
    return wide.select("station_code", *sorted(months)).na.fill(fill, months)


def station_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend heatmap in wide form: a row per station, a column per month, 0 in gaps."""
    return station_month_matrix(checkpointed(station_monthly(load_tables(spark, data_dir).readings)))


def item_monthly(readings: DataFrame) -> DataFrame:
    """Mean valid reading and value count per station, pollutant and month."""
    return (valid_readings(readings)
            .where(F.col("station_code").isNotNull() & F.col("item_code").isNotNull()
                   & F.col("measurement_date").isNotNull())
            .groupBy("station_code", "item_code",
                     year_month("measurement_date").alias("year_month"))
            .agg(F.sum("average_value").alias("_s"), F.count("average_value").alias("n_values"))
            .select("station_code", "item_code", "year_month",
                    mean_as_double("_s", "n_values").alias("mean_value"), "n_values"))


def monthly_item_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid reading per station, pollutant and calendar month."""
    return item_monthly(load_tables(spark, data_dir).readings)


def station_month_grid_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant, its stations by its months, 0 where there is no mean."""
    monthly = item_monthly(load_tables(spark, data_dir).readings).drop("n_values")
    grid = complete_grid(monthly, ["item_code"], "station_code", "year_month",
                         "mean_value", 0.0)
    return grid.select("item_code", "station_code", "year_month", "mean_value")


# ------------------------------------------------------- correlation

def named_valid_readings(readings: DataFrame, items: DataFrame, names=None) -> DataFrame:
    """Valid readings with the name of their item; unmatched codes drop.

    A code named by several item rows appears once per distinct name.
    """
    code_names = items.select("item_code", "item_name").where(F.col("item_name").isNotNull())
    if names is not None:
        code_names = code_names.where(F.col("item_name").isin(*names))
    code_names = broadcast_if_bounded(code_names.distinct())
    return valid_readings(readings).join(code_names, "item_code", "inner")


def by_time_and_station(readings: DataFrame, items: DataFrame, names=None) -> DataFrame:
    """Named valid readings with a time and a station, those of both together."""
    named = named_valid_readings(readings, items, names).where("measurement_date is not null and station_code is not null")
    return dealt_by(named, ["measurement_date", "station_code"], readings)


def cell_means(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Mean value per (time, station, item name) cell with at least one value.

    Rows are partitioned by (time, station) first, so this aggregation and
    the pivot to one row per time and station that follows it share one
    shuffle. The key includes the time, so no partition key is hot.
    """
    return (by_time_and_station(readings, items)
            .groupBy("measurement_date", "station_code", "item_name")
            .agg(F.sum("average_value").alias("_s"), F.count("average_value").alias("_n"))
            .where(F.col("_n") > 0)
            .select("measurement_date", "station_code", "item_name",
                    mean_as_double("_s", "_n").alias("mean_value")))


def pivot_items(readings: DataFrame, items: DataFrame, names) -> DataFrame:
    """Valid readings from long to wide: a row per time and station, a column per pollutant name.

    Repeated or conflicting readings of a cell are averaged; a missing cell
    is NULL. The names are given, so the pivot needs no extra job to find
    them and the schema is fixed.
    """
    names = list(names)
    own = [F.when(F.col("item_name") == name, F.col("average_value")) for name in names]
    # One aggregation with a sum and a count per name keeps one entry per time and station in memory.
    sums = [c for i, value in enumerate(own) for c in (F.sum(value).alias(f"_s{i}"), F.count(value).alias(f"_n{i}"))]
    cells = by_time_and_station(readings, items, names).groupBy("measurement_date", "station_code").agg(*sums)
    return (cells.where(F.greatest(F.lit(0), *(F.col(f"_n{i}") for i in range(len(names)))) > 0)
            .select("measurement_date", "station_code", *(mean_as_double(f"_s{i}", f"_n{i}").alias(name) for i, name in enumerate(names))))


POLLUTANTS = ("SO2", "NO2", "CO", "O3", "PM10", "PM2.5", "PM1.0")


def pollutants_wide(spark: SparkSession, data_dir: str, names=POLLUTANTS) -> DataFrame:
    """Valid readings of the named pollutants side by side, a column each (``PM2.5`` as ``pm2_5``)."""
    t = load_tables(spark, data_dir)
    return pivot_items(t.readings, t.items, names).toDF(
        "measurement_date", "station_code", *[normalize_name(n) for n in names])


def complete_cases(df: DataFrame, columns) -> DataFrame:
    """Rows with a value in every one of ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def pollutant_pair_wide(readings: DataFrame, items: DataFrame, x: str = "SO2",
                        y: str = "NO2") -> DataFrame:
    """Valid readings of two pollutants side by side per time and station.

    Only complete pairs stay; repeated or conflicting readings of a cell are
    averaged.
    """
    wide = pivot_items(readings, items, [x, y]).toDF("measurement_date", "station_code", x.lower(), y.lower())
    return complete_cases(wide, [x.lower(), y.lower()])


def so2_no2_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete valid SO2/NO2 pairs per time and station."""
    t = load_tables(spark, data_dir)
    return pollutant_pair_wide(t.readings, t.items)


def spearman_so2_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of SO2 and NO2 over complete valid pairs."""
    return spearman(so2_no2_wide(spark, data_dir), "so2", "no2")


def spearman_so2_no2_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of SO2 and NO2 from quantile buckets (error < 0.01)."""
    return approx_spearman(so2_no2_wide(spark, data_dir), "so2", "no2")


def spearman_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """SO2/NO2 Spearman correlation computed separately for every station."""
    return spearman(so2_no2_wide(spark, data_dir), "so2", "no2", groups=["station_code"])


def spearman_matrix(wide: DataFrame, x: str = "so2", y: str = "no2",
                    labels=("SO2", "NO2")) -> DataFrame:
    """The symmetric 2 x 2 Spearman matrix of two columns, one row per label.

    A diagonal cell is 1.0 unless its column is constant or there are fewer
    than two pairs, in which case it is NULL like the off-diagonal cells.
    """
    both = spearman(wide, x, y, keep_spread=True)
    diag_x = F.when((F.col("pairs") >= 2) & F.col("x_varies"), F.lit(1.0))
    diag_y = F.when((F.col("pairs") >= 2) & F.col("y_varies"), F.lit(1.0))
    lx, ly = labels
    rows = F.array(
        F.struct(F.lit(lx).alias("item_name"), diag_x.alias(lx), F.col("coefficient").alias(ly)),
        F.struct(F.lit(ly).alias("item_name"), F.col("coefficient").alias(lx), diag_y.alias(ly)))
    return both.select(F.explode(rows).alias("r")).select("r.*")


def spearman_matrix_so2_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2 x 2 SO2/NO2 Spearman matrix behind the correlation heatmap."""
    return spearman_matrix(so2_no2_wide(spark, data_dir))


def spearman_pairs(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Spearman correlation for every ordered pair of distinct pollutant names.

    The means of one time and station are gathered, by name, and each name is
    paired with those after it; all pairs of names are then ranked in one
    grouped job.
    """
    cells = cell_means(readings, items).where("item_name is not null and mean_value is not null")
    gathered = cells.groupBy("measurement_date", "station_code").agg(
        F.sort_array(F.collect_list(F.struct("item_name", "mean_value"))).alias("cells"))
    first = gathered.select("cells", F.posexplode("cells").alias("place", "a"))
    complete = first.select("a", F.explode(F.slice("cells", F.col("place") + 2, F.size("cells"))).alias("b")).select(
        F.col("a.item_name").alias("item_a"), F.col("b.item_name").alias("item_b"),
        F.col("a.mean_value").alias("x"), F.col("b.mean_value").alias("y"))
    upper = spearman(complete, "x", "y", groups=["item_a", "item_b"])
    return upper.select(F.explode(F.array(
        F.struct(F.col("item_a"), F.col("item_b"), F.col("coefficient"), F.col("pairs")),
        F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"),
                 F.col("coefficient"), F.col("pairs")))).alias("r")).select("r.*")


def spearman_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation for every ordered pair of pollutant names."""
    t = load_tables(spark, data_dir)
    return spearman_pairs(t.readings, t.items)


# ------------------------------------------------- weekday versus weekend

def weekend_counts(classified: DataFrame) -> DataFrame:
    """Not-good readings counted on weekdays (0) and at weekends (1), largest first."""
    return (not_good(classified)
            .groupBy(weekend_flag("measurement_date").alias("weekend"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "weekend"))


def weekend_not_good_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings not labelled Good, counted on weekdays and at weekends."""
    return weekend_counts(classify_valid_readings(spark, data_dir))


def weekend_crosstab(classified: DataFrame) -> DataFrame:
    """Not-good labelled readings by weekend flag and label, 0 in empty cells."""
    labelled = not_good(classified).where(F.col("label").isNotNull())
    return (labelled.groupBy(weekend_flag("measurement_date").alias("weekend"))
            .pivot("label", [AVERAGE, BAD, WORST]).agg(F.count(F.lit(1)))
            .na.fill(0, [AVERAGE, BAD, WORST]))


def weekend_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of the weekday/weekend stacked bar chart."""
    return weekend_crosstab(classify_valid_readings(spark, data_dir))


def weekend_rate(classified: DataFrame) -> DataFrame:
    """Not-good readings per distinct day, on weekdays and at weekends."""
    per_day = (not_good(classified).where(F.col("measurement_date").isNotNull())
               .groupBy(calendar_date("measurement_date").alias("_d"))
               .agg(F.count(F.lit(1)).alias("_c")))
    return (per_day.groupBy(weekend_flag("_d").alias("weekend"))
            .agg(F.sum("_c").alias("count"), F.count(F.lit(1)).alias("days"))
            .select("weekend", F.col("count").cast("long").alias("count"),
                    F.col("days").cast("long").alias("days"),
                    (F.col("count") / F.col("days")).cast("double").alias("per_day")))


def weekend_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-good valid readings per day on weekdays and at weekends."""
    return weekend_rate(classify_valid_readings(spark, data_dir))


def weekend_counts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-good valid readings by pollutant name, weekend flag and label."""
    classified = classify_valid_readings(spark, data_dir)
    return (not_good(classified)
            .groupBy("item_name", weekend_flag("measurement_date").alias("weekend"), "label")
            .agg(F.count(F.lit(1)).alias("count")))


def label_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings by pollutant name, calendar month and label."""
    return (classify_valid_readings(spark, data_dir)
            .groupBy("item_name", "year_month", "label")
            .agg(F.count(F.lit(1)).alias("count")))


# ------------------------------------------------ expected-result SQL

_VALID = q.valid_labelled_readings()

CLASSIFY_VALID_READINGS_SQL = f"SELECT * FROM {_VALID} v"

STATION_MONTHLY_MEAN_SQL = f"""
SELECT station_code, {q.year_month('measurement_date')} AS year_month,
       CAST({q.exact_mean('average_value')} AS DOUBLE) AS mean_value
FROM measurement_info
WHERE instrument_status = 0 AND station_code IS NOT NULL AND measurement_date IS NOT NULL
GROUP BY 1, 2
"""

STATION_MONTH_GRID_SQL = f"""
WITH m AS ({STATION_MONTHLY_MEAN_SQL})
SELECT s.station_code, t.year_month, COALESCE(m.mean_value, 0.0) AS mean_value
FROM (SELECT DISTINCT station_code FROM m) s CROSS JOIN (SELECT DISTINCT year_month FROM m) t
LEFT JOIN m ON m.station_code = s.station_code AND m.year_month = t.year_month
"""

MONTHLY_ITEM_TREND_SQL = f"""
SELECT station_code, item_code, {q.year_month('measurement_date')} AS year_month,
       CAST({q.exact_mean('average_value')} AS DOUBLE) AS mean_value,
       COUNT(average_value) AS n_values
FROM measurement_info
WHERE instrument_status = 0 AND station_code IS NOT NULL AND item_code IS NOT NULL
  AND measurement_date IS NOT NULL
GROUP BY 1, 2, 3
"""

STATION_MONTH_GRID_PER_ITEM_SQL = f"""
WITH m AS ({MONTHLY_ITEM_TREND_SQL})
SELECT s.item_code, s.station_code, t.year_month, COALESCE(m.mean_value, 0.0) AS mean_value
FROM (SELECT DISTINCT item_code, station_code FROM m) s
JOIN (SELECT DISTINCT item_code, year_month FROM m) t ON s.item_code = t.item_code
LEFT JOIN m ON m.item_code = s.item_code AND m.station_code = s.station_code
           AND m.year_month = t.year_month
"""

SO2_NO2_WIDE_SQL = f"""
WITH c AS (
  SELECT r.measurement_date, r.station_code, i.item_name,
         CAST({q.exact_mean('r.average_value')} AS DOUBLE) AS v
  FROM measurement_info r
  JOIN (SELECT DISTINCT item_code, item_name FROM measurement_item_info
        WHERE item_name IN ('SO2', 'NO2')) i ON r.item_code = i.item_code
  WHERE r.instrument_status = 0 AND r.measurement_date IS NOT NULL AND r.station_code IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT measurement_date, station_code, MAX(v) FILTER (WHERE item_name = 'SO2') AS so2,
       MAX(v) FILTER (WHERE item_name = 'NO2') AS no2
FROM c GROUP BY 1, 2
HAVING MAX(v) FILTER (WHERE item_name = 'SO2') IS NOT NULL
   AND MAX(v) FILTER (WHERE item_name = 'NO2') IS NOT NULL
"""

_RANKED_WIDE = f"""
SELECT station_code,
  RANK() OVER (ORDER BY so2) + (COUNT(*) OVER (PARTITION BY so2) - 1) / 2.0 AS rx,
  RANK() OVER (ORDER BY no2) + (COUNT(*) OVER (PARTITION BY no2) - 1) / 2.0 AS ry
FROM ({SO2_NO2_WIDE_SQL}) w
"""

SPEARMAN_SO2_NO2_SQL = f"""
SELECT CASE WHEN COUNT(*) >= 2 AND VAR_POP(rx) > 0 AND VAR_POP(ry) > 0
            THEN CORR(rx, ry) END AS coefficient, COUNT(*) AS pairs
FROM ({_RANKED_WIDE}) r
"""

SPEARMAN_MATRIX_SO2_NO2_SQL = f"""
WITH s AS ({SPEARMAN_SO2_NO2_SQL}),
     w AS (SELECT COUNT(*) AS n, MIN(so2) < MAX(so2) AS vx, MIN(no2) < MAX(no2) AS vy
           FROM ({SO2_NO2_WIDE_SQL}) x)
SELECT 'SO2' AS item_name, CASE WHEN n >= 2 AND vx THEN 1.0 END AS "SO2", coefficient AS "NO2"
FROM s, w
UNION ALL
SELECT 'NO2', coefficient, CASE WHEN n >= 2 AND vy THEN 1.0 END FROM s, w
"""

SPEARMAN_PER_STATION_SQL = f"""
SELECT station_code,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(rx) > 0 AND VAR_POP(ry) > 0 THEN CORR(rx, ry) END
         AS coefficient,
       COUNT(*) AS pairs
FROM (SELECT station_code,
        RANK() OVER (PARTITION BY station_code ORDER BY so2)
          + (COUNT(*) OVER (PARTITION BY station_code, so2) - 1) / 2.0 AS rx,
        RANK() OVER (PARTITION BY station_code ORDER BY no2)
          + (COUNT(*) OVER (PARTITION BY station_code, no2) - 1) / 2.0 AS ry
      FROM ({SO2_NO2_WIDE_SQL}) w) r
GROUP BY station_code
"""

SPEARMAN_ALL_PAIRS_SQL = f"""
WITH c AS (
  SELECT r.measurement_date, r.station_code, i.item_name,
         CAST({q.exact_mean('r.average_value')} AS DOUBLE) AS v
  FROM measurement_info r
  JOIN (SELECT DISTINCT item_code, item_name FROM measurement_item_info
        WHERE item_name IS NOT NULL) i ON r.item_code = i.item_code
  WHERE r.instrument_status = 0 AND r.measurement_date IS NOT NULL AND r.station_code IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(r.average_value) > 0),
p AS (SELECT a.item_name AS item_a, b.item_name AS item_b, a.v AS x, b.v AS y
      FROM c a JOIN c b ON a.measurement_date = b.measurement_date
       AND a.station_code = b.station_code AND a.item_name <> b.item_name),
r AS (SELECT item_a, item_b,
        RANK() OVER (PARTITION BY item_a, item_b ORDER BY x)
          + (COUNT(*) OVER (PARTITION BY item_a, item_b, x) - 1) / 2.0 AS rx,
        RANK() OVER (PARTITION BY item_a, item_b ORDER BY y)
          + (COUNT(*) OVER (PARTITION BY item_a, item_b, y) - 1) / 2.0 AS ry
      FROM p)
SELECT item_a, item_b,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(rx) > 0 AND VAR_POP(ry) > 0 THEN CORR(rx, ry) END
         AS coefficient,
       COUNT(*) AS pairs
FROM r GROUP BY 1, 2
"""

_NOT_GOOD = f"SELECT * FROM {_VALID} v WHERE label IS DISTINCT FROM 'Good'"

WEEKEND_NOT_GOOD_COUNTS_SQL = f"""
SELECT {q.weekend('measurement_date')} AS weekend, COUNT(*) AS count
FROM ({_NOT_GOOD}) n GROUP BY 1
"""

WEEKEND_STATUS_CROSSTAB_SQL = f"""
SELECT {q.weekend('measurement_date')} AS weekend,
       COUNT(*) FILTER (WHERE label = 'Average') AS "Average",
       COUNT(*) FILTER (WHERE label = 'Bad') AS "Bad",
       COUNT(*) FILTER (WHERE label = 'Worst') AS "Worst"
FROM ({_NOT_GOOD}) n WHERE label IS NOT NULL GROUP BY 1
"""

WEEKEND_DAILY_RATE_SQL = f"""
SELECT {q.weekend('measurement_date')} AS weekend, COUNT(*) AS count,
       COUNT(DISTINCT CAST(measurement_date AS DATE)) AS days,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT CAST(measurement_date AS DATE)) AS per_day
FROM ({_NOT_GOOD}) n WHERE measurement_date IS NOT NULL GROUP BY 1
"""

WEEKEND_COUNTS_BY_ITEM_SQL = f"""
SELECT item_name, {q.weekend('measurement_date')} AS weekend, label, COUNT(*) AS count
FROM ({_NOT_GOOD}) n GROUP BY 1, 2, 3
"""

LABEL_COUNTS_BY_MONTH_SQL = f"""
SELECT item_name, year_month, label, COUNT(*) AS count FROM {_VALID} v GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------ whole job

def run_analysis(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Run every analysis and store its chart data under ``out_root``.

    The valid readings with their labels are written once and shared by
    the trend, correlation and weekday/weekend outputs, as one frame feeds
    the three analyses; the forecast works on the raw readings. Returns one
    row per stored output with its row count and location.
    """
    from airspark.plans import forecast
    from airspark.sources.snapshots import write_new_copy

    t = load_tables(spark, data_dir)
    classified_path = write_new_copy(classify(t.readings, t.items),
                                     f"{out_root}/classified_readings")
    classified = spark.read.parquet(classified_path)
    wide = pollutant_pair_wide(t.readings, t.items)
    monthly = station_monthly(t.readings)
    outputs = {
        "station_monthly_mean": monthly,
        "station_month_grid": complete_grid(monthly, [], "station_code", "year_month",
                                            "mean_value", 0.0),
        "so2_no2_wide": wide,
        "spearman_matrix_so2_no2": spearman_matrix(wide),
        "weekend_not_good_counts": weekend_counts(classified),
        "weekend_status_crosstab": weekend_crosstab(classified),
        "forecast_station_109_pm25": forecast.single_series_forecast(t.readings),
    }
    rows = [("classified_readings", classified.count(), classified_path)]
    for name, df in outputs.items():
        path = write_new_copy(df, f"{out_root}/{name}")
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "output string, rows bigint, path string")


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis with its chart data, stored in a new folder under the shared folder."""
    from airspark.session import job_dir

    return run_analysis(spark, data_dir, job_dir(spark, "analysis"))
