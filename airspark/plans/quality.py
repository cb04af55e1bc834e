"""Data-quality checks and reconciliation of the two reading deliveries.

These jobs judge a delivery before it feeds the reports: which rows fail
basic checks, which are exact repeats or conflicting re-sends, which codes
have no dimension row, how well each station covers its reporting span,
where its longest outage lies, and where the wide summary and the long
readings disagree. They also build the wide summary from the long readings
and rewrite the readings partitioned by calendar month.

All of them are aggregations with map-side combining before their shuffle.
Where a result needs an order inside a group (gaps between consecutive
times), the ordering runs inside day buckets first, so one busy station
never puts all its rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark import schemas
from airspark.functions import hour_start
from airspark.operators.gaps import longest_gap
from airspark.operators.joins import broadcast_if_bounded
from airspark.sources.snapshots import latest_copy, write_new_copy
from airspark.sources.tables import load_tables
from airspark.session import job_dir

READING_COLUMNS = list(schemas.READING_COLUMNS)
KEY = list(schemas.READING_KEY)
POLLUTANTS = list(schemas.SUMMARY_POLLUTANTS)


def _key_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ------------------------------------------------------- summary building

def station_attributes(stations: DataFrame) -> DataFrame:
    """One row per station code with its address and coordinates.

    Identical repeated rows collapse. A code whose rows disagree on address
    or coordinates makes the job fail: which row to trust is a decision for
    whoever maintains the station table, not for this job.
    """
    attrs = F.struct("address", "latitude", "longitude")
    per_code = (stations.where(F.col("station_code").isNotNull())
                .groupBy("station_code")
                .agg(F.count_distinct(attrs).alias("_versions"),
                     F.first(attrs).alias("_a")))
    checked = F.when(F.col("_versions") > 1, F.raise_error(F.concat(
        F.lit("station code with differing attributes: "),
        F.col("station_code").cast("string")))).otherwise(F.col("_a"))
    return per_code.select("station_code", checked.alias("_a")).select(
        "station_code", "_a.address", "_a.latitude", "_a.longitude")


def build_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Wide summary: one row per time and known station, the largest value per pollutant.

    Readings of any status count; rows with a NULL time or an unknown
    station are left out, and item codes outside the six pollutants are
    ignored (a time with only such readings still gets a row of NULLs). The
    pivot is a single aggregation with one conditional maximum per
    pollutant, so the readings are shuffled once; the station join runs on
    the aggregated rows.
    """
    attrs = broadcast_if_bounded(station_attributes(stations))
    wide = (readings
            .where(F.col("measurement_date").isNotNull())
            .groupBy("measurement_date", "station_code")
            .agg(*[F.max(F.when(F.col("item_code") == code, F.col("average_value"))).alias(name)
                   for name, code in POLLUTANTS]))
    return (wide.join(attrs, "station_code", "inner")
            .select("measurement_date", "station_code", "address", "latitude", "longitude",
                    *[name for name, _ in POLLUTANTS]))


def summary_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide summary from the long readings, store it, and read it back."""
    t = load_tables(spark, data_dir)
    root = job_dir(spark, "summary_from_readings")
    path = write_new_copy(build_summary(t.readings, t.stations), root)
    return spark.read.parquet(path)


# -------------------------------------------------------- reconciliation

CELL_KEY = ["measurement_date", "station_code", "pollutant"]


def _summary_values(summary: DataFrame) -> DataFrame:
    """(time, station, pollutant, value) of the summary's non-NULL cells."""
    cells = summary.select("measurement_date", "station_code", F.explode(F.array(*[
        F.struct(F.lit(name).alias("pollutant"), F.col(name).alias("v"))
        for name, _ in POLLUTANTS])).alias("c")).select("measurement_date", "station_code", "c.*")
    return (cells.where(_key_not_null(["measurement_date", "station_code"]) & F.col("v").isNotNull())
            .select(*CELL_KEY, "v"))


def _reading_values(readings: DataFrame) -> DataFrame:
    """(time, station, pollutant, value) of the readings of the six summary pollutants."""
    name_of = F.lit(None).cast("string")
    for name, code in reversed(POLLUTANTS):
        name_of = F.when(F.col("item_code") == code, F.lit(name)).otherwise(name_of)
    return (readings.where(_key_not_null(["measurement_date", "station_code"])
                           & F.col("average_value").isNotNull())
            .select("measurement_date", "station_code", name_of.alias("pollutant"),
                    F.col("average_value").alias("v"))
            .where(F.col("pollutant").isNotNull()))


def reading_mismatches(summary: DataFrame, readings: DataFrame) -> DataFrame:
    """Keys (time, station, pollutant) where the two deliveries hold different value sets.

    Two sets differ exactly when some value lies in only one of them. The
    tagged values of both sides are partitioned by key once; the per-value
    aggregation, the per-key test and the final sorted value lists all
    reuse that partitioning, so the rows cross the network a single time.
    Value lists are built only for the keys that differ. A key is a time,
    a station and a pollutant, so no key holds more than the repeats of
    one reading.
    """
    tagged = (_summary_values(summary).withColumn("_side", F.lit(1))
              .unionByName(_reading_values(readings).withColumn("_side", F.lit(2))))
    per_value = (tagged.repartition(*CELL_KEY)
                 .groupBy(*CELL_KEY, "v")
                 .agg(F.max((F.col("_side") == 1).cast("int")).alias("_in_s"),
                      F.max((F.col("_side") == 2).cast("int")).alias("_in_r")))
    by_key = Window.partitionBy(*CELL_KEY)
    one_sided = F.max(F.col("_in_s") + F.col("_in_r") < 2).over(by_key)
    differing = per_value.withColumn("_differs", one_sided).where(F.col("_differs"))
    empty = F.array().cast(f"array<{schemas.VALUE.simpleString()}>")
    return differing.groupBy(*CELL_KEY).agg(
        F.coalesce(F.array_sort(F.collect_list(F.when(F.col("_in_s") == 1, F.col("v")))), empty)
        .alias("summary_values"),
        F.coalesce(F.array_sort(F.collect_list(F.when(F.col("_in_r") == 1, F.col("v")))), empty)
        .alias("reading_values"))


def summary_reading_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time, station and pollutant where summary and readings disagree."""
    t = load_tables(spark, data_dir)
    return reading_mismatches(t.summary, t.readings)


# ------------------------------------------------------------ row checks

CHECKS = ("null_time", "null_value", "negative_value", "faulty_status",
          "unknown_station", "unknown_item", "repeated_row")


def issue_counts(readings: DataFrame, stations: DataFrame, items: DataFrame) -> DataFrame:
    """Rows failing each validity check; a row may fail several.

    Readings first collapse to distinct rows with a copy count (combined
    map-side), which also yields the repeated-row count; the dimension
    lookups then run on the collapsed rows.
    """
    distinct = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    known_station = broadcast_if_bounded(
        stations.select("station_code").where(F.col("station_code").isNotNull()).distinct()
        .withColumn("_ks", F.lit(True)))
    known_item = broadcast_if_bounded(
        items.select("item_code").where(F.col("item_code").isNotNull()).distinct()
        .withColumn("_ki", F.lit(True)))
    flagged = (distinct.join(known_station, "station_code", "left")
               .join(known_item, "item_code", "left"))
    n = F.col("_n")
    conditions = {
        "null_time": F.col("measurement_date").isNull(),
        "null_value": F.col("average_value").isNull(),
        "negative_value": F.col("average_value") < 0,
        "faulty_status": F.col("instrument_status").isNull() | (F.col("instrument_status") != 0),
        "unknown_station": F.col("_ks").isNull(),
        "unknown_item": F.col("_ki").isNull(),
    }
    sums = [F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long").alias(name)
            for name, cond in conditions.items()]
    sums.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_row"))
    totals = flagged.agg(*sums)
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows")) for name in CHECKS
    ])).alias("c")).select("c.*")


def reading_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings fail each of the seven basic checks."""
    t = load_tables(spark, data_dir)
    return issue_counts(t.readings, t.stations, t.items)


def distinct_rows(readings: DataFrame) -> DataFrame:
    """One row per distinct reading, NULLs equal to NULLs, with its copy count."""
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without exact repeats, each with its number of copies."""
    return distinct_rows(load_tables(spark, data_dir).readings)


def conflicts(readings: DataFrame) -> DataFrame:
    """Keys reported with at least two different (value, status) versions.

    Rows are partitioned by key once; the count of rows per (key, value,
    status) and then per key both run on that partitioning, so the rows
    cross the network a single time. A key includes its time, so no key
    gathers more than the re-sends of one reading.
    """
    versions = (readings.where(_key_not_null(KEY))
                .repartition(*KEY)
                .groupBy(*KEY, "average_value", "instrument_status")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(*KEY)
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.min("average_value").alias("min_value"),
                 F.max("average_value").alias("max_value"))
            .where(F.col("n_versions") >= 2))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times, stations and pollutants reported more than once with different values."""
    return conflicts(load_tables(spark, data_dir).readings)


def orphan_codes(readings: DataFrame, summary: DataFrame, stations: DataFrame,
                 items: DataFrame) -> DataFrame:
    """Codes used by the fact tables but missing from their dimension.

    The readings are aggregated once per (station, item) pair, and the
    station and item views are derived from that small result. A NULL code
    never matches a dimension row, so it is reported as a code of its own.
    """
    def spans(df, code_cols):
        return df.groupBy(*code_cols).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("measurement_date").alias("first_seen"),
            F.max("measurement_date").alias("last_seen"))

    def orphans(per_code, code, dim, source, kind):
        known = broadcast_if_bounded(dim.select(code).where(F.col(code).isNotNull()).distinct())
        return (per_code.join(known, code, "left_anti")
                .select(F.lit(source).alias("source"), F.lit(kind).alias("kind"),
                        F.col(code).alias("code"), "rows", "first_seen", "last_seen"))

    pairs = spans(readings, ["station_code", "item_code"])
    by_station = pairs.groupBy("station_code").agg(
        F.sum("rows").alias("rows"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    by_item = pairs.groupBy("item_code").agg(
        F.sum("rows").alias("rows"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    summary_stations = spans(summary, ["station_code"])
    result = (orphans(by_station, "station_code", stations, schemas.READINGS, "station")
              .unionByName(orphans(by_item, "item_code", items, schemas.READINGS, "item"))
              .unionByName(orphans(summary_stations, "station_code", stations,
                                   schemas.SUMMARY, "station")))
    return result.withColumn("rows", F.col("rows").cast("long"))


def orphan_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station and item codes used by the fact tables but missing from the dimensions."""
    t = load_tables(spark, data_dir)
    return orphan_codes(t.readings, t.summary, t.stations, t.items)


# ------------------------------------------------------ dimension checks

def station_issues(stations: DataFrame) -> DataFrame:
    """Repeated codes, shared district names and missing or impossible coordinates.

    NULL codes and names compare as in SQL: they are never equal to
    anything, so they are never repeated or shared.
    """
    by_code = Window.partitionBy("station_code")
    by_name = Window.partitionBy("station_name_district")
    codes_in_name = (F.size(F.collect_set("station_code").over(by_name))
                     + F.max(F.col("station_code").isNull().cast("int")).over(by_name))
    flags = stations.select(
        "station_code", "station_name_district",
        (F.col("station_code").isNotNull() & (F.count(F.lit(1)).over(by_code) > 1))
        .alias("repeated_code"),
        (F.col("station_name_district").isNotNull() & (codes_in_name > 1)).alias("shared_name"),
        (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
        (~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180))
        .alias("bad_coordinates"))
    issues = ["repeated_code", "shared_name", "missing_coordinates", "bad_coordinates"]
    found = flags.select("station_code", "station_name_district", F.explode(F.array(*[
        F.when(F.coalesce(F.col(i), F.lit(False)), F.lit(i)) for i in issues])).alias("issue"))
    return found.where(F.col("issue").isNotNull()).orderBy("station_code", "issue")


def station_table_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the station table, one row per station row and issue."""
    return station_issues(load_tables(spark, data_dir).stations)


def threshold_checks(items: DataFrame) -> DataFrame:
    """Per item row: missing thresholds, strict order, repeated code or name."""
    bounds = ["good_blue", "normal_green", "bad_yellow", "very_bad_red"]
    missing = sum((F.col(b).isNull().cast("int") for b in bounds), F.lit(0))
    ordered = ((F.col("good_blue") < F.col("normal_green"))
               & (F.col("normal_green") < F.col("bad_yellow"))
               & (F.col("bad_yellow") < F.col("very_bad_red")))
    by_code = Window.partitionBy("item_code")
    by_name = Window.partitionBy("item_name")
    return items.select(
        "item_code", "item_name", missing.cast("int").alias("missing"),
        F.coalesce(ordered, F.lit(False)).alias("ordered"),
        (F.col("item_code").isNotNull() & (F.count(F.lit(1)).over(by_code) > 1))
        .alias("repeated_code"),
        (F.col("item_name").isNotNull() & (F.count(F.lit(1)).over(by_name) > 1))
        .alias("repeated_name"))


def item_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pollutant's colour thresholds are present and strictly increasing."""
    return threshold_checks(load_tables(spark, data_dir).items)


# ------------------------------------------------------------ coverage

def _series_rows(readings: DataFrame) -> DataFrame:
    return readings.where(_key_not_null(KEY))


def coverage(readings: DataFrame) -> DataFrame:
    """Reporting span and distinct clock hours with a reading, per station and pollutant.

    Distinct hours come from a first aggregation to (station, item, hour),
    combined map-side, so a busy station's many sub-hourly rows shrink to
    one per hour before the second aggregation.
    """
    hours = (_series_rows(readings)
             .groupBy("station_code", "item_code", hour_start("measurement_date").alias("_h"))
             .agg(F.min("measurement_date").alias("_first"),
                  F.max("measurement_date").alias("_last")))
    per = hours.groupBy("station_code", "item_code").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("hours_reported"),
        F.min("_h").alias("_h0"), F.max("_h").alias("_h1"))
    spanned = (F.timestamp_diff("HOUR", F.col("_h0"), F.col("_h1")) + 1).cast("long")
    return per.select("station_code", "item_code", "first_seen", "last_seen",
                      F.col("hours_reported").cast("long").alias("hours_reported"),
                      spanned.alias("hours_spanned"),
                      (F.col("hours_reported") / spanned).cast("double").alias("coverage"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of reporting and share of hours with a reading, per station and pollutant."""
    return coverage(load_tables(spark, data_dir).readings)


def approx_hours(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct reporting hours per station and pollutant.

    The estimate is a HyperLogLog++ sketch per group (relative standard
    deviation ``rsd``), merged map-side, so the cost is one scan and a small
    shuffle of sketches whatever the number of hours.
    """
    return (_series_rows(readings)
            .groupBy("station_code", "item_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(hour_start("measurement_date"), rsd)
                 .cast("long").alias("approx_hours")))


def approx_reporting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting hours per station and pollutant."""
    return approx_hours(load_tables(spark, data_dir).readings)


def longest_gaps(readings: DataFrame) -> DataFrame:
    """Longest stretch between consecutive distinct reading times, per station.

    The ordering runs inside (station, day) buckets and then over the much
    smaller day summaries (see ``airspark.operators.gaps``), so no task
    ever sorts a whole station's history.
    """
    rows = readings.where(_key_not_null(["measurement_date", "station_code"]))
    gap = longest_gap(rows, ["station_code"], "measurement_date")
    return gap.select("station_code", "gap_start", "gap_end",
                      (F.col("gap_micros") / F.lit(3_600_000_000.0)).alias("gap_hours"))


def longest_outage_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest stretch without any reading."""
    return longest_gaps(load_tables(spark, data_dir).readings)


# ---------------------------------------------------- partitioned copy

MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned_by_month(readings: DataFrame, root: str) -> str:
    """Write the readings as a new copy partitioned by year and month; return its path.

    Reports that filter on ``year`` and ``month`` then read only the
    matching folders. Each call writes a new copy next to the earlier ones,
    and readers take the newest committed copy (see ``latest_copy``), so a
    rewrite replaces the data without deleting anything in place.
    """
    ts = F.col("measurement_date")
    out = readings.select(*READING_COLUMNS, F.year(ts).alias("year"), F.month(ts).alias("month"))
    # No shuffle: each scan task writes a file per month it holds. Readings
    # arrive mostly in time order, so a task holds few months, and no month
    # is ever funnelled through a single task. Files are capped in rows.
    return write_new_copy(out, root, partition_by=["year", "month"],
                          options={"maxRecordsPerFile": MAX_RECORDS_PER_FILE})


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (year, month) partition of a partitioned readings copy."""
    return (spark.read.parquet(path).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows"))


def write_readings_partitioned(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the readings partitioned by year and month; rows per partition.

    A copy written under the same ``root`` replaces the one before it as the
    current copy.
    """
    root = root or job_dir(spark, "write_readings_partitioned")
    write_partitioned_by_month(load_tables(spark, data_dir).readings, root)
    return partition_row_counts(spark, latest_copy(spark, root))


# ------------------------------------------------ expected-result SQL

SUMMARY_FROM_READINGS_SQL = """
WITH st AS (SELECT DISTINCT station_code, address, latitude, longitude
            FROM measurement_station_info WHERE station_code IS NOT NULL)
SELECT r.measurement_date, r.station_code, st.address, st.latitude, st.longitude,
       MAX(CASE WHEN r.item_code = 1 THEN r.average_value END) AS so2,
       MAX(CASE WHEN r.item_code = 3 THEN r.average_value END) AS no2,
       MAX(CASE WHEN r.item_code = 5 THEN r.average_value END) AS co,
       MAX(CASE WHEN r.item_code = 6 THEN r.average_value END) AS o3,
       MAX(CASE WHEN r.item_code = 8 THEN r.average_value END) AS pm10,
       MAX(CASE WHEN r.item_code = 9 THEN r.average_value END) AS pm2_5
FROM measurement_info r JOIN st ON r.station_code = st.station_code
WHERE r.measurement_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

SUMMARY_READING_MISMATCHES_SQL = """
WITH s AS (
  SELECT measurement_date, station_code, pollutant,
         list_sort(list_distinct(list(v))) AS sv
  FROM (UNPIVOT measurement_summary ON so2, no2, co, o3, pm10, pm2_5
        INTO NAME pollutant VALUE v)
  WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (
  SELECT measurement_date, station_code,
         CASE item_code WHEN 1 THEN 'so2' WHEN 3 THEN 'no2' WHEN 5 THEN 'co' WHEN 6 THEN 'o3'
                        WHEN 8 THEN 'pm10' WHEN 9 THEN 'pm2_5' END AS pollutant,
         list_sort(list_distinct(list(average_value))) AS rv
  FROM measurement_info
  WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
    AND item_code IN (1, 3, 5, 6, 8, 9)
  GROUP BY 1, 2, 3)
SELECT measurement_date, station_code, pollutant,
       COALESCE(sv, []::DECIMAL(18,6)[]) AS summary_values,
       COALESCE(rv, []::DECIMAL(18,6)[]) AS reading_values
FROM s FULL JOIN r USING (measurement_date, station_code, pollutant)
WHERE COALESCE(sv, []::DECIMAL(18,6)[]) <> COALESCE(rv, []::DECIMAL(18,6)[])
"""

READING_ISSUE_COUNTS_SQL = """
WITH f AS (
  SELECT r.*, s.station_code IS NOT NULL AS ks, i.item_code IS NOT NULL AS ki
  FROM measurement_info r
  LEFT JOIN (SELECT DISTINCT station_code FROM measurement_station_info) s
         ON r.station_code = s.station_code
  LEFT JOIN (SELECT DISTINCT item_code FROM measurement_item_info) i
         ON r.item_code = i.item_code),
c AS (
  SELECT COUNT(*) FILTER (WHERE measurement_date IS NULL) AS null_time,
         COUNT(*) FILTER (WHERE average_value IS NULL) AS null_value,
         COUNT(*) FILTER (WHERE average_value < 0) AS negative_value,
         COUNT(*) FILTER (WHERE instrument_status IS NULL OR instrument_status <> 0) AS faulty_status,
         COUNT(*) FILTER (WHERE NOT ks) AS unknown_station,
         COUNT(*) FILTER (WHERE NOT ki) AS unknown_item
  FROM f),
d AS (
  SELECT COALESCE(SUM(n - 1), 0) AS repeated_row
  FROM (SELECT COUNT(*) AS n FROM measurement_info
        GROUP BY measurement_date, station_code, item_code, average_value, instrument_status))
SELECT 'null_time' AS check_name, null_time AS rows FROM c
UNION ALL SELECT 'null_value', null_value FROM c
UNION ALL SELECT 'negative_value', negative_value FROM c
UNION ALL SELECT 'faulty_status', faulty_status FROM c
UNION ALL SELECT 'unknown_station', unknown_station FROM c
UNION ALL SELECT 'unknown_item', unknown_item FROM c
UNION ALL SELECT 'repeated_row', CAST(repeated_row AS BIGINT) FROM d
"""

DISTINCT_READINGS_SQL = """
SELECT measurement_date, station_code, item_code, average_value, instrument_status,
       COUNT(*) AS n_copies
FROM measurement_info GROUP BY 1, 2, 3, 4, 5
"""

CONFLICTING_READINGS_SQL = """
WITH v AS (
  SELECT measurement_date, station_code, item_code, average_value, instrument_status,
         COUNT(*) AS n
  FROM measurement_info
  WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL AND item_code IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5)
SELECT measurement_date, station_code, item_code, CAST(SUM(n) AS BIGINT) AS n_rows,
       COUNT(*) AS n_versions, MIN(average_value) AS min_value, MAX(average_value) AS max_value
FROM v GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""

ORPHAN_CODE_COUNTS_SQL = """
SELECT 'measurement_info' AS source, 'station' AS kind, station_code AS code, COUNT(*) AS rows,
       MIN(measurement_date) AS first_seen, MAX(measurement_date) AS last_seen
FROM measurement_info
WHERE station_code IS NULL OR station_code NOT IN
      (SELECT station_code FROM measurement_station_info WHERE station_code IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'measurement_info', 'item', item_code, COUNT(*), MIN(measurement_date), MAX(measurement_date)
FROM measurement_info
WHERE item_code IS NULL OR item_code NOT IN
      (SELECT item_code FROM measurement_item_info WHERE item_code IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'measurement_summary', 'station', station_code, COUNT(*), MIN(measurement_date),
       MAX(measurement_date)
FROM measurement_summary
WHERE station_code IS NULL OR station_code NOT IN
      (SELECT station_code FROM measurement_station_info WHERE station_code IS NOT NULL)
GROUP BY 3
"""

STATION_TABLE_ISSUES_SQL = """
WITH codes AS (SELECT station_code, COUNT(*) AS c FROM measurement_station_info
               WHERE station_code IS NOT NULL GROUP BY 1),
names AS (SELECT station_name_district,
                 COUNT(DISTINCT station_code)
                   + MAX(CASE WHEN station_code IS NULL THEN 1 ELSE 0 END) AS k
          FROM measurement_station_info WHERE station_name_district IS NOT NULL GROUP BY 1)
SELECT s.station_code, s.station_name_district, 'repeated_code' AS issue
FROM measurement_station_info s JOIN codes c ON s.station_code = c.station_code WHERE c.c > 1
UNION ALL
SELECT s.station_code, s.station_name_district, 'shared_name'
FROM measurement_station_info s JOIN names n ON s.station_name_district = n.station_name_district
WHERE n.k > 1
UNION ALL
SELECT station_code, station_name_district, 'missing_coordinates' FROM measurement_station_info
WHERE latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT station_code, station_name_district, 'bad_coordinates' FROM measurement_station_info
WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
"""

ITEM_THRESHOLD_CHECK_SQL = """
SELECT item_code, item_name,
       CAST((good_blue IS NULL)::INT + (normal_green IS NULL)::INT + (bad_yellow IS NULL)::INT
            + (very_bad_red IS NULL)::INT AS INTEGER) AS missing,
       COALESCE(good_blue < normal_green AND normal_green < bad_yellow
                AND bad_yellow < very_bad_red, false) AS ordered,
       item_code IS NOT NULL AND COUNT(*) OVER (PARTITION BY item_code) > 1 AS repeated_code,
       item_name IS NOT NULL AND COUNT(*) OVER (PARTITION BY item_name) > 1 AS repeated_name
FROM measurement_item_info
"""

STATION_COVERAGE_SQL = """
SELECT station_code, item_code, MIN(measurement_date) AS first_seen,
       MAX(measurement_date) AS last_seen,
       COUNT(DISTINCT date_trunc('hour', measurement_date)) AS hours_reported,
       date_diff('hour', date_trunc('hour', MIN(measurement_date)),
                 date_trunc('hour', MAX(measurement_date))) + 1 AS hours_spanned,
       CAST(COUNT(DISTINCT date_trunc('hour', measurement_date)) AS DOUBLE)
         / (date_diff('hour', date_trunc('hour', MIN(measurement_date)),
                      date_trunc('hour', MAX(measurement_date))) + 1) AS coverage
FROM measurement_info
WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL AND item_code IS NOT NULL
GROUP BY 1, 2
"""

LONGEST_OUTAGE_PER_STATION_SQL = """
WITH t AS (SELECT DISTINCT station_code, measurement_date FROM measurement_info
           WHERE station_code IS NOT NULL AND measurement_date IS NOT NULL),
g AS (SELECT station_code,
             LAG(measurement_date) OVER (PARTITION BY station_code ORDER BY measurement_date) AS s,
             measurement_date AS e
      FROM t),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_code
                                   ORDER BY epoch_us(e) - epoch_us(s) DESC, s) AS rn
      FROM g WHERE s IS NOT NULL)
SELECT station_code, s AS gap_start, e AS gap_end,
       (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS gap_hours
FROM r WHERE rn = 1
"""

WRITE_READINGS_PARTITIONED_SQL = """
SELECT CAST(year(measurement_date) AS INTEGER) AS year,
       CAST(month(measurement_date) AS INTEGER) AS month, COUNT(*) AS rows
FROM measurement_info GROUP BY 1, 2
"""
