"""Table names, column names and types of the air-quality data model.

Readings come in two shapes: long (``measurement_info``, one row per time,
station and pollutant) and wide (``measurement_summary``, one row per time and
station with a column per pollutant). Stations and pollutants are dimension
tables; pollutants carry the four colour thresholds.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = "measurement_info"
SUMMARY = "measurement_summary"
STATIONS = "measurement_station_info"
ITEMS = "measurement_item_info"
FEED = "measurement_feed"

INPUT_TABLES = (READINGS, SUMMARY, STATIONS, ITEMS, FEED)

VALUE = T.DecimalType(18, 6)
COORD = T.DecimalType(18, 15)
MEAN = T.DecimalType(22, 10)

READINGS_SCHEMA = T.StructType([
    T.StructField("measurement_date", T.TimestampNTZType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("item_code", T.LongType()),
    T.StructField("average_value", VALUE),
    T.StructField("instrument_status", T.IntegerType()),
])
READING_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)
READING_KEY = ("measurement_date", "station_code", "item_code")

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("station_name_district", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", COORD),
    T.StructField("longitude", COORD),
])

ITEMS_SCHEMA = T.StructType([
    T.StructField("item_code", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("unit_of_measurement", T.StringType()),
    T.StructField("good_blue", VALUE),
    T.StructField("normal_green", VALUE),
    T.StructField("bad_yellow", VALUE),
    T.StructField("very_bad_red", VALUE),
])

# Summary pollutant columns and the item codes they hold, in table order.
SUMMARY_POLLUTANTS = (
    ("so2", 1),
    ("no2", 3),
    ("co", 5),
    ("o3", 6),
    ("pm10", 8),
    ("pm2_5", 9),
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("measurement_date", T.TimestampNTZType()),
        T.StructField("station_code", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
    ]
    + [T.StructField(name, VALUE) for name, _ in SUMMARY_POLLUTANTS]
)

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    READINGS: READINGS_SCHEMA,
    SUMMARY: SUMMARY_SCHEMA,
    STATIONS: STATIONS_SCHEMA,
    ITEMS: ITEMS_SCHEMA,
    FEED: FEED_SCHEMA,
}

# Report tables as declared for the scheduled inserts: column, SQL type.
PEAK_INSERT_TABLE = "max_no2_measurement_etl"
YEARLY_INSERT_TABLE = "year_avg_table_etl"
COLOR_INSERT_TABLE = "color_level_table_etl"
PEAK_SNAPSHOT_TABLE = "max_no2_measurement"
YEARLY_SNAPSHOT_TABLE = "year_avg_table"
COLOR_SNAPSHOT_TABLE = "color_level_table"

REPORT_TABLE_DDL = {
    PEAK_INSERT_TABLE: (
        ("station_name_district", "VARCHAR(255)"),
        ("station_code", "VARCHAR(255)"),
        ("address", "VARCHAR(255)"),
        ("latitude", "DECIMAL(18,15)"),
        ("longitude", "DECIMAL(18,15)"),
        ("no2", "DECIMAL(18,6)"),
        ("measurement_date", "DATE"),
    ),
    YEARLY_INSERT_TABLE: (
        ("year", "VARCHAR(4)"),
        ("station_name_district", "VARCHAR(100)"),
        ("item_name", "VARCHAR(100)"),
        ("avg_val", "DECIMAL(22,10)"),
    ),
    COLOR_INSERT_TABLE: (
        ("dt", "DATE"),
        ("station_name_district", "VARCHAR(100)"),
        ("item_name", "VARCHAR(100)"),
        ("avg_val", "DECIMAL(22,10)"),
        ("lvl", "VARCHAR(10)"),
    ),
}
