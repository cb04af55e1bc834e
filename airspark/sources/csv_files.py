"""Reading CSV files: header normalisation, typed and inferred scans, dataset loads.

Delivered CSV files carry headers such as ``Station name(district)`` and
double-quoted fields that may hold commas and doubled quotes. A typed scan
reads every field as text, binds columns by their normalised header name
(never by position, since files differ in column order), turns the usual
missing-value tokens into NULL and then casts strictly, so text that is
not a value of the column's type fails the load instead of turning into
NULL. File splits are read in parallel by the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark import schemas
from airspark.sources import catalog
from airspark.sources.feed import NULL_TOKENS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}


def normalize_name(name: str) -> str:
    """Trim; space, '(' and '.' become '_'; ')' is dropped; lower-case."""
    name = name.strip().lstrip("\ufeff").strip()
    name = re.sub(r"[ (.]", "_", name)
    return name.replace(")", "").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """``df`` with normalised column names; two names that collide are an error."""
    names = [normalize_name(c) for c in df.columns]
    seen = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header row, column types inferred by Spark."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def _strict_cast(col, name: str, data_type: T.DataType):
    text = F.trim(col)
    missing = text.isNull() | text.isin(*NULL_TOKENS)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        # Whole numbers may be written as 101.0; going through a decimal accepts them.
        whole = text.rlike(r"^[+-]?\d+(\.0*)?$")
        value = F.regexp_extract(text, r"^([+-]?\d+)", 1).try_cast(data_type)
    elif isinstance(data_type, T.TimestampNTZType):
        whole = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
        value = text.try_cast(data_type)
    elif isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        whole = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
        value = text.try_cast(data_type)
    else:
        return F.when(~missing, col.cast(data_type)).alias(name)
    bad = ~missing & (~whole | value.isNull())
    return (F.when(missing, F.lit(None).cast(data_type))
            .when(bad, F.raise_error(F.concat(F.lit(f"not a {data_type.simpleString()} in {name}: "),
                                              F.substring(col, 1, 60))))
            .otherwise(value)).alias(name)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder in the types of ``schema``, columns bound by normalised header name.

    Columns of the file that the schema does not name are dropped; a schema
    column missing from the file is an error. Reading stays lazy: a bad
    value fails the job that first reads it.
    """
    raw = normalize_headers(spark.read.options(**CSV_OPTIONS).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: no column for {', '.join(missing)}")
    return raw.select(*[_strict_cast(F.col(f.name), f.name, f.dataType) for f in schema.fields])


# The four delivered files of a dataset and the table each one loads, in load order.
DEFAULT_MANIFEST = (
    ("Measurement_info.csv", schemas.READINGS),
    ("Measurement_item_info.csv", schemas.ITEMS),
    ("Measurement_station_info.csv", schemas.STATIONS),
    ("Measurement_summary.csv", schemas.SUMMARY),
)


def ingest_dataset(spark: SparkSession, folder: str, database: str | None = None,
                   manifest=DEFAULT_MANIFEST) -> DataFrame:
    """Load each CSV file of ``folder`` into its table, in manifest order; rows appended.

    Tables are created when absent and appended to by column name. A file
    that fails stops the later loads.
    """
    catalog.create_input_tables(spark, database)
    counts = []
    for file_name, table in manifest:
        df = csv_scan_typed(spark, f"{folder.rstrip('/')}/{file_name}", schemas.SCHEMAS[table])
        name = catalog.qualified(database, table)
        before = spark.table(name).count()
        catalog.insert_by_name(df, name)
        counts.append((table, spark.table(name).count() - before))
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")
