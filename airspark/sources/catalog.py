"""Catalog tables for loads and reports.

Loads and reports go to catalog tables so that their column types (such as
``VARCHAR(n)``) are declared once and enforced on every insert. A run that
should not touch the session's existing tables gets a database of its own,
located in the cluster's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airspark import schemas
from airspark.session import job_dir


def run_database(spark: SparkSession, job: str) -> str:
    """Create a new database located under the shared folder; return its name."""
    name = f"{job}_{uuid.uuid4().hex[:10]}"
    location = job_dir(spark, job) + "/warehouse"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def qualified(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, columns, if_not_exists: bool = True,
                 partitioned_by: str | None = None) -> None:
    """Declare a Parquet table with the given (column, SQL type) pairs."""
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    guard = "IF NOT EXISTS " if if_not_exists else ""
    parts = f" PARTITIONED BY (`{partitioned_by}`)" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {guard}{name} ({cols}) USING parquet{parts}")


def create_input_tables(spark: SparkSession, database: str | None = None) -> None:
    """Declare the four input tables, each once."""
    for table in (schemas.READINGS, schemas.ITEMS, schemas.STATIONS, schemas.SUMMARY):
        schema = schemas.SCHEMAS[table]
        create_table(spark, qualified(database, table),
                     [(f.name, f.dataType.simpleString()) for f in schema.fields])


def create_report_tables(spark: SparkSession, database: str | None = None) -> None:
    """Declare the three report tables of the scheduled report job, each once."""
    for table, columns in schemas.REPORT_TABLE_DDL.items():
        create_table(spark, qualified(database, table), columns)


def create_tables(spark: SparkSession, database: str | None = None) -> None:
    """Declare the four input and three report tables; fails if one of them exists."""
    for table in (schemas.READINGS, schemas.ITEMS, schemas.STATIONS, schemas.SUMMARY):
        create_table(spark, qualified(database, table),
                     [(f.name, f.dataType.simpleString())
                      for f in schemas.SCHEMAS[table].fields], if_not_exists=False)
    for table, columns in schemas.REPORT_TABLE_DDL.items():
        create_table(spark, qualified(database, table), columns, if_not_exists=False)


def create_table_as(df: DataFrame, table: str) -> None:
    """Store ``df`` as a new table with its own column types; fails if the table exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def overwrite_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Make ``df``, in the table's column order, the whole content of one partition of ``table``."""
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{value}') "
                        "SELECT * FROM {rows}", rows=df)


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name.

    Values are converted to the table's declared types on the way in; a
    text value longer than its ``VARCHAR(n)`` makes the insert fail, and a
    failed insert appends nothing.
    """
    view = f"_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        df.sparkSession.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)
