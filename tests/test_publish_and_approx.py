"""Report tables, the JDBC load and the approximate jobs."""

import os

import pytest

from airspark import schemas
from airspark.plans import analysis, quality
from airspark.sources import catalog
from airspark.sources.tables import load_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_hours_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    readings = load_tables(spark, folder).readings
    exact = quality.coverage(readings).select("station_code", "item_code", "hours_reported")
    approx = quality.approx_hours(readings)
    joined = approx.join(exact, ["station_code", "item_code"], "full").collect()
    assert all(r["approx_hours"] is not None and r["hours_reported"] is not None for r in joined)
    close = [abs(r["approx_hours"] - r["hours_reported"]) <= 0.05 * r["hours_reported"]
             for r in joined]
    assert sum(close) >= 0.95 * len(close)


def test_approx_spearman_within_a_hundredth(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = analysis.spearman_so2_no2(spark, folder).first()
    approx = analysis.spearman_so2_no2_approx(spark, folder).first()
    assert approx["pairs"] == exact["pairs"]
    assert abs(approx["coefficient"] - exact["coefficient"]) <= 0.01


def test_create_tables_fails_when_one_exists(spark):
    db = catalog.run_database(spark, "ddl_test")
    catalog.create_tables(spark, db)
    assert spark.catalog.tableExists(f"{db}.{schemas.COLOR_INSERT_TABLE}")
    with pytest.raises(Exception):
        catalog.create_tables(spark, db)
