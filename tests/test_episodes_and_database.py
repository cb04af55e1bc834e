"""Pollution episodes, the wide pollutant table and the job against a database."""

import os
from decimal import Decimal as D

import pytest

from airspark.plans import analysis, episodes
from tests import builders as b
from tests.helpers import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_episodes_end_at_gaps_and_run_over_midnight(spark):
    # Made-up NO2 readings around the threshold of 0.2.
    readings = b.readings(spark, [
        (b.ts("2023-12-31 22:00"), 101, 3, D("0.2"), 0),      # equal: not polluted
        (b.ts("2023-12-31 23:10"), 101, 3, D("0.3"), 0),
        (b.ts("2023-12-31 23:50"), 101, 3, D("0.2"), 0),      # mean 0.25
        (b.ts("2024-01-01 00:00"), 101, 3, D("0.4"), 0),
        (b.ts("2024-01-01 02:00"), 101, 3, D("0.5"), 0),      # an hour is missing before
        (b.ts("2024-01-01 03:00"), 101, 3, D("9"), 1),        # faulty
        (b.ts("2024-01-01 04:00"), 101, 3, None, 0), (None, 101, 3, D("9"), 0),
        (b.ts("2024-01-01 00:00"), 101, 77, D("9"), 0)])      # no threshold
    assert sorted(rows(episodes.episodes(readings, b.items(spark)))) == [
        (101, 3, b.ts("2023-12-31 23:00"), b.ts("2024-01-01 00:00"), 2, D("0.4")),
        (101, 3, b.ts("2024-01-01 02:00"), b.ts("2024-01-01 02:00"), 1, D("0.5"))]


def test_complete_pairs_of_the_wide_table_are_the_pair_table(spark, small):
    wide = analysis.pollutants_wide(spark, small)
    assert wide.columns == ["measurement_date", "station_code", "so2", "no2", "co", "o3", "pm10", "pm2_5", "pm1_0"]
    pairs = wide.where("so2 is not null and no2 is not null").select("measurement_date", "station_code", "so2", "no2")
    ok, why = same_rows(rows(pairs), rows(analysis.so2_no2_wide(spark, small)))
    assert ok, why


def test_heatmap_has_a_column_for_each_month(spark, small):
    grid = {(r[0], r[1]): r[2] for r in analysis.station_month_grid(spark, small).collect()}
    wide = analysis.station_month_heatmap(spark, small)
    assert {(r["station_code"], m): r[m] for r in wide.collect() for m in wide.columns[1:]} == grid
