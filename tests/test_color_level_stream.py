"""The maintained daily report equals the batch report after every step, and untouched rows stay as stored."""

import os
import random
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from airspark import schemas
from airspark.plans.reports import daily_color_level
from airspark.sources.tables import load_tables
from airspark.streaming.color_level_stream import ColorLevelTables, daily_color_level_incremental_stream, start
from airspark.streaming.common import run_until_caught_up
from tests.builders import EDGE_READINGS, ITEMS, STATIONS, frame, items, readings, stations, ts
from tests.helpers import same_rows, spark_rows


def deliver(spark, folder, number, **tables):
    """Put one file of each given table into the source folder, as a delivery would."""
    for name, rows in tables.items():
        path = os.path.join(folder, f"d{number:02}", f"{name}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(frame(spark, rows, schemas.SCHEMAS[name]).toArrow(), path)


def test_report_after_each_delivery(spark, scratch):
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    late = [(None, 101, 3, D("0.5"), 0), (ts("2024-01-05 07:00"), 101, 3, D("0.9"), 0), (ts("2024-01-05 07:00"), None, 3, D("1"), 0)]
    steps = [
        dict(measurement_info=EDGE_READINGS[:6]),  # readings before any names
        dict(measurement_item_info=ITEMS[:1]),
        dict(measurement_station_info=STATIONS[:1], measurement_item_info=ITEMS[1:]),
        dict(measurement_info=EDGE_READINGS[6:]),
        dict(measurement_station_info=STATIONS[1:]),  # a station that reported long before
        dict(measurement_info=late),
        dict(measurement_station_info=[(998, "North", "z", None, None), (999, None, "z", None, None)]),  # joins a known district
        dict(measurement_station_info=STATIONS[:1]),  # a repeated row repeats its readings
        dict(measurement_item_info=[(77, "NO2", "ppm", D(9), D(10), D(11), D(12)), (None, "SO2", "ppm", D(0), D(0), D(0), D(0))]),
    ]
    seen, before = {"measurement_info": [], "measurement_station_info": [], "measurement_item_info": []}, []
    for number, step in enumerate(steps):
        deliver(spark, source, number, **step)
        for name, rows in step.items():
            seen[name] += rows
        run_until_caught_up(start(spark, source, root, files_per_batch=1, compact_every=4))
        tables = ColorLevelTables(spark, root)
        want = spark_rows(daily_color_level(readings(spark, seen["measurement_info"]), stations(spark, seen["measurement_station_info"]),
                                            items(spark, seen["measurement_item_info"])))
        ok, why = same_rows(spark_rows(tables.report()), want)
        assert ok, (number, why)
        versions = spark_rows(tables.versions.rows())
        if number == 5:  # late readings rewrite their own days only
            days = {ts("2024-01-05 00:00").date(), None}
            assert {r for r in before if r[0] not in days} == {r for r in versions if r[0] not in days}
        if number == 6:  # no row of other codes is written again
            assert [r for r in before if r[2] == "PM2.5"] and {r for r in before if r[2] == "PM2.5"} <= set(versions)
        before = versions


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_repeated_batches(spark, scratch, monkeypatch, seed):
    """Batches that fail half-way are repeated without counting anything twice."""
    rng = random.Random(seed)
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = [("measurement_info", r) for r in EDGE_READINGS] + [("measurement_station_info", r) for r in STATIONS] + [
        ("measurement_item_info", r) for r in ITEMS]
    rng.shuffle(rows)
    for number in range(4):
        part = {}
        for name, row in rows[number::4]:
            part.setdefault(name, []).append(row)
        deliver(spark, source, number, **part)
    monkeypatch.setattr(ColorLevelTables, "_touched_groups", lambda *_: 1 / 0)
    with pytest.raises(Exception):
        run_until_caught_up(start(spark, source, root, files_per_batch=1, compact_every=2))
    monkeypatch.undo()
    run_until_caught_up(start(spark, source, root, files_per_batch=1, compact_every=2))
    want = spark_rows(daily_color_level(readings(spark, EDGE_READINGS), stations(spark, STATIONS), items(spark, ITEMS)))
    ok, why = same_rows(spark_rows(ColorLevelTables(spark, root).report()), want)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = load_tables(spark, data_dir)
    ok, why = same_rows(spark_rows(daily_color_level_incremental_stream(spark, data_dir)),
                        spark_rows(daily_color_level(t.readings, t.stations, t.items)))
    assert ok, why
