"""Upserts, the partial report refresh and the streaming jobs against batch results.

Streaming inputs are slices of the smallest test tables, written as
separate files so that the stream sees several micro-batches; a second run
on more files resumes from the first run's checkpoint.
"""

import os
import time
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airspark import schemas
from airspark.plans import merge, reports
from airspark.plans.analysis import classify, weekend_counts
from airspark.sources import feed as feedparse
from airspark.sources.tables import load_tables
from airspark.streaming.color_level_stream import ColorLevelTables
from airspark.streaming import common, feed_stream, report_stream
from tests.builders import readings, ts
from tests.helpers import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def write_slices(folder, table, source_path, cuts):
    """Write rows [cuts[i], cuts[i+1]) of a Parquet table as files ``<table>-NNNN.parquet``."""
    data = pq.read_table(source_path)
    bounds = [0, *cuts, data.num_rows]
    paths = []
    start = time.time() - 3600
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(folder, f"{table}-{i:04d}.parquet")
        pq.write_table(data.slice(lo, hi - lo), path)
        # The stream takes files in order of modification time: make it the slice order.
        os.utime(path, (start + 10 * i, start + 10 * i))
        paths.append(path)
    return paths


def _plain(row):
    """A pandas row as Python values: NaN and NaT become None, whole floats ints."""
    out = []
    for v in row:
        if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
            out.append(None)
        elif isinstance(v, pd.Timestamp):
            out.append(v.to_pydatetime())
        elif isinstance(v, float) and v == int(v):
            out.append(int(v))
        else:
            out.append(v)
    return tuple(out)


def test_merge_matches_pandas(spark, small):
    t = load_tables(spark, small)
    delivered = merge.staged_delivery(spark, t.feed)
    got = rows(merge.merge_readings(t.readings, delivered))
    cols = list(schemas.READING_COLUMNS)
    key = cols[:3]
    stored = [_plain(r) for r in t.readings.toPandas()[cols].itertuples(index=False)]
    new = delivered.toPandas()
    complete = new.dropna(subset=key)
    winners = complete.sort_values("line_id").groupby(key, as_index=False).last()
    winner_rows = [_plain(r) for r in winners[cols].itertuples(index=False)]
    replaced = {r[:3] for r in winner_rows}
    incomplete = [_plain(r) for r in new[new[key].isna().any(axis=1)][cols].itertuples(index=False)]
    want = ([r for r in stored if None in r[:3] or r[:3] not in replaced]
            + winner_rows + incomplete)
    ok, why = same_rows(got, want)
    assert ok, why


def test_refresh_equals_full_recompute(spark, small):
    t = load_tables(spark, small)
    delivered = merge.staged_delivery(spark, t.feed)
    merged = merge.merge_readings(t.readings, delivered)
    report = reports.daily_color_level(t.readings, t.stations, t.items)
    days = merge.touched_days(t.readings, delivered)
    refreshed = merge.refresh_report_days(report, merged, days, t.stations, t.items)
    full = reports.daily_color_level(merged, t.stations, t.items)
    ok, why = same_rows(rows(refreshed), rows(full))
    assert ok, why


def test_stream_ingest_resumes(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(feed_stream, "HEADER_BASE_EVERY", 2)
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    feed_path = os.path.join(small, "measurement_feed.parquet")
    total = pq.read_metadata(feed_path).num_rows
    # The first cut falls right after the first header line.
    paths = write_slices(source, "measurement_feed", feed_path, [1, total // 3, 2 * total // 3])
    parked = os.path.join(scratch, "later")
    os.makedirs(parked)
    for p in paths[2:]:
        os.rename(p, os.path.join(parked, os.path.basename(p)))
    root = os.path.join(scratch, "out")
    common.run_until_caught_up(feed_stream.start_feed_ingest(spark, source, root, files_per_batch=1))
    for p in paths[2:]:
        os.rename(os.path.join(parked, os.path.basename(p)), p)
    common.run_until_caught_up(feed_stream.start_feed_ingest(spark, source, root, files_per_batch=1))
    assert common.batch_copies(spark, os.path.join(root, "headers_base"))
    feed = load_tables(spark, small).feed
    batch = feedparse.good_rows(feedparse.parse_lines(feed))
    ok, why = same_rows(rows(feed_stream.ingested_readings(spark, root)), rows(batch))
    assert ok, why
    bad = feedparse.bad_lines(feedparse.parse_lines(feed))
    ok, why = same_rows(rows(feed_stream.quarantined_lines(spark, root)), rows(bad))
    assert ok, why


def test_stream_merge_matches_batch(spark, small, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    feed_path = os.path.join(small, "measurement_feed.parquet")
    total = pq.read_metadata(feed_path).num_rows
    write_slices(source, "measurement_feed", feed_path, [total // 4, total // 2, 3 * total // 4])
    root = os.path.join(scratch, "out")
    common.run_until_caught_up(feed_stream.start_feed_merge(spark, source, root,
                                                            compact_every=2, files_per_batch=1))
    assert common.batch_copies(spark, os.path.join(root, "delta_base"))
    t = load_tables(spark, small)
    streamed = feed_stream.merged_readings(spark, t.readings, root)
    batch = merge.merge_readings(t.readings, merge.staged_delivery(spark, t.feed))
    ok, why = same_rows(rows(streamed), rows(batch))
    assert ok, why


def test_stream_reports_match_batch(spark, small, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    info = os.path.join(small, "measurement_info.parquet")
    n = pq.read_metadata(info).num_rows
    # The file ends with late readings, so the last slice holds old days.
    write_slices(source, "measurement_info", info, [n // 3, 2 * n // 3, n - 200])
    summary = os.path.join(small, "measurement_summary.parquet")
    m = pq.read_metadata(summary).num_rows
    write_slices(source, "measurement_summary", summary, [m // 2])
    t = load_tables(spark, small)

    root = os.path.join(scratch, "color")
    common.run_until_caught_up(report_stream.start_daily_color_level(spark, source, t.stations, t.items, root,
                                                                     compact_every=2, files_per_batch=1))
    assert common.batch_copies(spark, os.path.join(root, "report_base"))
    ok, why = same_rows(rows(ColorLevelTables(spark, root).report()),
                        rows(reports.daily_color_level(t.readings, t.stations, t.items)))
    assert ok, why

    root = os.path.join(scratch, "peak")
    common.run_until_caught_up(report_stream.start_peak_no2(spark, source, root, files_per_batch=1))
    ok, why = same_rows(rows(report_stream.tracked_peak(spark, root, t.stations)),
                        rows(reports.peak_measurements(t.summary, t.stations, "no2")))
    assert ok, why

    root = os.path.join(scratch, "weekend")
    common.run_until_caught_up(report_stream.start_weekend_counts(spark, source, t.items, root,
                                                                  files_per_batch=1))
    assert sorted(rows(report_stream.running_weekend_counts(spark, root))) == sorted(
        rows(weekend_counts(classify(t.readings, t.items))))


def test_watermark_drops_late_days(spark, scratch):
    """Once the 9th has been seen, the 1st is final; a reading of that day that comes later is dropped."""
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "means")
    deliveries = [["2024-01-01 01:00", "2024-01-01 02:00", "2024-01-09 00:00"], ["2024-01-01 03:00", "2024-01-08 20:00"],
                  ["2024-01-20 00:00"]]
    for number, times in enumerate(deliveries):
        os.makedirs(f"{source}/{number}")
        frame = readings(spark, [(ts(t), 101, 3, Decimal(number + 1), 0) for t in times])
        pq.write_table(frame.toArrow(), f"{source}/{number}/measurement_info.parquet")
        common.run_until_caught_up(report_stream.start_daily_means(spark, source, root, "1 day", files_per_batch=1))
    final = {str(r["dt"]): (float(r["avg_val"]), r["n_values"]) for r in report_stream.final_daily_means(spark, root).collect()}
    assert final == {"2024-01-01": (1.0, 2), "2024-01-08": (2.0, 1), "2024-01-09": (1.0, 1)}
