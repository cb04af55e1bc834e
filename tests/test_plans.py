"""Physical plans: pushed filters, pruned columns, shuffles, and no Python outside the forecast."""

import os
import re

import pytest

from airspark.operators import joins
from airspark.plans import analysis, quality, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

NATIVE_JOBS = [reports.daily_color_level_report, reports.yearly_average_report,
               reports.yearly_average_valid_only, reports.peak_no2_report,
               reports.peak_per_pollutant_report, reports.worst_days_per_station,
               analysis.classify_valid_readings, analysis.station_month_grid,
               analysis.spearman_so2_no2, analysis.weekend_not_good_counts,
               quality.summary_reading_mismatches, quality.longest_outage_per_station,
               quality.station_coverage, quality.reading_issue_counts]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, folder, job):
    text = plan(job(spark, folder))
    assert not [n for n in PYTHON_NODES if n in text]


def _readings_scan(text: str) -> str:
    scans = [line for line in text.splitlines()
             if "FileScan" in line and "measurement_info.parquet" in line]
    assert scans
    return "\n".join(scans)


def test_valid_only_pushes_the_status_filter(spark, folder):
    scan = _readings_scan(plan(reports.yearly_average_valid_only(spark, folder)))
    assert "EqualTo(instrument_status,0)" in scan


def test_reports_read_only_needed_columns(spark, folder):
    scan = _readings_scan(plan(reports.daily_color_level_report(spark, folder)))
    schema = re.search(r"ReadSchema: struct<([^>]*)", scan).group(1)
    assert "instrument_status" not in schema
    peak = plan(reports.peak_no2_report(spark, folder))
    summary_scans = [line for line in peak.splitlines() if "measurement_summary.parquet" in line]
    assert summary_scans and all("so2" not in line and "pm10" not in line
                                 for line in summary_scans)


def test_daily_report_shuffles_readings_once(spark, folder):
    text = plan(reports.daily_color_level_report(spark, folder))
    # One shuffle of partial sums by code, one small shuffle of the merged groups by name.
    assert text.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in text


def test_single_shuffle_jobs(spark, folder):
    for job in (quality.summary_reading_mismatches, quality.conflicting_readings):
        text = plan(job(spark, folder))
        assert text.count("Exchange hashpartitioning") == 1, job.__name__


def test_merge_splits_readings_by_delivered_days(spark, folder):
    from airspark.plans import merge
    from airspark.sources.tables import load_tables

    t = load_tables(spark, folder)
    delivered = merge.staged_delivery(spark, t.feed)
    text = plan(merge.merge_readings(t.readings, delivered))
    assert "BroadcastHashJoin [_day" in text
    assert "LeftSemi" in text and "LeftAnti" in text


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    """A task's share of the rows stays bounded however large the table is."""
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    table = spark.range(500)
    assert joins.dealt_by(table.where("id > 3"), ["id"], table).rdd.getNumPartitions() == 50
    assert joins.dealt_by(table, ["id"], table.limit(5)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
