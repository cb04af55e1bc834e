"""Hand-sized cases with known answers: bands, labels, groups, ties, pivots."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from airspark.operators.ranking import approx_spearman, spearman
from airspark.plans import analysis, reports
from tests import builders as b


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def edge(spark):
    return b.readings(spark, b.EDGE_READINGS), b.stations(spark), b.items(spark)


def test_yearly_average_edge(edge):
    readings, stations, items = edge
    got = {(r[0], r[1], r[2]): r[3] for r in rows(reports.yearly_average(readings, stations, items))}
    assert got == {
        ("2024", "North", "NO2"): D("0.5640000000"),
        ("2024", "North", None): D("5.0000000000"),
        ("2024", "South", "PM2.5"): D("39.6666666667"),
        ("2024", None, "SO2"): D("0.0300000000"),
    }


def test_daily_color_level_edge(edge):
    readings, stations, items = edge
    got = {(str(r[0]), r[1], r[2]): r[4]
           for r in rows(reports.daily_color_level(readings, stations, items))}
    assert len(got) == 10
    assert got[("2024-01-05", "North", "NO2")] == "Blue"     # 0.029 and 0.031 average exactly 0.03
    assert got[("2024-01-06", "North", "NO2")] == "Green"    # inclusive bound
    assert got[("2024-01-07", "North", "NO2")] == "Yellow"
    assert got[("2024-01-08", "North", "NO2")] == "Red"
    assert got[("2024-01-06", "South", "PM2.5")] == "Blue"   # negative mean
    assert got[("2024-01-08", "South", "PM2.5")] is None     # no value
    assert got[("2024-02-01", "South", "PM2.5")] == "Red"    # faulty readings still count
    assert got[("2024-12-30", "South", "PM2.5")] == "Green"
    assert got[("2024-01-05", None, "SO2")] == "Green"       # unknown stations merge
    assert got[("2024-01-05", "North", None)] is None        # unknown item


def test_float_drift_stays_blue(spark):
    day = [(b.ts(f"2024-01-05 {h:02d}:00"), 101, 3, D("0.03"), 0) for h in range(24)]
    out = rows(reports.daily_color_level(b.readings(spark, day), b.stations(spark), b.items(spark)))
    assert [r[4] for r in out] == ["Blue"]


def test_duplicate_item_name_repeats_groups(spark, edge):
    readings, stations, _ = edge
    doubled = b.items(spark, b.ITEMS + [(4, "NO2", "ppm", D("0.03"), D("0.06"), D("0.2"), D("2"))])
    out = rows(reports.daily_color_level(readings, stations, doubled))
    no2 = [r for r in out if r[2] == "NO2"]
    assert len(no2) == 8  # four days, each twice


def test_labels_and_weekend_counts(spark, edge):
    readings, _, items = edge
    known = readings.where(F.col("item_code") != 77)
    labelled = analysis.classify(known, items)
    labels = {(str(r[0]), r[1]): r[5] for r in rows(labelled)}
    assert labels[("2024-01-05 00:00:00", 101)] == "Good"
    assert labels[("2024-01-05 01:00:00", 101)] == "Average"
    assert labels[("2024-01-06 00:00:00", 109)] is None
    counts = dict(rows(analysis.weekend_counts(labelled)))
    assert counts == {0: 5, 1: 3}
    cross = {r[0]: r[1:] for r in rows(analysis.weekend_crosstab(labelled))}
    assert cross == {0: (3, 0, 1), 1: (1, 1, 0)}


def test_unknown_item_fails_labelling(edge):
    readings, _, items = edge
    bad = readings.withColumn("instrument_status", F.lit(0))
    with pytest.raises(Exception):
        analysis.classify(bad, items).collect()


def test_station_monthly_mean_edge(edge):
    readings, _, _ = edge
    got = {(r[0], r[1]): r[2] for r in rows(analysis.station_monthly(readings))}
    assert got == pytest.approx({(101, "2024-01"): 0.564, (109, "2024-01"): -1.0,
                                 (109, "2024-12"): 20.0, (998, "2024-01"): 0.01,
                                 (999, "2024-01"): 0.05})


def test_peak_ties_and_orphan(spark):
    stations = b.stations(spark)
    t = b.ts("2024-01-05 00:00")
    base = [(t, 101, D("0.4")), (t, 109, D("0.4")), (t, 101, D("0.1")), (t, 109, None)]
    assert len(rows(reports.peak_measurements(b.summary(spark, base), stations))) == 2
    orphan = base + [(t, 999, D("0.9"))]
    assert rows(reports.peak_measurements(b.summary(spark, orphan), stations)) == []


SPEARMAN_TIES = [(1.0, 2.0), (2.0, 1.0), (2.0, 3.0), (4.0, 3.0), (5.0, 9.0)]


@pytest.mark.parametrize("buckets", [1, 2, 512])
def test_spearman_mid_ranks(spark, buckets):
    df = spark.createDataFrame(SPEARMAN_TIES, "x double, y double")
    coefficient, pairs = rows(spearman(df, "x", "y", buckets=buckets))[0]
    assert pairs == 5
    assert coefficient == pytest.approx(29 / 38)


def test_spearman_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert rows(spearman(df, "x", "y")) == [(None, 2)]
    assert rows(approx_spearman(df, "x", "y"))[0][0] is None


def test_spearman_ignores_monotone_transform(spark):
    data = [(float(i % 17), float((i * 7) % 13)) for i in range(200)]
    df = spark.createDataFrame(data, "x double, y double")
    moved = df.select(F.exp("x").alias("x"), (F.col("y") * 3 + 1).alias("y"))
    assert rows(spearman(df, "x", "y"))[0][0] == pytest.approx(rows(spearman(moved, "x", "y"))[0][0])


def test_pivot_duplicates_are_averaged(spark):
    t = b.ts("2024-01-05 00:00")
    data = [(t, 101, 1, D("0.01"), 0), (t, 101, 1, D("0.03"), 0), (t, 101, 3, D("0.05"), 0)]
    out = rows(analysis.pollutant_pair_wide(b.readings(spark, data), b.items(spark)))
    assert out == [(t, 101, pytest.approx(0.02), pytest.approx(0.05))]


def test_pivot_items_and_complete_cases(spark):
    t = b.ts("2024-01-05 00:00")
    data = [(t, 101, 1, D("0.01"), 0), (t, 101, 1, D("0.03"), 0), (t, 101, 3, D("0.05"), 0),
            (t, 109, 1, D("0.02"), 0)]
    wide = analysis.pivot_items(b.readings(spark, data), b.items(spark), ["SO2", "NO2", "CO"])
    assert wide.columns == ["measurement_date", "station_code", "SO2", "NO2", "CO"]
    got = {r[1]: tuple(r[2:]) for r in wide.collect()}
    assert got[101] == (pytest.approx(0.02), pytest.approx(0.05), None)
    assert got[109] == (pytest.approx(0.02), None, None)
    assert [r[1] for r in analysis.complete_cases(wide, ["SO2", "NO2"]).collect()] == [101]


def test_wide_readings_stay_spread_over_all_partitions(spark):
    """Small partitions are not merged, so that no task holds the cells of many."""
    data = [(b.ts(f"2024-01-{day:02} 00:00"), 101, item, D("0.01"), 0) for day in range(1, 29) for item in (1, 3)]
    wide = analysis.pollutant_pair_wide(b.readings(spark, data), b.items(spark))
    assert wide.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and wide.count() == 28


def test_station_month_matrix_edge(edge):
    readings, _, _ = edge
    matrix = analysis.station_month_matrix(analysis.station_monthly(readings))
    assert matrix.columns == ["station_code", "2024-01", "2024-12"]
    got = {r[0]: tuple(r[1:]) for r in matrix.collect()}
    assert got[109] == pytest.approx((-1.0, 20.0))
    assert got[101] == pytest.approx((0.564, 0.0))
    assert sum(v == 0.0 for row in got.values() for v in row) == 3


def test_repeated_item_code_fails_even_when_unused(spark, edge):
    readings, _, _ = edge
    repeated = b.items(spark, b.ITEMS + [(5, "CO", "ppm", D("2"), D("9"), D("15"), D("50"))])
    only_no2 = readings.where(F.col("item_code") == 3)
    with pytest.raises(ValueError):
        analysis.classify(only_no2, repeated).collect()


def test_reports_equal_plain_python(spark, data_root):
    """The three reports over stored tables, recomputed row by row with exact decimals."""
    tables = {n: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{n}.parquet"))
              for n in ("measurement_info", "measurement_station_info", "measurement_item_info", "measurement_summary")}
    stations, items = defaultdict(list), {}
    for r in tables["measurement_station_info"].collect():
        stations[r["station_code"]].append(r["station_name_district"])
    for r in tables["measurement_item_info"].collect():
        items[r["item_code"]] = r
    yearly, daily, bounds = defaultdict(list), defaultdict(list), {r["item_name"]: r for r in items.values()}
    for r in tables["measurement_info"].collect():
        time, item = r["measurement_date"], items.get(r["item_code"])
        for station in stations.get(r["station_code"], [None]):
            place = (station, item and item["item_name"])
            yearly[(time and f"{time.year:04}", *place)].append(r["average_value"])
            daily[(time and time.date(), *place)].append(r["average_value"])

    def mean(values):
        values = [v for v in values if v is not None]
        return (sum(values) / len(values)).quantize(D("1e-10"), ROUND_HALF_UP) if values else None

    def level(name, values):
        values = [v for v in values if v is not None]
        if not values or name not in bounds or bounds[name]["good_blue"] is None:
            return None
        limits = [bounds[name][c] * len(values) for c in ("good_blue", "normal_green", "bad_yellow")]
        return ("Blue", "Green", "Yellow", "Red")[sum(sum(values) > x for x in limits)]

    folder = os.path.join(data_root, "sf0.001")
    got = Counter(tuple(r)[:4] for r in reports.yearly_average_report(spark, folder).collect())
    assert got == Counter((*key, mean(values)) for key, values in yearly.items())
    got = Counter(tuple(r)[:5] for r in reports.daily_color_level_report(spark, folder).collect())
    assert got == Counter((*key, mean(v), level(key[2], v)) for key, v in daily.items())
    summary = tables["measurement_summary"].collect()
    peak = max(r["no2"] for r in summary if r["no2"] is not None)
    want = Counter((s, r["station_code"], r["no2"]) for r in summary if r["no2"] == peak for s in stations[r["station_code"]])
    assert Counter((r[0], r[1], r["no2"]) for r in reports.peak_no2_report(spark, folder).collect()) == want


def test_unknown_item_fails_whatever_is_read(spark):
    readings = b.readings(spark, [(b.ts("2024-01-05 00:00"), 101, 77, D("5"), 0)])
    found = analysis.classify(readings, b.items(spark))
    for read in (found.count, found.groupBy("year_month").count().collect, found.select("label").collect):
        with pytest.raises(Exception, match="unknown item code: 77"):
            read()


def test_approx_spearman_with_heavy_ties(spark):
    tied = [(0.0, 0.0)] * 50_000 + [(float(i), float(11 - i)) for i in range(1, 11)]
    one_sided = [(0.0, float(i % 977)) for i in range(50_000)] + [(float(i % 7 - 3), float(i * 90)) for i in range(60)]
    for pairs in (tied, one_sided):
        df = spark.createDataFrame(pairs, "x double, y double")
        exact, near = spearman(df, "x", "y").first()[0], approx_spearman(df, "x", "y").first()[0]
        assert abs(exact - near) < 0.01


def test_correlations_of_many_pollutant_names(spark):
    names = [(i, f"p{i:04}", "ppm", *[D("1")] * 4) for i in range(1100)]
    readings = [(b.ts(f"2024-01-0{d} 00:00"), 101, i, D(d * (1 if i else -1)), 0) for d in (1, 2, 3) for i in (0, 7, 1099)]
    got = {tuple(r)[:2]: r["coefficient"] for r in analysis.spearman_pairs(b.readings(spark, readings), b.items(spark, names)).collect()}
    assert len(got) == 6 and abs(got["p0007", "p1099"] - 1) < 1e-9 and abs(got["p0000", "p0007"] + 1) < 1e-9
