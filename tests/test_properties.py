"""Properties: monotone bands, independence from partitioning, consistent counts."""

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from airspark.functions import color_band_of_sum, reading_label
from airspark.plans import analysis, reports
from airspark.sources.tables import load_tables
from tests.helpers import same_rows

BAND_ORDER = {"Blue": 0, "Green": 1, "Yellow": 2, "Red": 3}
LABEL_ORDER = {"Good": 0, "Average": 1, "Bad": 2, "Worst": 3}


def test_bands_and_labels_never_fall_as_value_rises(spark):
    rng = random.Random(11)
    rows = []
    for case in range(60):
        bounds = sorted(Decimal(rng.randint(1, 5000)) / 1000 for _ in range(3))
        for _ in range(20):
            rows.append((case, Decimal(rng.randint(-500, 6000)) / 1000, *bounds))
    df = spark.createDataFrame(
        rows, "case int, v decimal(18,6), g decimal(18,6), n decimal(18,6), b decimal(18,6)")
    out = df.select("case", "v",
                    color_band_of_sum(F.col("v"), F.lit(1), "g", "n", "b").alias("band"),
                    reading_label("v", "g", "n", "b").alias("label")).collect()
    by_case = {}
    for r in out:
        by_case.setdefault(r["case"], []).append(r)
    for values in by_case.values():
        values.sort(key=lambda r: r["v"])
        bands = [BAND_ORDER[r["band"]] for r in values]
        labels = [LABEL_ORDER[r["label"]] for r in values if r["label"] is not None]
        assert bands == sorted(bands)
        assert labels == sorted(labels)


def test_report_does_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    one = reports.daily_color_level(t.readings.coalesce(1), t.stations, t.items)
    many = reports.daily_color_level(t.readings.repartition(7, "item_code"), t.stations, t.items)
    ok, why = same_rows([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()])
    assert ok, why


def test_not_good_minus_crosstab_is_unlabelled(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    labelled = analysis.classify(t.readings, t.items)
    counted = sum(r["count"] for r in analysis.weekend_counts(labelled).collect())
    crossed = sum(sum(r[1:]) for r in analysis.weekend_crosstab(labelled).collect())
    unlabelled = labelled.where(F.col("label").isNull()).count()
    assert counted - crossed == unlabelled
