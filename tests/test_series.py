"""Hourly series, unusual readings, neighbours and the weekend test, against SQL and hand-built cases."""

import datetime as dt
import math
import os
from decimal import Decimal as D

import pyarrow.compute as pc
import pytest

from airspark.functions.student import two_sided
from airspark.plans import hypotheses
from tests.builders import readings, stations, ts


def test_student_probabilities():
    for t in (0.0, 0.1, 1.0, 3.0, 50.0):
        assert math.isclose(two_sided(t, 1), 1 - 2 / math.pi * math.atan(t), abs_tol=1e-12)
        assert math.isclose(two_sided(-t, 2), 1 - t / math.sqrt(2 + t * t), abs_tol=1e-12)
        assert math.isclose(two_sided(t, 1e7), math.erfc(t / math.sqrt(2)), abs_tol=1e-6)


def test_weekends_without_enough_days_have_no_test(spark):
    rows = [(ts(f"2024-01-{day:02} 12:00"), 1, item, D(value), 0)
            for item, days in {3: {5: 1, 6: 2, 8: 3}, 5: {5: 1, 6: 2, 7: 2, 8: 1}, 6: {4: 1, 5: 2, 6: 8, 7: 8}}.items()
            for day, value in days.items()]
    found = {r["item_code"]: r for r in hypotheses.compare_weekends(readings(spark, rows)).collect()}
    assert (found[3]["weekend_days"], found[3]["p_value"]) == (1, None)
    assert (found[5]["t_value"], found[5]["df"], found[5]["p_value"]) == (None, None, None)
    assert (found[6]["t_value"], found[6]["df"]) == (13.0, 1.0) and found[6]["p_value"] == round(two_sided(13, 1), 6)
