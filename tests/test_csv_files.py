"""CSV reading rules: quoting, header names, NULL tokens and strict casts."""

import os
from decimal import Decimal

import pytest

from airspark import schemas
from airspark.sources import catalog, csv_files


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_typed_scan_binds_by_name_and_quotes(spark, scratch):
    # Made-up station rows; the header is padded and reordered on purpose.
    path = write(scratch, "stations.csv",
                 ' Station name(district) ,Station code,Address,Latitude,Longitude\n'
                 'North,101.0,"a, ""b""",37.5,NA\n'
                 'South,102,plain,,127.25\n')
    rows = sorted(tuple(r) for r in
                  csv_files.csv_scan_typed(spark, path, schemas.STATIONS_SCHEMA).collect())
    assert rows == [(101, "North", 'a, "b"', Decimal("37.5"), None),
                    (102, "South", "plain", None, Decimal("127.25"))]


def test_garbage_fails_the_load(spark, scratch):
    path = write(scratch, "stations.csv",
                 "Station code,Station name(district),Address,Latitude,Longitude\n"
                 "abc,North,x,1,1\n")
    with pytest.raises(Exception):
        csv_files.csv_scan_typed(spark, path, schemas.STATIONS_SCHEMA).collect()


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`Item code` int, `item.code` int")
    with pytest.raises(ValueError):
        csv_files.normalize_headers(df)
    assert csv_files.normalize_name("\ufeff Very bad(Red) ") == "very_bad_red"
