"""Delivered-line parsing against a plain Python parser written from the same rules."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from airspark import schemas
from airspark.sources import catalog, feed as feedparse

NULLS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"}
COLUMNS = list(schemas.READING_COLUMNS)


def split_csv(text):
    """Split on commas outside double quotes, character by character."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(field, trim=True):
    f = field.strip() if trim else field
    m = re.fullmatch(r'(\s*)"(.*)"(\s*)', f, re.S)
    if m:
        f = m.group(2).replace('""', '"')
    return f.strip() if trim else f


def normalize(name):
    name = name.strip()
    for ch in " (.":
        name = name.replace(ch, "_")
    return name.replace(")", "").lower()


def parse_value(text, column):
    if text in NULLS:
        return True, None
    if column == "measurement_date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?", text):
            return False, None
        try:
            fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
            return True, dt.datetime.strptime(text, fmt)
        except ValueError:
            return False, None
    if column == "average_value":
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
            return False, None
        try:
            return True, Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return False, None
    if not re.fullmatch(r"[+-]?\d+(\.0*)?", text):
        return False, None
    return True, int(text.split(".")[0])


def brute_force(lines):
    """(good rows, bad (file, line_no)) from (line_id, file, line_no, line) tuples."""
    by_file = {}
    for lid, name, no, text in lines:
        by_file.setdefault(name, []).append((no, lid, text))
    good, bad = [], []
    for name, rows in by_file.items():
        rows.sort()
        header = None
        for no, lid, text in rows:
            text = re.sub("\r+$", "", text)
            if no == 1:
                header = [normalize(unquote(f, trim=False)) for f in split_csv(text.lstrip("\ufeff"))]
                continue
            if text.strip() == "":
                continue
            fields = split_csv(text)
            if header is None or any(c not in header for c in COLUMNS) or len(fields) != 5:
                bad.append((name, no))
                continue
            values, ok = [], True
            for c in COLUMNS:
                pos = header.index(c)
                good_value, value = parse_value(unquote(fields[pos]), c)
                ok = ok and good_value
                values.append(value)
            if ok:
                good.append((name, no, *values))
            else:
                bad.append((name, no))
    return good, bad


# Made-up delivered files covering the awkward cases.
ODD_FILES = {
    "a.csv": ["\ufeffMeasurement date,Station code,Item code,Average value,Instrument status\r",
              "2023-12-01 01:00,101,1,0.004,0\r",
              '2023-12-01 02:00,"101",3,".004",0',
              "2023-12-01 03:00,101.0,5,NA,0.0",
              "",
              "   ",
              "2023-12-01 04:00,101,9,0,004,0",
              "2023-02-30 10:00,101,9,1.0,0",
              "2023-12-01 05:00,Cheon,9,1.0,0",
              "2023-12-01 06:00,101,9.5,1.0,0",
              "2023-12-01 07:00,101,9",
              "2023-12-01 08:00:30,101,9,-1,2",
              "2023-12-01 9:00,101,9,1,0",
              "2023-12-01 10:00,101,9,1e-3,0",
              "N/A,101,9,1,None"],
    "b.csv": [" Station code , Measurement date,Item code ,Instrument status, Average value",
              '101,2023-12-02 01:00,1,0,"1,5"',
              "102,2023-12-02 02:00,1,0, 0.5 "],
    "c.csv": ["measurement_date,station_code,item_code,average_value,instrument_status"],
    "d.csv": ["Measurement date,Station code,Item code,Average value",
              "2023-12-01 01:00,101,1,0.004"],
}


def odd_feed(spark):
    rows, lid = [], 0
    for name, lines in ODD_FILES.items():
        for no, text in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, no, text))
    return spark.createDataFrame(rows, schemas.FEED_SCHEMA), rows


def check_against_brute_force(feed_df, raw):
    parsed = feedparse.parse_lines(feed_df).collect()
    good = sorted(tuple(r[c] for c in ["file_name", "line_no", *COLUMNS])
                  for r in parsed if r["reason"] is None)
    bad = sorted((r["file_name"], r["line_no"]) for r in parsed if r["reason"] is not None)
    want_good, want_bad = brute_force(raw)
    assert good == sorted(want_good)
    assert bad == sorted(want_bad)


def test_odd_lines(spark):
    df, raw = odd_feed(spark)
    check_against_brute_force(df, raw)


def test_real_feed(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "measurement_feed.parquet"))
    raw = [tuple(r) for r in df.select("line_id", "file_name", "line_no", "line").collect()]
    check_against_brute_force(df, raw)


def test_odd_lines_specific_outcomes(spark):
    df, _ = odd_feed(spark)
    parsed = {(r["file_name"], r["line_no"]): r for r in feedparse.parse_lines(df).collect()}
    assert parsed[("a.csv", 3)]["average_value"] == Decimal("0.004")
    assert parsed[("a.csv", 4)]["station_code"] == 101 and parsed[("a.csv", 4)]["average_value"] is None
    assert parsed[("b.csv", 3)]["station_code"] == 102
    assert parsed[("b.csv", 2)]["reason"] is not None          # a value with a decimal comma
    assert ("a.csv", 5) not in parsed and ("a.csv", 6) not in parsed
    assert parsed[("d.csv", 2)]["reason"].startswith("header")


def test_file_counts_add_up(spark):
    df, _ = odd_feed(spark)
    counts = {r[0]: r[1:] for r in feedparse.file_counts(df, feedparse.parse_lines(df)).collect()}
    assert counts["c.csv"] == (0, 0, 0)
    assert counts["a.csv"][0] == 12
    assert all(loaded + bad == lines for lines, loaded, bad in counts.values())


def test_header_columns(spark):
    df, _ = odd_feed(spark)
    got = {(r[0], r[1]): (r[2], r[3]) for r in feedparse.header_fields(df).collect()}
    assert got[("b.csv", 1)] == (" Station code ", "station_code")
    assert got[("a.csv", 1)] == ("Measurement date", "measurement_date")
    one = spark.createDataFrame([(1, "x.csv", 1, "Station name(district),Good(Blue)")],
                                schemas.FEED_SCHEMA)
    assert [r[3] for r in feedparse.header_fields(one).orderBy("position").collect()] == [
        "station_name_district", "good_blue"]


def test_inferred_types(spark):
    lines = ["Measurement date,Station code,Item code,Average value,Instrument status",
             "2023-12-01 01:00,101.0,1,0.004,NA",
             "2023-12-01 02:00,102,1,1e-3,NA"]
    df = spark.createDataFrame([(i, "t.csv", i, text) for i, text in enumerate(lines, start=1)],
                               schemas.FEED_SCHEMA)
    got = {r[1]: r[2] for r in feedparse.inferred_types(df).collect()}
    assert got == {"measurement_date": "timestamp", "station_code": "double",
                   "item_code": "bigint", "average_value": "double",
                   "instrument_status": "string"}
