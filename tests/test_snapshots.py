"""Versioned copies: a rewrite replaces the data for readers without deleting anything."""

import os

from airspark.plans import quality
from airspark.sources import snapshots
from tests import builders as b


def test_newest_committed_copy_wins(spark, scratch):
    root = os.path.join(scratch, "readings_by_month")
    first = b.readings(spark, b.EDGE_READINGS[:4])
    second = b.readings(spark, b.EDGE_READINGS)
    quality.write_partitioned_by_month(first, root)
    quality.write_partitioned_by_month(second, root)
    # An unfinished copy (no commit marker) must be invisible to readers.
    unfinished = os.path.join(root, "copy-99999999T999999999999-unfinished")
    first.write.parquet(os.path.join(unfinished, "part"))
    copies = snapshots.committed_copies(spark, root)
    assert len(copies) == 2
    assert snapshots.latest_copy(spark, root) == copies[-1]
    counts = {(r[0], r[1]): r[2]
              for r in quality.partition_row_counts(spark, copies[-1]).collect()}
    assert sum(counts.values()) == len(b.EDGE_READINGS)
    assert counts[(2024, 1)] == 10 and counts[(2024, 12)] == 1
    assert os.path.isdir(copies[0])  # the earlier copy is still there, untouched


def test_partitioned_copy_reads_back_the_rows(spark, scratch):
    root = os.path.join(scratch, "by_month")
    rows = b.EDGE_READINGS + [(None, 101, 3, None, 0)]
    path = quality.write_partitioned_by_month(b.readings(spark, rows), root)
    back = spark.read.parquet(path)
    assert set(back.columns) == {"measurement_date", "station_code", "item_code",
                                 "average_value", "instrument_status", "year", "month"}
    got = sorted((tuple(r) for r in back.select("measurement_date", "station_code", "item_code",
                                                "average_value", "instrument_status").collect()),
                 key=str)
    assert got == sorted(rows, key=str)
