"""Fingerprints of texts that follow edit distance: Order MinHash.

Plain MinHash sees only which k-mers a text has. Order MinHash also sees their
order: for each of many hash functions it takes the k-mers with the smallest
values, keeps them in the order of the text and hashes that tuple, so two texts
agree where they share k-mers in the same order. Repeated k-mers are told apart
by their number of occurrence.

Every hash function sees every k-mer of a text, block by block, so that memory
stays bounded. After the first block most functions find nothing smaller, and a
block costs them one multiplication and one comparison a k-mer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.text_arrays import SpanHasher, code_points, mix, point_codes, slices

K = 9
TUPLE = 2
FUNCTIONS = 64
BLOCK = 2048  # k-mers whose values under all functions are in memory at a time
_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)


def _smallest(kmers: np.ndarray) -> np.ndarray:
    """For each hash function the places of the ``TUPLE`` k-mers with the smallest values, or of all if there are fewer."""
    codes = (mix(kmers) >> np.uint64(32)).astype(np.uint32)
    best = np.full((FUNCTIONS, TUPLE), 2 ** 64 - 1, np.uint64)  # value, then place
    for start in range(0, len(codes), BLOCK):
        values = codes[start:start + BLOCK] * _FACTORS
        better = np.arange(FUNCTIONS)
        if start:
            better = np.flatnonzero(values.min(1) < best[:, -1] >> np.uint64(32))
            values = values[better]
        found, own = [best[better]], np.arange(len(better))
        for _ in range(min(TUPLE, values.shape[1])):
            place = values.argmin(1)
            found.append((values[own, place].astype(np.uint64) << np.uint64(32) | (place + start).astype(np.uint64))[:, None])
            values[own, place] = 2 ** 32 - 1
        best[better] = np.sort(np.hstack(found), axis=1)[:, :TUPLE]
    return (best[:, :len(codes)] & np.uint64(2 ** 32 - 1)).astype(np.int64)


def _signature(kmers: np.ndarray) -> np.ndarray:
    """16 bits for each hash function, from the hashes of a text's k-mers in text order."""
    bits = np.uint64(len(kmers).bit_length())
    sorted_ = np.sort((kmers << bits) | np.arange(len(kmers), dtype=np.uint64))
    same = np.flatnonzero((sorted_[1:] ^ sorted_[:-1]) >> bits == 0) + 1  # all but the first of their kind
    numbered = kmers
    if len(same):
        numbered, index = kmers.copy(), np.arange(len(same))
        run = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(same) > 1)), index, 0))
        place = (sorted_[same] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        numbered[place] += (index - run + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(FUNCTIONS, np.uint64)
    for own in np.sort(_smallest(numbered), axis=1).T:
        total = mix(total + numbered[own])
    return (total >> np.uint64(48)).astype(">u2")


def _fingerprints(column: pa.Array) -> Iterator[str]:
    for _, data, offsets in slices(column):
        points, rows = code_points(data, offsets)
        starts = np.arange(len(points))
        row_end = np.repeat(rows[1:], np.diff(rows))
        use = (starts + K <= row_end) | (starts == np.repeat(rows[:-1], np.diff(rows)))
        starts = starts[use]  # a text shorter than K is its one k-mer
        kmers = SpanHasher(point_codes(points))(starts, np.minimum(starts + K, row_end[use]))
        bounds = np.searchsorted(starts, rows)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield _signature(kmers[a:b]).tobytes().hex() if b > a else "0" * 4 * FUNCTIONS


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint for each text column: ``columns`` maps text columns to the new names.

    The text columns are dropped. Null and empty texts share one fingerprint of
    zeros; equal texts have equal fingerprints.
    """
    keep = [c for c in df.columns if c not in columns and c not in columns.values()]
    texts = df.select(*keep, *columns)
    schema = df.sparkSession.createDataFrame([], df.select(*keep).schema).selectExpr(
        "*", *(f"'' as `{name}`" for name in columns.values())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(list(_fingerprints(batch.column(len(keep) + k))), pa.string()) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], [*keep, *columns.values()])

    return texts.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of hash functions on which two fingerprints agree, 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1)),
                    lambda i: F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(FUNCTIONS))
