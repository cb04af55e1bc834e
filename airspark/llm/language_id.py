"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.pretokens import LETTER, lower_points, point_classes
from airspark.llm.text_arrays import code_points, slices

#: Lengths of the n-grams, and bits of their hashes.
LENGTHS = (1, 2, 3, 4)
BITS = 15
#: Most training texts of one language; a longer list adds nothing to the counts' precision.
TRAINING_TEXTS = 5_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every hashed n-gram: one row for each language, one block for each length."""

    languages: list[str]
    log_probability: np.ndarray


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case code points with a space for all but letters, the rows' offsets, and letters by row."""
    points, rows = code_points(data, offsets)
    letter = point_classes()[points] == LETTER
    lower = lower_points()[points]
    points = np.where(letter, np.where(lower > 0, lower, points), np.uint32(32))
    count = np.concatenate(([0], np.cumsum(letter)))
    return points, rows, count[rows[1:]] - count[rows[:-1]]


def _buckets(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length the column of the n-gram that begins at each code point."""
    hashes = np.zeros(len(points), np.uint32)
    for k, length in enumerate(LENGTHS):
        size = max(len(points) - length + 1, 0)
        for step in range(LENGTHS[k - 1] if k else 0, length):
            hashes = hashes[:size] * np.uint32(0x01000193) + points[step:step + size] * np.uint32(0x9E3779B1)
        yield length, (hashes >> np.uint32(32 - BITS)).astype(np.int64) + (k << BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) rows to each language's n-gram counts in this task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for first, data, offsets in slices(batch.column(1)):
            points, rows, _ = _letters(data, offsets)
            langs = np.array(batch.column(0).slice(first, len(rows) - 1).to_pylist(), object)
            for lang in set(langs):
                own = np.repeat(langs == lang, np.diff(rows))
                counts = total.setdefault(lang, np.zeros(len(LENGTHS) << BITS, np.int64))
                for _, columns in _buckets(points[own]):
                    counts += np.bincount(columns, minlength=len(counts))
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])],
                                         ["lang", "gram", "uses"])


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``labelled``.

    Rows without either are passed over. A language with more than ``most``
    texts is learned from about that many, picked by a hash of the text.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(1.0)
    for lang, size in sizes.items():
        if size > most:
            share = F.when(F.col("lang") == lang, most / size).otherwise(share)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = (picked.mapInArrow(_count, "lang string, gram long, uses long")
              .groupBy("lang", "gram").agg(F.sum("uses").alias("uses")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(languages), len(LENGTHS) << BITS), 0.5)
    if languages:
        of = np.searchsorted(np.array(languages), np.array(counts["lang"].to_pylist()))
        table[of, counts["gram"].to_numpy()] += counts["uses"].to_numpy()
    blocks = table.reshape(len(languages), len(LENGTHS), 1 << BITS)
    return LanguageModel(languages, np.log(blocks / blocks.sum(2, keepdims=True)).reshape(table.shape).astype(np.float32))


def _score(model, position: int):
    """Batches of rows to the same rows with ``lang_pred`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = model.value.languages, model.value.log_probability
        for batch in batches:
            for first, data, offsets in slices(batch.column(position)):
                points, rows, letters = _letters(data, offsets)
                total = np.zeros((len(languages), len(rows) - 1))
                for length, columns in _buckets(points):
                    last = np.maximum(rows[1:] - length + 1, rows[:-1])
                    for own, scores in zip(total, table):
                        sums = np.concatenate(([0], np.cumsum(scores[columns], dtype=np.float64), np.zeros(length)))
                        own += (sums[last] - sums[rows[:-1]]) / len(LENGTHS) * (last > rows[:-1])
                best = total.argmax(0) if languages else np.zeros(len(letters), int)
                score = 1 / np.exp(total - total.max(0)).sum(0) if languages else np.zeros(len(letters))
                known = (letters > 0) & bool(languages)
                names = [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                part = batch.slice(first, len(letters))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                    [*part.schema.names, "lang_pred", "score"])

    return run


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the language's posterior probability.

    Only ``text`` is read, all of it. A text that is null or has no letter gets
    ``und`` and 0. Other columns pass through; ones named like the new columns
    are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("lang_pred", "score")
    schema = spark.createDataFrame([], documents.schema).selectExpr("*", "'' as lang_pred", "0d as score").schema
    return documents.mapInArrow(_score(spark.sparkContext.broadcast(model), documents.columns.index("text")), schema)
