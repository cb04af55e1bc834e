"""How many tokens each document has, without writing any ids.

Every distinct pre-token of the corpus meets the tokenizer once. Documents are
then joined to those counts by their pre-token frequencies. The frequent
pre-tokens (a table of bounded size) travel to the tasks, which add them up on
the spot; only the rare rest is shuffled, so no frequent word gathers in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.pretokens import Splitter, encode_pieces, strings, text_encoder
from airspark.llm.storage import stored
from airspark.llm.text_arrays import slices

#: Most pre-tokens whose counts are sent to every task (12 bytes each).
FREQUENT = 1 << 18
_FLUSH = 1 << 19


def _distinct_pieces(tokenizer_json: str, places: int = 1 << 21):
    """Arrow batches of texts to their distinct pre-tokens and uses, one row per task and pre-token or few more.

    A table of fixed size finds the row of a pre-token seen before, so a slice costs the same however many are
    known. Those that share a place push each other out and get another row when they return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(tokenizer_json)
        keys, at = np.zeros(places, np.uint64), np.zeros(places, np.int64)
        pieces, uses = [], np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                points, starts, ends, _, hasher, _ = splitter.split(data, offsets)
                hashes, first, counts = np.unique(hasher(starts, ends), return_index=True, return_counts=True)
                place = hashes & np.uint64(places - 1)
                new = keys[place] != hashes
                uses[at[place[~new]]] += counts[~new]
                keys[place[new]], at[place[new]] = hashes[new], len(uses) + np.arange(np.count_nonzero(new))
                pieces += strings(points, starts[first[new]], ends[first[new]])
                uses = np.append(uses, counts[new])
                if len(uses) > _FLUSH:
                    yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(uses)], ["piece", "uses"])
                    keys[:], pieces, uses = 0, [], np.zeros(0, np.int64)
        if pieces:
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(uses)], ["piece", "uses"])

    return run


def _count_pieces(tokenizer_json: str):
    """Distinct pre-tokens to their hash and number of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer, splitter = Tokenizer.from_str(tokenizer_json), Splitter(tokenizer_json)
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                pieces = batch.column(0).slice(first, len(offsets) - 1).to_pylist()
                _, counts = encode_pieces(tokenizer, pieces)
                _, starts, ends, _, hasher, _ = splitter.split(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hasher(starts, ends).view(np.int64)), pa.array(counts.astype(np.int32)),
                     batch.column(1).slice(first, len(pieces))], ["piece", "n", "uses"])

    return run


def _sum_frequent(tokenizer_json: str, frequent):
    """Documents to their tokens in frequent pre-tokens, with hashes and frequencies of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(tokenizer_json)
        known, known_counts = frequent.value
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                _, starts, ends, rows, hasher, left = splitter.split(data, offsets)
                n = len(offsets) - 1
                hashes, row = hasher(starts, ends), np.repeat(np.arange(n), np.diff(rows))
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                total = np.bincount(row[hit], weights=known_counts[place[hit]], minlength=n).astype(np.int64)
                for i in left:
                    text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
                    total[i] = len(text_encoder(tokenizer_json).tokenizer.encode(text, add_special_tokens=False).ids)
                rare, row = hashes[~hit], row[~hit]
                order = np.lexsort((rare, row))
                rare, row = rare[order], row[order]
                new = np.ones(len(rare), bool)
                new[1:] = (rare[1:] != rare[:-1]) | (row[1:] != row[:-1])
                at = np.flatnonzero(new)
                lists = np.searchsorted(row[at], np.arange(n + 1)).astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [pa.array(rare[at].view(np.int64)), pa.array(np.diff(np.append(at, len(rare))).astype(np.int32))],
                    ["piece", "times"])
                whole = np.zeros(n, np.uint64)
                np.add.at(whole, row[at], rare[at] * (np.diff(np.append(at, len(rare))).astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(offsets)), pa.array(total),
                     pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(pa.array(lists), entries)],
                    ["doc_id", "n_bytes", "known", "rest", "rare"])

    return run


def _frequent(pieces: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the most used pre-tokens, ``most`` at most: whole classes by powers of two of use."""
    classes = {r["power"]: r["n"] for r in pieces.groupBy(F.floor(F.log2("uses")).alias("power"))
               .agg(F.count("*").alias("n")).collect()}
    least, held = None, 0
    for power in sorted(classes, reverse=True):
        held += classes[power]
        if held > most:
            break
        least = power
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = pieces.where(F.floor(F.log2("uses")) >= least).select("piece", "n").toArrow()
    hashes = table["piece"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["n"].to_numpy().astype(np.int64)[order]


def token_counts(documents: DataFrame, tokenizer_json: str, limit: int = 512,
                 frequent: int = FREQUENT) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    tokenizers library; counts equal its ``encode`` without added special
    tokens. A null text counts as empty (0 tokens). Rows are kept as they are:
    repeated rows and null or repeated ids each give their own result row.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    pieces = stored(
        texts.select("text").mapInArrow(_distinct_pieces(tokenizer_json), "piece string, uses long")
        .groupBy("piece").agg(F.sum("uses").alias("uses"))
        .mapInArrow(_count_pieces(tokenizer_json), "piece long, n int, uses long"), "piece-counts")
    known = spark.sparkContext.broadcast(_frequent(pieces, frequent))
    split = texts.mapInArrow(
        _sum_frequent(tokenizer_json, known),
        "doc_id long, n_bytes long, known long, rest long, rare array<struct<piece: long, times: int>>")
    # Equal rows fall into one group; one entry of no uses for each row counts them.
    row = ["doc_id", "n_bytes", "known", "rest"]
    entries = split.select(*row, F.explode(F.concat(
        F.array(F.struct(F.col("rest").alias("piece"), F.lit(0).alias("times"))), "rare")).alias("e"))
    counted = (entries.select(*row, "e.piece", "e.times").join(pieces.select("piece", "n"), "piece", "left")
               .groupBy(*row).agg(F.sum(F.col("times") * F.coalesce("n", F.lit(0))).alias("more"),
                                  F.count(F.when(F.col("times") == 0, 1)).alias("rows")))
    tokens = F.col("known") + (F.col("more") / F.col("rows")).cast("long")
    return (counted.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit")))
