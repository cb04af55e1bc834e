"""Phrases whose words stand together more often than apart, from suffixes sorted by a multikey quicksort.

Every word of a text begins a suffix, cut off after a few words or at the end of
its piece of text. All suffixes are dealt to tasks by ranges of their leading
words, so that equal ones meet; a very common word or phrase simply takes up
several ranges. Each task sorts pointers to its suffixes by a three-way quicksort
that looks at one word at a time. The part equal to the pivot holds all
occurrences of a phrase, so its size is the phrase's count, and only this part is
sorted by the next word. Parts with too few occurrences are left as they are.

Words are counted first. Common ones travel as small numbers, and where those
are all the words that can be part of a phrase, every other word ends a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.storage import join_small, largest, stored
from airspark.llm.text_arrays import SpanHasher, mix, slices

#: Words of the longest phrases.
DEPTH = 4
#: Characters that end a piece of text; words are whatever else spaces and tabs separate.
BREAKS = b".,;:!?\n\v\f\r"
#: Words that travel as small numbers, at most (16 bytes each in every task).
DICTIONARY = 1 << 19
#: Suffixes that a task sorts, on average.
SUFFIXES = 1 << 20
_SLICE = 1 << 21
#: Set in every key, so that no key is a small number.
_KEY = np.uint64(1 << 62)

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTERS = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_BREAK = np.isin(np.arange(256), list(BREAKS))
_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))


def _words(langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
    """Words of a slice of texts: rows, starts, ends, the numbers of their pieces, and keys that tell word and language."""
    from xxhash import xxh64_intdigest

    solid = np.concatenate(([False], _WORD[data], [False]))
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edges))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edges))
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.concatenate(([0], np.cumsum(_BREAK[data])))[starts] + row
    coded = langs.dictionary_encode()
    seeds = np.array([xxh64_intdigest(lang) for lang in coded.dictionary.to_pylist()], np.uint64)
    keys = mix(SpanHasher(_LETTERS[data])(starts, ends) + seeds[coded.indices.to_numpy()[row]]) >> np.uint64(1) | _KEY
    return row, starts, ends, piece, keys.view(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to ``key, lang, word, n``, a row for each distinct word of a slice."""
    for batch in batches:
        for first, data, offsets in slices(batch.column(1), _SLICE):
            langs = batch.column(0).slice(first, len(offsets) - 1)
            row, starts, ends, _, keys = _words(langs, data, offsets)
            keys, at, n = np.unique(keys, return_index=True, return_counts=True)
            text = _LOWER[data].tobytes()
            found = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys), langs.take(pa.array(row[at])), pa.array(found, pa.string()),
                                              pa.array(n)], ["key", "lang", "word", "n"])


def _suffixes(dictionary, complete: bool):
    """(lang, text) to ``w0, .., n``: suffixes of two words or more, zeros after their end, equal ones of a slice as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dictionary.value
        for batch in batches:
            for first, data, offsets in slices(batch.column(1), _SLICE):
                *_, piece, keys = _words(batch.column(0).slice(first, len(offsets) - 1), data, offsets)
                place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                hit = known[place] == keys if len(known) else np.zeros(len(keys), bool)
                codes = np.where(hit, place + 1, 0 if complete else keys)
                table = np.zeros((DEPTH, len(codes)), np.int64)
                table[0] = codes
                for depth in range(1, min(DEPTH, len(codes))):
                    inside = (piece[depth:] == piece[:-depth]) & (table[depth - 1, :-depth] != 0)
                    table[depth, :-depth] = np.where(inside, codes[depth:], 0)
                table = table[:, table[1] != 0]
                table = table[:, np.lexsort(table[::-1])]
                new = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(0))[:table.shape[1]])
                n = np.diff(np.append(new, table.shape[1])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, table[:, new]), pa.array(n)],
                                                 [*(f"w{i}" for i in range(DEPTH)), "n"])

    return run


def sort_phrases(table: np.ndarray, times: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Phrases of two words or more among suffixes ``table[word, suffix]``: a suffix that begins with it, its words, its count.

    Leaves out phrases of fewer than ``least`` occurrences, except those that
    begin the first or the last suffix in order: more of them may be elsewhere.
    """
    def edge(pick):
        rows, values = np.arange(table.shape[1]), []
        for words in table:
            values.append(pick(words[rows]))
            rows = rows[words[rows] == values[-1]]
        return values

    if not table.shape[1]:
        return []
    low, high, found = edge(np.min), edge(np.max), []
    parts = [(np.arange(table.shape[1]), 0, True, True)]
    while parts:
        rows, depth, at_low, at_high = parts.pop()
        words = table[depth, rows]
        pivot = words[len(words) // 2]
        bottom, top = low[depth], high[depth]
        for side, first, last in ((words < pivot, at_low and bottom < pivot, at_high and top < pivot),
                                  (words > pivot, at_low and bottom > pivot, at_high and top > pivot)):
            part = rows[side]
            if first or last or (len(part) and times[part].sum() >= least):
                parts.append((part, depth, first, last))
        if pivot == 0:
            continue
        same = rows[words == pivot]
        count, first, last = int(times[same].sum()), at_low and bottom == pivot, at_high and top == pivot
        if count >= least or first or last:
            if depth:
                found.append((int(same[0]), depth + 1, count))
            if depth + 1 < len(table):
                parts.append((same, depth + 1, first, last))
    return found


def _count_phrases(dictionary, least: int):
    """A task's suffixes to ``phrase, n``, a phrase being an array of word keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
        if not parts:
            return
        *table, times = np.concatenate(parts, 1)
        table, known = np.stack(table), dictionary.value
        found = sort_phrases(table, times, least)
        if found:
            at, size, n = np.array(found).T
            codes = np.concatenate([table[:k, i] for i, k in zip(at, size)])
            small = codes <= len(known)
            codes[small] = known[codes[small] - 1]
            lists = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(lists), pa.array(codes)), pa.array(n)],
                                             ["phrase", "n"])

    return run


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrase, a, l, r, score``: each phrase with its weakest cut in two, the earliest of equal ones."""
    cut = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("first"),
                     F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("rest"))
    both = (cut.join(counts.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
            .join(counts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000BD) div (cast(l as decimal(19, 0)) + r)")
    return (both.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def _within(phrases: DataFrame) -> DataFrame:
    """``phrase, longer``: the count of the most common longer phrase that holds each phrase of two words or more."""
    size = F.size("phrase")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("phrase", i, k))))
    return (phrases.where(size > 2).select(F.explode(spans).alias("phrase"), "a")
            .groupBy("phrase").agg(F.max("a").alias("longer")))


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000,
                 dictionary: int = DICTIONARY, suffixes: int = SUFFIXES) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. ``BREAKS`` cut texts into pieces, and spaces and tabs cut
    pieces into words. ``n`` counts a language's words, ``a`` the occurrences of
    a phrase of 2 to 4 words, at least ``least``. Cut in two, a phrase has parts of l and r
    occurrences and the score ``2,000,000 * a / (l + r)``, rounded down; its
    weakest cut counts, the earliest of equals. A phrase is left out if one that
    holds it has at least ``covered`` percent of its occurrences. Ranks go by
    score, then by ``a``, then by the phrase's bytes.

    A null language counts as ``und``, a null text as empty. Repeated rows count
    each time. Only ``lang`` and ``text`` are looked at. Words are told apart by
    62-bit hashes. The top list is per language; all phrases compete for it.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(texts.mapInArrow(_word_counts, "key long, lang string, word string, n long")
                   .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    common = words.where(F.col("n") >= least)
    chosen = largest(common.select("key", "n"), "n", dictionary)
    known = context.broadcast(np.sort(chosen["key"].to_numpy()))
    tasks = -(-(totals.agg(F.sum("n")).first()[0] or 0) // suffixes)
    columns = [f"w{i}" for i in range(DEPTH)]
    dealt = texts.mapInArrow(_suffixes(known, common.count() == len(chosen)),
                             ", ".join(f"{c} long" for c in columns) + ", n int").repartitionByRange(max(tasks, 1), *columns)
    phrases = stored(dealt.mapInArrow(_count_phrases(known, least), "phrase array<long>, n long")
                     .groupBy("phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrases")
    counts = phrases.select("phrase", F.col("a").alias("f")).union(common.select(F.array("key"), "n"))
    left = (_scored(phrases, counts).join(_within(phrases), "phrase", "left")
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer"))
    left = stored(left, "scored-phrases")
    spelled = (left.select("phrase", F.posexplode("phrase").alias("at", "key")).join(common.select("key", "lang", "word"), "key")
               .groupBy("phrase", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    named = left.join(spelled, "phrase").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each share of a language's phrases first, so that no task has to order them all.
    best = (named.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(256)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return join_small(ranked, totals, ["lang"]).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
