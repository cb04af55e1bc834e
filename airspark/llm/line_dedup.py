"""Removal of passages that occur again elsewhere in the corpus.

Texts are cut into chunks at boundaries that only the lines themselves decide, so
a passage has the same chunks wherever it stands: a hash of each line makes it a
boundary, the more surely the more words it has, and every line of three words is
one. A chunk reaches from one boundary line to the next, both included. Chunks are
looked up in the whole corpus and compared by SHA-256.

Neighbouring chunks that follow one another in the same earlier place join up to a
passage. It is cut only where that earlier place stays untouched, so whatever goes
still stands somewhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.storage import join_small, stored, with_row_keys
from airspark.llm.text_arrays import SpanHasher, slices, words

#: Words that a repeated passage must have to be removed.
LEAST_WORDS = 30
#: Lines of so many words are always boundaries.
SURE_WORDS = 3
SOURCE = ["from_id", "from_text", "from_first", "from_last"]


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines begin (after the last comes the end of the data), and the rows' offsets in them."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(filled, np.flatnonzero(data[:-1] == 10) + 1 if len(data) else filled)
    return np.append(starts, len(data)), np.searchsorted(starts, offsets)


def _chunks(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, least: int) -> dict[str, np.ndarray]:
    """All chunks of a slice, and lines that are a passage by themselves.

    ``first`` and ``last`` number a row's boundary lines, ``before`` and
    ``after`` count the slice's words up to the chunk and up to its end. Blank
    lines between two others belong to their chunk.
    """
    lines, rows = _line_bounds(data, offsets)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    total = words(data, lines)[1]
    n_words, stop = np.diff(total), lines[1:].copy()
    stop[data[stop - 1] == 10] -= 1  # a line break doesn't tell the last line from others
    edges = np.flatnonzero(hasher(lines[:-1], stop) % np.uint64(SURE_WORDS) < n_words.astype(np.uint64))
    number = np.arange(len(edges)) - np.searchsorted(row[edges], row[edges])
    pairs, alone = np.flatnonzero(row[edges[:-1]] == row[edges[1:]]), np.flatnonzero(n_words[edges] >= least)
    first, last = np.append(pairs, alone), np.append(pairs + 1, alone)
    return {"row": row[edges[first]], "first": number[first], "last": number[last], "before": total[edges[first]],
            "after": total[edges[last] + 1], "start": lines[edges[first]], "end": stop[edges[last]]}


def _hashed_chunks(least: int):
    """(id_key, text_key, text) to one row for each chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, data, offsets in slices(batch.column(2)):
                hasher = SpanHasher(data.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
                found = _chunks(data, offsets, hasher, least)
                row, start, end = (found.pop(c) for c in ("row", "start", "end"))
                raw = data.tobytes()
                body = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())
                keys = batch.select([0, 1]).slice(top, len(offsets) - 1).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, *(pa.array(c.astype(np.int64)) for c in found.values()), pa.array(start - offsets[row]),
                     pa.array(end - start), pa.array(hasher(start, end).view(np.int64)), body],
                    ["id_key", "text_key", *found, "start", "size", "hash", "body"])

    return run


def _passages(chunks: DataFrame, least: int) -> DataFrame:
    """Those repeated chunks that join up to passages of ``least`` words with the same source."""
    same = ["id_key", "text_key", "from_id", "from_text", "shift"]
    order = Window.partitionBy(*same).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*same, "run")
    return (chunks.withColumn("shift", F.col("first") - F.col("from_first"))
            .withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order))
            .withColumn("words", F.max("after").over(whole) - F.min("before").over(whole))
            .where(F.col("words") >= least).drop("shift", "new", "run", "words"))


def _copies(keyed: DataFrame) -> DataFrame:
    """Keys of documents whose whole text an earlier one has, by SHA-256."""
    texts = stored(keyed.where(F.col("text").rlike(r"\S")).select(
        F.col("__id_key").alias("id_key"), F.col("__text_key").alias("text_key"), F.sha2("text", 256).alias("digest")), "digests")
    first = texts.groupBy("digest").agg(F.min("id_key").alias("least"), F.max("id_key").alias("most")).where("least < most")
    return join_small(texts, stored(first.select("digest", "least"), "repeated-texts"), ["digest"], "inner").where("id_key > least")


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and ``removed_bytes``.

    A passage is a run of lines with ``least_words`` or more. Of equal ones the
    first stays: that of the smallest document id, then the earliest in the
    document. A passage also stays where its first copy loses lines to yet
    another one. At either end of a passage, lines of one or two words may stay.

    A document that has the whole text of an earlier one ends up empty, however
    short it is. All other columns pass through; null and blank texts stay as
    they are. Rows that repeat both id and text count as one document; a null id
    comes after all others. A long text is read in one piece.
    """
    keyed = with_row_keys(documents)
    chunks = (keyed.where("text is not null").select("__id_key", "__text_key", "text").mapInArrow(
        _hashed_chunks(least_words), "id_key long, text_key long, first long, last long, before long, after long, "
                                     "start long, size long, hash long, body binary"))
    repeated = stored(chunks.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    # The short hash only narrows down what to compare; digests spare the shuffles the chunks themselves.
    again = stored(join_small(chunks, repeated, ["hash"], "inner", most=1_000_000).drop("hash")
                   .withColumn("body", F.unhex(F.sha2("body", 256))), "repeated-chunks")
    source = again.groupBy("body").agg(F.min(F.struct("id_key", "text_key", "first", "last")).alias("source"))
    # A chunk can't go for one that it overlaps, as in a run of equal lines.
    apart = ((F.col("id_key") != F.col("from_id")) | (F.col("text_key") != F.col("from_text")) | (F.col("first") > F.col("from_last")))
    matched = again.join(source, ["body"]).drop("body").select(
        "*", *(F.col("source")[i].alias(c) for i, c in zip(("id_key", "text_key", "first", "last"), SOURCE))).drop("source").where(apart)
    found = stored(_passages(matched, least_words), "repeated-passages")
    # Sources that may lose a line themselves don't count.
    line = F.explode(F.array_distinct(F.array("first", "last"))).alias("line")
    losing = found.select(F.col("id_key").alias("from_id"), F.col("text_key").alias("from_text"), line).distinct()
    ends = F.explode(F.array_distinct(F.array("from_first", "from_last"))).alias("line")
    broken = stored(found.select(*SOURCE).distinct().select("*", ends).join(losing, ["from_id", "from_text", "line"])
                    .select(*SOURCE).distinct(), "broken-sources")
    sure = _passages(join_small(found, broken, SOURCE, "left_anti"), least_words)
    cuts = (sure.select("id_key", "text_key", F.struct("start", "size").alias("cut"), F.lit(False).alias("copy"))
            .unionByName(_copies(keyed).select("id_key", "text_key", F.lit(True).alias("copy")), allowMissingColumns=True)
            .groupBy(F.col("id_key").alias("__id_key"), F.col("text_key").alias("__text_key"))
            .agg(F.sort_array(F.collect_set("cut")).alias("__cuts"), F.max("copy").alias("__copy")))
    # Cuts grow with the corpus, so they are never broadcast. Hashing them spares the texts a sort.
    marked = keyed.join(stored(cuts, "cuts").hint("shuffle_hash"), ["__id_key", "__text_key"], "left")
    # What stays lies between the cuts, which may overlap; the line break after a cut goes with it.
    count, raw = F.size("__cuts"), F.col("text").cast("binary")
    stop = lambda cut: cut["start"] + cut["size"] + 1
    parts = F.transform(F.sequence(F.lit(0), count), lambda i: F.substring(
        raw, (from_ := F.when(i == 0, 0).otherwise(stop(F.get("__cuts", i - 1))).cast("int")) + 1,
        F.greatest(F.when(i == count, F.octet_length("text")).otherwise(F.get("__cuts", i)["start"]).cast("int")
                   - from_, F.lit(0))).cast("string"))
    left = F.array_join(parts, "")
    # Blank lines around passages that went are nothing to keep a document for.
    text = F.when(F.col("__cuts").isNull(), F.col("text")).when(~F.col("__copy") & left.rlike(r"\S"), left).otherwise("")
    # In a select of its own, for a column made beside its namesake is mistaken for it inside lambda functions.
    cut = marked.withColumn("__left", text)
    removed = F.coalesce(F.octet_length("text") - F.octet_length("__left"), F.lit(0))
    return cut.withColumn("__removed", removed).select(
        *(F.col("__left").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns
          if c != "removed_bytes"), F.col("__removed").alias("removed_bytes"))
