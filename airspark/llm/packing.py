"""Packing documents into full training sequences that all hold the same mixture of sources.

Each source is a queue of its documents' tokens. In every round a source earns
credit for its share of one window and sends as many tokens as its credit
covers; the fraction of a token that is left over carries into later rounds,
however many tasks hold the queue (deficit round-robin). What a source has sent
after any number of rounds is therefore plain arithmetic on its total, so each
task places its own documents: no token is shuffled, and no task waits for another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.pretokens import text_encoder
from airspark.llm.storage import join_small, stored
from airspark.llm.text_arrays import slices


def _encode(tokenizer_json: str, end_id: int):
    """Documents to their ids (32-bit, little-endian).

    ``line`` numbers the sources that a task meets, ``within`` counts the tokens
    of the same source that the task has met before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, lines, met = text_encoder(tokenizer_json), TaskContext.get().partitionId(), {}, []
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                n = len(offsets) - 1
                ids, rows = encoder.encode(data, offsets)
                ids = np.insert(ids, rows[1:], end_id).astype("<u4")
                rows = rows + np.arange(n + 1)
                sizes, source = np.diff(rows), batch.column(1).slice(first, n)
                line = np.array([lines.setdefault(x, len(lines)) for x in source.to_pylist()], np.int32)
                met += [0] * (len(lines) - len(met))
                within = np.zeros(n, np.int64)
                for k in np.unique(line):
                    own = line == k
                    within[own] = met[k] + np.cumsum(sizes[own]) - sizes[own]
                    met[k] += int(sizes[own].sum())
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer((rows * 4).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), source, raw.cast(pa.binary()), pa.array(sizes),
                     pa.array(np.full(n, block, np.int32)), pa.array(line), pa.array(within)],
                    ["doc_id", "source", "ids", "doc_tokens", "block", "line", "within"])

    return run


class Rounds:
    """How many tokens each queue has sent after any number of rounds."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, window: int):
        self.totals, self.credit = totals, shares / shares.sum() * window

    def sent(self, queue, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(self.totals[queue], np.floor(rounds * self.credit[queue]).astype(np.int64))

    def round_of(self, queue: int, token: np.ndarray) -> np.ndarray:
        """The round that sends the queue's token of this number."""
        rounds = np.maximum(np.floor(token / self.credit[queue]).astype(np.int64) - 1, 0)
        while (late := np.floor((rounds + 1) * self.credit[queue]) <= token).any():
            rounds += late
        return rounds

    def position(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Where the queue's tokens of each round begin in the stream of all queues."""
        total = np.zeros(len(rounds), np.int64)
        for other in range(len(self.totals)):
            total += self.sent(other, rounds + (other < queue))
        return total


def _place(queues: list[tuple[Rounds, int, int]], length: int):
    """Documents with their queue and first token's number in it to their pieces.

    ``queues`` has each queue's rounds, its index in them and where they begin.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, out = batch.column("ids"), []
            queue, first, tokens = (batch.column(c).to_numpy(zero_copy_only=False)
                                    for c in ("queue", "first", "doc_tokens"))
            for q in np.unique(queue):
                rounds, index, base = queues[q]
                rows = np.flatnonzero(queue == q)
                begin = rounds.round_of(index, first[rows])
                count = rounds.round_of(index, first[rows] + tokens[rows] - 1) - begin + 1
                row = np.repeat(rows, count)
                own = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - begin, count)
                sent = rounds.sent(index, own)
                start = np.maximum(sent, first[row])
                stop = np.minimum(rounds.sent(index, own + 1), first[row] + tokens[row])
                use = stop > start
                row, own, start, stop, sent = (x[use] for x in (row, own, start, stop, sent))
                out.append((row, start - first[row], stop - start, base + rounds.position(index, own) + start - sent))
            row, start, size, at = (np.concatenate(x) for x in zip(*out))
            while (over := at % length + size > length).any():  # a piece that passes the end of its sequence
                room = length - at[over] % length
                row, start = np.append(row, row[over]), np.append(start, start[over] + room)
                rest, size[over] = size[over] - room, room
                size, at = np.append(size, rest), np.append(at, at[over] + room)
            bounds = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1, ids.offset * 4)
            raw, begin = memoryview(ids.buffers()[2]), bounds[row] + 4 * start
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * size).tolist())]
            document = batch.select(["doc_id", "source", "doc_tokens"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [document.column(0), document.column(1), pa.array(start), pa.array(size), pa.array(sums, pa.int64()),
                 document.column(2), pa.array(at // length), pa.array(at % length)],
                ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return run


def pack(documents: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1,
         weights: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: ``doc_id, source, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its text's ids without special tokens, then ``end_id``; a null
    text is an empty one. ``weights`` gives the sources' target shares of every
    sequence; sources that it doesn't name follow after all others. Without it
    each source has its share of all tokens, so that all last to the end. A null
    source is a source of its own. Those too small for one token in a sequence
    share one queue, which bounds the number of queues by ``length``. Every
    sequence but the last is full. Repeated rows are packed each time.
    """
    encoded = stored(documents.select("doc_id", "source", "text").mapInArrow(
        _encode(tokenizer_json, end_id),
        "doc_id long, source string, ids binary, doc_tokens long, block int, line int, within long"), "token-ids")
    blocks = stored(encoded.groupBy("block", "line").agg(
        F.first("source").alias("source"), F.sum("doc_tokens").alias("tokens")), "source-blocks")
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    large = sorted(sources.where((F.col("tokens") * length >= total) | F.col("source").isin(list(weights or {})))
                   .select("source", "tokens").collect(), key=lambda r: (r["source"] is not None, r["source"]))
    names = [r["source"] for r in large]
    totals = np.array([*(r["tokens"] for r in large), total - sum(r["tokens"] for r in large)], np.int64)
    named = np.array([weights is not None and weights.get(x, 0) > 0 for x in names] + [False])
    queues: list = [None] * len(totals)
    for own, base in ((named, 0), (~named, int(totals[named].sum()))):
        shares = [weights[names[i]] if own is named else totals[i] for i in np.flatnonzero(own)]
        if sum(shares):
            rounds = Rounds(totals[own], np.maximum(np.array(shares, float), 1e-9), length)
            for index, i in enumerate(np.flatnonzero(own)):
                queues[i] = (rounds, index, base)
    queue = F.lit(len(large))
    for i, name in enumerate(names):
        queue = F.when(F.col("source").eqNullSafe(F.lit(name)), i).otherwise(queue)
    # Each task's documents follow their queue's tokens of earlier tasks.
    earlier = Window.partitionBy("queue").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(blocks.withColumn("queue", queue).select(
        "block", "line", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")), "queue-blocks")
    return (join_small(encoded, bases, ["block", "line"])
            .select("doc_id", "source", "ids", "doc_tokens", "queue", (F.col("base") + F.col("within")).alias("first"))
            .mapInArrow(_place(queues, length),
                        "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
                        "sequence_id long, offset long"))
