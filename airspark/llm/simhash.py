"""Near-duplicate groups by SimHash fingerprints, searched by the generalised pigeonhole principle.

A fingerprint has 64 bits; bit i tells whether most of a text's shingles have
bit i in their hashes. Two texts link if their fingerprints differ in few bits.

The search cuts fingerprints into parts and gives part i a budget u_i, with
``sum(u_i) = most + 1``. Two fingerprints that differ in at most ``most`` bits
then differ in fewer than u_i bits of some part i. So each fingerprint looks up
all values of part i within u_i - 1 bits, and what it finds there is verified.

* Bits that tend to go together share a part. Some values of such a part are
  very common and others rare, which leaves more to choose from.
* Each fingerprint has budgets of its own. Dynamic programming picks those with
  the fewest lookups and expected candidates, so a part whose value is common
  in the corpus gets no budget, and others get more.
* Parts are quarters of 16 bits. Once these would give too many candidates, as
  they do in a very large corpus, parts are halves of 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.components import components
from airspark.llm.storage import NO_ID, join_small, stored

WORDS, SEED = 3, 42
#: Shingles hashed at a time, whatever the length of the text.
BLOCK = 1 << 16
QUARTERS, WIDTH = 4, 16
#: Candidates of a fingerprint, on average, beyond which halves are searched instead of quarters.
MOST_CANDIDATES = 200
_ROWS = 1 << 18


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text: each bit is set if more than half of its shingles' hashes have it.

    Words are runs of anything but ASCII white space, A-Z as a-z. Every
    occurrence of a shingle counts; a text of fewer words is one shingle. A null
    text or one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(WORDS, len(words))
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    ends, starts = starts[size:] - 1, starts[:-size]
    bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])


def _bits(prints: np.ndarray) -> np.ndarray:
    """A row of 64 bits for each fingerprint."""
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints of a task have bits i and j both set, in 64 x 64 rows."""
    both = np.zeros((64, 64), np.int64)
    for batch in batches:
        bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
        both += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(64 * 64)), pa.array(both.ravel())], ["cell", "n"])


def bit_order(together: np.ndarray, n: int) -> np.ndarray:
    """The 64 bits in an order that puts correlated ones into the same quarter."""
    share = together / max(n, 1)
    alone = np.diag(share)
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-12))
    likeness = np.abs((share - np.outer(alone, alone)) / np.outer(spread, spread))
    np.fill_diagonal(likeness, 0)
    left, order = list(range(64)), []
    while left:
        part = [max(left, key=lambda bit: likeness[bit, left].sum())]
        left.remove(part[0])
        while len(part) < WIDTH:
            part.append(max(left, key=lambda bit: likeness[bit, part].sum()))
            left.remove(part[-1])
        order += part
    return np.array(order)


def quarters(prints: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The four 16-bit parts of each fingerprint, after its bits are put in order."""
    packed = np.packbits(_bits(prints)[:, order], axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u2").astype(np.int64)


def _quarter_values(order: np.ndarray):
    """Fingerprints to a row for each quarter's value: ``value``, which also tells the quarter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = quarters(batch.column(0).to_numpy(), order) + (np.arange(QUARTERS) << WIDTH)
            yield pa.RecordBatch.from_arrays([pa.array(values.ravel())], ["value"])

    return run


def near_counts(counts: np.ndarray, most: int) -> np.ndarray:
    """``[quarter, value, d]``: how many fingerprints lie exactly d bits from a value, from those that have each value."""
    near = np.zeros((*counts.shape, most + 1))
    near[:, :, 0] = counts
    values = np.arange(1 << WIDTH)
    for bit in range(WIDTH):
        flipped = near[:, values ^ (1 << bit)]
        near[:, :, 1:] += flipped[:, :, :-1]
    return near


def budgets(cost: np.ndarray) -> np.ndarray:
    """``[n, parts]`` budgets of least total ``cost[n, part, budget]`` that add up to the largest budget."""
    n, parts, sizes = cost.shape
    best, chosen = np.full((n, sizes), np.inf), np.zeros((parts, n, sizes), np.int64)
    best[:, 0] = 0
    for part in range(parts):
        total = np.full((n, sizes), np.inf)
        for own in range(sizes):
            for before in range(sizes - own):
                tried = best[:, before] + cost[:, part, own]
                better = tried < total[:, before + own]
                total[better, before + own] = tried[better]
                chosen[part, better, before + own] = own
        best = total
    left, out = np.full(n, sizes - 1), np.zeros((n, parts), np.int64)
    for part in reversed(range(parts)):
        out[:, part] = chosen[part, np.arange(n), left]
        left -= out[:, part]
    return out


def flips(width: int, bits: int) -> np.ndarray:
    """All masks of ``width`` bits with at most ``bits`` set, those with fewer first."""
    return np.array([sum(1 << b for b in some) for k in range(bits + 1) for some in combinations(range(width), k)], np.int64)


class Parts:
    """The parts of fingerprints in one layout, and what looking them up costs."""

    def __init__(self, order: np.ndarray, near: np.ndarray, n: int, halves: bool):
        self.order, self.near, self.n, self.halves = order, near, max(n, 1), halves
        self.most, self.width = near.shape[2] - 1, WIDTH * (1 + halves)
        self.masks = [flips(self.width, k) for k in range(self.most + 1)]

    def values(self, prints: np.ndarray) -> np.ndarray:
        found = quarters(prints, self.order)
        return found[:, 0::2] | found[:, 1::2] << WIDTH if self.halves else found

    def candidates(self, prints: np.ndarray) -> np.ndarray:
        """``[n, part, d]``: fingerprints expected within d bits of each part."""
        found = quarters(prints, self.order)
        near = np.stack([self.near[q, found[:, q]] for q in range(QUARTERS)], 1)
        if self.halves:  # quarters count as independent here
            near = np.stack([sum(near[:, 0::2, i] * near[:, 1::2, d - i] for i in range(d + 1)) / self.n
                             for d in range(self.most + 1)], 2)
        return near.cumsum(2)

    def budgets(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each fingerprint's budgets, and the candidates expected from them."""
        found = self.candidates(prints)
        cost = np.zeros((*found.shape[:2], self.most + 2))
        cost[:, :, 1:] = found + [len(m) for m in self.masks]
        own = budgets(cost)
        found = np.concatenate((np.zeros((*found.shape[:2], 1)), found), 2)
        return own, np.take_along_axis(found, own[:, :, None], 2).sum((1, 2))

    def expected(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(self.budgets(batch.column(0).to_numpy())[1].sum() for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([float(total)])], ["candidates"])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints to ``part, value, other``: where each can be found."""
        for batch in batches:
            prints = batch.column(0).to_numpy()
            values = self.values(prints)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(values.shape[1], dtype=np.int32), len(prints))), pa.array(values.ravel()),
                 pa.array(np.repeat(prints, values.shape[1]))], ["part", "value", "other"])

    def lookups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints to ``part, value, print``: where each has to look."""
        for batch in batches:
            prints = batch.column(0).to_numpy()
            values, own = self.values(prints), self.budgets(prints)[0]
            for part in range(values.shape[1]):
                for budget in range(1, self.most + 2):
                    rows, masks = np.flatnonzero(own[:, part] == budget), self.masks[budget - 1]
                    step = max(_ROWS // len(masks), 1)
                    for at in range(0, len(rows), step):
                        some = rows[at:at + step]
                        found = (values[some, part][:, None] ^ masks).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), part, np.int32)), pa.array(found),
                             pa.array(np.repeat(prints[some], len(masks)))], ["part", "value", "print"])


def near_pairs(prints: DataFrame, most: int = 3, most_candidates: float = MOST_CANDIDATES) -> DataFrame:
    """``a, b`` pairs of the distinct fingerprints in column ``print`` that differ in at most ``most`` bits.

    ``prints`` should be a stored table, for it is read several times. What
    reaches the driver is of fixed size: 64 x 64 counts of bits, and one count
    for each of the values of 16 bits. A pair may come more than once.
    """
    prints = prints.select("print")
    together = np.zeros(64 * 64, np.int64)
    for cell, n in prints.mapInArrow(_together, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        together[cell] = n
    n = prints.count()
    order = bit_order(together.reshape(64, 64), n)
    found = (prints.mapInArrow(_quarter_values(order), "value long").groupBy("value").count()).toArrow()
    counts = np.zeros(QUARTERS << WIDTH)
    counts[found["value"].to_numpy()] = found["count"].to_numpy()
    near = near_counts(counts.reshape(QUARTERS, 1 << WIDTH), most)
    parts = Parts(order, near, n, halves=False)
    expected = prints.mapInArrow(parts.expected, "candidates double").agg(F.sum("candidates")).first()[0] or 0
    if expected > most_candidates * n:
        parts = Parts(order, near, n, halves=True)
    entries = prints.mapInArrow(parts.entries, "part int, value long, other long")
    return (prints.mapInArrow(parts.lookups, "part int, value long, print long").join(entries, ["part", "value"])
            # Each of two near fingerprints finds the other, so one direction is enough.
            .where((F.col("print") < F.col("other"))
                   & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= most))
            .select(F.col("print").alias("a"), F.col("other").alias("b")))


def near_duplicate_groups(documents: DataFrame, most: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    id that links lead to, the document's own included; texts link when their
    fingerprints differ in at most ``most`` bits. Null texts and texts without
    words have fingerprint 0, which links like any other. Repeated rows each
    give a row. A row with a null id links like others; ``component_id`` is null
    only if no row of its group has an id. Other columns are not looked at, and
    a long text is hashed in blocks.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    rows = stored(texts.mapInArrow(_fingerprints, "id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    linked = components(stored(near_pairs(prints, most), "near-fingerprints")).select(F.col("node").alias("print"), "component")
    grouped = linked.join(prints, "print")
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    # Only fingerprints that have company need to be looked up: a lone document is its own group.
    named = stored(grouped.join(least, "component").select("print", "least").union(
        prints.where("copies > 1").join(linked, "print", "left_anti").select("print", "first")), "fingerprint-groups")
    known = lambda c: F.when(c != NO_ID, c)
    return join_small(rows, named, ["print"]).select(
        known(F.col("id")).alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        known(F.coalesce("least", "id")).alias("component_id"))
