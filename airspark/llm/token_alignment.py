"""Which tokens of two tokenizers cover the same text, and which of them usually go together.

Both tokenizers cut a text into tokens whose bytes follow one another, so a
text has two ascending lists of byte offsets where tokens end. A galloping
search takes each end of the shorter list, doubles its steps through the longer
list until it has passed that end, and halves the last step to find it. All
else follows from the ranks found:

* Ends that both lists have cut the text into groups of tokens with equal bytes.
* The ranks of a token's start and end tell the tokens that overlap it.

Overlapping tokens are linked. In how many texts a pair of ids is linked is
counted over the corpus, and each text then adds up the counts of its links. The
most common pairs, a table of bounded size, go to all tasks for that; the
others, each of them in few texts, are joined by a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.pretokens import TextEncoder, ragged
from airspark.llm.storage import join_small, largest, stored
from airspark.llm.text_arrays import slices

#: Most pairs whose counts are sent to every task (17 bytes each).
FREQUENT = 1 << 18
#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    others = [b for b in range(256) if b not in PRINTED]
    byte = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        tokens[number] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each id of a sentence-piece vocabulary."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def gallop(shorter: list[int], longer: list[int]) -> list[int]:
    """For each value of ``shorter``, the place of the first one in ``longer`` that is not less.

    Both ascend without repeats, and no value exceeds the last of ``longer``.
    """
    ranks, at, last, here = [], 0, len(longer) - 1, longer[0] if longer else 0
    add = ranks.append
    for value in shorter:
        if here < value:
            stop, step = at, 1
            while longer[stop] < value:
                at, stop = stop + 1, min(stop + step, last)
                step *= 2
            if at < stop:
                at = bisect_left(longer, value, at, stop)
            here = longer[at]
        add(at)
        if here == value and at < last:  # the next value is greater
            at += 1
            here = longer[at]
    return ranks


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two lists of token ends over the same bytes.

    Returns the tokens of all overlapping pairs, as places in either list, and
    the number of tokens up to each group's end in either list.
    """
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    ranks = np.array(gallop(shorter.tolist(), longer.tolist()), np.int64)
    common = longer[ranks] == shorter
    # A token overlaps from the one in which it starts to the one in which it ends.
    first = np.concatenate(([0], (ranks + common)[:-1]))
    lengths = ranks - first + 1
    own, other = np.repeat(np.arange(len(shorter)), lengths), ragged(first, lengths)
    cut, other_cut = np.flatnonzero(common) + 1, ranks[common] + 1
    return (other, own, other_cut, cut) if swap else (own, other, cut, other_cut)


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = TextEncoder(tokenizer_json)
        self.encoder.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.tokens = byte_level_tokens(self.encoder.tokenizer), piece_tokens(self.pieces)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.most = max(len(t) for t in self.tokens)
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most)], object)

    def _groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """All groups as text: ids with commas, a bar between the tokenizers, semicolons between groups."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        place_a = np.arange(len(a)) + np.repeat(np.concatenate(([0], cut_b[:-1])), np.diff(cut_a, prepend=0))
        place_b = np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))
        a[cut_a - 1] += self.most
        b[cut_b - 1] += 2 * self.most
        both = np.empty(len(a) + len(b), np.int64)
        both[place_a], both[place_b] = a, b
        return "".join(self.written[both].tolist())[:-1]

    def align(self, text: bytes, a: np.ndarray, b: np.ndarray) -> tuple:
        """Numbers of tokens, groups and links, the groups' digest, and the distinct linked pairs with their uses."""
        # A byte-level tokenizer always gives back the bytes it got; the other one may change characters.
        if len(text) < 2 or b"".join(map(self.tokens[1].__getitem__, b.tolist())) != text:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        of_a, of_b, cut_a, cut_b = overlaps(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        pairs, times = np.unique(a[of_a].astype(np.int64) << 32 | b[of_b], return_counts=True)
        digest = sha256(self._groups(a, b, cut_a, cut_b).encode()).hexdigest()
        return len(a), len(b), len(cut_a), len(of_a), digest, pairs, times

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(doc_id, text with a space before it) to ``ALIGNED`` rows."""
        types = [pa.int64()] * 4 + [pa.string()]
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                ids, at = self.encoder.encode(data, offsets)
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                # This tokenizer adds the space itself.
                pieces = self.pieces.encode([text[1:].decode() for text in texts], num_threads=1)
                found = list(zip(*(self.align(text, ids[a:b], np.array(own, np.int64))
                                   for text, a, b, own in zip(texts, at[:-1], at[1:], pieces))))
                lists = np.concatenate(([0], np.cumsum([len(p) for p in found[5]]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(c, t) for c, t in zip(found, types)),
                     *(pa.ListArray.from_arrays(pa.array(lists), pa.array(np.concatenate(c).astype(t)))
                       for c, t in zip(found[5:], (np.int64, np.int32)))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for each Python process, which keeps the pre-tokens it knows from task to task."""
    return Aligner(tokenizer_json, piece_model)


def _aligned(tokenizer_json: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from aligner(tokenizer_json, piece_model).rows(batches)

    return run


def _sum_frequent(frequent):
    """Aligned rows to sums over their frequent pairs, and a list of the other pairs with their uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            rows, lists = batch.num_rows, batch.column(1)
            pairs, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(rows), lists.value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, rows), np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[place[hit]])
            np.add.at(sums[1], row[hit], times[hit] * n[place[hit]])
            rare = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], ["pair", "times"])
            at = np.searchsorted(row[~hit], np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(at), rare)],
                                             ["row", "n_best", "count_sum", "rare"])

    return run


def align_tokenizers(documents: DataFrame, tokenizer_json: str, piece_model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of a byte-level (a) and a sentence-piece (b) tokenizer overlap in each text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. Both tokenizers see the text with a space before it, and
    special tokens in it as plain text. A link's count is the number of rows in
    which its pair of ids is linked; ``count_sum`` adds the counts of a text's
    links, and ``n_best`` is how many have the highest count of their a id, ties
    included. The digest is over the groups as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that the tokens don't give back byte for byte,
    has zeros and an empty digest. Repeated rows and null ids each give a row.
    Other columns are not looked at. A text's tokens are in memory at once,
    about 100 bytes for each byte of a long text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text"))
    aligned = stored(texts.mapInArrow(_aligned(tokenizer_json, piece_model), ALIGNED)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))  # no more rows than the vocabulary has ids
    counts = stored(counts.withColumn("a", a).join(F.broadcast(most), "a")
                    .select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")), "pair-ranks")
    table = largest(counts, "n", frequent).sort_by("pair")
    known = documents.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))
    sums = stored(aligned.select("row", "pairs", "times").mapInArrow(
        _sum_frequent(known), "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"), "pair-sums")
    rest = (sums.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(counts, "pair")
            .select("row", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    total = stored(sums.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "link-sums")
    return join_small(aligned.drop("pairs", "times"), total, ["row"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
