"""Pre-tokens of whole batches of texts, and the ids of their pieces.

A byte-pair tokenizer first splits a text into pre-tokens (roughly words) and
then encodes each on its own. Both splits used here are found with array
operations over all code points of a slice. The tokenizer library itself
encodes each distinct pre-token, and it takes over whole texts that hold
anything where array rules could differ from it: special tokens, code points
unassigned in this Python's Unicode tables and, for the lower-casing
tokenizer, characters that normalisation may join or change.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np

from airspark.llm.text_arrays import SpanHasher, code_points, point_codes

LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
#: English contractions that both tokenizers split off.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def point_classes() -> np.ndarray:
    """The class of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    classes = np.array([UNKNOWN if (kind := unicodedata.category(chr(c))) == "Cn"
                        else first.get(kind[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes


@lru_cache(maxsize=1)
def lower_points() -> np.ndarray:
    """Lower case of every code point; 0 where case or normalisation needs the context."""
    lower = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(1, sys.maxunicode + 1):
        char = chr(c)
        small = char.lower()
        if (len(small) == 1 and char != "Σ" and not 0x1100 <= c < 0x1200
                and unicodedata.category(char)[0] != "M" and unicodedata.is_normalized("NFC", char)):
            lower[c] = ord(small)
    return lower


def _contractions(points, first, row_end):
    """Split ``first`` (where pre-tokens start) at contractions that begin a pre-token."""
    at = np.flatnonzero((points == ord("'")) & first)
    after = np.append(points, [0, 0, 0])
    for ending in ENDINGS:
        size = len(ending) + 1
        hit = at[at + size <= row_end[at]]
        for k, char in enumerate(ending, 1):
            hit = hit[after[hit + k] == ord(char)]
        first[hit + 1] = False
        inside = hit[hit + size < row_end[hit]]
        first[inside + size] = True


class Splitter:
    """Splits texts as a tokenizer's own rules do, for the two kinds of byte-pair files.

    ``lower_case`` tells them apart: one kind lower-cases and drops white
    space, the other keeps every character and joins a space to the next word.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.lower_case = spec["normalizer"] is not None
        self.specials = [t["content"].encode() for t in spec["added_tokens"]]

    def split(self, data: np.ndarray, offsets: np.ndarray):
        """Pre-tokens of one slice: code points, starts, ends, the rows' offsets in
        them, a hasher of spans, and the rows left to the library (they have no pre-tokens here)."""
        points, rows = code_points(data, offsets)
        classes = point_classes()[points]
        odd = classes == UNKNOWN
        if self.lower_case:
            points = lower_points()[points]
            odd |= points == 0
        left = set(np.searchsorted(rows, np.flatnonzero(odd), "right") - 1)
        raw = data.tobytes()
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                left.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = raw.find(special, at + 1)
        row_end = np.repeat(rows[1:], np.diff(rows))
        first = np.ones(len(points), bool)
        first[1:] = classes[1:] != classes[:-1]
        begins = rows[:-1][np.diff(rows) > 0]
        first[begins] = True
        if self.lower_case:
            first |= classes == NUMBER
        else:
            # White space before a word: its last character stands alone, or joins the word if a space.
            last = np.flatnonzero((classes[:-1] == SPACE) & (classes[1:] != SPACE)
                                  & (row_end[:-1] > np.arange(1, len(points)))) if len(points) else np.zeros(0, int)
            first[last] = True
            first[last[points[last] == 32] + 1] = False
        _contractions(points, first, row_end)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(points))[:len(starts)]
        keep = np.ones(len(starts), bool)
        if self.lower_case:
            keep &= classes[starts] != SPACE
        left = np.array(sorted(left), np.int64)
        if len(left):
            keep &= ~np.isin(np.searchsorted(rows, starts, "right") - 1, left)
        starts, ends = starts[keep], ends[keep]
        return points, starts, ends, np.searchsorted(starts, rows), SpanHasher(point_codes(points)), left


def strings(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The spans as Python strings."""
    text = points.tobytes().decode("utf-32-le")
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def encode_pieces(tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many distinct pre-tokens, one after another, and how many each has.

    The pre-tokens go through the library as one text with line breaks between
    them, which costs a fraction of a call for each; white space goes by itself.
    """
    blank = [i for i, p in enumerate(pieces) if p.isspace()]
    dense = [i for i, p in enumerate(pieces) if not p.isspace()]
    found = tokenizer.encode("\n".join(pieces[i] for i in dense), add_special_tokens=False)
    ids, of = np.array(found.ids, np.uint32), np.array(found.word_ids, np.int64)
    if tokenizer.normalizer is None and len(dense):  # there each line break is a pre-token too
        ids, of = ids[of % 2 == 0], of[of % 2 == 0] // 2
    counts = np.zeros(len(pieces), np.int64)
    counts[dense] = np.bincount(of, minlength=len(dense))[:len(dense)] if len(dense) else 0
    if not blank:
        return ids, counts
    alone = {i: np.array(tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32) for i in blank}
    for i, own in alone.items():
        counts[i] = len(own)
    out = np.empty(counts.sum(), np.uint32)
    place = np.cumsum(counts) - counts
    from_blank = np.zeros(len(out), bool)
    for i, own in alone.items():
        out[place[i]:place[i] + len(own)] = own
        from_blank[place[i]:place[i] + len(own)] = True
    out[~from_blank] = ids
    return out, counts


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of runs ``[start, start + length)``, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class TextEncoder:
    """Ids of whole texts.

    A table of fixed size remembers the ids of pre-tokens, so that frequent
    ones meet the tokenizer once; those that share a place push each other out.
    """

    def __init__(self, tokenizer_json: str, places: int = 1 << 21):
        from tokenizers import Tokenizer

        self.tokenizer, self.splitter = Tokenizer.from_str(tokenizer_json), Splitter(tokenizer_json)
        self.keys, self.at = np.zeros(places, np.uint64), np.zeros(places, np.int64)
        self.counts, self.ids, self.used = np.zeros(places, np.int64), np.zeros(4 * places, np.uint32), 0

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Store the pieces' ids; where each one's begin, and how many there are."""
        ids, counts = encode_pieces(self.tokenizer, pieces)
        if self.used + len(ids) > len(self.ids):
            self.keys[:], self.used = 0, 0
            self.ids = np.zeros(max(len(self.ids), len(ids)), np.uint32)
        at = self.used + np.cumsum(counts) - counts
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return at, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the n + 1 offsets of the texts' ids."""
        points, starts, ends, rows, hasher, left = self.splitter.split(data, offsets)
        hashes = hasher(starts, ends)
        for attempt in range(2):
            place = hashes & np.uint64(len(self.keys) - 1)
            missing = np.flatnonzero(self.keys[place] != hashes)
            at, counts, before = self.at[place], self.counts[place], self.used
            if len(missing):
                new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
                first = missing[first]
                new_at, new_counts = self._learn(strings(points, starts[first], ends[first]))
                at[missing], counts[missing] = new_at[which], new_counts[which]
                place = new & np.uint64(len(self.keys) - 1)
                self.keys[place], self.at[place], self.counts[place] = new, new_at, new_counts
            if self.used >= before:  # else the table was emptied meanwhile, with ids that this slice needs
                break
        ids = self.ids[ragged(at, counts)]
        out = np.concatenate(([0], np.cumsum(counts)))[rows]
        if not len(left):
            return ids, out
        parts = [ids[a:b] for a, b in zip(out[:-1], out[1:])]
        for i in left:
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each Python process and tokenizer."""
    return TextEncoder(tokenizer_json)
