import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airspark.llm import token_alignment

from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def brute_force(rows, tokenizer_json, piece_model):
    """Every pair of tokens of a text is compared."""
    aligner = token_alignment.Aligner(tokenizer_json, piece_model)
    found, corpus = [], Counter()
    for doc_id, text in rows:
        ids, parts, links = ([], []), [], []
        if text:
            whole = (" " + text).encode()
            ids = aligner.encoder.tokenizer.encode(" " + text, add_special_tokens=False).ids, aligner.pieces.encode(text)
            tokens = [[t[i] for i in own] for t, own in zip(aligner.tokens, ids)]
            if any(b"".join(t) != whole for t in tokens):
                ids = [], []
        if ids[0]:
            ends = [np.cumsum([len(t) for t in own]).tolist() for own in tokens]
            starts = [[0, *e[:-1]] for e in ends]
            links = [(a, b) for a, s, e in zip(ids[0], starts[0], ends[0]) for b, t, f in zip(ids[1], starts[1], ends[1])
                     if s < f and t < e]
            last = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                parts.append("|".join(",".join(str(i) for i, e in zip(own, end) if last < e <= cut) for own, end in zip(ids, ends)))
                last = cut
        corpus.update(set(links))
        found.append((doc_id, len(ids[0]), len(ids[1]), len(parts), links, sha256(";".join(parts).encode()).hexdigest() if parts else ""))
    best = {}
    for (a, _), n in corpus.items():
        best[a] = max(n, best.get(a, 0))
    return Counter((*row, len(links), sum(corpus[x] == best[x[0]] for x in links), sum(corpus[x] for x in links), digest)
                   for *row, links, digest in found)


@pytest.mark.parametrize("frequent", [1 << 18, 40, 0])
def test_rows_equal_brute_force(docs, tokenizer_json, piece_model, frequent):
    odd = [t if t is None or len(t) < 999 else "word " * 300 for t in ODD_TEXTS]
    rows = [*enumerate([*odd, "▁ is no space", "<0x41><unk></s> <s>", "\x00 control\x7f", "tokenisation of unfathomable words",
                        "a  b   c\td\r\n", "naïve façade 12345.678", "the same words", "the same words again"]), (4, "the same"), (4, "the same"),
            (None, "the same")]
    content = tokenizer_json("byte_bpe_50k.json")
    found = token_alignment.align_tokenizers(docs(rows), content, piece_model, frequent)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, content, piece_model)


@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)))
def test_galloping_finds_each_place(shorter, longer):
    shorter, longer = sorted(shorter | {300}), sorted(longer | {300})
    assert token_alignment.gallop(shorter, longer) == np.searchsorted(longer, shorter).tolist()


def test_no_documents(docs, tokenizer_json, piece_model):
    assert token_alignment.align_tokenizers(docs([]), tokenizer_json("byte_bpe_50k.json"), piece_model).collect() == []
