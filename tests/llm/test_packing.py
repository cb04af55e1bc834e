import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from airspark.llm.packing import pack

from tests.llm.conftest import ODD_TEXTS


def check(pieces, rows, json, length):
    """Every id in exactly one piece, every sequence gapless from 0, all but the last full."""
    tokenizer = Tokenizer.from_str(json)
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
        own = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert len(own) == p["length"] > 0 and p["doc_tokens"] == len(ids[p["doc_id"]])
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == p["ids_crc32"]
    for doc, own in ids.items():
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            assert p["start"] == at
            at += p["length"]
        assert at == len(own)
    for number, own in by_sequence.items():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == length or number == max(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    return by_sequence


def test_every_id_once(docs, tokenizer_json):
    json = tokenizer_json("word_bpe_49k.json")
    rows = [(i, t, (None, "", "a", "b")[i % 4]) for i, t in enumerate(ODD_TEXTS)]
    check(pack(docs(rows).repartition(3), json, 64).collect(), rows, json, 64)


def test_sequences_hold_the_target_mixture(docs, tokenizer_json):
    json = tokenizer_json("word_bpe_49k.json")
    rows = [(i, "some words " * (1 + i % 50), "abcc"[i % 4]) for i in range(400)]
    for weights in (None, {"a": 0.25, "b": 0.75}):
        found = pack(docs(rows).repartition(5), json, 128, weights=weights).collect()
        sequences = check(found, rows, json, 128)
        share = defaultdict(int)
        for p in found:
            share[p["source"]] += p["length"]
        want = weights or {k: v / sum(share.values()) for k, v in share.items()}
        full = min(share[k] / v for k, v in want.items()) / 128  # until a source is used up
        for number in range(int(full) - 1):
            own = defaultdict(int)
            for p in sequences[number]:
                own[p["source"]] += p["length"]
            assert all(abs(own[k] - v * 128) <= 4 for k, v in want.items()), (number, dict(own))


def test_many_small_sources_and_no_documents(docs, tokenizer_json):
    json = tokenizer_json("word_bpe_49k.json")
    rows = [(i, "x y z", f"site{i}") for i in range(300)] + [(1000, "long " * 5000, "big")]
    check(pack(docs(rows), json, 16).collect(), rows, json, 16)
    assert pack(docs([]), json).collect() == []


def test_repeated_rows_are_packed_each_time(docs, tokenizer_json):
    found = pack(docs([(1, "a b"), (1, "a b"), (None, "c")]), tokenizer_json("word_bpe_49k.json")).collect()
    assert sum(p["length"] for p in found) == 8
