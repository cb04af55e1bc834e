import time
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airspark.llm.token_counts import _distinct_pieces, token_counts

from tests.llm.conftest import ODD_TEXTS


def expected(json, rows):
    tokenizer = Tokenizer.from_str(json)
    size = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    return sorted(((i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, size)), key=str)


def test_counts_equal_the_library(docs, tokenizer_json):
    json = tokenizer_json("byte_bpe_50k.json")
    rows = [*enumerate(ODD_TEXTS), (3, "a"), (3, "a"), (3, "another text"), (None, "no id"), (None, None)]
    for frequent in (1 << 18, 4, 0):  # all, some or no pre-tokens added up without the join
        got = token_counts(docs(rows), json, frequent=frequent).collect()
        assert sorted(map(tuple, got), key=str) == expected(json, rows)


def test_no_documents(docs, tokenizer_json):
    assert token_counts(docs([]), tokenizer_json("byte_bpe_50k.json")).collect() == []


def test_columns_with_clashing_names(docs, tokenizer_json):
    json = tokenizer_json("byte_bpe_50k.json")
    df = docs([(1, "one two")]).selectExpr("*", "'x' as piece", "1 as known", "2 as n")
    assert [tuple(r) for r in token_counts(df, json).collect()] == expected(json, [(1, "one two")])


@pytest.mark.parametrize("places", [1, 64, 1 << 21])
def test_uses_add_up_however_few_places_there_are(tokenizer_json, places):
    texts = ["a b a c", None, "b  a", "", " ".join(f"w{chr(97 + i % 26)}" for i in range(300))]
    run = _distinct_pieces(tokenizer_json("byte_bpe_50k.json"), places)
    found = Counter()
    for batch in run(pa.RecordBatch.from_arrays([pa.array([t], pa.string())], ["text"]) for t in texts * 2):
        for piece, uses in zip(*batch.to_pydict().values()):
            found[piece] += uses
    words = [f" w{chr(97 + i % 26)}" for i in range(1, 300)]
    assert found == Counter(2 * ["a", " b", " a", " c", "b", " ", " a", "wa", *words])


def test_a_text_costs_no_more_after_many_distinct_words(tokenizer_json):
    letters = "abcdefghijklmnopqrst"
    many = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters)
    many += " " + many.upper()
    marks = []

    def batches():
        for text in [many] + ["a few words"] * 40:
            marks.append(time.process_time())
            yield pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
        marks.append(time.process_time())

    list(_distinct_pieces(tokenizer_json("byte_bpe_50k.json"))(batches()))
    assert marks[-1] - marks[2] < 1
