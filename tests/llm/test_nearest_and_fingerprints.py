import numpy as np
from pyspark.sql import functions as F

from airspark.llm.order_minhash import _signature, fingerprints, likeness
from airspark.llm.vantage_trees import search

from tests.llm.conftest import ODD_TEXTS


def nearest(vectors, query, k):
    usable = {i: v for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    if query not in usable:
        return []
    distance = [(float(np.sqrt(((np.array(usable[query]) - v) ** 2).sum())), i) for i, v in usable.items() if i != query]
    return [i for _, i in sorted(distance)[:k]]


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5)]) for i in range(600)]  # many ties and repeated vectors
    rows += [(600, None), (610, [0.0] * 5), (620, [1.0, None, 0.0, 0.0, 0.0]), (630, [float("nan")] * 5), (640, [float("inf")] * 5)]
    df = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<float>")
    found = search(df, df.where("vec_id % 10 = 0"), k=7, shard_rows=250, block_rows=25).orderBy("query_id", "rank").collect()
    for query in range(0, 650, 10):
        assert [r["vec_id"] for r in found if r["query_id"] == query] == nearest(rows, query, 7)


def test_relaxed_search_finds_most(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8) + 4 * (i % 9)]) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(df, df.where("vec_id % 100 = 0"), relax=1.5, shard_rows=1000).collect()
    hits = sum(r["vec_id"] in nearest(rows, r["query_id"], 10) for r in found)
    assert len(found) == 300 and hits >= 270
    assert search(df.limit(0), df.limit(0)).collect() == [] and search(df.limit(1), df.limit(1)).collect() == []


def test_fingerprints_follow_edits_and_order(docs):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(400)]
    text, edited = " ".join(words), " ".join(words[:10] + ["new"] + words[11:])
    moved, other = " ".join(words[200:] + words[:200]), "".join(rng.choice(list("abcdefghij "), 2800))
    df = docs([(1, text), (2, edited), (3, moved), (4, other), *enumerate(ODD_TEXTS, 10), (None, text)])
    got = fingerprints(df, {"text": "print"}).select("doc_id", "print").collect()
    prints = {r["doc_id"]: r["print"] for r in got}
    near = {i: df.select(likeness(F.lit(prints[1]), F.lit(prints[i]))).first()[0] for i in (None, 1, 2, 3, 4)}
    assert near[None] == near[1] == 1 and near[2] > 0.8 > near[3] > near[4] and near[4] < 0.1
    assert prints[10] == prints[11] and prints[19] == prints[20] and prints[13] != prints[12]


def test_long_texts_are_told_by_all_their_kmers():
    rng, same = np.random.default_rng(3), []
    for _ in range(100):
        kmers = rng.integers(0, 2 ** 64, 4000, np.uint64)
        edited = kmers.copy()
        edited[rng.choice(4000, 80, replace=False)] = rng.integers(0, 2 ** 64, 80, np.uint64)
        same.append((_signature(kmers) == _signature(edited)).mean())
    # A function agrees if the smallest two of all 4,080 k-mers are among the 3,920 common ones: odds of 0.92.
    assert 0.91 < np.mean(same) < 0.95 and np.std(same) < 0.045
