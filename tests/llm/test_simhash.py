import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from airspark.llm import simhash

from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def brute_force(rows, most):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return Counter((row[0], f"{p:016x}", least.get(g)) for row, p, g in zip(rows, prints, group))


def test_groups_equal_brute_force(docs):
    rng, rows = random.Random(4), [*enumerate(ODD_TEXTS, 5000), (7, "same"), (7, "same"), (None, "same"), (None, "alone")]
    for i in range(30):
        words = [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(rng.choice([3, 30, 200]))]
        for k in range(6):
            copy = list(words)
            for _ in range(k // 2):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((100 * i + k, " ".join(copy)))
    found = simhash.near_duplicate_groups(docs(rows))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert Counter(map(tuple, found.collect())) == brute_force(rows, 3)


@pytest.mark.parametrize("most,most_candidates", [(3, 1e9), (3, 0), (2, 1e9), (2, 0)])
def test_all_near_pairs_are_found(spark, most, most_candidates):
    """In quarters and in halves, among random, near and crowded fingerprints."""
    rng = random.Random(most)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}))
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ rng.getrandbits(9) for _ in range(200)}
    prints = [signed(p) for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {tuple(r) for r in simhash.near_pairs(table, most, most_candidates).collect()}
    values = np.array(prints)
    near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= most
    assert found == {(prints[i], prints[j]) for i, j in zip(*np.nonzero(near)) if prints[i] < prints[j]}


def test_budgets_have_least_cost():
    cost = np.random.default_rng(1).random((50, 4, 5))
    cost[:, :, 0] = 0
    found = simhash.budgets(cost)
    assert (found.sum(1) == 4).all()
    for own, costs in zip(found, cost):
        every = [sum(costs[p, u] for p, u in enumerate((a, b, c, 4 - a - b - c)))
                 for a in range(5) for b in range(5 - a) for c in range(5 - a - b)]
        assert np.isclose(costs[np.arange(4), own].sum(), min(every))


def test_no_documents(docs):
    assert simhash.near_duplicate_groups(docs([])).collect() == []
