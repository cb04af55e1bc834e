import random
from collections import Counter

import pytest

from airspark.llm import set_join
from airspark.llm.set_join import keep_one_of_each, similar_groups

from tests.llm.conftest import ODD_TEXTS


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size
                    else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def made_up_rows(seed):
    """Random texts, small and large, with copies that miss, repeat or change a few words."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 7, 11, 14, 21, 24, 40, 70, 150):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [copy[at]] * 2, ["new" + str(rng.randrange(3))]])
                copy = copy or ["left"]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [*enumerate(texts), *enumerate(ODD_TEXTS, 1000), (3, "a repeated id"), (5, "a repeated id")]


def nested_rows(size, percent):
    """Texts of 60 to 80 shingles, each with the longest continuation that still links to it."""
    rows = []
    for n in [*range(60, 81)] * 2:
        words = [f"w{len(rows)}x{i}" for i in range(100 * n // percent + size - 1)]
        rows += [(2000 + len(rows), " ".join(words[:n + size - 1])), (2001 + len(rows), " ".join(words))]
    return rows


@pytest.mark.parametrize("size,percent,rounds", [(3, 90, 3), (2, 80, 1), (5, 80, 0)])
def test_groups_equal_brute_force(docs, monkeypatch, size, percent, rounds):
    monkeypatch.setattr(set_join, "ROUNDS", max(rounds, 1))
    rows = made_up_rows(rounds) + nested_rows(size, percent)
    assert Counter(map(tuple, similar_groups(docs(rows), size, percent).collect())) == brute_force(rows, size, percent)


def test_texts_with_much_in_common_but_no_links_take_one_round(docs, monkeypatch):
    """Made-up texts that share their first 150 words: too few to link, so further central members would not help."""
    steps, stored = [], set_join.stored
    monkeypatch.setattr(set_join, "stored", lambda df, name: steps.append(name) or stored(df, name))
    shared = [f"shared{i}" for i in range(150)]
    rows = [(k, " ".join(shared + [f"own{k}x{i}" for i in range(30)])) for k in range(12)]
    rows += [(20, rows[4][1] + " more"), (21, rows[7][1] + " words")]
    assert Counter(map(tuple, similar_groups(docs(rows)).collect())) == brute_force(rows, 5, 80)
    assert steps.count("links") == 1 and "last-links" in steps


def test_one_of_each_group_stays(docs):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(4, text), (2, text.upper()), (2, text.upper()), (None, text), (7, None), (8, ""), (9, "other words"), (9, "more")]
    kept = keep_one_of_each(docs(rows)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(
        [(2, text.upper()), (7, None), (8, ""), (9, "other words"), (9, "more")], key=str)


def test_no_documents(docs):
    assert similar_groups(docs([])).collect() == [] and keep_one_of_each(docs([])).collect() == []
