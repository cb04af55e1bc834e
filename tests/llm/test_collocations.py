import random
import re
from collections import Counter

import numpy as np
import pytest

from airspark.llm import collocations

from tests.llm.conftest import ODD_TEXTS


def brute_force(rows, least, covered, top):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            own = re.findall(rb"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts.update((lang, *own[i:i + size]) for i in range(len(own) - size + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    gone = {(p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) - 1 and 100 * a >= covered * counts[(p[0], *p[i:j])]}
    found = {lang: [] for lang in words}
    for phrase, a in phrases.items():
        if phrase in gone:
            continue
        lang, *own = phrase
        cuts = [(counts[(lang, *own[:k])], counts[(lang, *own[k:])]) for k in range(1, len(own))]
        score, _, (l, r) = min((2_000_000 * a // sum(cut), k, cut) for k, cut in enumerate(cuts))
        found[lang].append((-score, -a, b" ".join(own), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, in which fixed phrases recur, one of them in a third of all texts."""
    rng = random.Random(3)
    fixed = ["in spite of everything", "New York", "per se", "as well as", "dès lors que", "the the the the"]
    rows = [(None, t) for t in ODD_TEXTS] + [("und", "New York, new york.")] * 9
    for i in range(600):
        parts = [rng.choice(["the", "of", "a", "tree", "House", "runs", "été", "x" + str(rng.randrange(60))]) for _ in range(40)]
        for _ in range(4):
            parts.insert(rng.randrange(40), rng.choice(fixed) + rng.choice(["", "", ",", "!\r\n", "\t"]))
        rows.append((rng.choice(["en", "fr"]), " ".join(parts) + (" all rights reserved worldwide" if i % 3 else "")))
    return rows


@pytest.mark.parametrize("dictionary,suffixes,top", [(1 << 19, 1 << 20, 2000), (12, 500, 2000), (0, 3000, 7)])
def test_phrases_equal_brute_force(spark, rows, dictionary, suffixes, top):
    """With all common words in the dictionary, few or none, and in one task or many."""
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n long")
    found = collocations.collocations(frame, 8, 80, top, dictionary, suffixes).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == brute_force(rows, 8, 80, top)


def test_sorting_counts_all_but_rare_phrases():
    rng = np.random.default_rng(5)
    table = np.sort(rng.integers(1, 6, (3, 400)), 0)
    table[2, rng.random(400) < 0.3] = 0
    times = rng.integers(1, 4, 400)
    every = Counter()
    for suffix, n in zip(table.T.tolist(), times.tolist()):
        for size in (2, 3):
            if all(suffix[:size]):
                every[tuple(suffix[:size])] += n
    first, last = min(table.T.tolist()), max(table.T.tolist())
    found = {tuple(table[:size, at].tolist()): n for at, size, n in collocations.sort_phrases(table, times, 20)}
    assert found == {p: n for p, n in every.items() if n >= 20 or list(p) in (first[:len(p)], last[:len(p)])}


def test_no_documents(docs):
    assert collocations.collocations(docs([])).collect() == []
