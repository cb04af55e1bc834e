"""Licence notices in documents, found paragraph by paragraph.

A softmax regression over hashed word n-grams names the licence family of each
paragraph. It is trained on the usual notices of each family, on shortened and
altered copies of them, on invented notices of no known licence and on ordinary
paragraphs of the corpus. Its probabilities are calibrated on copies it did not
learn from. A prediction stands only if the paragraph also shares enough word
pairs with a notice of that family. A paragraph that reads like a licence but
lacks either is ``unknown`` if it has something in common with any notice, and
ordinary text if not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.text_arrays import ALPHANUMERIC, mix, slices, words

#: Usual notices by licence family (SPDX identifiers without version suffixes where versions share a text).
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Except where otherwise noted, content on this site is licensed under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC0": [
        "To the extent possible under law, the author has dedicated all copyright and related rights to this work to the public domain worldwide under the CC0 Public Domain Dedication.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
#: Identifiers in SPDX lines by licence family.
SPDX = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache-2.0"],
    "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL-3.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "MPL": ["MPL-2.0", "MPL-1.1"],
    "ISC": ["ISC"],
    "CC-BY-NC": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"],
    "CC-BY": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-3.0"],
    "CC0": ["CC0-1.0", "Unlicense"],
}
for _family, _identifiers in SPDX.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {x}" for x in _identifiers]
#: Notices of licences outside the families above, with a made-up name in place of the braces.
OTHER_NOTICES = [
    "Licensed under the {} License, Version 1.0.", "Released under the {} License.",
    "This work is licensed under the {} Public License, version 2.",
    "Use of this software is subject to the terms of the {} License Agreement.",
    "All rights reserved. No part of this work may be copied without written permission of {}.",
    "This file is distributed under the terms of the {} licence.",
    "SPDX-License-Identifier: {}", "SPDX-License-Identifier: {}-1.0",
]
ORDINARY, UNKNOWN = "none", "unknown"
BITS = 13
#: Ordinary paragraphs of the corpus to learn from, at most.
BACKGROUND = 1_000
#: Share of a paragraph's or a notice's word pairs that must be common to confirm a family, or any licence.
CONFIRMING, RELATED = 0.5, 0.2


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]  # then unknown, then ordinary
    weights: np.ndarray  # one row for each hashed n-gram, scaled by the calibration; the last row is the bias
    pairs: list[np.ndarray]  # for each notice its sorted word pairs
    pairs_of: list[int]  # and its family; those of other licences come last


def _grams(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the 1-, 2- and 3-word n-grams that begin at each word."""
    grams = hashes
    yield 1, grams
    for length in (2, 3):
        size = max(len(hashes) - length + 1, 0)
        grams = grams[:size] * np.uint64(0x9E3779B97F4A7C15) + hashes[length - 1:length - 1 + size]
        yield length, mix(grams)


def _scores(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class scores of each row of words: mean weight of its n-grams, times the root of their number."""
    total, count = np.zeros((len(rows) - 1, weights.shape[1])), np.zeros(len(rows) - 1)
    for length, grams in _grams(hashes, rows):
        last = np.maximum(rows[1:] - length + 1, rows[:-1])
        column = (grams >> np.uint64(64 - BITS)).astype(np.int64)
        for k in range(weights.shape[1]):
            sums = np.concatenate(([0], np.cumsum(weights[column, k], dtype=np.float64), np.zeros(length)))
            total[:, k] += (sums[last] - sums[rows[:-1]]) * (last > rows[:-1])
        count += last - rows[:-1]
    return total / np.sqrt(np.maximum(count, 1))[:, None] + weights[-1]


def _features(texts: list[str]) -> np.ndarray:
    """The same n-grams as a dense matrix, for training."""
    out = np.zeros((len(texts), (1 << BITS) + 1), np.float32)
    for first, data, offsets in slices(pa.array(texts, pa.string())):
        hashes, rows = words(data, offsets, ALPHANUMERIC)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        for length, grams in _grams(hashes, rows):
            fits = rows[1:][row[:len(grams)]] - np.arange(len(grams)) >= length
            np.add.at(out, (first + row[:len(grams)][fits],
                            (grams[fits] >> np.uint64(64 - BITS)).astype(np.int64)), 1)
    out[:, :-1] /= np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))
    out[:, -1] = 1
    return out


def _word_pairs(text_hashes: np.ndarray) -> np.ndarray:
    return np.unique(text_hashes[:-1] * np.uint64(3) + mix(text_hashes[1:]))


def _altered(text: str, rng: np.random.Generator) -> str:
    """A part of a notice with a few words missing or out of place."""
    parts = text.split()
    if len(parts) > 12:
        size = int(rng.integers(8, len(parts) + 1))
        start = int(rng.integers(0, len(parts) - size + 1))
        parts = parts[start:start + size]
    parts = [p for p in parts if rng.random() > 0.05]
    if rng.random() < 0.3:
        parts.insert(int(rng.integers(0, len(parts) + 1)), "".join(rng.choice(list("abcdefghiklmnoprstu"), 5)))
    text = " ".join(parts)
    return text.upper() if rng.random() < 0.1 else text


def train(ordinary: list[str], copies: int = 25, steps: int = 150, seed: int = 7) -> LicenseModel:
    """Learn from the notices above and from ordinary paragraphs."""
    rng, families = np.random.default_rng(seed), list(NOTICES)
    invented = lambda: "".join(rng.choice(list("aeioubdfglmnprst"), int(rng.integers(4, 9)))).title()
    texts, of = [], []
    for k, family in enumerate(families):
        for notice in NOTICES[family]:
            texts += [notice, *(_altered(notice, rng) for _ in range(copies - 1))]
            of += [k] * copies
    for notice in OTHER_NOTICES:
        texts += [notice.format(invented()) for _ in range(copies)]
        of += [len(families)] * copies
    texts, of = texts + ordinary, np.array(of + [len(families) + 1] * len(ordinary))
    features, classes = _features(texts), len(families) + 2
    truth, held = np.eye(classes, dtype=np.float32)[of], rng.random(len(of)) < 0.2
    seen, wanted = features[~held], truth[~held]
    weights, speed = np.zeros((features.shape[1], classes), np.float32), 0
    each = (1 / np.maximum(wanted.sum(0), 1)[of[~held], None] / classes).astype(np.float32)
    for _ in range(steps):
        odds = np.exp((x := seen @ weights) - x.max(1, keepdims=True))
        speed = np.float32(0.9) * speed + seen.T @ ((wanted - odds / odds.sum(1, keepdims=True)) * each)
        weights = (weights + 4 * speed) * np.float32(0.9999)
    scores = features[held] @ weights  # the scale under which the held-out copies are likeliest
    fit = lambda s: (s * scores[np.arange(len(scores)), of[held]] - np.log(np.exp(s * (scores - scores.max(1, keepdims=True))).sum(1)) - s * scores.max(1)).mean()
    weights *= max(np.geomspace(0.2, 20, 40), key=fit) if held.any() else 1
    notices = [(k, n) for k, family in enumerate(families) for n in NOTICES[family]]
    notices += [(len(families), n.format("")) for n in OTHER_NOTICES]
    _, data, offsets = next(slices(pa.array([n for _, n in notices])))
    hashes, rows = words(data, offsets, ALPHANUMERIC)
    return LicenseModel(families, weights, [_word_pairs(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])],
                        [k for k, _ in notices])


def _classify(model: LicenseModel, data: np.ndarray, offsets: np.ndarray):
    """Rows, families, probabilities and word-pair likeness of the paragraphs that read like a licence."""
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.union1d(offsets, breaks)
    hashes, rows = words(data, bounds, ALPHANUMERIC)
    scores = _scores(hashes, rows, model.weights)
    odds = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    odds /= odds.sum(1, keepdims=True)
    for i in np.flatnonzero((odds[:, -1] < 0.5) & (np.diff(rows) > 1)):
        own, best = _word_pairs(hashes[rows[i]:rows[i + 1]]), int(odds[i, :-2].argmax())
        likes = [len(np.intersect1d(own, pairs, assume_unique=True)) / min(len(own), len(pairs)) for pairs in model.pairs]
        like = max(x for x, k in zip(likes, model.pairs_of) if k == best)
        sure = odds[i, best] >= 0.5 and like >= CONFIRMING
        if not sure and (like := max(likes)) < RELATED:
            continue
        yield (int(np.searchsorted(offsets, bounds[i], "right")) - 1, int(np.searchsorted(breaks, bounds[i], "right")),
               model.families[best] if sure else UNKNOWN, float(odds[i, best] if sure else 1 - odds[i, -1]), like)


def _scan(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                found: list[list] = [[] for _ in range(len(offsets) - 1)]
                line_of = np.concatenate(([0], np.cumsum(data == 10)))[offsets]
                for row, line, family, score, like in _classify(model.value, data, offsets):
                    found[row].append({"paragraph": line - int(line_of[row]), "family": family,
                                       "probability": score, "likeness": like})
                kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()),
                                           ("probability", pa.float64()), ("likeness", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found, kind)],
                                                 ["doc_id", "notices"])

    return run


def scan(documents: DataFrame, background: int = BACKGROUND) -> DataFrame:
    """Licence notices of every document: ``doc_id, license, families, notices``.

    ``notices`` lists each licence paragraph (a line, counted from 0) with its
    family or ``unknown``, its probability and its likeness to a notice of the
    family. ``license`` is the first named family, else ``unknown`` if there is
    a notice, else ``none``; null and empty texts have ``none``. At most
    ``background`` ordinary paragraphs of the corpus serve to train the model.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line")).where("length(line) between 10 and 2000")
             .where("not lower(line) rlike 'licen[sc]e|copyright|redistribut|all rights reserved|public domain'"))
    ordinary = [r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(background).collect()]
    found = texts.mapInArrow(
        _scan(spark.sparkContext.broadcast(train(ordinary))),
        "doc_id long, notices array<struct<paragraph: int, family: string, probability: double, likeness: double>>")
    families = F.array_distinct(F.filter(F.col("notices.family"), lambda f: f != UNKNOWN))
    return found.select("doc_id", F.when(F.size(families) > 0, F.element_at(families, 1)).when(
        F.size("notices") > 0, UNKNOWN).otherwise(ORDINARY).alias("license"), families.alias("families"), "notices")
