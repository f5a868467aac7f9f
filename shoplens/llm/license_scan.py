"""Licence families of documents, from a trained paragraph classifier.

Sparse logistic regression over single words and word pairs tells licence
families apart; it is trained on the families' notices, cut and thinned out
at random, against ordinary paragraphs of the corpus. Its threshold is
calibrated on ordinary paragraphs kept out of training. What it finds must
then share word pairs with a notice of that family. Notices within longer
paragraphs are classified by themselves, as the other words would hide them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents, whole_text

#: Notices by which works state their licence, by family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "isc": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "proprietary": [
        "All rights reserved. No part of this work may be reproduced or distributed without prior written permission.",
    ],
}
FAMILIES = sorted(NOTICES)
#: Terms by which a licence names itself among those of a family that share most of their wording.
MEMBERS = {"gpl": {"affero general": "agpl", "agpl": "agpl", "lesser general": "lgpl", "library general": "lgpl", "lgpl": "lgpl"}}
#: Most ordinary paragraphs taken from the corpus for training, and again for calibration.
SAMPLE_PARAGRAPHS = 2_000
#: Share of ordinary paragraphs that may pass the classifier before the comparison.
FALSE_ALARMS = 0.001
#: Share of a notice's or the paragraph's word pairs that must agree.
AGREEMENT = 0.6
#: Most words of a notice that are sought at once within a paragraph, so that a part of a long one is found too.
WINDOW_WORDS = 20
TERM = re.compile(r"[^\W_]+(?:\.\d+)*")


def terms(paragraph: str) -> list[str]:
    """Single words and word pairs, in lower case."""
    words = TERM.findall(paragraph.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def word_pairs(paragraph: str) -> frozenset[str]:
    return frozenset(t for t in terms(paragraph) if " " in t)


def notices_by_pair() -> dict[str, list[tuple[int, int]]]:
    """For each word pair, the notices it stands in: (number, words of a window for it)."""
    out = defaultdict(list)
    for number, notice in enumerate(notice for name in FAMILIES for notice in NOTICES[name]):
        for pair in word_pairs(notice):
            out[pair].append((number, min(WINDOW_WORDS, len(TERM.findall(notice)))))
    return dict(out)


NOTICES_BY_PAIR = notices_by_pair()


def notice_windows(words: list[str]) -> list[tuple[int, int, int]]:
    """(shared pairs, start, end) of all windows of a notice's length that share enough word pairs with it."""
    known = defaultdict(list)
    for i, pair in enumerate(map(" ".join, zip(words, words[1:]))):
        for notice in NOTICES_BY_PAIR.get(pair, ()):
            known[notice].append((i, pair))
    out = set()
    for (_, width), places in known.items():
        least = math.ceil(AGREEMENT * (width - 1))
        for k, ((start, _), (last, _)) in enumerate(zip(places, places[least - 1 :])):
            if last < start + width - 1:
                shared = len({pair for i, pair in places[k : k + width] if i < start + width - 1})
                if shared >= least:
                    out.add((shared, start, start + width))
    return sorted(out, key=lambda w: (-w[0], w[1:]))


@dataclass
class LicenseModel:
    """Weights of each known term for each family, biases, and the least probability that counts."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    threshold: float

    def probabilities(self, paragraph: str) -> np.ndarray | None:
        """Probability of each family; None when no term is known, which is the unknown class."""
        found = [self.weights[t] for t in set(terms(paragraph)) if t in self.weights]
        if not found:
            return None
        score = np.sum(found, axis=0) / np.sqrt(len(set(terms(paragraph)))) + self.bias
        score = np.exp(score - score.max())
        return score[1:] / score.sum()

    def family(self, paragraph: str, around: str = "") -> tuple[str, float, float] | None:
        """(family, probability, agreement with its closest notice), or None for the unknown class.

        The member of a family is named by the paragraph or by the text ``around`` it.
        """
        chances = self.probabilities(paragraph)
        if chances is None or chances.max() < self.threshold:
            return None
        name = FAMILIES[int(np.argmax(chances))]
        own = word_pairs(paragraph)
        agreement = 0.0
        for notice in NOTICES[name]:
            pairs = word_pairs(notice)
            agreement = max(agreement, len(own & pairs) / max(1, min(len(own), len(pairs))))
        if not own or agreement < AGREEMENT:
            return None
        near = set(terms(around or paragraph))
        member = next((m for term, m in MEMBERS.get(name, {}).items() if term in near), name)
        return member, float(chances.max()), agreement

    def stated(self, paragraph: str) -> list[tuple[str, float, float]]:
        """What ``family`` finds in the paragraph as a whole, and further families that notices within it state.

        Of windows that overlap, the one that shares most with a notice counts.
        """
        whole = self.family(paragraph)
        found = {whole[0]: whole} if whole else {}
        words = TERM.findall(paragraph.lower())
        taken: set[int] = set()
        for _, start, end in notice_windows(words):
            around = " ".join(words[max(0, start - WINDOW_WORDS) : end + WINDOW_WORDS])
            if taken.isdisjoint(range(start, end)) and (part := self.family(" ".join(words[start:end]), around)):
                taken.update(range(start, end))
                found.setdefault(part[0], part)
        return list(found.values())


def training_examples(ordinary: list[str], seed: int = 3, each: int = 60) -> tuple[list[str], np.ndarray]:
    """Notices whole and with a tenth of their words missing or followed by ordinary words; class 0 is ordinary text."""
    random = np.random.default_rng(seed)
    texts, classes = list(ordinary), [0] * len(ordinary)
    for number, name in enumerate(FAMILIES, 1):
        for notice in NOTICES[name]:
            words = notice.split()
            for copy in range(each):
                kept = [w for w in words if copy == 0 or random.random() > 0.1]
                if copy % 3 == 2 and ordinary:
                    kept += ordinary[int(random.integers(len(ordinary)))].split()[:10]
                texts.append(" ".join(kept))
                classes.append(number)
    return texts, np.array(classes)


def train_licenses(ordinary: list[str], rounds: int = 400, ridge: float = 1e-4) -> LicenseModel:
    """Fit the classifier; every second ordinary paragraph calibrates its threshold."""
    texts, classes = training_examples(ordinary[::2])
    known = sorted({t for own in NOTICES.values() for notice in own for t in terms(notice)})
    place = {t: i for i, t in enumerate(known)}
    x = np.zeros((len(texts), len(known)))
    for row, text in enumerate(texts):
        own = set(terms(text))
        for t in own & place.keys():
            x[row, place[t]] = 1 / np.sqrt(len(own))
    truth = np.eye(len(FAMILIES) + 1)[classes]
    share = truth / np.maximum(truth.sum(0), 1) / truth.shape[1]
    weights, bias = np.zeros((len(known), truth.shape[1])), np.zeros(truth.shape[1])
    for _ in range(rounds):
        score = x @ weights + bias
        score = np.exp(score - score.max(1, keepdims=True))
        miss = (truth - score / score.sum(1, keepdims=True)) * share.sum(1, keepdims=True)
        weights += 20 * (x.T @ miss - ridge * weights)
        bias += 5 * miss.sum(0)
    model = LicenseModel({t: weights[i] for t, i in place.items()}, bias, 0.0)
    calibration = [p.max() for text in ordinary[1::2] if (p := model.probabilities(text)) is not None and not model.family(text)]
    spare = int(len(ordinary[1::2]) * FALSE_ALARMS)
    worst = sorted(calibration, reverse=True)[spare] if len(calibration) > spare else 0.0
    model.threshold = float(min(max(worst, 0.5), 0.9))
    return model


def ordinary_paragraphs(docs: DataFrame, limit: int = SAMPLE_PARAGRAPHS) -> list[str]:
    """One line of each of about twice ``limit`` documents, all chosen by hash, for the unknown class.

    Every task picks its own by a common limit on the hash, so no more lines
    reach the driver from a larger corpus. Repeated rows count once.
    """
    place = F.xxhash64("doc_id", "text")
    lines = F.split(whole_text(), "\n")
    line = F.element_at(lines, (F.pmod(place, F.size(lines)) + 1).cast("int"))
    share = 2 * limit / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(place), F.lit(1 << 40)) < int(min(1, share) * (1 << 40)))
    rows = chosen.select(line.alias("line"), place.alias("place")).where("trim(line) != ''").distinct()
    return [r.line for r in sorted(rows.collect(), key=lambda r: (r.place, r.line))]


FOUND = "doc_id long, licenses string, n_paragraphs long, n_license_paragraphs long, probability double, agreement double"


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The licence families that the paragraphs (lines) of each row state.

    Returns doc_id, licenses (family names in alphabetical order, joined by
    commas; empty if none), n_paragraphs (lines that are not blank),
    n_license_paragraphs, and the lowest probability and agreement among
    them (null if none). Null counts as an empty text; repeated rows are
    scanned one by one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[str, float, float]]] = {}
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = [x for x in (text or "").splitlines() if x.strip()]
                found = []
                for line in lines:
                    if line not in seen:
                        if len(seen) > 10_000:
                            seen.clear()
                        seen[line] = model.stated(line)
                    found.append(seen[line])
                n_found = sum(map(bool, found))
                found = [f for own in found for f in own]
                worst = [min(f[i] for f in found) if found else None for i in (1, 2)]
                rows.append((doc_id, ",".join(sorted({f[0] for f in found})), len(lines), n_found, *worst))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families of all documents of a folder."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, train_licenses(ordinary_paragraphs(docs)))
