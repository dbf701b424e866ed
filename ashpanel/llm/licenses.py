"""Licence scan: which licence notices the paragraphs of a text give.

Each line, and each passage of template words that runs over neighbouring lines, is scored by a logistic regression over hashed words and word
pairs, trained on the notices in TEMPLATES, on altered copies of them, and on other prose
for the class of unknown ones.  Its probabilities are calibrated on copies kept out
of training.  The classifier names the families that a probable notice may give; a family
is confirmed by a template whose words the notice has, among them a pair of words that no
other family's notices have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ashpanel.llm.text import PLAIN, WordBlock, mix, text_blocks

# Short notices by which works name their licence.
TEMPLATES = {
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the author. All rights reserved."],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
    ],
    "bsd": [
        "Released under the BSD License.", "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.", "Released under the GNU AGPL, version 3 or later.",
        "This program is free software: you can redistribute it and modify it under the terms of the GNU Affero General Public License.",
    ],
    "cc0": ["Licensed under CC0 1.0.", "This work is released under the CC0 1.0 Universal Public Domain Dedication."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL, version 2 or later.",
        "This program is free software: you can redistribute it and modify it under the terms of the GNU General Public License.",
    ],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "epl-2.0": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "isc": [
        "Released under the ISC License.", "Licensed under the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.", "Released under the GNU LGPL, version 2.1 or later.",
        "This library is free software: you can redistribute it and modify it under the terms of the GNU Lesser General Public License.",
    ],
    "public-domain": ["This work is in the public domain.", "This is free and unencumbered software released into the public domain."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
}
# Standard identifiers, as in a line "SPDX-License-Identifier: MIT".
IDENTIFIERS = {
    "agpl": ["AGPL-3.0"], "apache-2.0": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-nc-nd": ["CC-BY-NC-ND-4.0"], "cc-by-nc-sa": ["CC-BY-NC-SA-4.0"], "cc-by-nd": ["CC-BY-ND-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"], "cc0": ["CC0-1.0"], "epl-2.0": ["EPL-2.0"], "gpl": ["GPL-2.0", "GPL-3.0"], "isc": ["ISC"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"], "mit": ["MIT"], "mpl-2.0": ["MPL-2.0"], "public-domain": ["Unlicense"],
}
for _family, _names in IDENTIFIERS.items():
    TEMPLATES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names]
# Made-up prose, some of it with words that notices use too.
OTHER = """
the house by the river was sold in the spring
she has a driving license and a copy of the map
he reserved a table for all of them at eight
the public library is open under new rules
version 2.0 of the program was released in may
they work in the general store on the corner
the commons were used by all people of the village
permission to enter the building was refused
the software is free for students of the school
all rights and duties of the members are listed below
this work was done by hand in the old way
der Vertrag und die Rechte aller Mitglieder
la licence de pêche est valable pour un an
los derechos de todas las personas de la ciudad
""".strip().splitlines()

FEATURES = 1 << 15
LEAST_PROBABILITY = 0.5
LEAST_FAMILY = 0.02
"""Probability, among the families not yet confirmed, from which one is compared with its templates."""
LEAST_LIKENESS = 0.75
"""Share of a template's words, in order of pairs, that a confirmed paragraph must have."""
LONGEST_GAP = 6
"""Words from one pair of template words to the next in a passage over several lines."""


def _features(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each paragraph, and the feature number of every word and of the pair it starts (-1: none)."""
    words = block.hashes()
    lines = np.cumsum(block.bytes == 10)[block.start] if len(words) else np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.diff(lines, prepend=-1))
    pairs = np.full(len(words), -1, dtype=np.int64)
    together = lines[1:] == lines[:-1]
    pairs[:-1][together] = (mix(words[:-1] * np.uint64(3) + words[1:])[together] % np.uint64(FEATURES)).astype(np.int64)
    return first, (words % np.uint64(FEATURES)).astype(np.int64), pairs


class NoticeClassifier:
    """Softmax regression over hashed features; class 0 is an unknown paragraph."""

    def __init__(self, seed: int = 3, rounds: int = 120):
        rng = np.random.default_rng(seed)
        self.families = ["", *TEMPLATES]
        self.templates = {family: [_pairs(t) for t in notices] for family, notices in TEMPLATES.items()}
        said_by = {f: set().union(*pairs) for f, pairs in self.templates.items()}
        self.own = {f: said_by[f].difference(*(said for other, said in said_by.items() if other != f)) for f in said_by}
        lines, labels = [], []
        vocabulary = " ".join(OTHER).split()
        for label, family in enumerate(self.families):
            for notice in TEMPLATES.get(family, OTHER):
                for copy in range(8):
                    words = notice.split()
                    if copy and len(words) > 3:
                        words.pop(rng.integers(len(words)))
                    extra = rng.choice(vocabulary, rng.integers(0, 4) if copy else 0).tolist()
                    lines.append(" ".join(extra + words))
                    labels.append(label)
        for size in rng.integers(2, 40, 300):
            lines.append(" ".join(rng.choice(vocabulary, size)))
            labels.append(0)
        labels, held_out = np.array(labels), np.arange(len(lines)) % 5 == 4
        self.weights = np.zeros((FEATURES + 1, len(self.families)), dtype=np.float32)
        self.sharpness = 1.0
        counts = self._matrix(lines)
        used = np.flatnonzero(counts.any(axis=0))
        x, weight = counts[:, used], np.zeros((len(used), len(self.families)))
        truth = np.eye(len(self.families))[labels]
        for _ in range(rounds):
            chance = _softmax(x[~held_out] @ weight)
            weight += 0.5 * (x[~held_out].T @ (truth[~held_out] - chance) / 20 - 0.002 * weight)
        self.weights[used] = weight
        self.known = np.zeros(FEATURES + 1, dtype=bool)
        for notice in sum(TEMPLATES.values(), []):
            self.known[_features(WordBlock([notice], PLAIN))[2][:-1]] = True
        # calibration: the sharpness with which held-out copies are most likely
        scores = x[held_out] @ weight
        likely = {s: np.log(_softmax(s * scores)[np.arange(held_out.sum()), labels[held_out]] + 1e-12).sum() for s in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
        self.sharpness = max(likely, key=likely.get)

    @staticmethod
    def _matrix(lines: list[str]) -> np.ndarray:
        """Normalised feature counts of each line."""
        found = np.zeros((len(lines), FEATURES + 1))
        for row, line in zip(found, lines, strict=True):
            _, words, pairs = _features(WordBlock([line], PLAIN))
            np.add.at(row, np.concatenate([words, pairs[pairs >= 0]]), 1)
            row /= np.sqrt(max(1, len(words)))
        return found

    def notices(self, texts: list[str]) -> list[list[dict]]:
        """The confirmed notices of each text: start and end (code points), family, probability, likeness."""
        found: list[list[dict]] = [[] for _ in texts]
        block = WordBlock(texts, PLAIN)
        if not len(block.start):
            return found
        first, words, pairs = _features(block)
        owner = block.word_text()
        points = np.concatenate([[0], np.cumsum((block.bytes & 0xC0) != 0x80)])
        lines = (first, np.append(first[1:], len(words)), self.weights[words] + self.weights[pairs])
        given: list[set] = [set() for _ in texts]
        for begin, stop, score in (lines, self._passages(block, words)):
            if not len(begin):
                continue
            # the last word's row closes the last range
            ranges = np.stack([begin, stop], axis=1).ravel()
            total = np.add.reduceat(np.concatenate([score, np.zeros((1, score.shape[1]), dtype=score.dtype)]), ranges)[::2]
            chance = _softmax(self.sharpness * total / np.sqrt(stop - begin)[:, None])
            for i in np.flatnonzero(1 - chance[:, 0] >= LEAST_PROBABILITY):
                text = owner[begin[i]]
                start, end = (int(points[p] - points[block.text_start[text]]) for p in (block.start[begin[i]], block.end[stop[i] - 1]))
                for family, likeness in self._confirmed(_pairs(texts[text][start:end]), chance[i]):
                    # a passage adds only what its lines did not give
                    if score is lines[2] or not any(f == family and start < e and s < end for s, e, f in given[text]):
                        given[text].add((start, end, family))
                        found[text].append({"start": start, "end": end, "family": family, "probability": float(chance[i, self.families.index(family)]), "likeness": likeness})
        return [sorted(notices, key=lambda n: (n["start"], n["end"])) for notices in found]

    def _passages(self, block: WordBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and end word of each passage of template words over neighbouring lines, and the scores of all words.

        A blank line ends a passage.
        """
        hashes, owner = block.hashes(), block.word_text()
        lines = np.cumsum(block.bytes == 10)[block.start]
        joined = (np.diff(lines) <= 1) & (owner[1:] == owner[:-1])
        pairs = np.full(len(words), -1, dtype=np.int64)
        pairs[:-1][joined] = (mix(hashes[:-1] * np.uint64(3) + hashes[1:])[joined] % np.uint64(FEATURES)).astype(np.int64)
        paragraph = np.concatenate([[0], np.cumsum(~joined)])
        at = np.flatnonzero(self.known[pairs])
        cuts = np.flatnonzero((np.diff(at) > LONGEST_GAP) | (np.diff(paragraph[at]) > 0)) + 1
        begin, stop = at[np.concatenate([[0], cuts])] if len(at) else at, at[np.append(cuts - 1, -1)] + 2 if len(at) else at
        several = lines[begin] < lines[stop - 1]
        begin, stop = begin[several], stop[several]
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(inside, begin, 1)
        np.add.at(inside, stop, -1)
        inside = np.flatnonzero(np.cumsum(inside)[:-1])
        score = np.zeros((len(words), len(self.families)), dtype=np.float32)
        score[inside] = self.weights[words[inside]] + self.weights[pairs[inside]]
        return begin, stop, score

    def _confirmed(self, said: set, chance: np.ndarray) -> list[tuple[str, float]]:
        """Families that the classifier names and a template confirms, likeliest first."""
        confirmed, left = [], 1.0
        for k in np.argsort(-chance[1:], kind="stable") + 1:
            if chance[k] >= LEAST_FAMILY * left:
                family = self.families[k]
                likeness = max((len(said & t) / len(t) for t in self.templates[family] if said & t & self.own[family]), default=0)
                if likeness >= LEAST_LIKENESS:
                    confirmed.append((family, likeness))
                    left -= chance[k]
        return confirmed


def _pairs(text: str) -> set:
    """Neighbouring words of a text, without punctuation and case."""
    words = text.encode("utf-8", "replace").translate(PLAIN.tobytes()).split()
    return set(zip(words, words[1:], strict=False))


def _softmax(scores: np.ndarray) -> np.ndarray:
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


NOTICES = "array<struct<start:long,end:long,family:string,probability:double,likeness:double>>"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, families (sorted, without repeats) and notices for every row of ``documents``.

    A null or empty text has no notices.  Repeated rows give repeated results; other
    columns are ignored; no rows give no rows.
    """
    model = documents.sparkSession.sparkContext.broadcast(NoticeClassifier())
    key = documents.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))

    def scanned(batches):
        for batch, texts in text_blocks(batches):
            found = model.value.notices(texts)
            families = [sorted({n["family"] for n in notices}) for notices in found]
            columns = [batch.column("doc_id"), pa.array(families, pa.list_(pa.string())), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "families", "notices"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id {key}, families array<string>, notices {NOTICES}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that every document's notices name."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
