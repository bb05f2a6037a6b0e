"""Licence notices in documents, by a passage classifier trained on licence texts.

A paragraph goes up to a line without words. It is read in overlapping passages
of whole and part lines, as long as the longest template, so a notice is found
however its lines are wrapped. The words and word pairs of a passage vote for a
licence family or for ``unknown`` (softmax regression on hashed features, trained
on variations of the templates below and on ordinary lines of the corpus). The
probabilities are calibrated on held-out rows. A predicted family is confirmed by
comparing the passage with that family's templates; of overlapping passages the
one most like a template is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches, text_slices, word_bounds, span_hashes, shingle_hashes, SPACE

# Usual notices of each licence family.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "BSL": [
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}
UNKNOWN = "unknown"

FEATURE_BITS = 16
VARIATIONS = 40
# Documents whose lines teach the unknown class, at most, and how many characters of each.
ORDINARY_DOCUMENTS = 400
ORDINARY_CHARS = 20_000
MIN_PROBABILITY = 0.5
# Share of a template's words that must stand in the passage.
MIN_SIMILARITY = 0.7
# Passages begin and end at line ends and, within a line, after every so many words.
PIECE_WORDS = 8

# Words end at white space and punctuation, so "License," and "license" are one word.
_GAP = SPACE.copy()
_GAP[list(b".,;:!?\"'()[]{}<>|/*#")] = True


def line_offsets(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each line of each text starts, and the end of the last."""
    return np.union1d(offsets, np.flatnonzero(raw == 10) + 1)


def line_words(raw: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and for each line the index of its first word."""
    starts, ends, first = word_bounds(raw, lines, _GAP)
    return span_hashes(raw, starts, ends), first


def _as_arrays(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)])


@dataclass
class Classifier:
    families: list[str]  # ``UNKNOWN`` is the first
    weights: np.ndarray  # [feature, family]
    temperature: float
    templates: dict[str, list[tuple[int, frozenset]]]  # number of words, and the distinct ones

    def notices(self, words: np.ndarray, first: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, str, float, float]]:
        """First and last line, family, probability and similarity of each notice; a text starts at each line of ``begins``."""
        size = np.diff(first)
        place = np.arange(len(words)) - np.repeat(first[:-1], size)
        start = np.flatnonzero(place % PIECE_WORDS == 0)
        edge = np.append(start, len(words))
        line = np.repeat(np.arange(len(size)), size)[start]
        breaks = size == 0
        breaks[begins] = True
        paragraph = np.cumsum(breaks)[line]
        total = _running_votes(self.weights, _features(words))
        known = [(family, n, t) for family in self.families[1:] for n, t in self.templates[family]]
        vocabulary = np.array(sorted(set().union(*(t for *_, t in known))), dtype=np.uint64)
        member = np.array([[int(w) in t for *_, t in known] for w in vocabulary] + [[False] * len(known)])
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        at[vocabulary[at] != words] = len(vocabulary)
        shared = np.zeros((len(words) + 1, len(known)), dtype=np.int32)
        np.cumsum(member[at], axis=0, out=shared[1:])
        least = np.array([MIN_SIMILARITY * len(t) for *_, t in known])
        # A template that starts and ends inside a piece needs this many words at most.
        most = np.array([n + 2 * PIECE_WORDS for _, n, _ in known])
        owner = np.array([self.families.index(family) for family, *_ in known])

        found, live, pieces = [], np.arange(len(start)), 1
        while len(live):
            a, z = edge[live], edge[live + pieces]
            able = ((shared[z] - shared[a] >= least) & ((z - a)[:, None] <= most)).any(axis=1)
            p = _softmax(_span_scores(total, a[able], z[able]) / self.temperature)
            for i, q in zip(live[able].tolist(), p):
                if 1 - q[0] < MIN_PROBABILITY:
                    continue
                best = 1 + int(q[1:].argmax())
                passage = set(words[edge[i] : edge[i + pieces]].tolist())
                for k in np.flatnonzero((owner == best) & (most >= edge[i + pieces] - edge[i])):
                    template = known[k][2]
                    common = len(template & passage)
                    if common >= MIN_SIMILARITY * len(template):
                        found.append((common / len(template | passage), common, -pieces, i, best, float(q[best]), common / len(template)))
            live = live[(z - a < most.max()) & (live + pieces < len(start))]
            live = live[paragraph[live + pieces] == paragraph[live]]
            pieces += 1
        out, taken = [], set()
        for _, _, pieces, i, best, probability, alike in sorted(found, reverse=True):
            if taken.isdisjoint(span := range(i, i - pieces)):
                taken.update(span)
                out.append((int(line[i]), int(line[i - pieces - 1]), self.families[best], probability, alike))
        return sorted(out)


def _features(words: np.ndarray) -> np.ndarray:
    """Two features a word: itself, and its pair with the next word."""
    pairs, _, _ = shingle_hashes(words, np.array([0, len(words)]), 2)
    return np.stack([words, pairs], axis=1).astype(np.uint64) >> np.uint64(64 - FEATURE_BITS)


def _running_votes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of the weights of all features before each word, for each family."""
    total = np.zeros((len(features) + 1, weights.shape[1]))
    np.cumsum(weights[features[:, 0].astype(np.int64)] + weights[features[:, 1].astype(np.int64)], axis=0, out=total[1:])
    return total


def _span_scores(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean weight of a span's features, times ten, for each family; spans without words score 0 but for ``UNKNOWN``."""
    count = end - begin
    scores = (total[end] - total[begin]) * (5 / np.maximum(count, 1))[:, None]
    scores[count == 0, 0] = 30
    return scores


def _line_scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _span_scores(_running_votes(weights, features), first[:-1], first[1:])


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def train(documents: DataFrame, seed: int = 7) -> Classifier:
    """A classifier for the families of ``TEMPLATES``, with ordinary lines from a bounded sample of ``documents``."""
    # Hashes below this leave about twice the documents needed, so that not every partition sends its share to be sorted.
    threshold = -(2.0**63) + 2.0**64 * min(1.0, 2 * ORDINARY_DOCUMENTS / max(documents.count(), 1))
    sample = (
        documents.where("doc_id is not null and text is not null").where(F.xxhash64("doc_id") <= threshold)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select(F.substring("text", 1, ORDINARY_CHARS).alias("text")).limit(ORDINARY_DOCUMENTS).collect()
    )
    families = [UNKNOWN, *TEMPLATES]
    templates = {}
    for family, texts in TEMPLATES.items():
        words, first = line_words(*_as_arrays(texts))
        templates[family] = [(int(z - a), frozenset(words[a:z].tolist())) for a, z in zip(first[:-1], first[1:])]
    every = [t for sets in templates.values() for _, t in sets]
    raw, offsets = _as_arrays([row.text for row in sample])
    words, first = line_words(raw, line_offsets(raw, offsets))
    ordinary = [words[a:z] for a, z in zip(first[:-1], first[1:]) if z > a]
    ordinary = [w for w in ordinary if max(len(t & set(w.tolist())) / len(t) for t in every) < MIN_SIMILARITY / 2]

    rng = np.random.default_rng(seed)
    rows, labels = ordinary[:20_000], [0] * min(len(ordinary), 20_000)
    for label, texts in enumerate(TEMPLATES.values(), start=1):
        notices, first = line_words(*_as_arrays(texts))
        for a, z in zip(first[:-1], first[1:]):
            for _ in range(VARIATIONS):
                notice = notices[a:z][rng.random(z - a) > rng.choice([0, 0.1])]
                around = ordinary[rng.integers(len(ordinary))][: rng.integers(6)] if ordinary else notice[:0]
                rows.append(np.concatenate([around, notice] if rng.random() < 0.5 else [notice, around]))
                labels.append(label)
    order = rng.permutation(len(rows))
    rows, labels = [rows[i] for i in order], np.array(labels)[order]
    held = len(rows) // 5
    weights = _fit(rows[held:], labels[held:], len(families))
    first = np.cumsum([0, *map(len, rows[:held])])
    scores = _line_scores(weights, _features(np.concatenate(rows[:held])), first)
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(held), labels[:held]] + 1e-12).mean()
    return Classifier(families, weights, float(min(np.geomspace(0.2, 5, 25), key=loss)), templates)


def _fit(rows: list[np.ndarray], labels: np.ndarray, families: int, steps: int = 60, rate: float = 2.0) -> np.ndarray:
    """Softmax regression by gradient steps scaled for each feature; every family has the same total weight."""
    first = np.cumsum([0, *map(len, rows)])
    features = _features(np.concatenate(rows))
    flat, line = features.astype(np.int64).ravel(), np.repeat(np.repeat(np.arange(len(rows)), np.diff(first)), 2)
    order = np.argsort(flat, kind="stable")
    flat, line = flat[order], line[order]
    begin = np.flatnonzero(np.diff(flat, prepend=-1))
    share = 1 / np.maximum(np.bincount(labels, minlength=families), 1)[labels]
    target = np.eye(families)[labels]
    length = np.maximum(np.diff(first), 1)[:, None]
    weights, seen = np.zeros((1 << FEATURE_BITS, families)), np.full((len(begin), families), 1e-8)
    for _ in range(steps):
        miss = (target - _softmax(_line_scores(weights, features, first))) * share[:, None] / length
        slope = np.add.reduceat(miss[line], begin, axis=0)
        seen += slope**2
        weights[flat[begin]] += rate * slope / np.sqrt(seen) / 4
    return weights.astype(np.float32)


FOUND = "doc_id long, start long, end long, family string, probability double, similarity double"


def licence_notices(documents: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, ``start`` and ``end`` of its lines in UTF-8 bytes, family, probability, similarity.

    NULL and empty texts have none. Repeated rows and rows without id report
    like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Classifier = shared.value
        for rows, raw, offsets in text_slices(batches, max_bytes=1 << 20):
            lines = line_offsets(raw, offsets)
            words, first = line_words(raw, lines)
            out = []
            for a, z, *notice in model.notices(words, first, np.searchsorted(lines[:-1], offsets[:-1][np.diff(offsets) > 0])):
                doc = int(np.searchsorted(offsets, lines[a], side="right")) - 1
                end = int(lines[z + 1]) - int(raw[lines[z + 1] - 1] == 10)
                out.append((doc, int(lines[a] - offsets[doc]), int(end - offsets[doc]), *notice))
            if out:
                doc, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), *map(pa.array, rest)],
                    names=["doc_id", "start", "end", "family", "probability", "similarity"],
                )

    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(docs, run, FOUND)
