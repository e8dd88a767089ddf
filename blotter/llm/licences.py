"""Licence notices in documents: a trained paragraph classifier whose finds are confirmed against templates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import hashed_sample
from blotter.llm.words import alnum_words, texts

# Licence family, and notices by which authors name it.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License."),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("lgpl-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("bsd-3-clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("bsd-3-clause", "Distributed under the BSD 3-Clause License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
UNKNOWN = "unknown"
#: About how many documents' first lines teach the unknown class.
UNKNOWN_PARAGRAPHS = 4_000
#: Share of known licences that calibration may turn into unknown.
MISSED_SHARE = 0.01
#: Share of a template's words, in order, that a paragraph must hold to be confirmed.
CONFIRMED_SHARE = 0.8
#: Words of adjacent lines that are judged together: twice the longest template, as lines may begin before and end after it.
RUN_WORDS = 2 * max(len(alnum_words(t.encode())) for _, t in TEMPLATES)
_COPIES, _STEPS = 60, 300
# Comment marks made of letters; others separate words anyway.
_COMMENT = re.compile(rb"(?i)^\s*(?:rem|dnl)\b")


class Model(NamedTuple):
    """Classes (the first is unknown), their weights for word n-grams, and the least probability of a known one."""

    families: list[str]
    gram: dict[bytes, int]
    anchors: frozenset[bytes]
    weights: np.ndarray
    least: float


def _grams(words: list[bytes]) -> set[bytes]:
    return {*words, *(a + b" " + b for a, b in zip(words, words[1:]))}


def _variants(words: list[bytes], filler: list[bytes], rng: np.random.Generator) -> Iterator[list[bytes]]:
    """A notice as it is found in the wild: whole, with a word lost, and amid other words."""
    yield words
    for _ in range(_COPIES - 1):
        kept = [w for w in words if rng.random() > 0.05]
        around = list(rng.choice(filler, rng.integers(0, 12))) if filler else []
        at = rng.integers(0, len(around) + 1)
        yield [*around[:at], *kept, *around[at:]]


def _chances(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(paragraphs: list[str]) -> Model:
    """Learn from variants of the templates, and ``paragraphs`` without a licence as the unknown class.

    A quarter of the examples is held out; the least probability of a known
    class is set so that ``MISSED_SHARE`` of the held-out notices fall below it.
    """
    rng = np.random.default_rng(0)
    plain = [w for w in (alnum_words(p.encode()) for p in paragraphs) if w]
    filler = sorted({w for p in plain for w in p})
    families = [UNKNOWN, *dict.fromkeys(f for f, _ in TEMPLATES)]
    examples = [(families.index(f), _grams(v)) for f, t in TEMPLATES for v in _variants(alnum_words(t.encode()), filler, rng)]
    grams = sorted(set().union(*(_grams(alnum_words(t.encode())) for _, t in TEMPLATES)))
    gram = {g: i for i, g in enumerate(grams)}
    examples += [(0, _grams(p)) for p in plain]
    # Single words of notices are ordinary words elsewhere.
    examples += [(0, set(rng.choice(grams, 3))) for _ in range(10 * _COPIES)]
    x = np.zeros((len(examples), len(gram) + 1), np.float32)
    x[:, -1] = 1
    for row, (_, found) in enumerate(examples):
        x[row, [gram[g] for g in gram.keys() & found]] = 1
    y = np.array([k for k, _ in examples])
    held = rng.random(len(y)) < 0.25
    truth = np.eye(len(families), dtype=np.float32)[y[~held]]
    weights = np.zeros((x.shape[1], len(families)), np.float32)
    pace = np.zeros_like(weights)
    for _ in range(_STEPS):
        slope = x[~held].T @ (_chances(x[~held] @ weights) - truth) / len(truth) + 1e-4 * weights
        pace = 0.9 * pace - 0.5 * slope
        weights += pace
    sure = _chances(x[held & (y > 0)] @ weights)[np.arange((held & (y > 0)).sum()), y[held & (y > 0)]]
    anchors = frozenset(w for _, t in TEMPLATES for w in _anchors(alnum_words(t.encode()), Counter(w for p in plain for w in p)))
    return Model(families, gram, anchors, weights, float(min(0.5, np.quantile(sure, MISSED_SHARE))))


def _anchors(template: list[bytes], common: Counter) -> list[bytes]:
    """The template's rarest words, one more than a paragraph may lack and still be confirmed."""
    lacking = int((1 - CONFIRMED_SHARE) * (len(template) - 1) + 1e-9)
    return sorted(set(template), key=lambda w: (common[w], -len(w), w))[:lacking + 1]


def _confirmed(words: list[bytes], family: str) -> float:
    """The largest share of a template of the family that the paragraph holds, by pairs of neighbouring words."""
    pairs = set(zip(words, words[1:]))
    best = 0.0
    for known, template in TEMPLATES:
        if known == family:
            own = alnum_words(template.encode())
            best = max(best, sum(p in pairs for p in zip(own, own[1:])) / (len(own) - 1))
    return best


def notices(text: bytes, model: Model) -> list[tuple[str, int]]:
    """Licence family and first line number of each confirmed notice.

    A notice may be wrapped, so every single line and every run of adjacent
    lines with words is judged. Of runs that overlap, the one that holds most of
    a template counts, and the shortest of these.
    """
    if model.anchors.isdisjoint(alnum_words(text)):
        return []
    lines = [alnum_words(_COMMENT.sub(b"", line)) for line in text.split(b"\n")]
    runs = []
    for first in range(len(lines)):
        words: list[bytes] = []
        for last in range(first, len(lines)):
            if not lines[last] or words and len(words) + len(lines[last]) > RUN_WORDS:
                break
            words = words + lines[last]
            if not model.anchors.isdisjoint(words) and (judged := _judged(words, model)):
                runs.append((-judged[1], last - first, first, judged[0]))
    found: dict[int, str] = {}
    taken: set[int] = set()
    for _, more, first, family in sorted(runs):
        if taken.isdisjoint(range(first, first + more + 1)):
            taken.update(range(first, first + more + 1))
            found[first] = family
    return [(found[line], line) for line in sorted(found)]


def _judged(words: list[bytes], model: Model) -> tuple[str, float] | None:
    """The family of a paragraph that is a confirmed notice, and the share of its template that it holds."""
    chance = _chances(model.weights[[model.gram[g] for g in model.gram.keys() & _grams(words)] + [-1]].sum(axis=0))
    best = int(chance[1:].argmax()) + 1
    share = _confirmed(words, model.families[best]) if chance[best] >= model.least else 0.0
    return (model.families[best], share) if share >= CONFIRMED_SHARE else None


def _scan(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"licence": f, "line": k} for f, k in notices(t or b"", model.value)] for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct([("licence", pa.string()), ("line", pa.int32())])))],
                ["doc_id", "notices"])
    return scan


def licence_notices(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``notices`` (licence, line) for every row of ``docs`` (doc_id, text).

    Every line of every text is classified, and so are adjacent lines together,
    as notices are often wrapped. One that is like no known licence, or that holds too little of the predicted family's template, is not
    reported. A text that is null or empty has no notice; other columns are not
    read. The unknown class is learned from first lines of about
    ``UNKNOWN_PARAGRAPHS`` documents that name no licence.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = (hashed_sample(docs.where("doc_id is not null"), UNKNOWN_PARAGRAPHS, "doc_id")
             .select(F.expr("substring(split(text, '\n')[0], 1, 1000)").alias("line"))
             .where("not line rlike '(?i)licen[cs]e|copyright'").collect())
    model = spark.sparkContext.broadcast(fit(sorted(r.line for r in lines)))
    return docs.mapInArrow(_scan(model), "doc_id long, notices array<struct<licence: string, line: int>>")


def documents_licences(spark, data_dir: str) -> DataFrame:
    """The licences that each row of ``documents`` names, and how many notices it has."""
    found = licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
                        F.size("notices").cast("long").alias("n_notices"))
