"""Toxicity by a chain of linear classifiers over the words of a text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import hashed_sample
from blotter.llm.words import alnum_words, texts
from blotter.session import materialize

#: About how many labelled documents are learned from; a hash of their ids chooses them.
LABELLED_DOCUMENTS = 20_000
#: Words and word beginnings that each category's classifier may use: those that tell its documents apart best.
TERMS_PER_CATEGORY = 400
#: Least chi-squared value of a word's link with a category; among a million words, chance gives less than one so high.
LEAST_LINK = 30
FOLDS = 5
# What a term weighs by how often a text has it: more when repeated, but ever less so.
_WEIGHT = np.concatenate([[0], 1 + np.log2(np.arange(1, 256))]).astype(np.float32)
_STEPS = 200


class Chain(NamedTuple):
    """Categories in order, and for each the weights of terms, earlier categories' probabilities and a constant."""

    categories: list[str]
    term: dict[bytes, int]
    weights: list[np.ndarray]
    thresholds: list[float]


def _terms(text: bytes | None) -> list[bytes]:
    """The words of a text, and the beginnings of longer ones, which their inflected forms share."""
    words = alnum_words(text or b"")
    return [*words, *(w[:5] + b"*" for w in words if len(w) > 5), *(w[:7] + b"*" for w in words if len(w) > 7)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is, in all and by category."""
    for batch in batches:
        labels = np.column_stack([np.ones(batch.num_rows, np.int64), *(c.to_numpy() for c in batch.columns[2:])])
        kinds, kind = np.unique(labels, axis=0, return_inverse=True)
        found = [Counter() for _ in kinds]
        for k, text in zip(kind.ravel(), texts(batch.column("text"))):
            found[k].update(set(_terms(text)))
        for values, counter in zip(kinds, found):
            n = np.fromiter(counter.values(), np.int64, len(counter))
            yield pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.binary()), *(pa.array(n * v) for v in values)],
                                             ["term", "n", *batch.schema.names[2:]])


def _known_terms(batch: pa.RecordBatch, term: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and count (255 at most) of each known term in the texts of a batch."""
    found = [[term[w] for w in _terms(t) if w in term] for t in texts(batch.column("text"))]
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    width = max(len(term), 1)
    cell, times = np.unique(row * width + np.array([i for f in found for i in f], np.int64), return_counts=True)
    return cell // width, cell % width, np.minimum(times, 255)


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression over the rows with ``used`` 1 rather than 0.

    Takes accelerated gradient steps; the last column is constant. All numbers
    are single precision, so that the table is never copied.
    """
    n = np.float32(used.sum())
    penalty = np.full(x.shape[1], 1 / n, np.float32)
    penalty[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (used * (x @ v))
        v /= np.linalg.norm(v)
    step = np.float32(1 / (0.25 * np.linalg.norm(x.T @ (used * (x @ v))) / n + 1 / n))
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(1, _STEPS + 1):
        new = ahead - step * (x.T @ (used * (_chance(x, ahead) - y)) / n + penalty * ahead)
        weights, ahead = new, new + np.float32((k - 1) / (k + 2)) * (new - weights)
    return weights


def _best_threshold(chance: np.ndarray, y: np.ndarray) -> float:
    """The cut that gives the best F1 on out-of-fold probabilities, midway to the next lower one, and 0.3 at least."""
    order = np.argsort(-chance, kind="stable")
    found = np.cumsum(y[order])
    f1 = 2 * found / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    f1[:-1][chance[order][:-1] == chance[order][1:]] = 0
    best = int(np.argmax(f1))
    return max(0.3, float((chance[order[best]] + chance[order[min(best + 1, len(y) - 1)]]) / 2))


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain | None:
    """Learn the chain from ``labels`` (doc_id and a 0/1 column for each category) and the texts of ``docs``.

    Each classifier sees the probabilities of the categories before it. While
    learning these are out-of-fold: they come from classifiers that did not see
    the document, so later ones do not trust them too much. Rows with a null
    label or id are not used.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("int").alias(c) for c in categories])
    chosen = materialize(hashed_sample(labels.dropna().dropDuplicates(["doc_id"]), LABELLED_DOCUMENTS, "doc_id"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *categories))
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not totals["n"]:
        return None
    counts = materialize(rows.mapInArrow(_term_counts, "term binary, n long, " + ", ".join(f"{c} long" for c in categories))
                         .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", *categories)]).where("n >= 5"))
    terms: dict[bytes, int] = {}
    for c in categories:
        share = totals[c] / totals["n"]
        apart = F.pow(F.col(c) - F.col("n") * share, 2) / (F.col("n") * max(share * (1 - share), 1e-9))
        for row in counts.where(apart >= LEAST_LINK).orderBy(apart.desc(), "term").limit(TERMS_PER_CATEGORY).select("term").collect():
            terms.setdefault(bytes(row.term), len(terms))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, times = _known_terms(batch, terms)
            counted = np.zeros((batch.num_rows, len(terms)), np.uint8)
            counted[row, term] = times
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([c.tobytes() for c in counted], pa.binary()),
                                              *batch.columns[2:]], ["doc_id", "times", *categories])

    labelled = (rows.mapInArrow(known, "doc_id long, times binary, " + ", ".join(f"{c} int" for c in categories)).toPandas()
                .sort_values(["doc_id", "times"], ignore_index=True))
    x = np.zeros((len(labelled), len(terms) + len(categories)), np.float32)
    for row, times in zip(x, labelled.pop("times")):
        row[:len(terms)] = _WEIGHT[np.frombuffer(times, np.uint8)]
    return _fit_chain(x, labelled, categories, terms)


def _fit_chain(x: np.ndarray, rows: pd.DataFrame, categories: list[str], terms: dict[bytes, int]) -> Chain:
    # Rare words then learn as fast as frequent ones.
    scale = 1 / np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x)[:len(terms)] / len(x), 1e-6))
    x[:, :len(terms)] *= scale
    fold = np.random.default_rng(0).permutation(len(rows)) % FOLDS
    weights, thresholds = [], []
    for k, c in enumerate(categories):
        y = rows[c].to_numpy(np.float32)
        width = len(terms) + k
        x[:, width] = 1
        seen, apart = x[:, :width + 1], np.zeros(len(y), np.float32)
        for f in set(fold.tolist()) if len(y) > 1 else ():
            apart[fold == f] = _chance(seen, _logistic(seen, y, (fold != f).astype(np.float32)))[fold == f]
        weights.append(_logistic(seen, y, np.ones(len(y), np.float32)))
        weights[-1][:len(terms)] *= scale
        thresholds.append(_best_threshold(apart, y) if y.any() else 1.0)
        x[:, width] = apart
    return Chain(categories, terms, weights, thresholds)


def _classify(chain) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = chain.value
        for batch in batches:
            row, at, times = _known_terms(batch, model.term)
            earlier = np.zeros((batch.num_rows, 0))
            for w in model.weights:
                n = len(model.term)
                total = np.bincount(row, weights=w[at] * _WEIGHT[times], minlength=batch.num_rows) + earlier @ w[n:-1] + w[-1]
                earlier = np.column_stack([earlier, 1 / (1 + np.exp(-np.clip(total, -30, 30)))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in earlier.T]],
                                             ["doc_id", *[f"{c}_score" for c in model.categories]])
    return classify


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, and for each category its probability ``<category>_score`` and the verdict ``<category>``.

    Every row of ``docs`` (doc_id, text) is judged by its whole text; a text
    that is null or has no known word gets the chain's verdict on an empty one.
    Other columns are not read.
    """
    scores = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _classify(docs.sparkSession.sparkContext.broadcast(chain)),
        "doc_id long, " + ", ".join(f"{c}_score double" for c in chain.categories))
    return scores.select("*", *[(F.col(f"{c}_score") > t).alias(c) for c, t in zip(chain.categories, chain.thresholds)])


def documents_toxicity(spark, data_dir: str) -> DataFrame:
    """Junk and toxicity of every row of ``documents``, learned in this order from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit(docs, labels, ["junk", "toxic"]) or Chain(["junk", "toxic"], {}, [np.array([-30.0]), np.array([0.0, -30.0])], [0.5, 0.5])
    return classify(docs, chain).drop("junk")
