"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.llm.frames import broadcast_if_small
from blotter.llm.words import texts
from blotter.session import materialize

UNDETERMINED = "und"
#: About how many labelled texts of each language the statistics are taken from.
TEXTS_PER_LANGUAGE = 5_000
#: Cells (context, next byte, language) of the model at most; the rarest three-byte contexts go first.
MAX_CELLS = 16_000_000
ORDER = 3


def _padded(text: bytes) -> np.ndarray:
    """The bytes of a text after a blank context."""
    return np.frombuffer(b" " * ORDER + text, np.uint8)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            b = _padded(text).astype(np.uint32)
            found.setdefault(lang, []).append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
        for lang, grams in found.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int64()),
                                              pa.array(n, pa.int64())], ["lang", "gram", "n"])


class Model(NamedTuple):
    """Frozen code lengths: a row for each context and next byte, a column for each language."""

    languages: list[str]
    symbol: np.ndarray   # the number of each byte; bytes never seen share one
    node: np.ndarray     # of each three-byte context: the longest suffix of it that is kept
    bits: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> Model | None:
        """Turn counts of four-byte sequences (lang, gram, n) into code lengths."""
        if counts.empty:
            return None
        languages = sorted(counts.lang.unique())
        lang = np.searchsorted(languages, counts.lang.to_numpy(object))
        gram, n = counts.gram.to_numpy(np.int64), counts.n.to_numpy(np.float64)
        seen = np.unique(np.concatenate([gram >> s & 255 for s in (0, 8, 16, 24)]))
        k = len(seen) + 1
        symbol = np.full(256, k - 1)
        symbol[seen] = np.arange(k - 1)
        at = [symbol[gram >> s & 255] for s in (24, 16, 8, 0)]

        chance = np.full((1, k, len(languages)), 1 / k, np.float32)
        node, lower, bits, nodes = np.zeros(1, np.int64), np.zeros(1, np.int64), chance[:0], 0
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for s in at[ORDER - order:ORDER]:
                context = context * k + s
            kept, row = np.unique(context, return_inverse=True)
            room = MAX_CELLS // (k * len(languages)) - nodes
            if order == ORDER and len(kept) > room:
                frequent = np.sort(np.argsort(-np.bincount(row, weights=n), kind="stable")[:max(room, 0)])
                kept = kept[frequent]
                row = np.searchsorted(kept, context)
                whole = (row < len(kept)) & (kept[np.minimum(row, len(kept) - 1)] == context) if len(kept) else row < 0
            else:
                whole = np.ones(len(gram), bool)
            shorter, parent = chance, lower[kept % k ** max(order - 1, 0)]
            bits, known = np.empty((nodes + len(kept), k, len(languages)), np.float32), bits
            bits[:nodes] = known
            chance = bits[nodes:]
            # Counts are laid out for some contexts at a time, so that the model itself is all that memory has to hold.
            cell, times = (row * k + at[ORDER])[whole] * len(languages) + lang[whole], n[whole]
            order_of_cells = np.argsort(cell, kind="stable")
            cell, times = cell[order_of_cells], times[order_of_cells]
            for start in range(0, len(kept), 512):
                block = chance[start:start + 512]
                first = start * k * len(languages)
                own = slice(*np.searchsorted(cell, (first, first + block.size)))
                count = np.bincount(cell[own] - first, weights=times[own], minlength=block.size).reshape(block.shape)
                block[:] = _with_escapes(count, shorter[parent[start:start + 512]])
            node = np.tile(node, k) if order else node
            node[kept] = nodes + np.arange(len(kept))
            nodes += len(kept)
            lower = np.zeros(k ** order, np.int64)
            lower[kept] = np.arange(len(kept))
        np.negative(np.log2(bits, out=bits), out=bits)
        return cls(languages, symbol.astype(np.int32), node.astype(np.int32), bits.reshape(-1, len(languages)))

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's statistics need for the whole text."""
        k, total = int(self.symbol.max()) + 1, np.zeros(len(self.languages))
        for start in range(0, len(text), 1 << 16):
            s = self.symbol[_padded(text[start:start + (1 << 16)]) if not start else
                            np.frombuffer(text[start - ORDER:start + (1 << 16)], np.uint8)]
            context = (s[:-3] * k + s[1:-2]) * k + s[2:-1]
            total += self.bits[self.node[context] * k + s[3:]].sum(axis=0, dtype=np.float64)
        return total


def _with_escapes(count: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Chances of the next symbol: seen ones by count, the others by escaping to the shorter context.

    The escape weighs as much as the number of different symbols seen, and
    shares its chance among unseen symbols only. A context that a language
    never showed, or that showed every symbol, needs no escape.
    """
    seen = count > 0
    kinds, total = seen.sum(axis=1, keepdims=True), count.sum(axis=1, keepdims=True)
    unseen = np.where(seen, 0, parent)
    rest = unseen.sum(axis=1, keepdims=True)
    escape = np.where(rest > 0, kinds, 0)
    told = np.maximum(total + escape, 1)
    return np.where(total == 0, parent, np.where(seen, count / told, escape / told * unseen / np.where(rest > 0, rest, 1)))


def fit(labelled: DataFrame) -> Model | None:
    """Learn from rows with a text and a ``lang``; about ``TEXTS_PER_LANGUAGE`` of each language are used."""
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
                               ).where("lang is not null and text is not null and text != ''")
    share = materialize(labelled.groupBy("lang").agg((TEXTS_PER_LANGUAGE / F.count("*")).alias("share")))
    chosen = (labelled.join(broadcast_if_small(share), "lang")
              .where("pmod(xxhash64(text), 1000000) < 1000000 * share").select("lang", "text"))
    grams = chosen.mapInArrow(_count_grams, "lang string, gram long, n long")
    return Model.of(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def _relabel(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            langs = [known.languages[int(known.code_lengths(t).argmin())] for t in texts(batch.column("text"))]
            columns = [pa.array(langs, pa.string()) if n == "lang" else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
    return relabel


def _predict(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            langs, scores = [], []
            for text, judged in zip(texts(batch.column("text")), batch.column("has_letter").to_pylist()):
                if not judged or known is None:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                bits = known.code_lengths(text)
                best = int(bits.argmin())
                langs.append(known.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (doc_id, text).

    The language whose statistics code the whole text in the fewest bits wins,
    the first by name if several need equally many; ``score`` is its chance
    against the others. A text that is null or has no letter, and every text
    when no language was learned, is ``und`` with score 0. Other columns are not
    read.
    """
    text = F.col("text").cast("string")
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return judged.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)),
                             "doc_id long, lang_pred string, score double")


def held_out():
    """True for the fifth of the documents, chosen by id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` with the language of each text in ``lang``, by a model learned from their own ``lang`` values.

    Texts that are null or have no letter are dropped. If no row has a ``lang``
    to learn from, the others stay as they are.
    """
    docs = docs.where(F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))
    model = fit(docs.where(~held_out()))
    if model is None:
        return docs
    schema = StructType([StructField(f.name, StringType() if f.name == "lang" else f.dataType) for f in docs.schema])
    return docs.mapInArrow(_relabel(docs.sparkSession.sparkContext.broadcast(model)), schema)


def documents_language(spark, data_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (identify(docs, fit(docs.where(~held_out())))
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"))
