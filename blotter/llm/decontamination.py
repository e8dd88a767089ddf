"""Benchmark passages in training documents, found with suffix arrays over shards of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import content_key, without
from blotter.llm.words import alnum_words, hashes, texts
from blotter.session import materialize

WINDOW_WORDS = 10
#: Words of documents that one suffix array covers.
SHARD_WORDS = 1_000_000
#: Characters of benchmark text that are searched for, and held in memory, at a time.
BLOCK_CHARS = 32_000_000
#: Possible matches that are looked at together.
STEP = 1_000_000

_KEY_WORDS, _CODE_BITS = 3, 21
_LEVELS = -(-WINDOW_WORDS // _KEY_WORDS)
_SPAN = pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
_SCHEMA = ("doc_id long, text string, n_words long, n_hit long, "
           "matches array<struct<item_id: string, first_word: int, n_words: int>>")


def _keys(words: np.ndarray) -> np.ndarray:
    """For each position a number that sorts by the next three words; 0 stands for the end of a document."""
    code = np.where(words == 0, np.uint64(0), np.maximum(words >> np.uint64(64 - _CODE_BITS), np.uint64(1)))
    code = np.concatenate([code, np.zeros(_KEY_WORDS - 1, np.uint64)])
    key = code[:len(words)].copy()
    for k in range(1, _KEY_WORDS):
        key = key << np.uint64(_CODE_BITS) | code[k:k + len(words)]
    return key


class Suffixes(NamedTuple):
    """The suffixes of benchmark items that have a whole window, or the only one of a shorter item."""

    items: np.ndarray   # item ids as text
    words: np.ndarray   # hashes of all items' words, each item followed by a 0
    item: np.ndarray    # of each suffix: its item's position in ``items``
    at: np.ndarray      # its first word's position in ``words``
    left: np.ndarray    # its length in words

    @classmethod
    def of(cls, rows: list) -> Suffixes:
        found = [(None if r.item_id is None else str(r.item_id), hashes(alnum_words(r.text.encode()))) for r in rows if r.text is not None]
        found = [(i, w) for i, w in found if len(w)]
        size = np.array([len(w) for _, w in found], np.int64)
        n = np.maximum(size - WINDOW_WORDS + 1, 1)
        item = np.repeat(np.arange(len(found)), n)
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = np.cumsum(size + 1) - size - 1
        ends = np.zeros(_LEVELS * _KEY_WORDS, np.uint64)
        return cls(np.array([i for i, _ in found], object),
                   np.concatenate([x for _, w in found for x in (w, ends[:1])] + [ends]),
                   item, begin[item] + start, size[item] - start)


class SuffixArray:
    """Positions of a shard's words, sorted by the words that follow them as far as a window reaches."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, np.zeros(_LEVELS * _KEY_WORDS, np.uint64)])
        key = _keys(self.words)
        self.order = np.argsort(key[:n])
        self.sorted_keys = [key[self.order]]
        first = np.ones(n + 1, bool)
        first[1:n] = self.sorted_keys[0][1:] != self.sorted_keys[0][:-1]
        for level in range(1, _LEVELS):
            tied = np.flatnonzero(~(first[:-1] & first[1:]))
            rows = self.order[tied]
            group = np.cumsum(first[:-1])[tied]
            self.order[tied] = rows[np.lexsort((key[rows + level * _KEY_WORDS], group))]
            keys = key[self.order + level * _KEY_WORDS]
            first[1:n] |= keys[1:] != keys[:-1]
            self.sorted_keys.append(keys)

    def find(self, sought: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each longest verbatim match: suffix, position in the shard and length in words."""
        depth = np.minimum(sought.left, WINDOW_WORDS)
        key = _keys(sought.words)
        suffix = np.arange(len(sought.at))
        low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(self.order))
        for level, keys in enumerate(self.sorted_keys):
            free = _CODE_BITS * np.clip(_KEY_WORDS * (level + 1) - depth[suffix], 0, _KEY_WORDS).astype(np.uint64)
            least = key[sought.at[suffix] + level * _KEY_WORDS] >> free << free
            more = least + (np.uint64(1) << free)
            low, high = _bisect(keys, least, low, high), _bisect(keys, more, low, high)
            some = high > low
            suffix, low, high = suffix[some], low[some], high[some]
        # A word that repeats makes nearly every suffix fit everywhere, so places are listed a step at a time.
        last = np.cumsum(high - low)
        found = [(suffix[:0], self.order[:0], depth[:0])]
        for first in range(0, last[-1] if len(last) else 0, STEP):
            place = np.arange(first, min(first + STEP, last[-1]))
            row = np.searchsorted(last, place, "right")
            found.append(self._longest(sought, suffix[row], self.order[high[row] - last[row] + place]))
        return tuple(map(np.concatenate, zip(*found)))

    def _longest(self, sought: Suffixes, suffix: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the possible matches that hold and are no part of a longer one, with their lengths in words."""
        before = sought.words[sought.at[suffix] - 1]
        longest = (before == 0) | (self.words[at - 1] != before)
        suffix, at = suffix[longest], at[longest]
        depth = np.minimum(sought.left[suffix], WINDOW_WORDS)
        # Keys hold shortened hashes, so whole ones decide.
        for k in range(WINDOW_WORDS):
            same = (depth <= k) | (self.words[at + k] == sought.words[sought.at[suffix] + k])
            suffix, at, depth = suffix[same], at[same], depth[same]
        length = depth
        going = np.arange(len(suffix))
        while len(going := going[length[going] < sought.left[suffix[going]]]):
            going = going[self.words[at[going] + length[going]] == sought.words[sought.at[suffix[going]] + length[going]]]
            length[going] += 1
        return suffix, at, length


def _bisect(keys: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first position from ``low`` to ``high`` whose key is not below the wanted one, for many ranges at once."""
    low, high = low.copy(), high.copy()
    while (going := np.flatnonzero(low < high)).size:
        middle = (low[going] + high[going]) // 2
        below = keys[middle] < wanted[going]
        low[going[below]] = middle[below] + 1
        high[going[~below]] = middle[~below]
    return low


def _search_shard(batch: pa.RecordBatch, docs: list[np.ndarray], sought: Suffixes) -> pa.RecordBatch:
    size = np.array([len(d) for d in docs], np.int64)
    begin = np.cumsum(size + 1) - size - 1
    end = np.zeros(1, np.uint64)
    suffix, at, length = SuffixArray(np.concatenate([x for d in docs for x in (d, end)])).find(sought)
    doc = np.searchsorted(begin, at, "right") - 1
    first, item = at - begin[doc], sought.items[sought.item[suffix]]
    if len(earlier := batch.column("matches").flatten()):
        lengths = np.diff(batch.column("matches").offsets.to_numpy())
        doc = np.concatenate([np.repeat(np.arange(len(docs)), lengths), doc])
        first = np.concatenate([earlier.field("first_word").to_numpy(), first])
        length = np.concatenate([earlier.field("n_words").to_numpy(), length])
        item = np.concatenate([earlier.field("item_id").to_numpy(zero_copy_only=False), item])
    order = np.lexsort((first, doc))
    doc, first, length, item = doc[order], first[order], length[order], item[order]
    change = np.zeros(size.sum() + len(size) + 1, np.int64)
    np.add.at(change, begin[doc] + first, 1)
    np.add.at(change, begin[doc] + first + length, -1)
    hit = np.add.reduceat(np.cumsum(change) > 0, begin, dtype=np.int64)
    spans = pa.StructArray.from_arrays(
        [pa.array(item, pa.string()), pa.array(first, pa.int32()), pa.array(length, pa.int32())], fields=list(_SPAN))
    ends = np.searchsorted(doc, np.arange(len(docs) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), pa.array(size), pa.array(hit),
         pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "text", "n_words", "n_hit", "matches"])


def _search(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, words, start = [], 0, 0
            for row, text in enumerate(texts(batch.column("text")), 1):
                docs.append(hashes(alnum_words(text or b"")))
                words += len(docs[-1])
                if words >= SHARD_WORDS or row == batch.num_rows:
                    yield _search_shard(batch.slice(start, row - start), docs, block.value)
                    docs, words, start = [], 0, row
    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``matches`` for every row of ``docs`` (doc_id, text).

    ``matches`` lists the longest verbatim matches of at least ten words with
    an item of ``benchmark`` (item_id, text): the item, the first matching
    word and the number of words. An item of fewer words must match whole, and
    one without words matches nothing; one without an id is matched under a null.
    ``n_hit`` counts the words inside any match. Case of A-Z and punctuation do
    not count. A null text has no words; rows that repeat are each judged; other
    columns are not read.

    Every task sorts the suffixes of its own documents, shard by shard, and
    looks up all benchmark suffixes by binary search: documents are never
    shuffled. The benchmark is searched in blocks of bounded size; what one block
    gave is stored before the next is loaded.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // BLOCK_CHARS) or 1
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.expr("cast(array() as array<struct<item_id: string, first_word: int, n_words: int>>)").alias("matches"))
    for k in range(n_blocks):
        found = materialize(found) if k else found
        block = items.where(F.expr(f"pmod(xxhash64(item_id, text), {n_blocks}) = {k}")).collect()
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(Suffixes.of(block))), _SCHEMA)
    return found.drop("text")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``."""
    found = benchmark_matches(docs.select(content_key().alias("doc_id"), "text"), benchmark)
    return without(docs, materialize(found.where("n_hit > 0").select(F.col("doc_id").alias("key"))))


def documents_benchmark_matches(spark, data_dir: str) -> DataFrame:
    """How much of each row of ``documents`` is benchmark text, and a digest of the items found in it."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"))
