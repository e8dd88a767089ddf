"""Stretches of a text that repeat one phrase over and over, found with an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import MIX, hashes, texts

#: A run holds its phrase at least so often, and at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Words of texts that one suffix array covers; a longer text has its own.
SHARD_WORDS = 1_000_000
#: Suffixes that are tested for squares at a time.
_PIECE = 4_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[k], first[k] + 1, ...`` for ``count[k]`` numbers, one range after another."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _common(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many equal ids follow from each ``a`` and ``b`` on. Every pair must differ before ``ids`` ends."""
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for k in range(16):
        open_ = open_[ids[a[open_] + k] == ids[b[open_] + k]]
        length[open_] += 1
    for p in open_:
        i, j, width = a[p] + 16, b[p] + 16, 64
        while True:
            end = min(width, len(ids) - max(i, j))
            differ = ids[i:i + end] != ids[j:j + end]
            first = int(differ.argmax())
            if differ[first]:
                break
            i, j, width = i + end, j + end, 2 * width
        length[p] = i + first - a[p]
    return length


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``ids`` and each suffix's rank, by prefix doubling over those not yet told apart.

    Equal ids must be separated by an id that occurs once, the last one included.
    """
    n = len(ids)
    key = ids << 32
    key[:-1] |= ids[1:]
    suffixes = np.argsort(key)
    key = key[suffixes]
    first = np.concatenate([[True], key[1:] != key[:-1], [True]])
    rank = np.empty(n, np.int64)
    rank[suffixes] = np.maximum.accumulate(np.where(first[:-1], np.arange(n), 0))
    depth = 2
    while len(at := np.flatnonzero(~(first[:-1] & first[1:]))):
        moved = suffixes[at]
        key = rank[moved] << 32 | rank[moved + depth]
        order = np.argsort(key)
        key, moved = key[order], moved[order]
        suffixes[at] = moved
        first[at] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[moved] = np.maximum.accumulate(np.where(first[at], at, 0))
        depth *= 2
    return suffixes, rank


def common_prefixes(ids: np.ndarray, suffixes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each rank the length of the prefix shared with the suffix before it; 0 for the first.

    Only suffixes whose preceding id differs from that of their neighbour are
    compared; from each the following ones lose one id at a time.
    """
    before = np.concatenate([[-1], suffixes[:-1]])[rank]
    own = np.concatenate([[True], (before[1:] < 1) | (ids[:-1] != ids[before[1:] - 1])])
    at = np.flatnonzero(own)
    length = np.zeros(len(at), np.int64)
    has = before[at] >= 0
    length[has] = _common(ids, at[has], before[at[has]])
    return (np.repeat(length + at, np.diff(at, append=len(ids))) - np.arange(len(ids)))[suffixes]


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each split of an interval of suffixes with a common prefix: where it begins, is split and ends.

    A run's phrase begins as many suffixes as it is repeated; intervals with fewer are left out.
    """
    none = np.flatnonzero(np.concatenate([shared == 0, [True]]))
    size = np.diff(none)
    at = _ranges(none[:-1] + 1, np.where(size >= LEAST_REPEATS, size - 1, 0))
    left, right, open_ = [0] * len(at), [0] * len(at), []
    begin = last = -1
    for k, (j, depth) in enumerate(zip(at.tolist(), shared[at].tolist())):
        if j != last + 1:
            for i, _, _ in open_:
                right[i] = last + 1
            open_, begin = [], j - 1
        while open_ and open_[-1][1] > depth:
            right[open_.pop()[0]] = j
        left[k] = open_[-1][2] if open_ else begin
        open_.append((k, depth, j))
        last = j
    for i, _, _ in open_:
        right[i] = last + 1
    return np.array(left, np.int64), at, np.array(right, np.int64)


def _squares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and root length of each phrase said twice in a row that the next word doesn't carry on.

    Both halves of such a square are suffixes in the same interval, whose depth is
    the root's length, but on different sides of a split. So for every split the
    suffixes of the smaller side look for a partner that far ahead or behind on
    the other side.
    """
    suffixes, rank = suffix_array(ids)
    shared = common_prefixes(ids, suffixes, rank)
    left, middle, right = _intervals(shared)
    depth = shared[middle]
    is_left = middle - left <= right - middle
    low, count = np.where(is_left, left, middle), np.where(is_left, middle - left, right - middle)
    other, end = np.where(is_left, middle, left), np.where(is_left, right, middle)
    cuts = np.searchsorted(np.cumsum(count), np.arange(_PIECE, count.sum() + _PIECE, _PIECE), "left") + 1
    starts, roots, begin = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for cut in cuts:
        part = slice(begin, cut)
        begin = cut
        own = np.repeat(np.arange(len(low))[part], count[part])
        suffix = suffixes[_ranges(low[part], count[part])]
        for step in (1, -1):
            partner = suffix + step * depth[own]
            inside = np.flatnonzero((partner >= 0) & (partner < len(ids)))
            at = rank[partner[inside]]
            inside = inside[(at >= other[own[inside]]) & (at < end[own[inside]])]
            starts.append(np.minimum(suffix[inside], partner[inside]))
            roots.append(depth[own[inside]])
    return np.concatenate(starts), np.concatenate(roots)


def find_runs(ids: np.ndarray) -> Runs:
    """All runs in ``ids``, by start and period.

    A run ends with one square that the next word doesn't carry on. Rotating
    the square to the left as long as the words agree leads to the run's start.
    Squares whose root is itself a repeated phrase belong to the run of that phrase.
    """
    start, period = _squares(ids)
    back = (LEAST_REPEATS - 2) * period
    fits = start >= back
    for k in range(1, LEAST_REPEATS - 1):
        fits[fits] = ids[start[fits] - k * period[fits]] == ids[start[fits]]
    start, period = start[fits], period[fits]
    end = start + 2 * period
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    turned, last = ids[::-1], len(ids) - 1
    found = []
    while len(end):
        lead = np.concatenate([[True], end[1:] != end[:-1]])
        s, p, e = start[lead], period[lead], end[lead]
        s = s - _common(turned, last - (s - 1), last - (s + p - 1))
        found.append(np.stack([s, e - s, p]))
        of = np.cumsum(lead) - 1
        rest = ~lead & ((period % p[of] != 0) | (start < s[of]))
        start, period, end = start[rest], period[rest], end[rest]
    s, n, p = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    long = n >= np.maximum(LEAST_WORDS, LEAST_REPEATS * p)
    order = np.flatnonzero(long)[np.lexsort((p[long], s[long]))]
    return Runs(s[order], n[order], p[order])


def _judged(doc_ids: pa.Array, docs: list[list[bytes]]) -> pa.RecordBatch:
    size = np.array([len(d) for d in docs], np.int64)
    begin = np.cumsum(size + 1) - size
    # Words of different texts, and the marks between texts, never equal each other.
    marked = np.zeros(size.sum() + len(docs) + 1, np.uint64)
    inside = _ranges(begin, size)
    marked[inside] = hashes([w for d in docs for w in d]) ^ np.repeat(np.arange(1, len(docs) + 1, dtype=np.uint64) * MIX, size)
    ids = np.empty(len(marked), np.int64)
    ids[inside] = pd.factorize(marked[inside])[0]
    marks = np.concatenate([begin - 1, [len(ids) - 1]])
    ids[marks] = len(ids) + np.arange(len(marks))
    runs = find_runs(ids)

    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, runs.start + runs.period, 1)
    np.add.at(repeats, runs.start + runs.length, -1)
    dropped = np.cumsum(repeats) > 0
    doc = np.searchsorted(begin, runs.start, "right") - 1
    collapsed = []
    for words, first in zip(docs, begin):
        gone = dropped[first:first + len(words)]
        collapsed.append(b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words))
    spans = pa.StructArray.from_arrays([pa.array(c) for c in (runs.start - begin[doc], runs.length, runs.period)], fields=list(_RUN))
    ends = np.searchsorted(doc, np.arange(len(docs) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["doc_id", "runs", "collapsed"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, words, start = [], 0, 0
        for row, text in enumerate(texts(batch.column(1)), 1):
            docs.append((text or b"").split())
            words += len(docs[-1])
            if words >= SHARD_WORDS or row == batch.num_rows:
                yield _judged(batch.column(0).slice(start, row - start), docs)
                docs, words, start = [], 0, row


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (doc_id, text).

    A run is a stretch of words that says one phrase at least four times in a
    row, the last time perhaps in part, and has six words or more. ``runs``
    lists each one's first word (from 0), number of words and period, which is
    the length of its shortest phrase; a run is as long as the text allows.
    ``collapsed`` is the text with each phrase said once, its words joined by
    single spaces. Words are separated by ASCII white space; their case counts.

    A null, empty or blank text has no runs and collapses to an empty one. Rows
    that repeat, or have no id, are each judged; other columns are not read. No
    rows are shuffled: every task sorts the suffixes of its own texts, some
    at a time, in time near-linear in their words, however repetitive they are.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_search, _SCHEMA)
