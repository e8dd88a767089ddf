import random
import tracemalloc

import numpy as np

from blotter.llm import decontamination as dc
from tests.llm.rows import frame, no_documents, odd_documents, prose


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_matches_are_longest_and_located(spark, monkeypatch):
    item = prose(50, 30).split()
    docs = frame(spark, [
        (1, "before " + " ".join(item[4:20]).upper() + "! after " + " ".join(item[:10])),
        (2, " ".join(item[:9]) + " other " + " ".join(item[10:19])),
        (3, "say only this, please"), (4, "say only that")])
    items = benchmark(spark, [(7, " ".join(item)), (8, "Only this"), (9, None), (10, "..."), (11, " ".join(item))])
    for block_chars in (10**6, 100):
        monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
        got = {r.doc_id: r for r in dc.benchmark_matches(docs, items).collect()}
        assert sorted(tuple(m) for m in got[1].matches) == [("11", 1, 16), ("11", 18, 10), ("7", 1, 16), ("7", 18, 10)]
        assert (got[1].n_words, got[1].n_hit) == (28, 26)
        assert (got[2].n_hit, got[3].n_hit, got[4].n_hit) == (0, 2, 0)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = dc.benchmark_matches(docs, benchmark(spark, [(1, "a")])).collect()
    assert len(got) == 10 and [r.doc_id for r in got if r.n_hit and r.n_words < 100] == [5]
    assert all(r.n_hit == 0 for r in dc.benchmark_matches(docs, benchmark(spark, [(1, None)]).where("false")).collect())
    assert dc.benchmark_matches(no_documents(spark), benchmark(spark, [(1, "a b")])).count() == 0
    kept = dc.decontaminated(docs.where("doc_id != 6 or doc_id is null"), benchmark(spark, [(1, "a")]))
    assert kept.columns == docs.columns and kept.count() == 8


def test_documents_are_rejected_by_what_they_hold(spark):
    item = prose(50, 30)
    docs = frame(spark, [(None, item), (None, prose(1)), (4, item), (4, prose(2))])
    kept = dc.decontaminated(docs, benchmark(spark, [(1, item)]))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, prose(1)), (4, prose(2))}


def longest_matches(words, item):
    """Every start and length of a match of ten words or more, or of the whole item, that cannot be extended."""
    found = set()
    for i in range(len(words)):
        for j in range(len(item)):
            if i and j and words[i - 1] == item[j - 1]:
                continue
            n = 0
            while i + n < len(words) and j + n < len(item) and words[i + n] == item[j + n]:
                n += 1
            if n >= min(dc.WINDOW_WORDS, len(item)):
                found.add((i, n))
    return found


def test_repeated_words_match_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dc, "STEP", 7)
    rng = random.Random(3)
    for k in range(60):
        words, item = (["ab"[rng.random() < k / 200] for _ in range(rng.randrange(1, size))] for size in (60, 40))
        row = type("Item", (), {"item_id": None if k % 2 else k, "text": " ".join(item)})
        sought = dc.Suffixes.of([row])
        _, at, length = dc.SuffixArray(np.append(dc.hashes(dc.alnum_words(" ".join(words).encode())), np.uint64(0))).find(sought)
        assert set(zip(at.tolist(), length.tolist())) == longest_matches(words, item)
        assert sought.items.tolist() == [None if k % 2 else str(k)]


def test_memory_stays_bounded_when_one_word_fills_a_shard():
    item = type("Item", (), {"item_id": 1, "text": "a " * 200})
    text = np.append(np.repeat(dc.hashes([b"a"]), dc.SHARD_WORDS), np.uint64(0))
    tracemalloc.start()
    _, at, length = dc.SuffixArray(text).find(dc.Suffixes.of([item]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(at) >= dc.SHARD_WORDS - 9 and length.max() == 200 and peak < 400_000_000
