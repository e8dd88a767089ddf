import random

from blotter.llm.repetition import repeated_runs
from tests.llm.rows import frame, no_documents, odd_documents


def runs_of(words):
    """All runs by comparing every word with the one each period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts():
    """Short texts of few different words, half of them ending in a repeated phrase."""
    rng = random.Random(4)
    for k in range(400):
        words = rng.choices(["a", "A", "b", "né", "…"][:1 + k % 5], k=rng.randint(0, 60))
        if k % 2 and words:
            at, period = rng.randrange(len(words)), rng.randint(1, 12)
            phrase = words[at:at + period]
            words = words[:at] + (phrase * 60)[:len(words) - at]
        yield words


def test_runs_equal_brute_force(spark):
    made = list(made_up_texts())
    got = repeated_runs(frame(spark, [(k, " \n".join(words)) for k, words in enumerate(made)])).collect()
    assert len(got) == len(made)
    assert sum(len(r.runs) for r in got) > 100
    for row in got:
        words = made[row.doc_id]
        runs = runs_of(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = repeated_runs(docs).collect()
    assert len(got) == docs.count()
    assert all(r.runs == [] for r in got)
    assert [r.collapsed for r in got if r.doc_id in (1, 2, 3)] == ["", "", ""]
    assert repeated_runs(no_documents(spark)).count() == 0


def test_very_long_repetitive_texts(spark):
    one, many = "ha " * 300_000, "x " + " ".join(str(i % 9999) for i in range(150_000))
    got = {r.doc_id: r for r in repeated_runs(frame(spark, [(1, one), (2, many), (3, one)])).collect()}
    assert [tuple(r) for r in got[1].runs] == [tuple(r) for r in got[3].runs] == [(0, 300_000, 1)]
    assert got[1].collapsed == "ha"
    assert [tuple(r) for r in got[2].runs] == [(1, 150_000, 9999)]
