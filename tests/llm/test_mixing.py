import pytest

from blotter.llm import mixing
from tests.llm.rows import frame, no_documents, odd_documents, prose


def test_targets_share_out_what_full_sources_leave(spark):
    docs = frame(spark, [(k, prose(k, 100), None, "abcd"[k % 4]) for k in range(400)] + [(999, prose(999, 10), None, "tiny")])
    sizes = mixing.sized(docs)
    weights = spark.createDataFrame([("a", 8.0), ("b", 1.0), ("c", 1.0), ("tiny", 5.0)], "source string, weight double")
    plan = {r.source: r for r in mixing.mixing_plan(sizes, weights).collect()}
    assert plan["tiny"].target == 30 and plan["a"].target == 30_000 and plan["d"].target == 0
    assert plan["b"].target == plan["c"].target == pytest.approx((40_010 - 30_030) / 2)


def test_taken_words_come_near_targets_and_reruns_agree(spark):
    docs = frame(spark, [(k, prose(k, 20 + k % 90), None, "abc"[k % 3]) for k in range(600)])
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())
    taken = {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(total == pytest.approx(target, rel=0.05) for target, total in taken.items())
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = mixing.mix_sizes(docs).collect()
    assert len(got) == 10 and {r["size"] for r in got if r.doc_id in (1, 2, 3)} == {0}
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix_sizes(no_documents(spark)).count() == mixing.mixed(no_documents(spark)).count() == 0
