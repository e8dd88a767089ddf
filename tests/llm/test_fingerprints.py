import pytest
from pyspark.sql import functions as F

from blotter.llm import fingerprints as fp
from tests.llm.rows import frame, no_documents, odd_documents, prose


def mixed(a: int, b: int, share: float, n: int = 300) -> str:
    """The start of one made-up text, then the start of another."""
    cut = int(share * n)
    return " ".join(prose(a, n).split()[:cut] + prose(b, n).split()[:n - cut])


def test_likeness_follows_shared_text(spark):
    shares = [1, 0.99, 0.9, 0.5, 0]
    docs = frame(spark, [(k, mixed(1, 2, s)) for k, s in enumerate(shares)] + [(9, mixed(1, 3, 1).replace(" ", " ... ").upper())])
    found = {r.doc_id: r.fingerprint for r in fp.fingerprints(docs).collect()}
    assert found[9] == found[0]
    pairs = spark.createDataFrame([(k, found[0], found[k]) for k in range(len(shares))], "k int, a string, b string")
    near = [r.near for r in pairs.orderBy("k").select(fp.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert near[0] == 1 and near[4] == 0
    assert near == sorted(near, reverse=True)
    assert near[1] > 0.7 and near[3] > 0.05


def test_only_telling_words_count(spark):
    rare, common = "seldom", "everywhere"
    texts = [prose(k % 50, 40) + f" {common}" for k in range(100)]
    docs = frame(spark, [*enumerate(texts), (100, f"{texts[0]} {common}s"), (101, texts[0].replace(common, "")), (102, f"{texts[0]} {rare}")])
    lexicon = fp.telling_words(docs)
    words = [h for slot in lexicon.first().lexicon for h in slot]
    named = spark.createDataFrame([(common,), (rare,), (prose(0, 40).split()[0],)], "w string").select(F.xxhash64("w")).collect()
    assert [n[0] in words for n in named] == [False, True, True]
    other = frame(spark, [(1, texts[0]), (2, texts[0].replace(common, "")), (3, texts[0] + " unheard"), (4, texts[0] + f" {rare}")])
    found = [r.f for r in fp.with_fingerprints(other, lexicon, f="text").orderBy("doc_id").collect()]
    assert found[0] == found[1] == found[2] != found[3]


@pytest.mark.parametrize("n", [0, 1, 2, 63, 1000])
def test_subsets_equal_a_plain_grouping(spark, n):
    words = sorted(r.h for r in spark.range(n).select(F.xxhash64("id").alias("h")).collect())
    hashed = spark.createDataFrame([(words,)], "w array<long>").select(fp._hashed(F.col("w"))).first()[0].split(",")[1:]
    for bits, found in zip(fp.SCALES, hashed):
        own = [w % 2**64 for w in words if (w % 2**58) >> (58 - bits) == 0]
        assert [int(f[:2], 16) - 64 for f in found.split()] == list(dict.fromkeys(w >> 58 for w in own))


def test_odd_rows(spark):
    found = fp.fingerprints(odd_documents(spark)).collect()
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == 10 and all(r.fingerprint for r in found)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[5]
    assert fp.fingerprints(no_documents(spark)).count() == 0
