from collections import Counter
from math import comb

from pyspark.sql import functions as F

from blotter.llm import quality
from tests.llm.rows import frame, no_documents, odd_documents, prose


def test_statistics_equal_a_plain_count(spark):
    texts = ["a b c a b c a b", "x\nx\n\n \nx y\n", "# $a &", "one two", prose(1) + "\n" + prose(1), "é ß é ß é"]
    got = {r.doc_id: r for r in quality.text_statistics(frame(spark, list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert got[2].n_symbols == 3


def test_allowed_rejections_follow_the_binomial_distribution(spark):
    def exact(n, share, risk):
        total, k = 0.0, -1
        for i in range(n + 1):
            total += comb(n, i) * share**i * (1 - share) ** (n - i)
            if total > risk:
                return k
            k = i
    for n in (10, 200, 700, 1500):
        got = spark.range(1).select(quality._allowed(F.lit(n), 0.02, 0.01)).first()[0]
        assert got == exact(n, 0.02, 0.01)


def test_only_languages_with_enough_labels_lose_documents(spark):
    clean = [(k, prose(k), "many") for k in range(700)] + [(1000 + k, prose(k), "few") for k in range(20)]
    junk = [(2000, prose(1).replace(" ", "$$$ "), "many"), (2001, prose(1).replace(" ", "$$$ "), "few")]
    labels = spark.createDataFrame([(k, 1) for k, *_ in clean], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(frame(spark, clean + junk), labels).collect()}
    assert not kept[2000] and kept[2001] and all(kept[k] for k, *_ in clean)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (None, None), (4, 0)], "doc_id long, quality int")
    got = quality.quality_verdicts(odd_documents(spark), labels).collect()
    assert len(got) == 10 and {r.base_failed for r in got if r.doc_id in (1, 2, 3)} == {True}
    assert quality.quality_verdicts(no_documents(spark), labels.where("false")).count() == 0
