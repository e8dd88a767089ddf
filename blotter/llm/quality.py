"""Quality rules whose cutoffs are chosen on labelled documents, with a guarantee on good documents lost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import broadcast_if_small, let
from blotter.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Of the good documents of a stratum, each rule may reject this share at most,
FALSE_REJECTION = 0.01
#: and the chance that any rule in any stratum exceeds it is at most this.
RISK = 0.05

# Each rule rejects documents whose value is above a cutoff. The candidates go from strict to loose.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0]),
    "dup_line_share": ("n_dup_lines / n_lines", [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]),
    "repeat_share": ("n_repeat_words / n_words", [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45]),
    "capital_share": ("n_capitals / word_chars", [0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]),
}


def _repeat_words(words: Column) -> Column:
    """Words inside a three-word window that the text has more than once.

    Windows are sorted by hash, so that equal ones are neighbours; the
    positions of repeated ones are then put in order and their cover is added up.
    """
    windows = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    repeated = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, j: (
        F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"]))))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return F.when(F.size(words) < 3, 0).otherwise(covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs``, with its ``doc_id`` and ``lang``; a null text has none.

    ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(others: str) -> Column:
        return F.length(F.regexp_replace("text", others, "")).cast("long")

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
            .select("doc_id", "lang", "text", F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"), lines.alias("lines"))
            .select("doc_id", "lang", F.size("words").cast("long").alias("n_words"),
                    count(r"[\x20\x09-\x0D]+").alias("word_chars"),
                    count(r"[^#*$%&|<>]+").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    F.size("lines").cast("long").alias("n_lines"), count("[^A-Z]+").alias("n_capitals")))


def _allowed(n: Column, share: float, risk: float) -> Column:
    """The most false rejections among ``n`` good documents that still prove a rate below ``share``; -1 if none do.

    Adds up the exact binomial distribution in logarithms, as its first terms
    are too small for a double.
    """
    odds = math.log(share / (1 - share))
    start = F.struct((n * math.log1p(-share)).alias("term"), F.lit(-1e300).alias("total"), F.lit(-1).alias("k"))

    def step(a: Column, i: Column) -> Column:
        high, low = F.greatest(a["total"], a["term"]), F.least(a["total"], a["term"])
        total = high + F.log1p(F.exp(low - high))
        return F.struct((a["term"] + F.log(F.greatest(n - i, F.lit(1)) / (i + 1)) + odds).alias("term"), total.alias("total"),
                        F.when(total <= math.log(risk), i).otherwise(a["k"]).cast("int").alias("k"))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(n * share).cast("int")), start, step, lambda a: a["k"])


def choose_cutoffs(good: DataFrame, n_strata: int) -> DataFrame:
    """The strictest safe cutoff of each rule for every ``lang`` of ``good``; null where none can be proven safe.

    ``good`` holds statistics of documents labelled as good. Cutoffs are tested
    from loose to strict until one fails, which needs no correction within a
    rule; the risk is divided among all rules and strata.
    """
    rejected = [F.array(*[F.count_if(F.expr(f"{value} > {c}")) for c in cutoffs]).alias(rule)
                for rule, (value, cutoffs) in RULES.items()]
    counts = good.groupBy("lang").agg(F.count("*").alias("n"), *rejected)
    allowed = _allowed(F.col("n"), FALSE_REJECTION, RISK / (len(RULES) * max(n_strata, 1)))
    counts = counts.withColumn("allowed", allowed)

    def safe(rule: str, cutoffs: list[float]) -> Column:
        proven = F.zip_with(F.array(*map(F.lit, cutoffs)), F.col(rule), lambda c, lost: F.when(lost <= F.col("allowed"), c))
        return F.array_min(proven)

    return counts.select("lang", *[safe(rule, cutoffs).alias(f"{rule}_cutoff") for rule, (_, cutoffs) in RULES.items()])


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every row of ``docs`` (doc_id, text, lang), whether it fails the base rules, and if it is kept.

    The base rules reject texts of fewer than 50 words and those that mostly
    repeat themselves. The others reject by cutoffs learned for each language
    from ``labels`` (doc_id, quality: 1 is good). A language with too few labels
    to prove a cutoff safe loses no document to it; documents without a language
    are a stratum of their own. Repeated rows are each judged.
    """
    short = F.col("n_words") < 50
    base = short | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = materialize(text_statistics(docs).withColumn("base_failed", base))
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    good = materialize(stats.where("not base_failed").join(good, "doc_id", "left_semi"))
    cutoffs = materialize(choose_cutoffs(good, good.select("lang").distinct().count()))
    cutoffs = broadcast_if_small(cutoffs.withColumnRenamed("lang", "stratum"))
    failed = " or ".join(f"coalesce({value} > {rule}_cutoff, false)" for rule, (value, _) in RULES.items())
    return (stats.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left")
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~F.expr(failed)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def documents_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdicts on every row of ``documents``, learned from ``labels``."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
