"""Mixing the sources of a corpus to target weights, by repeating and dropping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.ordering import with_position
from blotter.llm.frames import broadcast_if_small
from blotter.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: How often a document may be repeated at most.
MOST_REPEATS = 3
#: Hash seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 16


def _draw(seed: Column | int) -> Column:
    """A number from 0 to 1 for each document and seed, the same in every run."""
    return F.pmod(F.xxhash64("draw", F.lit(seed) if isinstance(seed, int) else seed), F.lit(2**40)) / F.lit(2**40)


def _copies(seed: Column | int) -> Column:
    """The whole part of the repetition rate, and one more copy with the chance of its fraction."""
    return (F.floor("rate") + F.when(_draw(seed) < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and a number to draw by, for every row of ``docs``."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.col("doc_id").cast("long"), text).alias("draw"))


def mixing_plan(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Each source's ``source_size``, ``target`` size, repetition ``rate`` and hash ``seed``.

    All sources together keep their total size. ``weights`` (source, weight)
    share it out; what a source would get beyond ``MOST_REPEATS`` times its own
    size is shared among the others by weight, again and again until no source is
    above. A source without a weight, or without words, gets nothing.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = materialize(totals.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(MOST_REPEATS)).alias("most")))
    level, full = 0.0, F.col("weight") * F.lit(0.0) > F.col("most")
    while True:
        left = sources.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                           F.sum(F.when(~full, F.col("weight")))).first()
        higher = left[0] / left[1] if left[1] else level
        if higher <= level * (1 + 1e-12):
            break
        level, full = higher, F.col("weight") * F.lit(higher) > F.col("most")
    planned = materialize(sources.select(
        "source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))

    taken = (_by_source(sizes, planned).groupBy("source")
             .agg(*[F.sum(F.col("size") * _copies(k)).alias(f"taken_{k}") for k in range(SEEDS)]))
    off = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)]
    taken = taken.withColumnRenamed("source", "named")
    return materialize(planned.join(taken, F.col("source").eqNullSafe(F.col("named")))
                       .select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")))


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of its source to each row; a null source is one of its own."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "planned"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def alternating_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn, over sources by code point, null last."""
    ranked = with_position(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", turn[(F.col("position") - 1) % len(weights)].alias("weight"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: ``taken`` words, repeats counted, with the plan of its source."""
    sizes = materialize(sized(docs))
    plan = mixing_plan(sizes, alternating_weights(sizes))
    return _by_source(sizes, plan).select("doc_id", "size", "source_size", "target",
                                          (F.col("size") * _copies(F.col("seed"))).alias("taken"), _copies(F.col("seed")).alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the plan of its source says, with all their columns.

    Null texts have no words, but are repeated and dropped like others. Rows
    without an id are drawn by their text.
    """
    sizes = materialize(sized(docs))
    plan = mixing_plan(sizes, alternating_weights(sizes))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"),
                       F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("draw"))
    copies = _by_source(rows, plan).select("doc", F.explode(F.array_repeat(F.lit(True), _copies(F.col("seed")))))
    return copies.select("doc.*")


def documents_mix(spark, data_dir: str) -> DataFrame:
    """The mix of all rows of ``documents``."""
    return mix_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
