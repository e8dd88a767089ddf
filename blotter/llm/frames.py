"""Small DataFrame helpers that several operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast when it has at most ``max_rows`` rows.

    Joining it to a corpus then moves no text. A larger table is left for a
    shuffled join. ``keys`` should be stored, since its rows are counted.
    """
    return F.broadcast(keys) if keys.limit(max_rows + 1).count() <= max_rows else keys


def content_key() -> Column:
    """Names a row by its id and text, so that rows without an id, or that share one, can be told apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``content_key`` is a ``key`` of ``rejected``."""
    rows = docs.select(F.struct("*").alias("doc"), content_key().alias("key"))
    return rows.join(broadcast_if_small(rejected.select("key")), "key", "left_anti").select("doc.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each id and text. Only rows that repeat are shuffled."""
    repeated = materialize(docs.select(content_key().alias("key")).groupBy("key").count().where("count > 1").select("key"))
    if repeated.isEmpty():
        return docs
    rows = docs.select(F.struct("*").alias("doc"), content_key().alias("key")).join(broadcast_if_small(repeated), "key")
    first = rows.groupBy("key").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    return without(docs, repeated).union(first.select("doc.*"))


def hashed_sample(rows: DataFrame, n: int, *columns: str) -> DataFrame:
    """About ``n`` rows, all if there are no more and never over twice as many, chosen by a hash of ``columns``.

    Every task picks its own rows, so that what is gathered does not grow with
    the number of tasks, and the choice is the same in every run.
    """
    total = rows.count()
    return rows.where(F.pmod(F.xxhash64(*columns), F.lit(total)) < n).limit(2 * n) if total > n else rows


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it many times, also inside lambdas."""
    return F.transform(F.array(value), body)[0]
