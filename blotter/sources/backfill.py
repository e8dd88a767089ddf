"""Backfill: a first run, or one after lost state, over the whole published history of each source.

Agencies publish their history as datasets: yearly layers, one service per kind of
incident, or a frozen dataset beside the current one. ``publish`` stores raw rows in that
layout, one folder per dataset, and ``backfill`` lands what is newer than a start date.
Datasets that cannot hold such records are skipped by their folder's name, unread.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.sources.raw import RAW_COLUMNS, raw_schema

PGC_FROZEN_BEFORE = datetime(2023, 7, 6)
"""pgc's older dataset takes no more records; those from this day on are in the current one."""


def _cursor(source: Row) -> Column:
    text = F.coalesce(*[F.col(c) for c in source.cursor_field.split("|")])
    return P.epoch_timestamp(text) if source.time_format == "epoch_ms" else P.iso_timestamp(text)


def _dataset(feed: str, as_of) -> Column:
    """The dataset that publishes a record; NULL if none does."""
    cursor = F.col("cursor_at")
    if feed == "dc":
        year = F.year(cursor)
        return F.when(year <= F.year(P.timestamp_literal(as_of)), year.cast("string"))
    if feed == "pgc":
        return F.when(cursor < P.timestamp_literal(PGC_FROZEN_BEFORE), "frozen").otherwise("current")
    return F.coalesce("Category", F.lit("unknown")) if feed == "fairfax" else F.lit("all")


def publish(feeds: dict[str, DataFrame], jurisdictions: DataFrame, as_of, root: str) -> None:
    """Store each feed's rows under ``root/source=/dataset=``. Rows without a cursor value are in no dataset."""
    for source in jurisdictions.collect():
        rows = feeds[source.jurisdiction].withColumn("cursor_at", _cursor(source)).where("cursor_at is not null")
        (rows.withColumn("dataset", _dataset(source.jurisdiction, as_of)).where("dataset is not null")
             .write.partitionBy("dataset").parquet(f"{root}/source={source.jurisdiction}"))


def published(spark: SparkSession, root: str, feed: str, start: datetime) -> DataFrame:
    """A feed's records from the datasets that can hold any newer than ``start``."""
    schema = raw_schema(feed).add("cursor_at", "timestamp_ntz").add("dataset", "string")
    rows = spark.read.schema(schema).parquet(f"{root}/source={feed}")
    if feed == "dc":
        return rows.where(F.col("dataset").cast("int") >= start.year)
    if feed == "pgc" and start >= PGC_FROZEN_BEFORE:
        return rows.where("dataset != 'frozen'")
    return rows


def backfill(spark: SparkSession, jurisdictions: DataFrame, since, published_root: str, landing_root: str) -> DataFrame:
    """Land all records newer than ``since`` minus each source's overlap under ``landing_root/source=/dataset=``.

    Returns (source, dataset, start, landed) for every dataset that was read and holds records.
    """
    result = None
    for source in jurisdictions.collect():
        feed = source.jurisdiction
        start = datetime.fromisoformat(str(since)) - timedelta(hours=source.overlap_hours)
        rows = published(spark, published_root, feed, start)
        is_new = F.col("cursor_at") > P.timestamp_literal(start)
        fields = F.map_from_arrays(F.array(*map(F.lit, RAW_COLUMNS[feed])), F.array(*RAW_COLUMNS[feed]))
        (rows.where(is_new).select("extract_date", "dataset", F.map_filter(fields, lambda k, v: v.isNotNull()).alias("fields"))
             .write.partitionBy("dataset").parquet(f"{landing_root}/source={feed}"))
        # An empty name comes back from its folder as NULL.
        counts = (rows.groupBy(F.coalesce("dataset", F.lit("")).alias("dataset")).agg(F.count_if(is_new).alias("landed"))
                      .select(F.lit(feed).alias("source"), "dataset", P.timestamp_literal(start).alias("start"), "landed"))
        result = counts if result is None else result.unionByName(counts)
    return result
