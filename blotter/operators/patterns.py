"""Patterns in place and time: clusters of similar incidents close by, and series at one address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.operators.geo import hex_cell

PRIORITY_DAYS = 90
CLUSTER_DAYS = 7


def priority_cases(fct: DataFrame, as_of) -> DataFrame:
    """Every recent incident with its score: severity x recency x a bonus for similar incidents close by.

    ``cluster_size`` counts the incidents of the same category in the same
    hotspot cell on the same date or the seven before it, itself included; an
    incident without coordinates counts alone. Incidents are first counted per
    cell, category and date, so no busy address meets itself row by row.
    """
    t = P.timestamp_literal(as_of)
    first = F.timestamp_add("DAY", F.lit(-PRIORITY_DAYS), t)
    q, r = hex_cell(F.col("latitude"), F.col("longitude"))
    placed = fct.select("incident_key", "jurisdiction", "offense_category", "severity_weight", "occurred_at",
                        F.to_date("occurred_at").alias("date"), q.alias("hex_q"), r.alias("hex_r"))
    cell = ["offense_category", "hex_q", "hex_r"]
    days = F.unix_date("date")
    week = Window.partitionBy(*cell).orderBy(days).rangeBetween(-CLUSTER_DAYS, 0)
    clusters = (placed.where(F.col("hex_q").isNotNull() & F.col("hex_r").isNotNull()
                             & (F.col("date") >= F.date_sub(F.to_date(first), CLUSTER_DAYS)))
                      .groupBy(*cell, "date").agg(F.count(F.lit(1)).alias("n"))
                      .select(*cell, "date", F.sum("n").over(week).alias("near")))
    recent = placed.where(F.col("occurred_at").between(first, F.timestamp_add("DAY", F.lit(1), t)))
    age = F.greatest(F.datediff(F.to_date(t), F.col("date")), F.lit(0))
    return (recent.join(clusters, [*cell, "date"], "left")
                  .withColumn("cluster_size", F.coalesce("near", F.lit(1)).cast("long"))
                  .withColumn("recency", 1 - age / F.lit(PRIORITY_DAYS + 1))
                  .select("incident_key", "jurisdiction", "offense_category", "severity_weight", "occurred_at",
                          "cluster_size", "recency",
                          (F.col("severity_weight") * F.col("recency") * (1 + F.log10("cluster_size"))).alias("score")))


def _plain(text: str) -> Column:
    """Upper-cased, trimmed, and with single spaces for runs of any white space."""
    return F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))


def incident_series(fct: DataFrame, as_of, gap_days: int) -> DataFrame:
    """Runs of two or more incidents of one category at one address, each at most ``gap_days`` x 24 hours after the last.

    Incidents of one day always belong together if gaps of a day are allowed,
    so they are added up first. Even an address that holds a large part of the
    table then has no more rows to put in order than there are days.
    """
    if gap_days < 0:
        raise ValueError("gap_days must not be negative")
    group = ["jurisdiction", "city", "address", "offense_category"]
    occurred = F.col("occurred_at")
    moment = F.to_date(occurred) if gap_days else occurred
    per_day = (fct.where(occurred <= P.timestamp_literal(as_of))
                  .select("jurisdiction", _plain("city").alias("city"), _plain("block_address").alias("address"),
                          "offense_category", "occurred_at", "severity_weight")
                  .where(F.col("address") != "")
                  .groupBy(*group, moment.alias("moment"))
                  .agg(F.min(occurred).alias("first_at"), F.max(occurred).alias("last_at"),
                       F.count(F.lit(1)).alias("incidents"), F.sum("severity_weight").alias("severity_sum")))
    order = Window.partitionBy(*group).orderBy("moment")
    continues = F.col("first_at") <= F.timestamp_add("HOUR", F.lit(24 * gap_days), F.lag("last_at").over(order))
    return (per_day.withColumn("starts", F.when(continues, 0).otherwise(1))
                   .withColumn("series", F.sum("starts").over(order))
                   .groupBy(*group, "series")
                   .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                        F.sum("incidents").alias("incidents"), F.sum("severity_sum").alias("severity_sum"))
                   .where(F.col("incidents") > 1).drop("series"))
