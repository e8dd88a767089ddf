"""Headline metrics over the fact table: daily series, KPIs, heatmap, counts.

Each operator is one scan of the fact table feeding a partial + final
aggregate; outputs are small (days x slices), so nothing here shuffles fact
rows by a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import numeric as N
from blotter.functions import parse as P
from blotter.session import materialize

TRENDS_START = "2016-01-01"
"""First date the trend series covers."""


def occurred_date() -> Column:
    return F.to_date(F.col("occurred_at"))


def hours_before(as_of, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(-hours), P.timestamp_literal(as_of))


def days_before(as_of, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-days), P.timestamp_literal(as_of))


def daily_counts(fct: DataFrame) -> DataFrame:
    """Incident count and severity sum per jurisdiction, area, category and date."""
    return (fct.where(F.col("occurred_at").isNotNull())
               .groupBy("jurisdiction", "area_name", "offense_category",
                        occurred_date().alias("occurred_date"))
               .agg(F.count(F.lit(1)).alias("incident_count"),
                    F.sum(F.col("severity_weight").cast("long")).alias("severity_sum")))


def source_counts(fct: DataFrame) -> DataFrame:
    """Rows per jurisdiction plus a total row (jurisdiction NULL), also when empty.

    The per-jurisdiction counts are stored once and feed both parts.
    """
    per = materialize(fct.groupBy("jurisdiction").agg(F.count(F.lit(1)).alias("incidents")))
    total = per.agg(F.coalesce(F.sum("incidents"), F.lit(0)).cast("long").alias("incidents"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("jurisdiction"), "incidents"))


def offense_vocabulary(fct: DataFrame) -> DataFrame:
    """Every distinct offense label per jurisdiction with its classification and count."""
    return (fct.groupBy("jurisdiction", "offense_raw", "offense_category", "severity_weight")
               .agg(F.count(F.lit(1)).alias("incidents")))


def daily_trends(fct: DataFrame, as_of) -> DataFrame:
    """Counts per date, jurisdiction and category from 2016-01-01 through as_of's date."""
    d = occurred_date()
    return (fct.where(d.between(F.lit(TRENDS_START).cast("date"), F.to_date(P.timestamp_literal(as_of))))
               .groupBy(d.alias("date"), "jurisdiction", "offense_category")
               .agg(F.count(F.lit(1)).alias("count")))


def weekday_hour_heatmap(fct: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Counts by weekday (0 = Sunday), hour, jurisdiction and category since as_of - 90 days."""
    occ = F.col("occurred_at")
    return (fct.where(occ >= days_before(as_of, days))
               .groupBy((F.dayofweek(occ) - 1).alias("weekday"), F.hour(occ).alias("hour"),
                        "jurisdiction", "offense_category")
               .agg(F.count(F.lit(1)).alias("count")))


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` to 1 decimal; NULL on a zero base."""
    return F.when(previous != 0,
                  N.round_half_even((current - previous).cast("double") / previous * 100, 1))


def summary_kpis(fct: DataFrame, as_of) -> DataFrame:
    """Headline KPIs in one row.

    One scan aggregates the fact table per (jurisdiction, category) with
    conditional counts and stores that small result; the output row and the
    top recent category are both folded from it, so fact rows are read once.
    """
    t = P.timestamp_literal(as_of)
    occ = F.col("occurred_at")
    since_7d = occ >= days_before(as_of, 7)
    slices = fct.groupBy("jurisdiction", "offense_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(occ >= hours_before(as_of, 24)).alias("n24"),
        F.count_if(occ >= hours_before(as_of, 48)).alias("n48"),
        F.count_if(F.to_date(occ) == F.to_date(t)).alias("today"),
        F.count_if(since_7d).alias("n7"),
        F.count_if((occ >= days_before(as_of, 14)) & (occ < days_before(as_of, 7))).alias("prev7"),
        F.count_if(F.col("latitude").isNull()).alias("no_lat"),
        F.min(F.to_date(occ)).alias("first_date"),
    )
    slices = materialize(slices)
    top = (slices.groupBy("offense_category").agg(F.sum("n7").alias("n7"))
                 .where(F.col("n7") > 0)
                 .agg(F.max_by("offense_category", F.struct("n7", "offense_category")).alias("top_category_7d"))
                 .withColumn("one", F.lit(1)))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    last7 = F.coalesce(F.sum("n7"), F.lit(0)).cast("long")
    prev7 = F.coalesce(F.sum("prev7"), F.lit(0)).cast("long")
    head = slices.agg(
        total.alias("total_records"),
        F.coalesce(F.sum("n24"), F.lit(0)).cast("long").alias("new_incidents_24h"),
        F.coalesce(F.sum("n48"), F.lit(0)).cast("long").alias("new_incidents_48h"),
        F.coalesce(F.sum("today"), F.lit(0)).cast("long").alias("today_count"),
        last7.alias("last_7d_count"),
        prev7.alias("prev_7d_count"),
        N.round_half_even(F.coalesce(F.sum("no_lat"), F.lit(0)).cast("double") * 100
                          / F.greatest(total, F.lit(1)), 1).alias("pct_missing_coords"),
        F.min("first_date").alias("data_start_date"),
        F.sort_array(F.collect_set("jurisdiction")).alias("sources_active"),
    ).withColumn("one", F.lit(1))
    pct = pct_change(F.col("last_7d_count"), F.col("prev_7d_count"))
    return (head.join(top, "one", "left")
                .withColumn("pct_change_7d", pct)
                .select("total_records", "new_incidents_24h", "new_incidents_48h", "today_count",
                        "last_7d_count", "prev_7d_count", "pct_change_7d",
                        F.when(F.col("pct_change_7d") > 3, "up").when(F.col("pct_change_7d") < -3, "down")
                         .when(F.col("pct_change_7d").isNotNull(), "level").alias("direction"),
                        "top_category_7d", "pct_missing_coords", "data_start_date", "sources_active"))
