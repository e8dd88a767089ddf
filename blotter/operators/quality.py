"""Data tests for the fact table and a zero-tolerance comparison of two builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.functions import rules as R
from blotter.sources.raw import FEEDS

# Bounding box of the covered region, used by the coordinate check.
DEFAULT_BOX = {"lat_min": 38.0, "lat_max": 40.0, "lon_min": -78.5, "lon_max": -76.0}

NOT_NULL_COLUMNS = ("incident_key", "jurisdiction", "source_incident_id", "offense_category",
                    "severity_weight", "loaded_at")


def incident_quality_checks(fct: DataFrame, lat_min: float = DEFAULT_BOX["lat_min"],
                            lat_max: float = DEFAULT_BOX["lat_max"], lon_min: float = DEFAULT_BOX["lon_min"],
                            lon_max: float = DEFAULT_BOX["lon_max"]) -> DataFrame:
    """One row per check with its violation count; all twelve checks always present.

    One pass: rows are counted per key (partially aggregated before the
    shuffle) together with every row-level check, then summed into one row.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    checks: dict[str, Column] = {f"null_{c}": F.col(c).isNull() for c in NOT_NULL_COLUMNS}
    checks["null_occurred_at"] = F.col("occurred_at").isNull()
    checks["bad_jurisdiction"] = F.col("jurisdiction").isNotNull() & ~F.col("jurisdiction").isin(*FEEDS)
    checks["bad_category"] = F.col("offense_category").isNotNull() & ~F.col("offense_category").isin(*R.CATEGORIES)
    checks["bad_severity"] = F.col("severity_weight").isNotNull() & ~F.col("severity_weight").between(1, 10)
    checks["coords_outside_box"] = ((lat.isNotNull() & ~lat.between(lat_min, lat_max))
                                    | (lon.isNotNull() & ~lon.between(lon_min, lon_max)))
    per_key = fct.groupBy("incident_key").agg(F.count(F.lit(1)).alias("_n"),
                                              *[F.count_if(c).alias(name) for name, c in checks.items()])
    wide = per_key.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count_if(F.col("incident_key").isNotNull()))
        .cast("long").alias("duplicate_key"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in checks])
    names = ["duplicate_key"] + list(checks)
    stack = "stack({}, {}) as (check, violations)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return wide.selectExpr(stack)


PARITY_COLUMNS = ("incident_key", "jurisdiction", "offense_category", "occurred_at")
"""What ``build_parity_diff`` reads of a build."""


def _build_metrics(fct: DataFrame) -> DataFrame:
    """Long (metric, value) rows describing one build."""
    head = fct.agg(F.count(F.lit(1)).cast("string").alias("rows"),
                   F.count_distinct("incident_key").cast("string").alias("distinct_keys"),
                   P.iso_text(F.min("occurred_at")).alias("min_occurred_at"),
                   P.iso_text(F.max("occurred_at")).alias("max_occurred_at"))
    head = head.selectExpr("stack(4, 'rows', rows, 'distinct_keys', distinct_keys, "
                           "'min_occurred_at', min_occurred_at, 'max_occurred_at', max_occurred_at) "
                           "as (metric, value)")
    pairs = (fct.groupBy("jurisdiction", "offense_category").agg(F.count(F.lit(1)).alias("n"))
                .select(F.concat_ws(":", F.lit("count"), "jurisdiction", "offense_category").alias("metric"),
                        F.col("n").cast("string").alias("value")))
    return head.unionByName(pairs)


def build_parity_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Metrics whose values differ between two builds (NULL equals NULL)."""
    lm = _build_metrics(left).withColumnRenamed("value", "left_value")
    rm = _build_metrics(right).withColumnRenamed("value", "right_value")
    is_count = F.col("metric").startswith("count:")
    joined = lm.join(rm, "metric", "full_outer")
    lv = F.when(is_count, F.coalesce("left_value", F.lit("0"))).otherwise(F.col("left_value"))
    rv = F.when(is_count, F.coalesce("right_value", F.lit("0"))).otherwise(F.col("right_value"))
    return (joined.select("metric", lv.alias("left_value"), rv.alias("right_value"))
                  .where(~F.col("left_value").eqNullSafe(F.col("right_value"))))
