"""Incident detail for the site: the 90-day export, titles, labels and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import labels as L
from blotter.functions import parse as P
from blotter.functions.ordering import with_position

DETAIL_DAYS = 90

RECENT_COLUMNS = ("incident_key", "jurisdiction", "offense_category", "severity_weight", "offense_raw",
                  "occurred_at", "block_address", "area_name", "city", "case_number", "latitude", "longitude")


def recent_rows(fct: DataFrame, as_of, days: int = DETAIL_DAYS) -> DataFrame:
    """Fact rows with ``as_of - days <= occurred_at <= as_of + 1 day``."""
    t = P.timestamp_literal(as_of)
    occ = F.col("occurred_at")
    return fct.where((occ >= F.timestamp_add("DAY", F.lit(-days), t)) & (occ <= F.timestamp_add("DAY", F.lit(1), t)))


def with_display(rows: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add ``title``, ``offense_title`` (without the method), ``category_label`` and ``jurisdiction_label``."""
    jl = jurisdictions.select(F.col("jurisdiction").alias("_jcode"), F.col("label").alias("_jlabel"))
    return (rows.join(jl, rows.jurisdiction == jl._jcode, "left")
                .withColumn("_upper_offense", F.upper("offense_raw"))
                .withColumn("title", L.incident_title("offense_raw", "method", "_upper_offense"))
                .withColumn("offense_title", L.offense_title("offense_raw", "_upper_offense"))
                .withColumn("category_label", L.category_label("offense_category"))
                .withColumn("jurisdiction_label", L.jurisdiction_label(F.col("jurisdiction"), F.col("_jlabel")))
                .drop("_jcode", "_jlabel", "_upper_offense"))


def export_shape(rows: DataFrame, *extra: str) -> DataFrame:
    """The site's incident columns: ISO time text, coordinates to 6 decimals (halves away from zero)."""
    cols = []
    for c in RECENT_COLUMNS:
        if c == "occurred_at":
            cols.append(P.iso_text("occurred_at").alias(c))
        elif c in ("latitude", "longitude"):
            cols.append(F.round(F.col(c), 6).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols, *extra)


def recent_export(fct: DataFrame, as_of) -> DataFrame:
    """The last 90 days of incidents in export shape, in no order."""
    return export_shape(recent_rows(fct, as_of))


def _positioned(rows: DataFrame) -> DataFrame:
    return with_position(rows, [F.col("occurred_at").desc(), F.col("incident_key").asc()])


def recent_incidents(fct: DataFrame, as_of) -> DataFrame:
    """The last 90 days of incidents, newest first, with their 1-based position."""
    return export_shape(_positioned(recent_rows(fct, as_of)), "position") \
        .select("position", *RECENT_COLUMNS)


def recent_with_display(fct: DataFrame, jurisdictions: DataFrame, as_of) -> DataFrame:
    """Recent incidents in export shape plus titles and display labels, in no order."""
    rows = with_display(recent_rows(fct, as_of), jurisdictions)
    return export_shape(rows, "title", "offense_title", "category_label", "jurisdiction_label")


def incident_titles(fct: DataFrame) -> DataFrame:
    rows = fct.select("incident_key", "offense_raw", "method", F.upper("offense_raw").alias("_upper_offense"))
    return rows.select("incident_key", L.incident_title("offense_raw", "method", "_upper_offense").alias("title"))


def attach_labels(fct: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    return with_display(fct, jurisdictions).select("incident_key", "category_label", "jurisdiction_label")


def incident_cards(fct: DataFrame, jurisdictions: DataFrame, as_of) -> DataFrame:
    """Recent incidents with title and display labels (computed row-locally, no join)."""
    rows = with_display(_positioned(recent_rows(fct, as_of)), jurisdictions)
    return export_shape(rows, "position", "title", "category_label", "jurisdiction_label").select(
        "position", *RECENT_COLUMNS, "title", "category_label", "jurisdiction_label")
