"""Small hand-made inputs for the tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.normalize import FACT_COLUMNS, FACT_TYPES
from blotter.sources.raw import raw_schema

AS_OF = "2026-12-31 12:00:00"


def fact_schema() -> str:
    return ", ".join(f"{c} {FACT_TYPES[c]}" for c in FACT_COLUMNS)


def facts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows from partial dicts; missing columns are NULL, keys get defaults."""
    out = []
    for i, r in enumerate(rows):
        d = {c: None for c in FACT_COLUMNS}
        d.update({"incident_key": f"moco-{i}", "jurisdiction": "moco", "source_incident_id": str(i),
                  "offense_category": "other", "severity_weight": 1,
                  "loaded_at": dt.datetime(2026, 12, 31, 12)})
        d.update(r)
        if isinstance(d["occurred_at"], str):
            d["occurred_at"] = dt.datetime.fromisoformat(d["occurred_at"])
        out.append(tuple(d[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(out, fact_schema())


def raw_rows(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """Raw feed rows (all strings) from partial dicts; missing columns are NULL."""
    schema = raw_schema(feed)
    names = [f.name for f in schema.fields]
    data = []
    for r in rows:
        d = {c: None for c in names}
        d["extract_date"] = "2026-12-01"
        d.update(r)
        data.append(tuple(d[c] for c in names))
    return spark.createDataFrame(data, schema)


def empty_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {f: raw_rows(spark, f, []) for f in ("moco", "dc", "pgc", "fairfax", "pwc")}


def offense_map(spark: SparkSession) -> DataFrame:
    rows = [("HOMICIDE", "dc", "homicide", 10), ("SEX ABUSE", "dc", "sexual", 9),
            ("ASSAULT W/DANGEROUS WEAPON", "dc", "violent", 8), ("ROBBERY", "dc", "violent", 7),
            ("ARSON", "dc", "property", 6), ("BURGLARY", "dc", "property", 5),
            ("MOTOR VEHICLE THEFT", "dc", "vehicle", 4), ("THEFT F/AUTO", "dc", "vehicle", 3),
            ("THEFT/OTHER", "dc", "property", 3)]
    return spark.createDataFrame(rows, "source_offense string, jurisdiction string, offense_category string, "
                                       "severity_weight tinyint")


def jurisdictions(spark: SparkSession) -> DataFrame:
    rows = [("moco", "North", 1000000, "iso", "start_date", 24),
            ("dc", "Capital", 700000, "epoch_ms", "REPORT_DAT", 24),
            ("pgc", "East", 900000, "iso", "date", 24),
            ("fairfax", "West", 1100000, "epoch_ms", "DateReported|ReportDate", 24),
            ("pwc", "South", 500000, "epoch_ms", "OccurredOn", 168)]
    return spark.createDataFrame(rows, "jurisdiction string, label string, population bigint, time_format string, "
                                       "cursor_field string, overlap_hours int")
