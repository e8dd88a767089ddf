"""Per-feed normalization: raw strings to typed, keyed and classified rows.

Each ``normalize_<feed>`` maps one raw table onto the fact columns, parses
times, numbers and coordinates leniently, and classifies the offense with that
feed's rules.
Rows are not filtered here, so the same projection also feeds the
dropped-row audit.

All of this is narrow (row-local) work: no shuffle until versions are
collapsed per incident.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.functions import rules as R

FACT_COLUMNS = (
    "incident_key", "jurisdiction", "source_incident_id", "case_number",
    "occurred_at", "occurred_end_at", "reported_at",
    "offense_raw", "offense_category", "severity_weight",
    "block_address", "city", "zip_code", "area_name",
    "latitude", "longitude", "victims", "method", "loaded_at",
)

FACT_TYPES = {
    "incident_key": "string", "jurisdiction": "string", "source_incident_id": "string",
    "case_number": "string", "occurred_at": "timestamp_ntz", "occurred_end_at": "timestamp_ntz",
    "reported_at": "timestamp_ntz", "offense_raw": "string", "offense_category": "string",
    "severity_weight": "tinyint", "block_address": "string", "city": "string", "zip_code": "string",
    "area_name": "string", "latitude": "double", "longitude": "double", "victims": "int",
    "method": "string", "loaded_at": "timestamp_ntz",
}


def _shape(df: DataFrame, feed: str, source_id: str, values: dict[str, str],
           as_of: str | datetime, blank_is_missing: bool) -> DataFrame:
    """Project a feed onto the fact columns plus ``extract_date`` and an audit column.

    ``source_id`` and ``values`` are SQL expressions; the whole projection is
    one ``selectExpr``, so building it costs a single call into Spark.
    """
    out = []
    for name in FACT_COLUMNS:
        if name == "incident_key":
            expr = f"concat('{feed}-', source_id)"
        elif name == "jurisdiction":
            expr = f"'{feed}'"
        elif name == "source_incident_id":
            expr = "source_id"
        elif name == "loaded_at":
            expr = f"TIMESTAMP_NTZ '{_as_of_text(as_of)}'"
        else:
            expr = values.get(name, "NULL")
        out.append(f"CAST({expr} AS {FACT_TYPES[name]}) AS {name}")
    blank = " WHEN source_id = '' THEN 'blank_id'" if blank_is_missing else ""
    out.append("try_cast(extract_date AS DATE) AS extract_date")
    out.append(f"CASE WHEN source_id IS NULL THEN 'null_id'{blank} END AS drop_reason")
    return df.selectExpr("*", f"{source_id} AS source_id").selectExpr(*out)


def _as_of_text(as_of) -> str:
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(as_of)


def normalize_moco(raw: DataFrame, as_of) -> DataFrame:
    """moco: ISO times; classified on ``crimename2`` alone."""
    raw = raw.selectExpr("*", "upper(crimename2) AS _label")
    values = {
        "case_number": "case_number",
        "occurred_at": P.iso_timestamp_sql("start_date"),
        "occurred_end_at": P.iso_timestamp_sql("end_date"),
        "offense_raw": "coalesce(crimename2, crimename3)",
        "offense_category": R.first_match_sql("_label", R.MOCO_CATEGORY_RULES, R.DEFAULT_CATEGORY),
        "severity_weight": R.first_match_sql("_label", R.MOCO_SEVERITY_RULES, R.DEFAULT_SEVERITY),
        "block_address": "location",
        "city": "city",
        "zip_code": "zip_code",
        "area_name": "district",
        "latitude": P.coordinate_sql("latitude"),
        "longitude": P.coordinate_sql("longitude"),
        "victims": P.int_half_even_sql("victims"),
    }
    return _shape(raw, "moco", "incident_id", values, as_of, False)


def normalize_pgc(raw: DataFrame, as_of) -> DataFrame:
    """pgc: two dataset generations with different column names, coalesced."""
    raw = raw.selectExpr("*", "upper(coalesce(clearance_code_inc_type, offense, inc_type)) AS _off")
    values = {
        "case_number": "source_id",
        "occurred_at": P.iso_timestamp_sql("`date`"),
        "offense_raw": "_off",
        "offense_category": R.first_match_sql("_off", R.PGC_CATEGORY_RULES, R.DEFAULT_CATEGORY),
        "severity_weight": R.first_match_sql("_off", R.PGC_SEVERITY_RULES, R.DEFAULT_SEVERITY),
        "block_address": "coalesce(street_address, location, address)",
        "city": "city",
        "zip_code": "zip_code",
        "area_name": "coalesce(pgpd_sector, sector, pgpd_beat)",
        "latitude": P.coordinate_sql("latitude"),
        "longitude": P.coordinate_sql("longitude"),
    }
    return _shape(raw, "pgc", "coalesce(incident_case_id, id)", values, as_of, False)


def _with_nibrs_severity(raw: DataFrame, label_sql: str) -> DataFrame:
    """Add the upper-cased label ``_off`` and its severity ``_sev`` as their own projections.

    Each is referenced many times by the rule chains; a separate projection
    makes Spark evaluate it once per row instead of once per keyword test.
    """
    return (raw.selectExpr("*", f"upper({P.trim_spaces_sql(label_sql)}) AS _off")
               .selectExpr("*", f"{R.first_match_sql('_off', R.NIBRS_SEVERITY_RULES, R.DEFAULT_SEVERITY)} AS _sev"))


def _nibrs_category_sql() -> str:
    fixed = " ".join(f"WHEN _sev = {sev} THEN '{cat}'" for sev, cat in R.NIBRS_SEVERITY_CATEGORIES)
    return f"CASE {fixed} ELSE {R.first_match_sql('_off', R.NIBRS_CATEGORY_RULES, R.DEFAULT_CATEGORY)} END"


def _sentence_district_sql(c: str) -> str:
    """``MOUNT VERNON`` to ``Mount vernon District`` (first character upper only)."""
    return (f"CASE WHEN {c} IS NOT NULL THEN concat(upper(substring({c}, 1, 1)), lower(substring({c}, 2)), "
            f"' District') END")


def normalize_fairfax(raw: DataFrame, as_of) -> DataFrame:
    """fairfax: one row per victim or offense; occurrence falls back to report time."""
    raw = _with_nibrs_severity(raw, "coalesce(ViolationCodeReference_Descript, IBRDescription, "
                                    "EventDescription, Category)")
    reported = P.epoch_timestamp_sql("coalesce(DateReported, ReportDate)")
    values = {
        "case_number": "source_id",
        "occurred_at": f"coalesce({P.epoch_timestamp_sql('BeginDate')}, {reported})",
        "reported_at": reported,
        "offense_raw": "_off",
        "offense_category": _nibrs_category_sql(),
        "severity_weight": "_sev",
        "area_name": _sentence_district_sql("DISTRICT"),
        "latitude": P.coordinate_sql("latitude"),
        "longitude": P.coordinate_sql("longitude"),
    }
    return _shape(raw, "fairfax", P.trim_spaces_sql("IncidentNumber"), values, as_of, True)


def normalize_pwc(raw: DataFrame, as_of) -> DataFrame:
    """pwc: case id falls back to the row id only when NULL; a blank case id is dropped."""
    raw = _with_nibrs_severity(raw, "coalesce(IBRCode, CrimeCategory)")
    values = {
        "case_number": "source_id",
        "occurred_at": P.epoch_timestamp_sql("OccurredOn"),
        "occurred_end_at": P.epoch_timestamp_sql("OccurredBetween"),
        "offense_raw": "_off",
        "offense_category": _nibrs_category_sql(),
        "severity_weight": "_sev",
        "block_address": "BlockAddress",
        "city": "City",
        "zip_code": "ZipCode",
        "area_name": "City",
        "latitude": P.coordinate_sql("latitude"),
        "longitude": P.coordinate_sql("longitude"),
    }
    return _shape(raw, "pwc", f"coalesce({P.trim_spaces_sql('CaseNo')}, InstanceID)", values, as_of, True)


def normalize_dc(raw: DataFrame, offense_map: DataFrame, as_of) -> DataFrame:
    """dc: a closed vocabulary looked up exactly in ``offense_map``; three epoch times.

    The lookup is an equi-join against a small dimension; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    dim = offense_map.where("jurisdiction = 'dc'").selectExpr(
        "source_offense AS OFFENSE", "offense_category AS map_category",
        "CAST(severity_weight AS TINYINT) AS map_severity")
    joined = raw.join(dim, on="OFFENSE", how="left")
    values = {
        "case_number": "CCN",
        "occurred_at": P.epoch_timestamp_sql("START_DATE"),
        "occurred_end_at": P.epoch_timestamp_sql("END_DATE"),
        "reported_at": P.epoch_timestamp_sql("REPORT_DAT"),
        "offense_raw": "OFFENSE",
        "offense_category": f"coalesce(map_category, '{R.DEFAULT_CATEGORY}')",
        "severity_weight": f"coalesce(map_severity, {R.DEFAULT_SEVERITY})",
        "block_address": "BLOCK",
        "city": "'WASHINGTON'",
        "area_name": "concat('Ward ', WARD)",
        "latitude": P.coordinate_sql("LATITUDE"),
        "longitude": P.coordinate_sql("LONGITUDE"),
        "method": "METHOD",
    }
    return _shape(joined, "dc", "CCN", values, as_of, False)


def normalize_feed(feed: str, raw: DataFrame, offense_map: DataFrame | None, as_of) -> DataFrame:
    if feed == "moco":
        return normalize_moco(raw, as_of)
    if feed == "pgc":
        return normalize_pgc(raw, as_of)
    if feed == "fairfax":
        return normalize_fairfax(raw, as_of)
    if feed == "pwc":
        return normalize_pwc(raw, as_of)
    if feed == "dc":
        return normalize_dc(raw, offense_map, as_of)
    raise ValueError(f"unknown feed {feed!r}")


def normalized_feeds(feeds: dict[str, DataFrame], offense_map: DataFrame, as_of) -> DataFrame:
    """Bag union of every feed's normalized rows (dropped rows still included)."""
    out = None
    for feed, raw in feeds.items():
        df = normalize_feed(feed, raw, offense_map, as_of)
        out = df if out is None else out.unionByName(df)
    return out


def typed_feed_rows(feeds: dict[str, DataFrame], offense_map: DataFrame, as_of) -> DataFrame:
    """Every kept raw row, typed, keyed and classified; repeats included.

    Columns: the fact columns plus ``extract_date`` (date).
    """
    return (normalized_feeds(feeds, offense_map, as_of)
            .where(F.col("drop_reason").isNull())
            .drop("drop_reason"))


def dropped_raw_rows(feeds: dict[str, DataFrame], offense_map: DataFrame, as_of) -> DataFrame:
    """Raw rows dropped for lacking a usable source id, per feed and reason."""
    return (normalized_feeds(feeds, offense_map, as_of)
            .where(F.col("drop_reason").isNotNull())
            .groupBy("jurisdiction", F.col("drop_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("dropped")))
