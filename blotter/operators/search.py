"""Map and search views over the recent-incident export.

Filters are plain conjunctive predicates over the export rows. Query text is
a parameter, normalized once on the driver; matching against data happens in
Spark expressions (``contains`` is a literal substring test, so ``%``, ``_``
and ``.`` in a query are ordinary characters).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.functions import rules as R
from blotter.operators.detail import RECENT_COLUMNS

MIN_SEVERITIES = (1, 4, 7)
RANGE_DAYS = (1, 7, 30, 90)
PAGE_SIZE = 60
SUGGESTIONS = 8
MIN_SUGGEST_CHARS = 3
PLAYBACK_DAYS = 30

_CASE_STRIP_PY = re.compile(r"[#\-\s]")
_CASE_STRIP_JAVA = r"(?U)[#\-\s]"


def normalize_case_query(query: str | None) -> str:
    """Upper-case and drop ``#``, ``-`` and all white space (Unicode included)."""
    return _CASE_STRIP_PY.sub("", (query or "").upper())


def normalized_case_number(c: Column) -> Column:
    return F.regexp_replace(F.upper(c), _CASE_STRIP_JAVA, "")


def _occurred(recent: DataFrame) -> Column:
    return F.col("occurred_at").cast("timestamp_ntz")


def _has_coords() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def _filters(jurisdiction: str | None, category: str | None, min_severity: int | None) -> Column:
    cond = F.lit(True)
    if jurisdiction:
        cond = cond & (F.col("jurisdiction") == jurisdiction)
    if category:
        cond = cond & (F.col("offense_category") == category)
    if min_severity:
        cond = cond & (F.col("severity_weight") >= min_severity)
    return cond


def _since(as_of, days: int) -> Column:
    return F.col("occurred_at").cast("timestamp_ntz") >= F.timestamp_add("DAY", F.lit(-days),
                                                                          P.timestamp_literal(as_of))


def map_filter(recent: DataFrame, as_of, jurisdiction: str | None = None, category: str | None = None,
               min_severity: int = 1, range_days: int = 7) -> DataFrame:
    """Incidents shown on the map: geocoded, matching the filters, within the day range."""
    return (recent.where(_has_coords() & _filters(jurisdiction, category, min_severity) & _since(as_of, range_days))
                  .select(*RECENT_COLUMNS))


def case_lookup(recent: DataFrame, query: str) -> DataFrame:
    """Geocoded incidents whose normalized case number contains the normalized query."""
    q = normalize_case_query(query)
    if not q:
        return recent.where(F.lit(False)).select(*RECENT_COLUMNS)
    return recent.where(_has_coords() & normalized_case_number(F.col("case_number")).contains(q)) \
                 .select(*RECENT_COLUMNS)


def playback_frames(recent: DataFrame, jurisdiction: str | None = None, category: str | None = None,
                    min_severity: int = 1, days: int = PLAYBACK_DAYS) -> DataFrame:
    """Each of the 30 days ending at the newest incident, with the incidents shown that day."""
    day = F.to_date(F.substring("occurred_at", 1, 10))
    last = recent.agg(F.max(_occurred(recent)).alias("_last")).select(F.to_date("_last").alias("_last_date"))
    frame = (days - 1) - F.datediff(F.col("_last_date"), day)
    return (recent.where(_has_coords() & _filters(jurisdiction, category, min_severity))
                  .join(last, (day <= F.col("_last_date")) & (day > F.date_sub(F.col("_last_date"), days)), "inner")
                  .select(frame.cast("int").alias("frame"), day.alias("frame_date"), *RECENT_COLUMNS))


def text_terms(text: str | None) -> list[str]:
    return (text or "").strip().lower().split()


def searchable_text() -> Column:
    """What a text search looks at, in lower case: title, offense, place, case number and labels."""
    fields = ["offense_title", "offense_raw", "block_address", "area_name", "city", "case_number",
              "category_label", "jurisdiction_label"]
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(f), F.lit("")) for f in fields]))


def text_search(recent_display: DataFrame, as_of, text: str | None, jurisdiction: str | None = None,
                category: str | None = None, range_days: int | None = 90) -> DataFrame:
    """Incidents of the last ``range_days``, or of any time, whose searchable text contains every term, case-insensitively.

    ``recent_display`` is the recent export with ``offense_title``,
    ``category_label`` and ``jurisdiction_label``. The method, which titles show,
    is not searched.
    """
    cond = _filters(jurisdiction, category, None)
    if range_days is not None:
        cond = cond & _since(as_of, range_days)
    for term in text_terms(text):
        cond = cond & searchable_text().contains(term)
    return recent_display.where(cond)


SORTS = {
    "newest": lambda: [F.col("occurred_at").desc()],
    "oldest": lambda: [F.col("occurred_at").asc()],
    "severity": lambda: [F.col("severity_weight").desc(), F.col("occurred_at").desc()],
}


def sorted_page(matches: DataFrame, sort: str = "newest", page: int = 0, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of matches in the chosen order, with overall positions and the match count.

    The page is a top-k (``orderBy().offset().limit()``), so each partition
    keeps only ``(page + 1) * page_size`` candidates.
    """
    order = SORTS[sort]() + [F.col("occurred_at").desc(), F.col("incident_key").asc()]
    start = page * page_size
    rows = matches.orderBy(*order).offset(start).limit(page_size)
    numbered = rows.withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    total = matches.agg(F.count(F.lit(1)).alias("total_matches")).withColumn("_one", F.lit(1))
    return numbered.withColumn("_one", F.lit(1)).join(total, "_one").select((F.col("_i") + start).cast("int").alias("position"), "total_matches", *RECENT_COLUMNS)


def case_suggestions(recent_display: DataFrame, query: str, limit: int = SUGGESTIONS) -> DataFrame:
    """Up to 8 case numbers containing the typed fragment, in export order."""
    q = normalize_case_query(query)
    cols = ["rank", "incident_key", "case_number", "label", "hint"]
    if len(q) < MIN_SUGGEST_CHARS:
        return recent_display.where(F.lit(False)).select(F.lit(0).alias("rank"), "incident_key", "case_number",
                                                         F.lit("").alias("label"), F.lit("").alias("hint"))
    newest_first = [F.col("occurred_at").desc(), F.col("incident_key").asc()]
    top = (recent_display.where(normalized_case_number(F.col("case_number")).contains(q))
                         .orderBy(*newest_first).limit(limit))
    return top.select(F.row_number().over(Window.orderBy(*newest_first)).cast("int").alias("rank"),
                      "incident_key", "case_number",
                      F.concat(F.lit("#"), F.col("case_number")).alias("label"),
                      F.concat(F.col("title"), F.lit(" · "), F.col("jurisdiction_label")).alias("hint")).select(*cols)


def map_summary(shown: DataFrame) -> DataFrame:
    """Counts for all seven categories plus total and bounding box of the shown rows."""
    spark = shown.sparkSession
    cats = spark.createDataFrame([(c,) for c in R.CATEGORIES], "offense_category string")
    per = shown.groupBy("offense_category").agg(F.count(F.lit(1)).alias("count"))
    box = shown.agg(F.count(F.lit(1)).alias("total"),
                    F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                    F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"))
    return (cats.join(per, "offense_category", "left")
                .withColumn("_one", F.lit(1))
                .join(box.withColumn("_one", F.lit(1)), "_one")
                .select("offense_category", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                        F.col("total").cast("long").alias("total"), "min_lat", "max_lat", "min_lng", "max_lng"))
