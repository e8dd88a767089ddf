"""Runnable jobs: each reads a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters. ``data_dir``
holds the raw feed tables (``moco_raw.parquet`` ... ``pwc_raw.parquet``), the
dimensions (``offense_map``, ``jurisdictions``, ``layer_catalog``,
``extract_cursors``) and the saved API pages (``api_pages``).

Jobs are reproducible: results depend on an explicit ``as_of`` instant rather
than the wall clock. The default is the close of the published snapshot the
jobs were built against, 2026-12-31 12:00 UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import export, refresh
from blotter.operators import (brief, detail, drift, geo, history, metrics, normalize, patterns, quality, search, text_index,
                               trends, warehouse)
from blotter.session import materialize, work_dir
from blotter.functions import parse as P
from blotter.sources import backfill, landing, pages, raw

AS_OF = "2026-12-31 12:00:00"

# Default parameters of the interactive views when run as batch jobs.
CASE_QUERY = "#pg-26"
SEARCH_TEXT = "theft"
PARITY_CUTOFF = "2026-12-25"
DC_LAYERS_SINCE = "2024-06-01 00:00:00"
REFRESH_DATE = "2026-12-30"
UPSERT_CUTOFF = "2026-12-27"
RESTART_DATE = "2026-12-31"
SERIES_GAP_DAYS = 3


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return raw.read_feeds(spark, data_dir)


def _offense_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_table(spark, data_dir, "offense_map")


FACTS_SETTING = "spark.blotter.facts"


def incidents(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int | None = None) -> DataFrame:
    """The deduplicated fact table, or only what occurred in the last ``days``.

    If the session setting ``spark.blotter.facts`` names a folder of committed
    snapshots, they are read, and for recent days only their part. Otherwise
    the table is built from every raw row.
    """
    since = datetime.fromisoformat(str(as_of)) - timedelta(days=days) if days is not None else None
    if folder := spark.conf.get(FACTS_SETTING, None):
        stored = warehouse.SnapshotStore(spark, folder).read(since=since)
        if stored is None:
            raise ValueError(f"{folder} holds no committed snapshot")
        return stored.select(*normalize.FACT_COLUMNS)
    return warehouse.build_incidents(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of)


# ---------------------------------------------------------------- warehouse

def typed_feed_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return normalize.typed_feed_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of)


def dropped_raw_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return normalize.dropped_raw_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, field and landing date: how many values are filled, and how many no longer parse."""
    return drift.feed_drift(_feeds(spark, data_dir))


def incident_history(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every version each incident has had in the fact table, to trace corrections and reproduce past reports."""
    return history.incident_history(typed_feed_rows(spark, data_dir, as_of))


# ---------------------------------------------------------------- metrics

def daily_counts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.daily_counts(incidents(spark, data_dir, as_of))


def source_counts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.source_counts(incidents(spark, data_dir, as_of))


def offense_vocabulary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.offense_vocabulary(incidents(spark, data_dir, as_of))


def summary_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.summary_kpis(incidents(spark, data_dir, as_of), as_of)


def daily_trends(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.daily_trends(incidents(spark, data_dir, as_of), as_of)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return metrics.weekday_hour_heatmap(incidents(spark, data_dir, as_of), as_of)


def _jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_table(spark, data_dir, "jurisdictions")


def incident_quality_checks(spark: SparkSession, data_dir: str, as_of=AS_OF, **box) -> DataFrame:
    return quality.incident_quality_checks(incidents(spark, data_dir, as_of), **box)


def build_parity_diff(spark: SparkSession, data_dir: str, as_of=AS_OF, cutoff: str = PARITY_CUTOFF) -> DataFrame:
    """The full build against a build over raw rows landed before ``cutoff``."""
    feeds = _feeds(spark, data_dir)
    older = {k: v.where(F.col("extract_date") < cutoff) for k, v in feeds.items()}
    om = _offense_map(spark, data_dir)
    full, part = (materialize(warehouse.build_incidents(f, om, as_of).select(*quality.PARITY_COLUMNS)) for f in (feeds, older))
    return quality.build_parity_diff(full, part)


# ---------------------------------------------------------------- daily brief

def _slices(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The per-(day, jurisdiction, category) aggregate every brief view reads, stored once."""
    return materialize(brief.day_slices(incidents(spark, data_dir, as_of), as_of))


def latest_day_totals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.latest_day_totals(_slices(spark, data_dir, as_of))


def weekday_baseline(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.weekday_baseline(_slices(spark, data_dir, as_of))


def anomaly_signals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.anomaly_signals(_slices(spark, data_dir, as_of))


def day_breakdowns(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.day_breakdowns(_slices(spark, data_dir, as_of))


def notable_incidents(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.notable_incidents(incidents(spark, data_dir, as_of))


def fortnight_series(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.fortnight_series(_slices(spark, data_dir, as_of))


def brief_facts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.brief_facts(_slices(spark, data_dir, as_of))


def brief_bullets(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.brief_bullets(_slices(spark, data_dir, as_of), _jurisdictions(spark, data_dir))


def day_leaders(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    slices = _slices(spark, data_dir, as_of)
    return brief.day_leaders(brief.day_breakdowns(slices), brief.anomaly_signals(slices))


def category_intensity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return brief.category_intensity(_slices(spark, data_dir, as_of))


# ---------------------------------------------------------------- incident detail and search

def recent_incidents(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return detail.recent_incidents(incidents(spark, data_dir, as_of, detail.DETAIL_DAYS), as_of)


def _recent(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return detail.recent_export(incidents(spark, data_dir, as_of, detail.DETAIL_DAYS), as_of)


def _that_may_hold(spark: SparkSession, data_dir: str, as_of, terms: list[str], field: str) -> DataFrame:
    """Recent facts to search for ``terms``: only those that may hold them if the stored facts have a text index."""
    if folder := spark.conf.get(FACTS_SETTING, None):
        store = warehouse.SnapshotStore(spark, folder)
        if text_index.is_indexed(store):
            since = datetime.fromisoformat(str(as_of)) - timedelta(days=detail.DETAIL_DAYS)
            found = text_index.TextIndex(store, _jurisdictions(spark, data_dir)).find(terms, field, since)
            return found.select(*normalize.FACT_COLUMNS)
    return incidents(spark, data_dir, as_of, detail.DETAIL_DAYS)


def incident_titles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return detail.incident_titles(incidents(spark, data_dir, as_of))


def attach_labels(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return detail.attach_labels(incidents(spark, data_dir, as_of), _jurisdictions(spark, data_dir))


def incident_cards(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return detail.incident_cards(incidents(spark, data_dir, as_of, detail.DETAIL_DAYS), _jurisdictions(spark, data_dir), as_of)


def map_filter(spark: SparkSession, data_dir: str, as_of=AS_OF, jurisdiction=None, category=None,
               min_severity: int = 1, range_days: int = 7) -> DataFrame:
    return search.map_filter(_recent(spark, data_dir, as_of), as_of, jurisdiction, category,
                             min_severity, range_days)


def playback_frames(spark: SparkSession, data_dir: str, as_of=AS_OF, jurisdiction=None, category=None,
                    min_severity: int = 1) -> DataFrame:
    return search.playback_frames(_recent(spark, data_dir, as_of), jurisdiction, category, min_severity)


def case_lookup(spark: SparkSession, data_dir: str, as_of=AS_OF, query: str = CASE_QUERY) -> DataFrame:
    facts = _that_may_hold(spark, data_dir, as_of, [search.normalize_case_query(query)], text_index.CASE)
    return search.case_lookup(detail.recent_export(facts, as_of), query)


def map_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, jurisdiction=None, category=None,
                min_severity: int = 1, range_days: int = 7, query: str | None = None) -> DataFrame:
    recent = _recent(spark, data_dir, as_of)
    if search.normalize_case_query(query):
        shown = search.case_lookup(recent, query)
    else:
        shown = search.map_filter(recent, as_of, jurisdiction, category, min_severity, range_days)
    return search.map_summary(shown)


def _search(spark: SparkSession, data_dir: str, as_of, text, jurisdiction, category, range_days: int) -> DataFrame:
    facts = _that_may_hold(spark, data_dir, as_of, search.text_terms(text), text_index.TEXT)
    display = detail.recent_with_display(facts, _jurisdictions(spark, data_dir), as_of)
    return search.text_search(display, as_of, text, jurisdiction, category, range_days)


def text_search(spark: SparkSession, data_dir: str, as_of=AS_OF, text: str = SEARCH_TEXT, jurisdiction=None,
                category=None, range_days: int = 90) -> DataFrame:
    return _search(spark, data_dir, as_of, text, jurisdiction, category, range_days).select(*detail.RECENT_COLUMNS)


def sorted_page(spark: SparkSession, data_dir: str, as_of=AS_OF, text: str = SEARCH_TEXT, jurisdiction=None,
                category=None, range_days: int = 90, sort: str = "severity", page: int = 0) -> DataFrame:
    facts = _that_may_hold(spark, data_dir, as_of, search.text_terms(text), text_index.TEXT)
    display = detail.recent_with_display(facts, _jurisdictions(spark, data_dir), as_of)
    rows = search.text_search(display, as_of, text, jurisdiction, category, range_days)
    return search.sorted_page(rows, sort, page)


def case_suggestions(spark: SparkSession, data_dir: str, as_of=AS_OF, query: str = CASE_QUERY) -> DataFrame:
    facts = _that_may_hold(spark, data_dir, as_of, [search.normalize_case_query(query)], text_index.CASE)
    return search.case_suggestions(detail.recent_with_display(facts, _jurisdictions(spark, data_dir), as_of), query)


def search_history(spark: SparkSession, data_dir: str, as_of=AS_OF, text: str = SEARCH_TEXT,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Every incident on record, of any age, whose text has all terms, found through the text index of the stored facts.

    An empty store is first filled from all raw rows; an existing one is searched as it is.
    """
    store = warehouse.SnapshotStore(spark, warehouse_dir or work_dir(spark, "search"))
    if store.latest() is None:
        store.commit(warehouse.build_snapshot_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of))
    areas = _jurisdictions(spark, data_dir)
    found = text_index.TextIndex(store, areas).find(search.text_terms(text))
    shown = detail.export_shape(detail.with_display(found, areas), "offense_title", "category_label", "jurisdiction_label")
    return search.text_search(shown, as_of, text, range_days=None).select(*detail.RECENT_COLUMNS)


# ---------------------------------------------------------------- hotspots

def hex_hotspots(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return geo.hex_hotspots(incidents(spark, data_dir, as_of), as_of)


def hotspot_cells_h3(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return geo.hotspot_cells_h3(incidents(spark, data_dir, as_of), as_of)


def hex_boundaries(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return geo.hex_boundaries(hex_hotspots(spark, data_dir, as_of))


def hotspot_intensity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return geo.hotspot_intensity(hex_hotspots(spark, data_dir, as_of))


# ---------------------------------------------------------------- patterns

def priority_cases(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    days = patterns.PRIORITY_DAYS + patterns.CLUSTER_DAYS + 1
    return patterns.priority_cases(incidents(spark, data_dir, as_of, days), as_of)


def incident_series(spark: SparkSession, data_dir: str, as_of=AS_OF, gap_days: int = SERIES_GAP_DAYS) -> DataFrame:
    return patterns.incident_series(incidents(spark, data_dir, as_of), as_of, gap_days)


# ---------------------------------------------------------------- trends

def _trends(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The daily trend series every trend view reads several times, stored once."""
    return materialize(metrics.daily_trends(incidents(spark, data_dir, as_of), as_of))


def period_slice(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None, to_month=None,
                 jurisdiction=None, category=None) -> DataFrame:
    return trends.period_slice(_trends(spark, data_dir, as_of), preset, from_month, to_month, jurisdiction, category)


def bucketed_series(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None,
                    to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.bucketed_series(period_slice(spark, data_dir, as_of, preset, from_month, to_month,
                                               jurisdiction, category))


def dense_series(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None, to_month=None,
                 jurisdiction=None, category=None) -> DataFrame:
    return trends.dense_series(_trends(spark, data_dir, as_of), preset, from_month, to_month, jurisdiction, category)


def rates_per_100k(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None,
                   to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.rates_per_100k(_trends(spark, data_dir, as_of), _jurisdictions(spark, data_dir), preset,
                                 from_month, to_month, jurisdiction, category)


def period_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None,
                   to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.period_summary(_trends(spark, data_dir, as_of), _jurisdictions(spark, data_dir), preset,
                                 from_month, to_month, jurisdiction, category)


def volume_table(spark: SparkSession, data_dir: str, as_of=AS_OF, measure="rate", preset="1y", from_month=None,
                 to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.volume_table(_trends(spark, data_dir, as_of), _jurisdictions(spark, data_dir), measure, preset,
                               from_month, to_month, jurisdiction, category)


def category_matrix(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None,
                    to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.category_matrix(period_slice(spark, data_dir, as_of, preset, from_month, to_month,
                                               jurisdiction, category))


def prior_period_delta(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None,
                       to_month=None, jurisdiction=None, category=None) -> DataFrame:
    return trends.prior_period_delta(_trends(spark, data_dir, as_of), preset, from_month, to_month,
                                     jurisdiction, category)


def peak_bucket(spark: SparkSession, data_dir: str, as_of=AS_OF, preset="1y", from_month=None, to_month=None,
                jurisdiction=None, category=None) -> DataFrame:
    return trends.peak_bucket(dense_series(spark, data_dir, as_of, preset, from_month, to_month,
                                           jurisdiction, category))


def daypart_grid(spark: SparkSession, data_dir: str, as_of=AS_OF, jurisdiction=None, category=None) -> DataFrame:
    return trends.daypart_grid(weekday_hour_heatmap(spark, data_dir, as_of), jurisdiction, category)


def peak_quiet_daypart(spark: SparkSession, data_dir: str, as_of=AS_OF, jurisdiction=None,
                       category=None) -> DataFrame:
    return trends.peak_quiet_daypart(daypart_grid(spark, data_dir, as_of, jurisdiction, category))


# ---------------------------------------------------------------- stored fact table

def build_incidents(spark: SparkSession, data_dir: str, as_of=AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the fact table from every raw row and commit it as a new snapshot.

    ``warehouse_dir`` defaults to a fresh folder under the shared checkpoint
    folder. Returns the committed snapshot as read back from storage.
    """
    store = warehouse.SnapshotStore(spark, warehouse_dir or work_dir(spark, "incidents"))
    rows = warehouse.build_snapshot_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of)
    version = store.commit(rows)
    return store.read(version).select(*normalize.FACT_COLUMNS)


# Reference SQL of each query: (SQL file beside the operators, parameters).
REFERENCE_SQL: dict[str, tuple[str, dict]] = {
    "build_incidents": ("incidents", {}),
    "dropped_raw_rows": ("dropped_raw_rows", {}),
    "typed_feed_rows": ("typed_feed_rows", {}),
    "parse_socrata_pages": ("parse_socrata_pages", {}),
    "parse_arcgis_pages": ("parse_arcgis_pages", {}),
    "daily_counts": ("daily_counts", {}),
    "source_counts": ("source_counts", {}),
    "offense_vocabulary": ("offense_vocabulary", {}),
    "summary_kpis": ("summary_kpis", {}),
    "daily_trends": ("daily_trends", {}),
    "weekday_hour_heatmap": ("weekday_hour_heatmap", {}),
    "incident_quality_checks": ("incident_quality_checks", dict(quality.DEFAULT_BOX)),
    "latest_day_totals": ("latest_day_totals", {}),
    "weekday_baseline": ("weekday_baseline", {}),
    "anomaly_signals": ("anomaly_signals", {}),
    "day_breakdowns": ("day_breakdowns", {}),
    "notable_incidents": ("notable_incidents", {}),
    "fortnight_series": ("fortnight_series", {}),
    "brief_facts": ("brief_facts", {}),
    "category_intensity": ("category_intensity", {}),
    "recent_incidents": ("recent_incidents", {}),
    "incident_titles": ("incident_titles", {}),
    "attach_labels": ("attach_labels", {}),
    "map_filter": ("map_filter", {"min_severity": 1, "range_days": 7}),
    "case_lookup": ("case_lookup", {"query": CASE_QUERY}),
    "hex_hotspots": ("hex_hotspots", {}),
    "hotspot_intensity": ("hotspot_intensity", {}),
    "hex_boundaries": ("hex_boundaries", {}),
    "period_slice": ("period_slice", {}),
    "bucketed_series": ("bucketed_series", {}),
    "dense_series": ("dense_series", {}),
    "peak_bucket": ("peak_bucket", {}),
    "category_matrix": ("category_matrix", {}),
    "prior_period_delta": ("prior_period_delta", {}),
    "daypart_grid": ("daypart_grid", {}),
    "peak_quiet_daypart": ("peak_quiet_daypart", {}),
    "select_dc_layers": ("select_dc_layers", {"since": DC_LAYERS_SINCE}),
    "rates_per_100k": ("rates_per_100k", {}),
    "period_summary": ("period_summary", {}),
    "volume_table": ("volume_table", {}),
    "playback_frames": ("playback_frames", {}),
    "map_summary": ("map_summary", {"min_severity": 1, "range_days": 7}),
    "incident_cards": ("incident_cards", {}),
    "text_search": ("text_search", {"text": SEARCH_TEXT}),
    "sorted_page": ("sorted_page", {"text": SEARCH_TEXT}),
    "case_suggestions": ("case_suggestions", {"query": CASE_QUERY}),
    "day_leaders": ("day_leaders", {}),
    "incident_history": ("incident_history", {}),
    "priority_cases": ("priority_cases", {}),
    "incident_series": ("incident_series", {"gap_days": SERIES_GAP_DAYS}),
}


# ---------------------------------------------------------------- sources and landing

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_table(spark, data_dir, "api_pages")


def parse_socrata_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_socrata_pages(_pages(spark, data_dir))


def parse_arcgis_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_arcgis_pages(_pages(spark, data_dir))


def select_dc_layers(spark: SparkSession, data_dir: str, as_of=AS_OF, since: str = DC_LAYERS_SINCE) -> DataFrame:
    catalog = raw.read_table(spark, data_dir, "layer_catalog")
    return landing.select_dc_layers(catalog, P.timestamp_literal(since), as_of)


def _records_to_land(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return landing.records_to_land(_pages(spark, data_dir), _jurisdictions(spark, data_dir),
                                   raw.read_table(spark, data_dir, "extract_cursors"),
                                   raw.read_table(spark, data_dir, "layer_catalog"), as_of)


def land_api_pages(spark: SparkSession, data_dir: str, as_of=AS_OF, landing_dir: str | None = None) -> DataFrame:
    """Land every run's records under ``landing_dir`` and return what landed."""
    root = landing_dir or work_dir(spark, "landing")
    landing.land(_records_to_land(spark, data_dir, as_of), root, batch="pages")
    return landing.read_landed(spark, root)


def advance_extract_cursors(spark: SparkSession, data_dir: str, as_of=AS_OF, state_dir: str | None = None) -> DataFrame:
    """Land the pages, then compute and save each source's new cursor."""
    root = state_dir or work_dir(spark, "cursors")
    landed = land_api_pages(spark, data_dir, as_of, f"{root}/landing")
    cursors = landing.advance_cursors(landed, _jurisdictions(spark, data_dir),
                                      raw.read_table(spark, data_dir, "extract_cursors"), as_of)
    store = landing.CursorStore(spark, f"{root}/state")
    store.write(cursors)
    return store.read()


def backfill_sources(spark: SparkSession, data_dir: str, since="2016-07-01 00:00:00", as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Lay the raw rows out as published datasets, then land all that is newer than ``since`` from those that can hold it."""
    root = root or work_dir(spark, "backfill")
    sources = _jurisdictions(spark, data_dir)
    backfill.publish(_feeds(spark, data_dir), sources, as_of, f"{root}/published")
    return backfill.backfill(spark, sources, since, f"{root}/published", f"{root}/landing")


# ---------------------------------------------------------------- export and daily refresh

def _stored_incidents(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The fact table for jobs that read it many times: from Parquet, so that each reads only its columns."""
    if spark.conf.get(FACTS_SETTING, None):
        return incidents(spark, data_dir, as_of)
    store = warehouse.SnapshotStore(spark, work_dir(spark, "facts"))
    store.commit(warehouse.build_snapshot_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of))
    return store.read().select(*normalize.FACT_COLUMNS)


def export_site_data(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the six site datasets for the full fact build; returns lines per dataset."""
    out = out_dir or work_dir(spark, "site")
    fct = _stored_incidents(spark, data_dir, as_of)
    return export.export_site_data(spark, fct, _jurisdictions(spark, data_dir), as_of, out)


def daily_digest(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The one-row brief of the latest day, as the site export writes it."""
    fct = _stored_incidents(spark, data_dir, as_of)
    return export.daily_digest(fct, materialize(brief.day_slices(fct, as_of)), _jurisdictions(spark, data_dir), as_of)


def _fetch_days(pg: DataFrame) -> list[str]:
    return [r[0].isoformat() for r in pg.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]


def daily_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF, run_date: str = REFRESH_DATE,
                  root: str | None = None) -> DataFrame:
    """One day's refresh on top of a fact snapshot built from the raw tables."""
    base = root or work_dir(spark, "refresh")
    store = warehouse.SnapshotStore(spark, f"{base}/facts")
    if store.latest() is None:
        store.commit(warehouse.build_snapshot_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of))
    return refresh.daily_refresh(spark, _pages(spark, data_dir), _jurisdictions(spark, data_dir),
                                 raw.read_table(spark, data_dir, "extract_cursors"),
                                 raw.read_table(spark, data_dir, "layer_catalog"), _offense_map(spark, data_dir),
                                 store, run_date, as_of, base)


def refresh_history(spark: SparkSession, data_dir: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """The daily refresh for every fetch day of the saved pages, in date order, cursors carried over."""
    base = root or work_dir(spark, "refresh-history")
    store = warehouse.SnapshotStore(spark, f"{base}/facts")
    if store.latest() is None:
        store.commit(warehouse.build_snapshot_rows(_feeds(spark, data_dir), _offense_map(spark, data_dir), as_of))
    pg = _pages(spark, data_dir)
    return refresh.refresh_history(spark, pg, _jurisdictions(spark, data_dir),
                                   raw.read_table(spark, data_dir, "extract_cursors"),
                                   raw.read_table(spark, data_dir, "layer_catalog"), _offense_map(spark, data_dir),
                                   store, _fetch_days(pg), as_of, base)


def resume_from_store(spark: SparkSession, data_dir: str, as_of=AS_OF, restart_date: str = RESTART_DATE,
                      root: str | None = None) -> DataFrame:
    """Daily operation from an empty store, stopped before ``restart_date`` and carried on from the store alone.

    Writes the site datasets from the stored fact table and returns what the store holds per source.
    """
    base = root or work_dir(spark, "operation")
    pg, areas, days = _pages(spark, data_dir), _jurisdictions(spark, data_dir), _fetch_days(_pages(spark, data_dir))
    for part in ([d for d in days if d < restart_date], [d for d in days if d >= restart_date]):
        refresh.resume(spark, pg, areas, raw.read_table(spark, data_dir, "layer_catalog"), _offense_map(spark, data_dir),
                       part, as_of, base)
    facts = warehouse.SnapshotStore(spark, f"{base}/facts").read_or_empty().select(*normalize.FACT_COLUMNS)
    export.export_site_data(spark, facts, areas, as_of, f"{base}/export")
    return refresh.store_status(spark, areas, as_of, base)


def upsert_incidents(spark: SparkSession, data_dir: str, as_of=AS_OF, cutoff: str = UPSERT_CUTOFF,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Snapshot of raw rows landed up to ``cutoff``, then each later landing day folded in order."""
    store = warehouse.SnapshotStore(spark, warehouse_dir or work_dir(spark, "upsert"))
    feeds = _feeds(spark, data_dir)
    om = _offense_map(spark, data_dir)
    early = {k: v.where(F.col("extract_date") <= cutoff) for k, v in feeds.items()}
    store.commit(warehouse.build_snapshot_rows(early, om, as_of))
    dates = [v.where(F.col("extract_date") > cutoff).select("extract_date").distinct() for v in feeds.values()]
    days = sorted({r.extract_date for d in dates for r in d.collect()})
    warehouse.fold_batches(store, [normalize.typed_feed_rows({k: v.where(F.col("extract_date") == d) for k, v in feeds.items()}, om, as_of)
                                   for d in days])
    return store.read().select(*normalize.FACT_COLUMNS)
