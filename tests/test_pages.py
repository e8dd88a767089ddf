"""Saved API pages: parsing, failed runs, allow-lists, cursors. Bodies are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from blotter.sources import landing
from tests import factories as fx

T = dt.datetime(2026, 12, 30, 6, 0)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, src, ep, layer, no, "2026-12-29T00:00:00+00:00", fetched, status, body)
         for i, (src, ep, layer, no, fetched, status, body) in enumerate(rows)],
        "page_id bigint, source string, endpoint string, layer_id bigint, page_no int, since_cursor string, "
        "fetched_at timestamp_ntz, http_status int, body string")


def _arcgis(features):
    return json.dumps({"features": features})


def test_failed_run_lands_nothing_and_cursor_filter_is_strict(spark):
    cursors = spark.createDataFrame([("moco", "2026-12-30T00:00:00+00:00"), ("dc", "2099-01-01T00:00:00+00:00")],
                                    "source string, cursor_at string")
    catalog = spark.createDataFrame([(41, "Crime Incidents in 2026"), (30, "Crime Incidents - Last 30 Days")],
                                    "layer_id bigint, layer_name string")
    moco = json.dumps([{"incident_id": "a", "start_date": "2026-12-29T00:00:00.000"},
                       {"incident_id": "b", "start_date": "2026-12-29T00:00:01.000"}])
    dc_ok = _arcgis([{"attributes": {"CCN": "1", "REPORT_DAT": 1798600000000}}])
    df = _pages(spark, [("moco", "incidents", None, 0, T, 200, moco),
                        ("moco", "incidents", None, 0, T, 200, moco),
                        ("dc", "Crime Incidents in 2026", 41, 0, T, 200, dc_ok),
                        ("dc", "Crime Incidents - Last 30 Days", 30, 0, T, 200, dc_ok),
                        ("pgc", "current", None, 0, T, 200, json.dumps([{"id": "1", "date": "2026-12-29"}])),
                        ("pgc", "current", None, 1, T, 503, "down")])
    recs = landing.records_to_land(df, fx.jurisdictions(spark), cursors, catalog, fx.AS_OF)
    got = sorted((r.source, r.fields.get("incident_id") or r.fields.get("CCN")) for r in recs.collect())
    assert got == [("dc", "1"), ("moco", "b")]
    layers = landing.select_dc_layers(catalog, F.lit("2025-06-01 00:00:00").cast("timestamp_ntz"), fx.AS_OF)
    assert [(r.year, r.layer_id) for r in layers.collect()] == [(2026, 41)]


def test_cursors_never_move_backwards_and_ignore_future_values(spark):
    landed = spark.createDataFrame(
        [("moco", dt.date(2026, 12, 30), {"start_date": "2026-12-29T10:00:00.000"}),
         ("moco", dt.date(2026, 12, 30), {"start_date": "2062-01-01T00:00:00.000"}),
         ("dc", dt.date(2026, 12, 30), {"REPORT_DAT": "1798600000000.0"})],
        "source string, extract_date date, fields map<string,string>")
    saved = spark.createDataFrame([("moco", "2026-12-30T05:00:00+00:00"), ("pwc", "2070-01-01T00:00:00+00:00")],
                                  "source string, cursor_at string")
    got = {r.source: r.cursor_at for r in landing.advance_cursors(landed, fx.jurisdictions(spark), saved,
                                                                   fx.AS_OF).collect()}
    epoch = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=1798600000000)
    assert got == {"moco": dt.datetime(2026, 12, 30, 5), "dc": epoch}
