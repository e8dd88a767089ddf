"""Search, trend and hotspot operators on made-up rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from blotter.operators import detail, geo, metrics, search, trends
from tests import factories as fx


def _recent(spark, rows):
    return detail.recent_incidents(fx.facts(spark, rows), fx.AS_OF)


def test_case_lookup_normalizes_both_sides(spark):
    rows = [{"incident_key": "pwc-1", "case_number": "PD260001111", "latitude": 38.9, "longitude": -77.0,
             "occurred_at": "2026-12-30T10:00:00"},
            {"incident_key": "pwc-2", "case_number": "PD26000 1111", "latitude": None, "longitude": -77.0,
             "occurred_at": "2026-12-30T10:00:00"}]
    got = search.case_lookup(_recent(spark, rows), "#pd-2600 01111").collect()
    assert [r.incident_key for r in got] == ["pwc-1"]
    assert search.case_lookup(_recent(spark, rows), " #- ").count() == 0


def test_text_search_terms_are_literal(spark):
    rows = [{"incident_key": "dc-1", "block_address": "100% BLK A.B ST", "occurred_at": "2026-12-30T10:00:00"},
            {"incident_key": "dc-2", "block_address": "100X BLK AXB ST", "occurred_at": "2026-12-30T10:00:00"}]
    display = detail.recent_with_display(fx.facts(spark, rows), fx.jurisdictions(spark), fx.AS_OF)
    got = search.text_search(display, fx.AS_OF, "  100%  a.b ").collect()
    assert [r.incident_key for r in got] == ["dc-1"]
    assert search.text_search(display, fx.AS_OF, "").count() == 2


def test_the_method_is_shown_but_not_searched(spark):
    rows = [{"incident_key": "dc-1", "offense_raw": "ROBBERY", "method": "GUN", "occurred_at": "2026-12-30T10:00:00"}]
    display = detail.recent_with_display(fx.facts(spark, rows), fx.jurisdictions(spark), fx.AS_OF)
    assert search.text_search(display, fx.AS_OF, "gun").count() == 0
    assert [r.title for r in search.text_search(display, fx.AS_OF, "robbery").collect()] == ["Robbery (gun)"]


def test_pages_are_disjoint_and_complete(spark):
    rows = [{"incident_key": f"dc-{i}", "severity_weight": i % 5 + 1,
             "occurred_at": dt.datetime(2026, 12, 1 + i % 28, i % 24)} for i in range(130)]
    display = detail.recent_with_display(fx.facts(spark, rows), fx.jurisdictions(spark), fx.AS_OF)
    matches = search.text_search(display, fx.AS_OF, None)
    seen = []
    for page in range(3):
        got = search.sorted_page(matches, "severity", page).collect()
        assert all(r.total_matches == 130 for r in got)
        assert [r.position for r in got] == list(range(page * 60 + 1, page * 60 + 1 + len(got)))
        seen += [r.incident_key for r in got]
    assert sorted(seen) == sorted(f"dc-{i}" for i in range(130))


def test_recent_positions_follow_time_then_key(spark):
    rows = [{"incident_key": f"moco-{i:03d}", "occurred_at": dt.datetime(2026, 12, 1 + i % 5, 12)}
            for i in range(50)]
    got = detail.recent_incidents(fx.facts(spark, rows), fx.AS_OF).toPandas()
    want = sorted(rows, key=lambda r: (-r["occurred_at"].timestamp(), r["incident_key"]))
    assert list(got.sort_values("position").incident_key) == [r["incident_key"] for r in want]
    assert list(got.sort_values("position").position) == list(range(1, 51))


def test_daypart_keeps_the_hour_on_its_own_weekday(spark):
    rows = [{"incident_key": "moco-1", "occurred_at": "2026-12-29T01:00:00"}]  # a Tuesday
    heat = metrics.weekday_hour_heatmap(fx.facts(spark, rows), fx.AS_OF)
    grid = {(r.weekday, r.daypart): r for r in trends.daypart_grid(heat).collect()}
    assert len(grid) == 28
    assert grid[(2, "Night")]["count"] == 1 and grid[(2, "Night")].intensity == 1.0
    kinds = {r.kind: (r.weekday, r.daypart) for r in trends.peak_quiet_daypart(trends.daypart_grid(heat)).collect()}
    assert kinds == {"peak": (2, "Night"), "quiet": (1, "Morning")}


def test_one_year_preset_rolls_29_february_to_1_march(spark):
    t = spark.createDataFrame([(dt.date(2020, 1, 1), "moco", "other", 1), (dt.date(2024, 2, 29), "moco", "other", 1)],
                              "date date, jurisdiction string, offense_category string, count bigint")
    (b,) = trends.period_bounds(t, "1y").collect()
    assert (b.period_from, b.period_to, b.granularity) == (dt.date(2023, 3, 1), dt.date(2024, 2, 29), "week")


def test_dense_series_sums_to_its_slice(spark):
    rows = [{"incident_key": f"{j}-{i}", "jurisdiction": j, "occurred_at": dt.datetime(2026, 9 + i % 4, 1 + i % 27)}
            for i in range(60) for j in ("moco", "dc")]
    t = metrics.daily_trends(fx.facts(spark, rows), fx.AS_OF)
    dense = trends.dense_series(t, None, "2026-09", "2026-12")
    sl = trends.period_slice(t, None, "2026-12", "2026-09")
    assert dense.agg(F.sum("count")).first()[0] == sl.agg(F.sum("count")).first()[0] == 120
    assert dense.select("bucket").distinct().count() == dense.count() / 2


def test_every_point_lies_in_its_cell(spark):
    pts = [(38.95 + (i * 0.0137) % 0.4 - 0.2, -77.05 + (i * 0.0211) % 0.5 - 0.25) for i in range(300)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    q, r = geo.hex_cell(F.col("lat"), F.col("lon"))
    for row in df.select("lat", "lon", q.alias("q"), r.alias("r")).collect():
        y = (row.lat - geo.ORIGIN_LAT) * geo.KM_PER_DEG_LAT
        x = (row.lon - geo.ORIGIN_LON) * geo.KM_PER_DEG_LON

        def dist(cq, cr):
            cx = geo.EDGE_KM * math.sqrt(3) * (cq + cr / 2)
            cy = 1.5 * geo.EDGE_KM * cr
            return math.hypot(x - cx, y - cy)

        best = min(dist(row.q + dq, row.r + dr) for dq in (-1, 0, 1) for dr in (-1, 0, 1))
        assert dist(row.q, row.r) <= best + 1e-9


def test_seven_day_window_includes_its_first_midnight(spark):
    rows = [{"incident_key": "dc-1", "latitude": 38.9, "longitude": -77.0, "occurred_at": "2026-12-24T00:00:00"},
            {"incident_key": "dc-2", "latitude": 38.9, "longitude": -77.0, "occurred_at": "2026-12-23T23:59:00"}]
    hs = {r.window: r["count"] for r in geo.hex_hotspots(fx.facts(spark, rows), fx.AS_OF).collect()}
    assert hs == {7: 1, 30: 2}
