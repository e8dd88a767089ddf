"""Operation from a store, feed drift and address series on small rows, all made up for the tests."""

import datetime as dt
import json

from blotter.operators import drift, patterns, warehouse
from blotter.plans import refresh
from blotter.sources import landing
from tests import factories as fx

PAGES = ("page_id bigint, source string, endpoint string, layer_id bigint, page_no int, since_cursor string, "
         "fetched_at timestamp_ntz, http_status int, body string")


def _page(page_id, source, day, status, *records):
    return (page_id, source, "incidents", None, 0, "x", dt.datetime.fromisoformat(f"{day}T06:00:00"), status, json.dumps(records))


def _status(spark, pages, days, root):
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    for part in days:
        refresh.resume(spark, pages, fx.jurisdictions(spark), catalog, fx.offense_map(spark), part, fx.AS_OF, root)
    return {r.source: tuple(r)[1:] for r in refresh.store_status(spark, fx.jurisdictions(spark), fx.AS_OF, root).collect()}


def test_a_restart_changes_nothing(spark, scratch):
    first, second, third = "2026-12-28", "2026-12-29", "2026-12-30"
    a, b, c = [{"incident_id": i, "start_date": f"2026-12-{d}T12:00:00.000", "crimename2": "Robbery"}
               for i, d in (("a", 27), ("b", 28), ("c", 20))]
    pages = spark.createDataFrame(
        [_page(1, "moco", first, 200, a), _page(2, "moco", second, 503, b), _page(3, "moco", third, 200, a, b, c),
         _page(4, "pgc", second, 200)], PAGES)
    # On the last day "a" is read again, being within the cursor's overlap, and "c" is too old.
    want = {"moco": (2, 1, 3, dt.datetime(2026, 12, 28, 12), 2, dt.datetime(2026, 12, 28, 12)),
            "pgc": (1, 0, 0, None, 0, None), **dict.fromkeys(("dc", "fairfax", "pwc"), (0, 0, 0, None, 0, None))}
    assert _status(spark, pages, [[first, second, third]], f"{scratch}/whole") == want
    assert _status(spark, pages, [[first], [first, second, third]], f"{scratch}/stopped") == want


def test_running_a_day_again_changes_nothing(spark, scratch):
    days = ["2026-12-28", "2026-12-29"]
    early, late, last = [{"incident_id": i, "start_date": f"2026-12-{d}T12:00:00.000", "crimename2": "Robbery"}
                         for i, d in (("a", 20), ("b", 27), ("c", 28))]
    pages = spark.createDataFrame([_page(1, "moco", days[0], 200, early, late), _page(2, "moco", days[1], 200, last)], PAGES)
    store, cursors = warehouse.SnapshotStore(spark, f"{scratch}/facts"), spark.createDataFrame([], "source string, cursor_at string")

    def run(day):
        refresh.daily_refresh(spark, pages, fx.jurisdictions(spark), cursors, spark.createDataFrame([], "layer_id bigint, layer_name string"),
                              fx.offense_map(spark), store, day, fx.AS_OF, scratch, export=False)
        saved = landing.CursorStore(spark, f"{scratch}/cursors").read()
        return [sorted(map(str, rows.collect())) for rows in (landing.read_landed(spark, f"{scratch}/landing"), store.read(), saved)]

    first = run(days[0])
    assert len(first[0]) == 2 and run(days[0]) == first
    both = run(days[1])
    assert len(both[0]) == 3 and run(days[0]) == both and run(days[1]) == both


def test_days_caught_up_on_together_land_what_they_land_one_by_one(spark, scratch):
    """Days with failed pages, late records and a new year, with which an old dc layer is no longer read."""
    def dc(page_id, day, layer, status, *times):
        features = [{"attributes": {"CCN": f"{page_id}-{k}", "OFFENSE": "ROBBERY", "REPORT_DAT": str(int(dt.datetime.fromisoformat(f"{t}+00:00").timestamp() * 1000))}}
                    for k, t in enumerate(times)]
        return (page_id, "dc", f"layer-{layer}", layer, 0, "x", dt.datetime.fromisoformat(f"{day}T06:00:00"), status, json.dumps({"features": features}))

    def moco(page_id, day, status, *times):
        return _page(page_id, "moco", day, status, *[{"incident_id": f"{page_id}-{k}", "start_date": t, "crimename2": "Robbery"} for k, t in enumerate(times)])

    days = ["2025-12-30", "2026-01-03", "2026-01-04", "2026-01-05", "2026-01-06"]
    pages = spark.createDataFrame([
        moco(1, days[0], 200, "2025-12-29T10:00:00", "2010-01-01T00:00:00"), moco(2, days[1], 503, "2026-01-02T10:00:00"),
        moco(3, days[2], 200, "2026-01-02T10:00:00", "2099-01-01T00:00:00", "2025-12-20T10:00:00"), moco(4, days[4], 200, "2026-01-01T09:00:00", "2026-01-02T09:00:00"),
        dc(5, days[0], 25, 200, "2025-12-29T10:00:00"), dc(6, days[1], 26, 200, "2026-01-02T23:00:00"), dc(7, days[1], 25, 200, "2025-12-31T10:00:00"),
        dc(8, days[2], 25, 503, "2025-12-31T10:00:00"), dc(9, days[2], 26, 200, "2026-01-03T23:00:00"), dc(10, days[3], 7, 503)], PAGES)
    catalog = spark.createDataFrame([(25, "Crime Incidents in 2025"), (26, "Crime Incidents in 2026"), (7, "Police Stations")], "layer_id bigint, layer_name string")

    def outcome(parts, root):
        for part in parts:
            refresh.resume(spark, pages, fx.jurisdictions(spark), catalog, fx.offense_map(spark), part, fx.AS_OF, root)
        return [sorted(map(str, rows.collect())) for rows in (refresh.run_log(spark, root), landing.read_landed(spark, f"{root}/landing"),
                                                              warehouse.SnapshotStore(spark, f"{root}/facts").read())]

    together = outcome([days], f"{scratch}/together")
    assert together == outcome([[day] for day in days], f"{scratch}/one-by-one")
    assert len(warehouse.SnapshotStore(spark, f"{scratch}/together/facts").committed_versions()) == 1
    assert len(together[0]) == 25 and len(together[1]) == 8


def test_drift_tells_lost_and_reformatted_fields(spark):
    rows = [{"incident_id": "1", "start_date": "2026-12-01T10:00:00.000", "city": "Here", "latitude": "0", "victims": "1.6"},
            {"incident_id": "2", "start_date": "01.12.2026", "city": "  ", "latitude": "north", "victims": ""},
            {"incident_id": "3", "extract_date": "2026-12-05", "state": "MD"}]
    feeds = {**fx.empty_feeds(spark), "moco": fx.raw_rows(spark, "moco", rows)}
    out = {(r.field, r.extract_date.day): (r.landed, r.filled, r.unparsed, r.change) for r in drift.feed_drift(feeds).collect()}
    assert len(out) == 17 * 2
    assert out["start_date", 1] == (2, 2, 1, None) and out["latitude", 1] == (2, 2, 1, None)
    assert out["victims", 1] == (2, 1, 0, None) and out["city", 1] == (2, 1, None, None)
    assert out["city", 5] == (1, 0, None, "vanished") and out["state", 5] == (1, 1, None, "appeared")
    assert out["incident_id", 5] == (1, 1, None, None)


def test_series_follow_the_gap_not_the_spelling(spark):
    def at(when, address="1  Main St ", **more):
        return {"occurred_at": when, "block_address": address, "city": "Here", **more}

    rows = fx.facts(spark, [at("2026-12-01T23:00:00"), at("2026-12-03T23:00:00", "1 MAIN ST"), at("2026-12-05T23:00:01"),
                            at("2026-12-05T23:30:00", severity_weight=5), at("2026-12-01T23:00:00", city=None),
                            at("2026-12-01T23:00:00", "  "), at("2026-12-01T23:00:00", None), at("2027-01-01T00:00:00")])
    got = sorted((r.city, r.address, r.first_at.day, r.last_at.day, r.incidents, r.severity_sum)
                 for r in patterns.incident_series(rows, fx.AS_OF, 2).collect())
    assert got == [("HERE", "1 MAIN ST", 1, 3, 2, 2), ("HERE", "1 MAIN ST", 5, 5, 2, 6)]
    assert patterns.incident_series(rows, fx.AS_OF, 0).count() == 0
