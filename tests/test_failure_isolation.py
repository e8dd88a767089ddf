"""A failing source never blocks the others. Pages and feed rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from blotter.operators import warehouse
from blotter.plans import refresh
from tests import factories as fx

T = dt.datetime(2026, 12, 30, 6, 0)


def test_refresh_isolates_a_failed_run(spark, scratch):
    moco = json.dumps([{"incident_id": "1", "start_date": "2026-12-29T12:00:00.000", "crimename2": "Robbery"}])
    pgc = json.dumps([{"id": "P1", "date": "2026-12-29T12:00:00.000", "offense": "THEFT"}])
    pages = spark.createDataFrame(
        [(1, "moco", "incidents", None, 0, "x", T, 200, moco),
         (2, "pgc", "current", None, 0, "x", T, 200, pgc),
         (3, "pgc", "current", None, 1, "x", T, 503, "<html>unavailable</html>")],
        "page_id bigint, source string, endpoint string, layer_id bigint, page_no int, since_cursor string, "
        "fetched_at timestamp_ntz, http_status int, body string")
    cursors = spark.createDataFrame([("moco", "2026-12-29T00:00:00+00:00"), ("pgc", "2026-12-28T00:00:00+00:00")],
                                    "source string, cursor_at string")
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    store = warehouse.SnapshotStore(spark, f"{scratch}/facts")
    store.commit(warehouse.build_snapshot_rows(fx.empty_feeds(spark), fx.offense_map(spark), fx.AS_OF))
    out = {r.source: r for r in refresh.daily_refresh(spark, pages, fx.jurisdictions(spark), cursors, catalog,
                                                       fx.offense_map(spark), store, "2026-12-30", fx.AS_OF,
                                                       scratch).collect()}
    assert (out["moco"].status, out["moco"].landed_rows) == ("ok", 1)
    assert out["moco"].cursor_at == dt.datetime(2026, 12, 29, 12)
    assert (out["pgc"].status, out["pgc"].landed_rows) == ("failed", 0)
    assert out["pgc"].cursor_at == dt.datetime(2026, 12, 28)
    assert out["dc"].status == "ok" and out["dc"].cursor_at is None
    assert [r.incident_key for r in store.read().collect()] == ["moco-1"]


def _pages(spark, days):
    """One page of one made-up moco incident for each fetch day."""
    rows = [(k, "moco", "incidents", None, 0, "x", dt.datetime.fromisoformat(f"{day}T06:00:00"), status,
             json.dumps([{"incident_id": str(k), "start_date": f"{when}.250", "crimename2": "Robbery"}]))
            for k, (day, when, status) in enumerate(days)]
    return spark.createDataFrame(rows, "page_id bigint, source string, endpoint string, layer_id bigint, page_no int, "
                                       "since_cursor string, fetched_at timestamp_ntz, http_status int, body string")


def test_refresh_day_after_day(spark, scratch):
    cursors = spark.createDataFrame([("moco", "2026-12-20T00:00:00+00:00")], "source string, cursor_at string")
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    store = warehouse.SnapshotStore(spark, f"{scratch}/facts")
    store.commit(warehouse.build_snapshot_rows(fx.empty_feeds(spark), fx.offense_map(spark), fx.AS_OF))
    pages = _pages(spark, [("2026-12-29", "2026-12-28T12:00:00", 200), ("2026-12-28", "2026-12-27T18:00:00", 200)])

    def run(day):
        rows = refresh.daily_refresh(spark, pages, fx.jurisdictions(spark), cursors, catalog, fx.offense_map(spark), store,
                                     day, fx.AS_OF, scratch, export=False).collect()
        assert len(rows) == 5 and {r.status for r in rows} == {"ok"}
        return next((r.landed_rows, r.cursor_at) for r in rows if r.source == "moco")

    assert run("2026-12-01") == (0, dt.datetime(2026, 12, 20))  # nothing has ever landed
    newest = dt.datetime(2026, 12, 28, 12, 0, 0, 250_000)
    assert run("2026-12-29") == (1, newest)
    assert run("2026-12-28") == (1, newest)  # an earlier day, run late, moves no cursor back
    assert run("2026-12-02") == (0, newest)


def test_refresh_history_lists_every_day(spark, scratch):
    cursors = spark.createDataFrame([("moco", "2026-12-20T00:00:00+00:00")], "source string, cursor_at string")
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    store = warehouse.SnapshotStore(spark, f"{scratch}/facts")
    store.commit(warehouse.build_snapshot_rows(fx.empty_feeds(spark), fx.offense_map(spark), fx.AS_OF))
    days = ["2026-12-27", "2026-12-28", "2026-12-29"]
    pages = _pages(spark, [(days[0], "2026-12-26T12:00:00", 200), (days[1], "2026-12-27T12:00:00", 503),
                           (days[2], "2026-12-28T12:00:00", 200)])
    out = refresh.refresh_history(spark, pages, fx.jurisdictions(spark), cursors, catalog, fx.offense_map(spark), store,
                                  days, fx.AS_OF, scratch)
    assert out.count() == 15
    got = [(str(r.run_date), r.status, r.landed_rows, r.cursor_at.day)
           for r in out.where("source = 'moco'").orderBy("run_date").collect()]
    assert got == [(days[0], "ok", 1, 26), (days[1], "failed", 0, 26), (days[2], "ok", 1, 28)]
    assert not out.inputFiles()  # the log has a file for each day, which takes long to read after many
    assert sorted(map(str, refresh.run_log(spark, scratch).collect())) == sorted(map(str, out.collect()))


def test_refresh_history_catches_up_in_one_run_and_again_changes_nothing(spark, scratch):
    cursors = spark.createDataFrame([("moco", "2026-12-20T00:00:00+00:00")], "source string, cursor_at string")
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    store = warehouse.SnapshotStore(spark, f"{scratch}/facts")
    days = [f"2026-12-{d}" for d in range(22, 30)]
    pages = _pages(spark, [(day, f"2026-12-{20 + k}T12:00:00", 200) for k, day in enumerate(days)])

    def run():
        rows = refresh.refresh_history(spark, pages, fx.jurisdictions(spark), cursors, catalog, fx.offense_map(spark), store,
                                       days, fx.AS_OF, scratch).where("source = 'moco'").orderBy("run_date").collect()
        return [(str(r.run_date), r.landed_rows, r.cursor_at.day) for r in rows], sorted(r.incident_key for r in store.read().collect())

    log, keys = run()
    assert log == [(day, 1, 20 + k) for k, day in enumerate(days)] and len(keys) == 8
    assert len(store.committed_versions()) == 1
    again, same_keys = run()
    assert [r[:2] for r in again] == [r[:2] for r in log] and {r[2] for r in again} == {27} and same_keys == keys
