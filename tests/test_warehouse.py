"""Version collapse, upserts and snapshot commits on made-up raw rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from blotter.operators import normalize, warehouse
from blotter.plans import jobs
from blotter.sources import raw
from tests import factories as fx
from tests.compare import assert_same_rows, rows_of_spark


def _typed(spark, feed, rows):
    feeds = {feed: fx.raw_rows(spark, feed, rows)}
    return normalize.typed_feed_rows(feeds, fx.offense_map(spark), fx.AS_OF).select(*warehouse.SNAPSHOT_COLUMNS)


def test_latest_version_wins_whole(spark):
    rows = [{"incident_id": "1", "start_date": "2026-12-01T10:00:00.000", "crimename2": "Robbery"},
            {"incident_id": "1", "start_date": "2026-12-01T10:15:00.000", "crimename2": "Theft From Motor Vehicle"},
            {"incident_id": "1", "start_date": None, "crimename2": "Murder"}]
    out = warehouse.collapse_versions(_typed(spark, "moco", rows)).collect()
    assert len(out) == 1
    assert out[0].occurred_at == dt.datetime(2026, 12, 1, 10, 15)
    assert out[0].offense_category == "vehicle"


def test_fairfax_keeps_most_severe_across_batches(spark, scratch):
    store = warehouse.SnapshotStore(spark, scratch + "/facts")
    severe = [{"IncidentNumber": "7", "ViolationCodeReference_Descript": "ASSAULT - AGGRAVATED (13A)",
               "DateReported": "1798000000000", "extract_date": "2026-12-01"}]
    milder = [{"IncidentNumber": "7", "ViolationCodeReference_Descript": "LARCENY - ALL OTHER",
               "DateReported": "1798900000000", "extract_date": "2026-12-05"}]
    store.commit(warehouse.collapse_versions(_typed(spark, "fairfax", severe)))
    warehouse.fold_batches(store, [_typed(spark, "fairfax", milder)])
    (row,) = store.read().collect()
    assert row.severity_weight == 8 and row.offense_category == "violent"


def test_correction_moving_month_keeps_one_row_and_replay_is_harmless(spark, scratch):
    store = warehouse.SnapshotStore(spark, scratch + "/facts")
    first = [{"incident_id": "5", "start_date": "2026-10-31T23:00:00.000", "crimename2": "Robbery"},
             {"incident_id": "6", "start_date": "2026-10-01T08:00:00.000", "crimename2": "Arson"}]
    moved = [{"incident_id": "5", "start_date": "2026-11-02T01:00:00.000", "crimename2": "Robbery",
              "extract_date": "2026-11-03"}]
    store.commit(warehouse.collapse_versions(_typed(spark, "moco", first)))
    batch = _typed(spark, "moco", moved)
    warehouse.fold_batches(store, [batch])
    once = rows_of_spark(store.read())
    warehouse.fold_batches(store, [batch])
    assert_same_rows(rows_of_spark(store.read()), once)
    keys = sorted(r[0] for r in once)
    assert keys == ["moco-5", "moco-6"]
    got = {r.incident_key: r.occurred_at for r in store.read().collect()}
    assert got["moco-5"] == dt.datetime(2026, 11, 2, 1)


def test_any_split_into_batches_equals_full_build(spark, scratch):
    rows = [{"incident_id": str(i % 4), "start_date": f"2026-12-{1 + i % 9:02d}T0{i % 10}:00:00.000",
             "crimename2": ["Robbery", "Arson", "Fraud"][i % 3], "extract_date": f"2026-12-{1 + i:02d}"}
            for i in range(12)]
    full = warehouse.collapse_versions(_typed(spark, "moco", rows))
    store = warehouse.SnapshotStore(spark, scratch + "/facts")
    store.commit(warehouse.collapse_versions(_typed(spark, "moco", rows[:3])))
    warehouse.fold_batches(store, [_typed(spark, "moco", rows[3:7]), _typed(spark, "moco", rows[7:])])
    assert_same_rows(rows_of_spark(store.read()), rows_of_spark(full))


def test_uncommitted_version_is_invisible(spark, scratch):
    store = warehouse.SnapshotStore(spark, scratch + "/facts")
    v1 = store.commit(warehouse.collapse_versions(_typed(spark, "moco", [{"incident_id": "1"}])))
    # a half-written version folder without Spark's success marker
    spark.range(1).write.parquet(store.path(v1 + 1) + "/jurisdiction=moco")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.path(v1 + 1) + "/jurisdiction=moco/_SUCCESS"), False)
    assert store.latest() == v1
    assert store.commit(store.read()) == v1 + 2


def test_build_drops_rows_without_id_and_counts_them(spark):
    feeds = fx.empty_feeds(spark)
    feeds["moco"] = fx.raw_rows(spark, "moco", [{"incident_id": None}, {"incident_id": "1"}, {"incident_id": "1"}])
    fct = warehouse.build_incidents(feeds, fx.offense_map(spark), fx.AS_OF)
    assert [r.incident_key for r in fct.collect()] == ["moco-1"]
    assert fct.where(F.col("loaded_at") == dt.datetime(2026, 12, 31, 12)).count() == 1


def test_delta_upserts_compact_and_equal_a_full_build(spark, scratch):
    rows = [{"incident_id": str(i % 5), "start_date": f"2026-11-{1 + i:02d}T08:00:00.000",
             "crimename2": ["Robbery", "Arson", "Fraud", "Murder"][i % 4], "extract_date": f"2026-11-{1 + i:02d}"}
            for i in range(warehouse.COMPACT_AFTER + 3)]
    store = warehouse.SnapshotStore(spark, scratch + "/facts")
    warehouse.fold_batches(store, [_typed(spark, "moco", [r]) for r in rows])
    full = warehouse.collapse_versions(_typed(spark, "moco", rows))
    assert_same_rows(rows_of_spark(store.read()), rows_of_spark(full))
    kinds = [k for _, k in store._committed()]
    assert "v" in kinds and store.pending_deltas() < warehouse.COMPACT_AFTER
    # an older version still reads as it was
    first = store.committed_versions()[0]
    assert [r.incident_key for r in store.read(first).collect()] == ["moco-0"]


def test_reports_are_the_same_from_raw_rows_and_from_a_snapshot(spark, sf0001, scratch):
    feeds, om = raw.read_feeds(spark, sf0001), raw.read_table(spark, sf0001, "offense_map")
    store = warehouse.SnapshotStore(spark, scratch)
    first = {k: v.where("extract_date <= '2026-12-20'") for k, v in feeds.items()}
    store.commit(warehouse.build_snapshot_rows(first, om, jobs.AS_OF))
    late = {k: v.where("extract_date > '2026-12-20'") for k, v in feeds.items()}
    warehouse.upsert(store, normalize.typed_feed_rows(late, om, jobs.AS_OF))
    reports = (jobs.incident_cards, jobs.text_search, jobs.daily_counts)
    built = [rows_of_spark(report(spark, sf0001)) for report in reports]
    spark.conf.set(jobs.FACTS_SETTING, scratch)
    try:
        for report, rows in zip(reports, built):
            assert_same_rows(rows_of_spark(report(spark, sf0001)), rows)
        plan = jobs.text_search(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*occurred_year[^]]*>= 2026", plan)
        assert "GreaterThanOrEqual(occurred_at,2026-10-02T12:00)" in plan
    finally:
        spark.conf.unset(jobs.FACTS_SETTING)


def test_superseded_versions_are_those_no_kept_one_reads(spark, scratch):
    store = warehouse.SnapshotStore(spark, scratch)
    rows = store.read_or_empty()
    for write in (store.commit, store.commit_delta, store.commit, store.commit_delta, store.commit_delta):
        write(rows)
    assert store.superseded(1) == store.superseded(3) == [store.path(1), store.path(2, "d")]
    assert store.superseded(4) == store.superseded(9) == []


def _rows_scanned(df):
    """Runs ``df``; returns its rows and how many rows each of its Parquet scans read."""
    rows = df.collect()

    def scans(node):
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            return scans(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return scans(node.plan())
        if "Scan parquet" in node.nodeName():
            return [node.metrics().apply("numOutputRows").value()]
        return [n for i in range(node.children().size()) for n in scans(node.children().apply(i))]
    return rows, scans(df._jdf.queryExecution().executedPlan())


def test_an_upsert_reads_only_row_groups_that_may_hold_its_keys(spark, scratch, monkeypatch):
    store = warehouse.SnapshotStore(spark, scratch)
    rows = [{"incident_id": str(1000 + 7 * k % 600), "start_date": f"{2000 + k % 20}-05-01T10:00:00.000"} for k in range(600)]
    store.commit(_typed(spark, "moco", rows).coalesce(1))
    for touched in (rows[3:4], [rows[5], rows[26]], [{"incident_id": "new"}], []):
        batch = _typed(spark, "moco", touched)
        got, read = _rows_scanned(warehouse.stored_rows_of(store.read(), batch))
        assert {r.source_incident_id for r in got} == {r["incident_id"] for r in touched} - {"new"}
        assert sum(read) == 30 * len(got)  # one year's 30 incidents are a file
    # Batches with more keys than are listed are joined instead, and find the same rows.
    batch = _typed(spark, "moco", [*rows[:50], {"incident_id": "new"}])
    listed = warehouse.stored_rows_of(store.read(), batch).collect()
    monkeypatch.setattr(warehouse, "KEYS_LISTED", 5)
    assert sorted(warehouse.stored_rows_of(store.read(), batch).collect()) == sorted(listed) and len(listed) == 50


def test_stored_facts_meet_the_keys_of_a_larger_batch_where_they_are_read(spark, scratch, monkeypatch):
    """Dealing them out by key first can leave most of them to one task."""
    monkeypatch.setattr(warehouse, "KEYS_LISTED", 5)
    store = warehouse.SnapshotStore(spark, scratch)
    rows = [{"incident_id": str(i), "start_date": "2026-05-01T10:00:00.000"} for i in range(40)]
    store.commit(_typed(spark, "moco", rows))
    store.commit_delta(_typed(spark, "moco", rows[:20]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = warehouse.stored_rows_of(store.read(), _typed(spark, "moco", rows[10:30]))
        assert found.count() == 20
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_batch_of_too_many_keys_becomes_a_full_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "KEYS_LISTED", 2)
    monkeypatch.setattr(warehouse, "KEYS_SENT", 5)
    rows = [{"incident_id": str(i % 12), "start_date": f"2026-11-{1 + i:02d}T08:00:00.000", "extract_date": f"2026-11-{1 + i:02d}"} for i in range(24)]
    store = warehouse.SnapshotStore(spark, scratch)
    warehouse.fold_batches(store, [_typed(spark, "moco", part) for part in (rows[:8], rows[8:12], rows[12:])])
    assert [kind for _, kind in store.layers()] == ["v"]
    assert_same_rows(rows_of_spark(store.read()), rows_of_spark(warehouse.collapse_versions(_typed(spark, "moco", rows))))
