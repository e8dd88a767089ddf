"""Substring search through the text index finds what a scan of all rows finds."""

from pyspark.sql import functions as F

from blotter.operators import detail, search, text_index, warehouse
from blotter.plans import jobs
from tests import factories as fx
from tests.compare import assert_same_rows, rows_of_spark

AREAS = "jurisdiction string, label string"


def _stored(spark, rows):
    return fx.facts(spark, rows).withColumn("extract_date", F.lit("2026-12-01").cast("date"))


def _matches(facts, areas, text):
    rows = search.text_search(detail.with_display(facts, areas), fx.AS_OF, text, range_days=None)
    return sorted((r.incident_key, r.block_address or "") for r in rows.collect())


def test_finds_the_same_incidents_as_a_scan(spark, scratch):
    areas = spark.createDataFrame([("moco", "Montgomery")], AREAS)
    # Made-up addresses: wildcards, other scripts, a term over a space, empty and missing ones.
    streets = ["100 MAIN ST", "100 main street", "50% OFF_LANE", "Rue de l'Église", "ab", "", None, "1 MAI NST", "aaaaaa", "100 MAIN ST"]
    store = warehouse.SnapshotStore(spark, scratch)
    store.commit(_stored(spark, [{"incident_key": f"moco-{i}", "block_address": s, "case_number": f"#P-{i}00 7", "offense_raw": "THEFT",
                                  "occurred_at": f"20{10 + i}-01-01 00:00:00"} for i, s in enumerate(streets)]))
    index = text_index.TextIndex(store, areas)
    index.update()
    # One incident moves away from Main Street and another one comes there.
    store.commit_delta(_stored(spark, [{"incident_key": "moco-0", "block_address": "9 ELM RD"}, {"incident_key": "moco-99", "block_address": "2 MAIN ST"}]))
    narrowed = {"main": {0, 1, 9, 99}, "main street": {1}, "50% off_": {2}, "église": {3}, "aaaa": {8}, "zzz": set(), "elm": {0}}
    for text in (*narrowed, "ab", "", "montgomery ma"):
        found = index.find(search.text_terms(text))
        assert _matches(found, areas, text) == _matches(store.read(), areas, text)
        if text in narrowed:
            assert {r.incident_key for r in found.collect()} == {f"moco-{i}" for i in narrowed[text]}
    assert [r.incident_key for r in index.find([search.normalize_case_query("p-300")], text_index.CASE).collect()] == ["moco-3"]
    assert len(index.update()) == 2
    store.compact()
    assert _matches(index.find(["main"]), areas, "main") == [("moco-1", "100 main street"), ("moco-9", "100 MAIN ST"), ("moco-99", "2 MAIN ST")]


def test_an_empty_store_has_no_matches(spark, scratch):
    index = text_index.TextIndex(warehouse.SnapshotStore(spark, scratch), spark.createDataFrame([], AREAS))
    assert index.find(["main"]).count() == 0 and index.update() == []


def test_site_searches_are_the_same_with_and_without_the_index(spark, sf0001, scratch):
    searches = [lambda: jobs.text_search(spark, sf0001, text="theft ave"), lambda: jobs.sorted_page(spark, sf0001),
                lambda: jobs.case_lookup(spark, sf0001), lambda: jobs.case_suggestions(spark, sf0001)]
    scanned = [rows_of_spark(find()) for find in searches]
    everything = jobs.search_history(spark, sf0001, text="theft ave", warehouse_dir=scratch)
    assert everything.count() > len(scanned[0]) > 0
    spark.conf.set(jobs.FACTS_SETTING, scratch)
    try:
        assert text_index.is_indexed(warehouse.SnapshotStore(spark, scratch))
        for find, rows in zip(searches, scanned):
            assert_same_rows(rows_of_spark(find()), rows)
    finally:
        spark.conf.unset(jobs.FACTS_SETTING)


def test_the_store_and_its_index_take_little_room(spark, tmp_path):
    """Incidents of one day share the entries of their common words, and filters on keys are as small as the keys allow."""
    store = warehouse.SnapshotStore(spark, str(tmp_path))
    store.commit(_stored(spark, [{"incident_key": f"moco-{i}", "case_number": f"P{i}", "block_address": "100 MAIN STREET", "offense_raw": "THEFT",
                                  "occurred_at": "2026-05-01 10:00:00"} for i in range(200)]).coalesce(1))
    parts = text_index.TextIndex(store, spark.createDataFrame([("moco", "Montgomery")], AREAS)).update()
    assert 400 <= spark.read.parquet(*parts).count() < 420  # each case number as written and as looked up, and the common words
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 100_000
