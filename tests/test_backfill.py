"""Backfills over published datasets. Every record is made up for the tests."""

import datetime as dt
import os

from blotter.sources import backfill
from tests import factories as fx


def ms(text: str) -> str:
    return str(int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000))


def published(spark, root):
    feeds = fx.empty_feeds(spark) | {
        "moco": fx.raw_rows(spark, "moco", [{"start_date": "2024-01-02T00:00:00.000"}, {"start_date": "n/a"}]),
        "pgc": fx.raw_rows(spark, "pgc", [{"date": "2023-07-05T23:59:59.000"}, {"date": "2023-07-06T00:00:00.000"},
                                          {"date": "2024-05-01T00:00:00.000"}]),
        "dc": fx.raw_rows(spark, "dc", [{"REPORT_DAT": ms(t)} for t in ("2022-05-05", "2023-12-30", "2023-12-31T00:00:01", "2026-01-01", "2061-01-01")]),
        "fairfax": fx.raw_rows(spark, "fairfax", [{"ReportDate": ms("2024-02-02")}, {"DateReported": ms("2020-02-02"), "Category": "Person"},
                                                  {"DateReported": ms("2025-02-02"), "Category": ""}])}
    backfill.publish(feeds, fx.jurisdictions(spark), fx.AS_OF, root)


def landed(spark, root, since, to):
    rows = backfill.backfill(spark, fx.jurisdictions(spark), since, root, to).collect()
    return {(r.source, r.dataset): r.landed for r in rows}


def test_only_datasets_that_can_hold_new_records_are_read(spark, scratch):
    published(spark, scratch)
    always = {("moco", "all"): 1, ("fairfax", "unknown"): 1, ("fairfax", "Person"): 0, ("fairfax", ""): 1, ("pgc", "current"): 1}
    # Unreadable files show that skipped datasets are left alone.
    for skipped in ("source=pgc/dataset=frozen", "source=dc/dataset=2022"):
        with open(os.path.join(scratch, skipped, "part-broken.parquet"), "w") as f:
            f.write("not a Parquet file")
    assert landed(spark, scratch, "2024-01-01 00:00:00", f"{scratch}-a") == always | {("dc", "2023"): 1, ("dc", "2026"): 1}
    stored = spark.read.parquet(f"{scratch}-a")
    assert stored.count() == 6
    assert stored.where("source = 'pgc'").first().fields == {"date": "2024-05-01T00:00:00.000"}


def test_a_first_run_lands_everything(spark, scratch):
    published(spark, scratch)
    found = landed(spark, scratch, "2016-07-01 00:00:00", f"{scratch}-b")
    assert sum(found.values()) == 1 + 3 + 4 + 3 and found["pgc", "frozen"] == 1 and found["dc", "2023"] == 2
