"""Streaming ingest and landing: restarts, replays and retraction, on made-up feed rows."""

import json
import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import metrics
from blotter.sources import landing
from blotter.streaming import land as page_stream
from tests import factories as fx
from tests.compare import assert_same_rows, rows_of_spark


def _moco(spark, rows):
    return fx.raw_rows(spark, "moco", rows)


WAVE1 = [{"incident_id": "1", "start_date": "2026-10-31T22:00:00.000", "crimename2": "Robbery",
          "district": "A", "extract_date": "2026-11-01"},
         {"incident_id": "2", "start_date": "2026-11-01T08:00:00.000", "crimename2": "Arson",
          "district": "B", "extract_date": "2026-11-01"},
         {"incident_id": None, "start_date": "2026-11-01T09:00:00.000", "extract_date": "2026-11-01"}]
WAVE2 = [{"incident_id": "1", "start_date": "2026-11-02T01:00:00.000", "crimename2": "Fraud",
          "district": "C", "extract_date": "2026-11-03"},
         {"incident_id": "3", "start_date": "2026-11-02T05:00:00.000", "crimename2": "Murder",
          "district": "C", "extract_date": "2026-11-03"},
         {"incident_id": "2", "start_date": "2026-11-01T08:00:00.000", "crimename2": "Arson",
          "district": "B", "extract_date": "2026-11-03"}]


def test_page_stream_lands_each_record_once_across_restarts(spark, scratch):
    # made-up API pages
    body = json.dumps([{"incident_id": "1", "start_date": "2026-12-29T10:00:00.000"},
                       {"incident_id": "2", "start_date": "2026-12-29T11:00:00.000"}])
    pages = spark.createDataFrame(
        [(1, "moco", "incidents", None, 0, "x", dt.datetime(2026, 12, 29, 6), 200, body),
         (2, "moco", "incidents", None, 0, "x", dt.datetime(2026, 12, 30, 6), 200, body)],
        page_stream.PAGES_SCHEMA)
    cursors = spark.createDataFrame([("moco", "2026-12-29T00:00:00+00:00")], "source string, cursor_at string")
    catalog = spark.createDataFrame([], "layer_id bigint, layer_name string")
    dims = dict(jurisdictions=fx.jurisdictions(spark), extract_cursors=cursors, layer_catalog=catalog)
    for wave in (F.col("page_id") == 1, F.col("page_id") == 2):
        page_stream.stage_pages_by_run(pages.where(wave), f"{scratch}/pages")
        page_stream.start_page_landing(spark, f"{scratch}/pages", f"{scratch}/landing", f"{scratch}/cursors",
                                       f"{scratch}/ckpt", as_of=fx.AS_OF, **dims).awaitTermination()
    landed = landing.read_landed(spark, f"{scratch}/landing")
    assert landed.count() == 4
    (cur,) = landing.CursorStore(spark, f"{scratch}/cursors").read().collect()
    assert cur.cursor_at == dt.datetime(2026, 12, 29, 11)


def test_pages_of_many_days_are_staged_as_few_files_of_whole_runs(spark, scratch):
    pages = spark.createDataFrame([(2 * k + n, "moco", "incidents", None, n, "x", dt.datetime(2026, 11, 1 + k, 6 + n), 200, "[]")
                                   for k in range(30) for n in range(2)], page_stream.PAGES_SCHEMA)  # made up
    page_stream.stage_pages_by_run(pages, f"{scratch}/pages", 3)
    staged = spark.read.schema(page_stream.PAGES_SCHEMA).parquet(f"{scratch}/pages")
    assert_same_rows(rows_of_spark(staged), rows_of_spark(pages))
    files = staged.groupBy(F.to_date("fetched_at").alias("day")).agg(F.collect_set("_metadata.file_path").alias("files")).collect()
    assert all(len(r.files) == 1 for r in files) and len({r.files[0] for r in files}) <= 3
