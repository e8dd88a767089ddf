"""Streaming landing: saved API pages arriving over time become landed raw records.

Pages are read with a file stream; a micro-batch holds whole runs (all pages
of one source and fetch date arrive together). Each batch lands its records
under its own ``batch=`` partition with dynamic partition overwrite, so a
batch replayed after a crash replaces itself instead of landing twice. Only
after the rows have landed does the batch advance the cursor state, which is
a running maximum and therefore safe to recompute on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources import landing

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("layer_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("since_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def stage_pages_by_run(pages: DataFrame, root: str, files: int = 1) -> None:
    """Append pages as up to ``files`` files, each of whole runs (all pages of one source and fetch date).

    A file for every run would make a stream over many days spend its time on opening files.
    """
    (pages.select(*[f.name for f in PAGES_SCHEMA.fields]).repartition(files, "source", F.to_date("fetched_at"))
          .write.mode("append").parquet(root))


def land_page_batch(batch: DataFrame, batch_id: int, landing_root: str, cursor_root: str,
                    jurisdictions: DataFrame, extract_cursors: DataFrame, layer_catalog: DataFrame, as_of) -> None:
    """Land one micro-batch of pages, then advance the cursors over what it landed."""
    spark = batch.sparkSession
    tag = f"b{batch_id:08d}"
    records = landing.records_to_land(batch.select(*[f.name for f in PAGES_SCHEMA.fields]), jurisdictions,
                                      extract_cursors, layer_catalog, as_of)
    landing.land(records, landing_root, batch=tag)
    landed = landing.read_landed_batch(spark, landing_root, tag)
    store = landing.CursorStore(spark, cursor_root)
    previous = store.read()
    saved = extract_cursors if previous is None else landing.as_saved_cursors(previous)
    store.write(landing.advance_cursors(landed, jurisdictions, saved, as_of))


def start_page_landing(spark: SparkSession, pages_root: str, landing_root: str, cursor_root: str,
                       checkpoint: str, jurisdictions: DataFrame, extract_cursors: DataFrame,
                       layer_catalog: DataFrame, as_of, max_files_per_trigger: int | None = None):
    """Start an available-now stream landing every page file not yet processed."""
    staged = T.StructType(PAGES_SCHEMA.fields + [T.StructField("run_date", T.StringType())])
    reader = spark.readStream.schema(staged)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_page_batch(batch, batch_id, landing_root, cursor_root, jurisdictions, extract_cursors,
                        layer_catalog, as_of)

    return (reader.parquet(pages_root).writeStream.foreachBatch(handle)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
