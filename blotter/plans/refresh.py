"""The daily refresh: land, advance cursors, fold into the fact table, export.

One call processes the pages fetched on ``run_date``, or on several days in
date order. Each source's run is decided on its own: a failed run lands nothing
and keeps its cursor and fact rows, while the other sources proceed. Cursors
are saved only after their rows have landed and are in the fact table, which
takes in the newly landed rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.operators import normalize, warehouse
from blotter.plans.export import export_site_data
from blotter.session import materialize
from blotter.sources import fs, landing
from blotter.sources.raw import FEEDS, RAW_COLUMNS


def landed_as_raw(landed: DataFrame, feed: str) -> DataFrame:
    """A feed's landed records in its raw table shape (absent fields NULL)."""
    rows = landed.where(F.col("source") == feed)
    return rows.select(*[F.col("fields")[c].alias(c) for c in RAW_COLUMNS[feed]],
                       F.date_format("extract_date", "yyyy-MM-dd").alias("extract_date"))


def run_days(pages: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame, layer_catalog: DataFrame,
             offense_map: DataFrame, store: warehouse.SnapshotStore, run_dates: list[str], as_of, root: str,
             keep_starts: bool = False) -> DataFrame:
    """Land the pages of one or more days in date order and fold them into the stored fact table.

    The first day is measured from ``extract_cursors``, each later one from
    where the days before leave the cursors. All days are read, landed and
    folded in together, so that catching up on many takes no longer than their
    pages do. Returns (run_date, source, status, landed_rows, cursor_at,
    reached) per day and jurisdiction, stored; status is NULL without pages,
    and ``reached`` is the cursor before the day.

    Saving the cursors is left to the caller, so that days which stopped
    half-way start again from the old ones: they then land the same rows in
    place of the first ones and fold them in once more, which changes nothing.
    With ``keep_starts`` each day's start is kept under ``root``, and a day
    that is run again starts from there.
    """
    spark, day = store.spark, ["source", "extract_date"]
    kept = _starts(spark, root if keep_starts else None, run_dates)
    todays = landing.fetched_on(pages, run_dates)
    saved = landing.saved_cursors(jurisdictions, extract_cursors, as_of)
    earliest = landing.saved_cursors(jurisdictions, _earliest(extract_cursors, kept, as_of), as_of) if keep_starts else saved
    wanted = landing.wanted_pages(todays, layer_catalog, earliest, as_of)
    newest = landing.newest_value(as_of).alias("newest")
    judged = landing.judged_pages(wanted.join(earliest.select("source", "since", "cursor_field", "time_format"), "source"),
                                  "layer_year", newest)
    cursors = materialize(landing.cursors_by_day(landing.page_runs(judged, "layer_year", "newest"), saved, kept, run_dates, as_of))
    started = landing.as_saved_cursors(cursors.withColumnRenamed("saved", "cursor_at"))
    if keep_starts:
        (started.join(kept, day, "left_anti").withColumnRenamed("extract_date", "day")
                .coalesce(1).write.mode("append").parquet(f"{root}/started/run_date={run_dates[0]}"))

    of_day = judged.join(cursors.select(*day, F.year("since").alias("from_year")), day)
    runs = landing.page_runs(of_day.where(F.col("layer_year").isNull() | (F.col("layer_year") >= F.col("from_year"))))
    failed = landing.run_status(runs)
    landing_root = f"{root}/landing"
    landing.land(landing.new_records(wanted, runs, cursors), landing_root, batch=F.concat(F.lit("run-"), F.col("extract_date").cast("string")))
    landed = landing.read_landed_batch(spark, landing_root, *[f"run-{d}" for d in run_dates])

    batch = None
    for feed in FEEDS:
        typed = (normalize.normalize_feed(feed, landed_as_raw(landed, feed), offense_map, as_of)
                 .where(F.col("drop_reason").isNull()).drop("drop_reason"))
        batch = typed if batch is None else batch.unionByName(typed)
    warehouse.upsert(store, batch)

    status = (todays.select("source", F.to_date("fetched_at").alias("extract_date")).distinct().join(failed, day, "left")
                    .select(*day, F.when(F.col("failed") == 1, "failed").otherwise("ok").alias("status")))
    return materialize(landing.each_day(jurisdictions.select(F.col("jurisdiction").alias("source")), run_dates)
                       .join(cursors.groupBy(*day).agg(F.max("reached").alias("reached")), day, "left")
                       .join(status, day, "left")
                       .join(landing.landed_counts(landed), day, "left")
                       .join(landing.advance_cursors(landed, jurisdictions, started, as_of), day, "left")
                       .select(F.col("extract_date").alias("run_date"), "source", "status",
                               F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"), "cursor_at", "reached"))


def _starts(spark: SparkSession, root: str | None, run_dates: list[str]) -> DataFrame:
    """The cursors that the days started from when they were first run under ``root``, if they were."""
    if root is None or not fs.exists(spark, f"{root}/started"):
        return spark.createDataFrame([], "source string, extract_date date, cursor_at string")
    rows = spark.read.schema("day date, source string, cursor_at string, run_date date").parquet(f"{root}/started")
    return materialize(rows.select("source", F.coalesce("day", "run_date").alias("extract_date"), "cursor_at")
                           .where(F.col("extract_date").cast("string").isin(run_dates)))


def _earliest(extract_cursors: DataFrame, kept: DataFrame, as_of) -> DataFrame:
    """The least cursor of each source that any of the days may start from; the default one is the least of all."""
    usable = F.when(P.zoned_iso_timestamp("cursor_at") <= P.timestamp_literal(as_of), P.zoned_iso_timestamp("cursor_at"))
    start = F.coalesce(usable, P.timestamp_literal(landing.DEFAULT_CURSOR)).alias("cursor_at")
    both = extract_cursors.select("source", start).unionByName(kept.select("source", start))
    return landing.as_saved_cursors(both.groupBy("source").agg(F.min("cursor_at").alias("cursor_at")))


def _refresh(spark: SparkSession, pages: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame,
             layer_catalog: DataFrame, offense_map: DataFrame, store: warehouse.SnapshotStore,
             run_dates: list[str], as_of, root: str, export: bool = True) -> DataFrame:
    """The refresh of one or more days in date order; returns (run_date, source, status, landed_rows, cursor_at)."""
    cursor_store = landing.CursorStore(spark, f"{root}/cursors")
    saved = cursor_store.read()
    if saved is not None:
        extract_cursors = landing.as_saved_cursors(saved)
    result = run_days(pages, jurisdictions, extract_cursors, layer_catalog, offense_map, store, run_dates, as_of, root, keep_starts=True)
    if saved is not None:
        before = saved.select("source", F.col("cursor_at").alias("before"))
        result = result.join(before, "source", "left").withColumn("reached", F.greatest("reached", "before")).drop("before")
    result = materialize(result.withColumn("cursor_at", F.greatest("cursor_at", "reached")).drop("reached"))
    cursor_store.write(result.where(F.col("cursor_at").isNotNull()).groupBy("source").agg(F.max("cursor_at").alias("cursor_at")))
    if export:
        export_site_data(spark, store.read().select(*normalize.FACT_COLUMNS), jurisdictions, as_of, f"{root}/export")
    return result.withColumn("status", F.coalesce("status", F.lit("ok")))


def daily_refresh(spark: SparkSession, pages: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame,
                  layer_catalog: DataFrame, offense_map: DataFrame, store: warehouse.SnapshotStore,
                  run_date: str, as_of, root: str, export: bool = True) -> DataFrame:
    """Run one day's refresh; returns (source, status, landed_rows, cursor_at) per jurisdiction.

    Cursors start from those the last run saved under ``root``;
    ``extract_cursors`` serves the first run only. A day that is run again
    starts from where it started first, so that it lands all of its records
    again in place of the first ones, and never sets cursors back.
    """
    return _refresh(spark, pages, jurisdictions, extract_cursors, layer_catalog, offense_map, store, [run_date], as_of, root,
                    export).drop("run_date")


RUN_LOG = "run_date date, source string, status string, landed_rows long, cursor_at timestamp_ntz"


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """What every finished run under ``root`` did, per day and source."""
    if not fs.exists(spark, f"{root}/runs"):
        return spark.createDataFrame([], RUN_LOG)
    return (spark.read.schema(f"day date, {RUN_LOG}").parquet(f"{root}/runs")
                 .select(F.coalesce("day", "run_date").alias("run_date"), "source", "status", "landed_rows", "cursor_at"))


def resume(spark: SparkSession, pages: DataFrame, jurisdictions: DataFrame, layer_catalog: DataFrame,
           offense_map: DataFrame, run_dates: list[str], as_of, root: str) -> None:
    """Run the days in date order on nothing but what ``root`` holds, which may be nothing yet.

    The log of the days, a single file written last, carries their cursors: one
    write both ends the days and moves the cursors. Days in the log are not run again.
    """
    store = warehouse.SnapshotStore(spark, f"{root}/facts")
    log = run_log(spark, root)
    done = {str(r.run_date) for r in log.select("run_date").distinct().collect()}
    if days := sorted(set(run_dates) - done):
        cursors = log.groupBy("source").agg(F.max("cursor_at").alias("cursor_at"))
        (run_days(pages, jurisdictions, landing.as_saved_cursors(cursors), layer_catalog, offense_map, store, days, as_of, root)
         .drop("reached").withColumnRenamed("run_date", "day")
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/runs/run_date={days[-1]}"))


def store_status(spark: SparkSession, jurisdictions: DataFrame, as_of, root: str) -> DataFrame:
    """Per jurisdiction: its runs by outcome, landed rows, cursor, stored incidents and their latest time."""
    runs = run_log(spark, root).groupBy("source").agg(
        F.count_if(F.col("status") == "ok").alias("ok_runs"), F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.sum("landed_rows").alias("landed_rows"), F.max("cursor_at").alias("cursor_at"))
    occurred = F.col("occurred_at")
    facts = (warehouse.SnapshotStore(spark, f"{root}/facts").read_or_empty().groupBy(F.col("jurisdiction").alias("source"))
             .agg(F.count(F.lit(1)).alias("incidents"),
                  F.max(F.when(occurred <= P.timestamp_literal(as_of), occurred)).alias("latest_occurred_at")))

    def number(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return (jurisdictions.select(F.col("jurisdiction").alias("source")).join(runs, "source", "left").join(facts, "source", "left")
            .select("source", number("ok_runs"), number("failed_runs"), number("landed_rows"), "cursor_at",
                    number("incidents"), "latest_occurred_at"))


def refresh_history(spark: SparkSession, pages: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame,
                    layer_catalog: DataFrame, offense_map: DataFrame, store: warehouse.SnapshotStore,
                    run_dates: list[str], as_of, root: str) -> DataFrame:
    """Run the daily refresh for each date in order, each starting from the cursors that the one before leaves.

    The days are caught up on together; their result rows are stored, and the site is exported once, after the last day.
    Returns (run_date, source, status, landed_rows, cursor_at) for every run, without opening the log of each day again.
    """
    if not run_dates:
        return spark.createDataFrame([], RUN_LOG)
    log = _refresh(spark, pages, jurisdictions, extract_cursors, layer_catalog, offense_map, store, sorted(run_dates), as_of, root)
    tasks = min(len(run_dates), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (log.repartition(tasks, "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date").parquet(f"{root}/runs"))
    return log
