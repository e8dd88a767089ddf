"""Landing: saved API pages to raw records, cursor filtering and cursor state.

A *run* is one source's pages fetched on one UTC date (its ``extract_date``).
A run either lands whole or not at all: any failed page (non-200, body not
JSON, top-level ``error``) fails the run, and other sources carry on.
Identical pages stored twice count once; repeated records inside the pages
land repeatedly, because deduplication belongs to the fact table.

Landed rows are appended as Parquet partitioned by ``source``,
``extract_date`` and ``batch``. Each write replaces only its own ``batch``
partitions (dynamic partition overwrite), so re-running a batch after a crash
lands its records exactly once. Cursor state is written only after the rows
it covers have landed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse as P
from blotter.session import materialize
from blotter.sources import fs
from blotter.sources.pages import (ARCGIS_FEEDS, ARCGIS_SCHEMA, SOCRATA_FEEDS, SOCRATA_SCHEMA, arcgis_bad,
                                   arcgis_fields, as_written, socrata_ok)

DEFAULT_CURSOR = "2016-07-01 00:00:00"
"""Extraction starts here for a source without a usable saved cursor."""

LANDED_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

# As partitioned on disk. Reading with it also works where nothing has landed yet.
_STORED_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("batch", T.StringType())])

LAYER_YEAR_PATTERN = r"(?i)crime incidents\s*(?:-|in)?\s*([0-9]{4})"


def select_dc_layers(layer_catalog: DataFrame, since: Column, as_of) -> DataFrame:
    """dc's yearly incident layers for the years of ``since`` through ``as_of``.

    The year is the four digits after 'Crime Incidents', optional space, an
    optional '-' or 'in' and optional space, anywhere in the name and in any
    case; the highest layer_id wins a year.
    """
    year = F.regexp_extract("layer_name", LAYER_YEAR_PATTERN, 1)
    in_range = (year != "") & (year.try_cast("int") >= F.year(since)) \
        & (year.try_cast("int") <= F.year(P.timestamp_literal(as_of)))
    return (layer_catalog.where(in_range)
                         .groupBy(year.cast("int").alias("year"))
                         .agg(F.max("layer_id").alias("layer_id")))


def saved_cursors(jurisdictions: DataFrame, extract_cursors: DataFrame, as_of) -> DataFrame:
    """Per source: the saved cursor (NULL if missing or after as_of) and the effective ``since``.

    ``since`` = (saved cursor, else 2016-07-01) minus the source's overlap.
    """
    t = P.timestamp_literal(as_of)
    saved = extract_cursors.select(F.col("source"), P.zoned_iso_timestamp("cursor_at").alias("saved"))
    saved = saved.select("source", F.when(F.col("saved") <= t, F.col("saved")).alias("saved"))
    start = F.coalesce(F.col("saved"), P.timestamp_literal(DEFAULT_CURSOR))
    return (jurisdictions.select(F.col("jurisdiction").alias("source"), "time_format", "cursor_field",
                                 "overlap_hours")
                         .join(saved, "source", "left")
                         .withColumn("since", F.timestamp_add("HOUR", -F.col("overlap_hours"), start)))


def cursor_value(fields: Column, cursor_field: Column, time_format: Column) -> Column:
    """A record's cursor as UTC time: the first present of ``a|b`` fields, ISO or epoch ms."""
    names = F.split(cursor_field, r"\|")
    text = F.coalesce(fields[names[0]], F.when(F.size(names) > 1, fields[names[1]]))
    return F.when(time_format == "epoch_ms", P.epoch_timestamp(text)).otherwise(P.zoned_iso_timestamp(text))


def fetched_on(pages: DataFrame, days: list[str]) -> DataFrame:
    """The pages fetched on the given UTC dates; a range on ``fetched_at`` lets the scan skip other days."""
    first, last = F.lit(min(days)).cast("date"), F.lit(max(days)).cast("date")
    near = pages.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < F.date_add(last, 1)))
    return near if len(days) == 1 else near.where(F.to_date("fetched_at").cast("string").isin(days))


def wanted_pages(pages: DataFrame, layer_catalog: DataFrame, cursors: DataFrame, as_of) -> DataFrame:
    """All pages but those of dc layers that hold no rows newer than dc's cursor minus overlap.

    Only names and numbers decide this, so that bodies of other layers are never parsed.
    Pages of dc get their layer's year as ``layer_year``.
    """
    dc_since = cursors.where(F.col("source") == "dc").select("since", F.lit(1).alias("_one"))
    catalog = layer_catalog.withColumn("_one", F.lit(1)).join(dc_since, "_one")
    dc_layers = select_dc_layers(catalog, F.col("since"), as_of).groupBy("layer_id").agg(F.max("year").alias("layer_year"))
    return (pages.where(F.col("source") != "dc").withColumn("layer_year", F.lit(None).cast("int"))
                 .unionByName(pages.where(F.col("source") == "dc").join(dc_layers, "layer_id")))


def judged_pages(pages: DataFrame, *also: Column | str) -> DataFrame:
    """Per page its run, a digest of its body and whether it failed, and ``also`` other columns.

    Bodies are read once for this. The result, which holds none, is stored, so
    that deciding which runs land does not read them again.
    """
    failed = F.when(F.col("source").isin(*SOCRATA_FEEDS), ~socrata_ok(F.col("body"), F.col("http_status"))) \
              .otherwise(arcgis_bad(F.col("body"), F.col("http_status")))
    return materialize(pages.select("page_id", "source", "endpoint", "page_no", "fetched_at",
                                    F.to_date("fetched_at").alias("extract_date"), F.sha2("body", 256).alias("digest"),
                                    failed.alias("page_failed"), *also))


def page_runs(judged: DataFrame, *also: str) -> DataFrame:
    """Pages that count: page_id, source, extract_date and page_failed, and ``also`` other columns.

    Pages equal in source, endpoint, page number, fetch time and body count once.
    """
    first = F.min(F.struct("page_id", "extract_date", "page_failed", *also)).alias("p")
    return judged.groupBy("source", "endpoint", "page_no", "fetched_at", "digest").agg(first).select("source", "p.*")


def run_status(runs: DataFrame) -> DataFrame:
    """Per (source, extract_date): whether any of the run's pages failed."""
    return runs.groupBy("source", "extract_date").agg(F.max(F.col("page_failed").cast("int")).alias("failed"))


def _records() -> Column:
    """The records of a page, from its ``body`` and ``source``."""
    features = F.from_json(as_written(F.col("body")), ARCGIS_SCHEMA)["features"]
    return F.when(F.col("source").isin(*SOCRATA_FEEDS), F.from_json(as_written(F.col("body")), SOCRATA_SCHEMA)) \
            .otherwise(F.transform(features, lambda f: arcgis_fields(f, F.col("source"))))


def newest_value(as_of) -> Column:
    """The greatest cursor value of a page that is newer than ``since`` and not after ``as_of``."""
    values = F.transform(_records(), lambda r: cursor_value(r, F.col("cursor_field"), F.col("time_format")))
    return F.array_max(F.filter(values, lambda v: (v > F.col("since")) & (v <= P.timestamp_literal(as_of))))


def each_day(sources: DataFrame, days: list[str]) -> DataFrame:
    """Every row of ``sources`` once for each day, as ``extract_date``."""
    return sources.select("*", F.explode(F.split(F.lit(",".join(days)), ",").cast("array<date>")).alias("extract_date"))


def cursors_by_day(runs: DataFrame, cursors: DataFrame, kept: DataFrame, days: list[str], as_of) -> DataFrame:
    """The cursor that each source starts from on each of several days, as earlier ones leave it.

    ``runs`` are the days' counted pages with ``layer_year`` and ``newest_value``. A day
    with an entry in ``kept`` (source, extract_date, cursor_at) starts from that one.
    Returns source, extract_date, ``saved`` and ``since`` as ``saved_cursors`` gives
    them, ``reached``, the cursor after all earlier days, and how the source keeps time.

    Each day needs the cursor of the day before, which also decides dc's layers. So
    days are gone through in order, with no more than one entry for a day and layer.
    """
    latest, default = datetime.fromisoformat(str(as_of)), datetime.fromisoformat(DEFAULT_CURSOR)

    @F.udf("array<struct<extract_date: date, saved: timestamp_ntz, since: timestamp_ntz, reached: timestamp_ntz>>")
    def in_order(cursor, overlap_hours, days):
        out = []
        for day in sorted(days, key=lambda d: d.extract_date):
            saved = day.kept_at if day.is_kept else cursor
            saved = saved if saved and saved <= latest else None
            since = (saved or default) - timedelta(hours=overlap_hours)
            out.append((day.extract_date, saved, since, cursor))
            layers = [p for p in day.layers if p.layer_year is None or p.layer_year >= since.year]
            if max((p.failed for p in layers if p.failed is not None), default=None) == 0:
                newer = [p.newest for p in layers if p.newest and p.newest > since]
                cursor = max([t for t in (cursor, saved, *newer) if t], default=None)
        return out

    layers = (runs.groupBy("source", "extract_date", "layer_year")
                  .agg(F.max(F.col("page_failed").cast("int")).alias("failed"), F.max("newest").alias("newest"))
                  .groupBy("source", "extract_date").agg(F.collect_list(F.struct("layer_year", "failed", "newest")).alias("layers")))
    starts = kept.select("source", "extract_date", P.zoned_iso_timestamp("cursor_at").alias("kept_at"), F.lit(True).alias("is_kept"))
    every_day = each_day(cursors.select("source").distinct(), days)
    per_source = (every_day.join(layers, ["source", "extract_date"], "left").join(starts, ["source", "extract_date"], "left")
                           .groupBy("source").agg(F.collect_list(F.struct(
                               "extract_date", "kept_at", F.coalesce("is_kept", F.lit(False)).alias("is_kept"),
                               F.coalesce("layers", F.array().cast(layers.schema["layers"].dataType)).alias("layers"))).alias("days")))
    return (cursors.join(per_source, "source")
                   .select("source", "cursor_field", "time_format", F.inline(in_order("saved", "overlap_hours", "days"))))


def page_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the counted pages of runs that did not fail: source, extract_date, page_no, fields."""
    ok_runs = run_status(runs).where(F.col("failed") == 0).select("source", "extract_date")
    good = runs.join(ok_runs, ["source", "extract_date"], "left_semi").select("page_id", "extract_date")
    return (pages.select("page_id", F.to_date("fetched_at").alias("extract_date"), "source", "page_no", "body")
                 .join(good, ["page_id", "extract_date"])
                 .select("source", "extract_date", "page_no", F.explode(_records()).alias("fields")))


def new_records(pages: DataFrame, runs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records newer than their source's cursor minus overlap, from runs that did not fail.

    ``cursors`` has one row per source, or one per source and ``extract_date``.
    """
    keys = [c for c in ("source", "extract_date") if c in cursors.columns]
    recs = page_records(pages, runs).join(cursors.select(*keys, "since", "cursor_field", "time_format"), keys)
    value = cursor_value(F.col("fields"), F.col("cursor_field"), F.col("time_format"))
    return recs.where(value > F.col("since")).select("source", "extract_date", "page_no", "fields")


def records_to_land(pages: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame,
                    layer_catalog: DataFrame, as_of) -> DataFrame:
    """The new records of all runs found in ``pages``."""
    cursors = saved_cursors(jurisdictions, extract_cursors, as_of)
    wanted = wanted_pages(pages, layer_catalog, cursors, as_of)
    return new_records(wanted, page_runs(judged_pages(wanted)), cursors)


PAGES_TOGETHER = 50
"""So many successive pages of a source and date are landed as one file, a quarter of a million records at most."""


def land(records: DataFrame, landing_root: str, batch: Column | str) -> None:
    """Append records under ``source=/extract_date=/batch=``; replaying a batch replaces it.

    Records of one source and date are brought together by their ``page_no``, so that many dates do not make
    many small files each, and a long history is not written by one task. Most of the time goes into
    making folders, however small, so the dates are dealt out to all tasks.
    """
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.repartition(tasks, "source", "extract_date", F.floor(F.col("page_no") / PAGES_TOGETHER))
            .select("source", "extract_date", "fields", F.lit(batch).alias("batch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "extract_date", "batch")
            .parquet(landing_root))


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """All landed records (source, extract_date, fields)."""
    if not fs.exists(spark, landing_root):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).parquet(landing_root).select("source", "extract_date", "fields")


def read_landed_batch(spark: SparkSession, landing_root: str, *batches: str) -> DataFrame:
    """The records that one or more batches landed (partition pruning on ``batch``)."""
    if not fs.exists(spark, landing_root):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return (spark.read.schema(_STORED_SCHEMA).parquet(landing_root)
                 .where(F.col("batch").isin(*batches))
                 .select("source", "extract_date", "fields"))


def advance_cursors(landed: DataFrame, jurisdictions: DataFrame, extract_cursors: DataFrame, as_of) -> DataFrame:
    """New cursor per source: the greatest of the saved cursor and the landed cursor values.

    Values that do not parse or lie after ``as_of`` are ignored, and so is a
    saved cursor after ``as_of``; the cursor never moves backwards. Saved
    cursors per source and ``extract_date`` give new ones per source and date.
    """
    t = P.timestamp_literal(as_of)
    keys = [c for c in ("source", "extract_date") if c in extract_cursors.columns]
    spec = jurisdictions.select(F.col("jurisdiction").alias("source"), "cursor_field", "time_format")
    values = (landed.join(spec, "source")
                    .select(*keys, cursor_value(F.col("fields"), F.col("cursor_field"), F.col("time_format")).alias("v"))
                    .where(F.col("v") <= t))
    saved = (extract_cursors.select(*keys, P.zoned_iso_timestamp("cursor_at").alias("v"))
                            .where(F.col("v") <= t))
    return values.unionByName(saved).groupBy(*keys).agg(F.max("v").alias("cursor_at"))


class CursorStore:
    """Versioned cursor state; a version is visible once Spark committed it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(int(n[1:]) for n in fs.list_children(self.spark, self.root)
                      if n.startswith("v") and n[1:].isdigit()
                      and fs.exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def read(self) -> DataFrame | None:
        v = self._versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.root}/v{v[-1]:08d}")

    def write(self, cursors: DataFrame) -> None:
        taken = [int(n[1:]) for n in fs.list_children(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        version = (max(taken) + 1) if taken else 1
        cursors.select("source", "cursor_at").coalesce(1).write.mode("errorifexists") \
               .parquet(f"{self.root}/v{version:08d}")


def as_saved_cursors(cursors: DataFrame) -> DataFrame:
    """Cursor state in the ``extract_cursors`` shape (ISO text with +00:00)."""
    keys = [c for c in ("source", "extract_date") if c in cursors.columns]
    return cursors.select(*keys, F.concat(F.replace(F.col("cursor_at").cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T")),
                                             F.lit("+00:00")).alias("cursor_at"))


def landed_counts(landed: DataFrame) -> DataFrame:
    return landed.groupBy("source", "extract_date").agg(F.count(F.lit(1)).alias("landed_rows"))
