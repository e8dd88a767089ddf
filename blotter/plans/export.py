"""Site export: six JSON-lines datasets written by the executors.

Each export is a new version folder (``export-00000001`` ...) holding
``summary``, ``incidents``, ``trends``, ``heatmap``, ``hexes`` and
``digest``; a ``CURRENT`` marker naming the version is written last, so a
reader switches to a complete export in one step and a failed export never
replaces a good one. NULL fields are written as ``null``, never omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.functions import numeric as N
from blotter.functions import parse as P
from blotter.operators import brief, detail, geo, metrics
from blotter.session import materialize
from blotter.sources import fs

DATASETS = ("summary", "incidents", "trends", "heatmap", "hexes", "digest")
CURRENT = "CURRENT"
NO_DATA = "No data available yet."


def one(df: DataFrame) -> DataFrame:
    """Tag a one-row frame with a join key, to attach it to another one-row frame."""
    return df.withColumn("_one", F.lit(1))


def daily_digest(fct: DataFrame, slices: DataFrame, jurisdictions: DataFrame, as_of) -> DataFrame:
    """The brief of the latest day as one row of nested lists; an empty brief without data.

    Every list is bounded: jurisdictions and categories of one day, six
    notable incidents, fourteen days, the day's signals and its lines.
    """
    day = brief.latest_day(slices).withColumn("_one", F.lit(1))
    totals = brief.latest_day_totals(slices)
    base = brief.weekday_baseline(slices).select("day", "trailing_avg")

    def on_day(df: DataFrame, key: str = "day") -> DataFrame:
        return df.join(day.select(F.col("day").alias(key)), key, "left_semi")

    br = on_day(brief.day_breakdowns(slices))
    by = (br.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("rank", "name", "count"))).alias("l"))
            .groupBy().pivot("kind", ["jurisdiction", "category"]).agg(F.first("l")))
    notable = on_day(brief.notable_incidents(fct)).agg(
        F.sort_array(F.collect_list(F.struct(*["rank", "jurisdiction", "offense_category", "offense_raw", "method",
                                               "block_address", "area_name", "occurred_at",
                                               "severity_weight"]))).alias("notable"))
    last14 = brief.fortnight_series(slices).agg(
        F.sort_array(F.collect_list(F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "count")))
         .alias("last14"))
    signals = on_day(brief.anomaly_signals(slices)).agg(
        F.sort_array(F.collect_list(F.struct("rank", "jurisdiction", "offense_category", "count", "baseline",
                                             "ratio", "direction"))).alias("signals"))
    bullets = on_day(brief.brief_bullets(slices, jurisdictions)).agg(
        F.sort_array(F.collect_list(F.struct("position", "text"))).alias("bullets"))
    row = (one(totals).join(base, "day", "left")
           .join(one(by), "_one", "left").join(one(notable), "_one", "left").join(one(last14), "_one", "left")
           .join(one(signals), "_one", "left").join(one(bullets), "_one", "left"))
    anchor = fct.agg(F.max("loaded_at").alias("loaded_at")).withColumn("_one", F.lit(1))
    return (anchor.join(row, "_one", "left").select(
        F.concat(P.iso_text(F.coalesce("loaded_at", P.timestamp_literal(as_of))), F.lit("Z")).alias("generated_at"),
        F.date_format("day", "yyyy-MM-dd").alias("latest_day"),
        "total", "prev_day_total",
        N.round_half_even(F.col("trailing_avg"), 1).alias("trailing_avg_same_weekday"),
        F.col("jurisdiction").alias("by_jurisdiction"), F.col("category").alias("by_category"),
        "notable", "last14", "signals",
        F.when(F.col("day").isNull(), F.array(F.lit(NO_DATA)))
         .otherwise(F.transform("bullets", lambda b: b["text"])).alias("bullets")))


def site_datasets(fct: DataFrame, jurisdictions: DataFrame, as_of) -> dict[str, DataFrame]:
    hexes = geo.hex_hotspots(fct, as_of)
    return {
        "summary": metrics.summary_kpis(fct, as_of),
        "incidents": detail.recent_incidents(fct, as_of),
        "trends": metrics.daily_trends(fct, as_of),
        "heatmap": metrics.weekday_hour_heatmap(fct, as_of),
        "hexes": hexes.withColumn("vertices", geo.hex_vertices(F.col("hex_q"), F.col("hex_r"))),
        "digest": daily_digest(fct, materialize(brief.day_slices(fct, as_of)), jurisdictions, as_of),
    }


def export_site_data(spark: SparkSession, fct: DataFrame, jurisdictions: DataFrame, as_of,
                     out_root: str) -> DataFrame:
    """Write the six datasets as a new export version; returns (dataset, lines).

    ``fct`` feeds all six datasets, so it should be stored rows (a committed
    snapshot, or rows the caller materialized once), not a rebuild from raw;
    each dataset then reads only the columns it needs.
    """
    out_root = out_root.rstrip("/")
    taken = [int(n.split("-")[1]) for n in fs.list_children(spark, out_root)
             if n.startswith("export-") and n.split("-")[1].isdigit()]
    version = f"export-{(max(taken) + 1) if taken else 1:08d}"
    counts = []
    for name, df in site_datasets(fct, jurisdictions, as_of).items():
        path = f"{out_root}/{version}/{name}"
        written = Observation()
        (df.observe(written, F.count(F.lit(1)).alias("lines"))
           .write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
        counts.append((name, written.get["lines"]))
    fs.write_marker(spark, f"{out_root}/{CURRENT}", version)
    return spark.createDataFrame(counts, "dataset string, lines bigint")


def current_export(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the latest complete export, or None."""
    version = fs.read_marker(spark, f"{out_root.rstrip('/')}/{CURRENT}")
    return f"{out_root.rstrip('/')}/{version.strip()}" if version else None
