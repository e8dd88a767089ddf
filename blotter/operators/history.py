"""The fact table's past: every version each incident has had in it, with its dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.operators.normalize import FACT_COLUMNS
from blotter.operators.warehouse import version_rank

STATE_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in ("incident_key", "loaded_at"))


def incident_history(typed_rows: DataFrame) -> DataFrame:
    """One row per incident and stretch of landing dates on which the fact table held the same version of it.

    The held version on a date is the first in the feed's dedupe order among
    all rows landed by then. Of equal ones, the latest landed wins, then the
    smallest row, NULLs last.

    Versions first collapse to one per incident and landing date, partly before
    the shuffle. So the windows see at most one row per date for any incident,
    however often it was republished.
    """
    severity, time = version_rank()
    # Ascending order of these is the dedupe order: a time's distance back to a fixed one falls as the time grows.
    rank = [(-severity).alias("severity_rank"), time.isNull().alias("no_time"),
            (P.timestamp_literal(P.EPOCH_TEXT) - time).alias("time_rank"),
            (F.lit("1970-01-01").cast("date") - F.col("extract_date")).alias("landing_rank")]
    row = [part for c in STATE_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    by_date = typed_rows.groupBy("incident_key", "extract_date").agg(F.min(F.struct(*rank, *row)).alias("version"))

    dates = Window.partitionBy("incident_key").orderBy("extract_date")
    held = (by_date.withColumn("held", F.min("version").over(dates))
                   .select("incident_key", "extract_date", F.struct(*[f"held.{c}" for c in STATE_COLUMNS]).alias("state")))
    changed = held.withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(dates))).where(~F.col("same"))
    return changed.select("incident_key", "state.*", F.row_number().over(dates).alias("revision"),
                          F.col("extract_date").alias("valid_from"), F.lead("extract_date").over(dates).alias("valid_to"))
