"""Feed drift: fields that a source renames, drops or reformats without notice.

Every feed is aggregated once per landing date, all of its fields together, so
that a date which holds most of the rows is reduced before the shuffle. What
follows works on one row per feed, field and date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.sources.raw import RAW_COLUMNS


def _number_sql(expr: str) -> str:
    return f"try_cast({expr} AS DOUBLE)"


_COORDINATES = {"latitude": _number_sql, "longitude": _number_sql}

# Fields that the fact table reads as times, coordinates or counts, with the parser of each.
PARSED_FIELDS = {
    "moco": {"start_date": P.iso_timestamp_sql, "end_date": P.iso_timestamp_sql, "victims": P.int_half_even_sql,
             **_COORDINATES},
    "dc": {"REPORT_DAT": P.epoch_timestamp_sql, "START_DATE": P.epoch_timestamp_sql, "END_DATE": P.epoch_timestamp_sql,
           "LATITUDE": _number_sql, "LONGITUDE": _number_sql},
    "pgc": {"date": P.iso_timestamp_sql, **_COORDINATES},
    "fairfax": {"DateReported": P.epoch_timestamp_sql, "ReportDate": P.epoch_timestamp_sql,
                "BeginDate": P.epoch_timestamp_sql, **_COORDINATES},
    "pwc": {"OccurredOn": P.epoch_timestamp_sql, "OccurredBetween": P.epoch_timestamp_sql, **_COORDINATES},
}


def field_fill(feed: str, raw: DataFrame) -> DataFrame:
    """Per field and landing date of one feed: rows landed, values filled and, of parsed fields, values that do not parse."""
    counts = [F.count(F.lit(1)).alias("landed")]
    fields = []
    for i, name in enumerate(RAW_COLUMNS[feed]):
        filled = f"{P.trim_spaces_sql(f'`{name}`')} <> ''"
        parser = PARSED_FIELDS[feed].get(name)
        counts.append(F.expr(f"count_if({filled})").alias(f"filled_{i}"))
        if parser:
            counts.append(F.expr(f"count_if({filled} AND {parser(f'`{name}`')} IS NULL)").alias(f"unparsed_{i}"))
        unparsed = F.col(f"unparsed_{i}") if parser else F.lit(None).cast("long")
        fields.append(F.struct(F.lit(name).alias("field"), F.col(f"filled_{i}").alias("filled"), unparsed.alias("unparsed")))
    return (raw.groupBy(F.col("extract_date").try_cast("date").alias("extract_date")).agg(*counts)
               .select("extract_date", "landed", F.explode(F.array(*fields)).alias("f"))
               .select(F.lit(feed).alias("jurisdiction"), "f.field", "extract_date", "landed", "f.filled", "f.unparsed"))


def feed_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """``field_fill`` of all feeds, with fields that vanished or appeared since the feed's previous landing date."""
    fill = reduce(DataFrame.unionByName, (field_fill(feed, raw) for feed, raw in feeds.items()))
    before = F.lag("filled").over(Window.partitionBy("jurisdiction", "field").orderBy("extract_date"))
    return (fill.withColumn("before", before)
                .withColumn("change", F.when((F.col("before") > 0) & (F.col("filled") == 0), "vanished")
                                       .when((F.col("before") == 0) & (F.col("filled") > 0), "appeared"))
                .drop("before"))
