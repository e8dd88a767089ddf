"""Lenient parsing of the all-string raw feeds.

Feeds land every field as text. These column expressions turn that text into
typed values without ever failing a job: text that does not parse becomes
NULL. All timestamps are zone-less (``timestamp_ntz``) and every expression
here is independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of ids and labels: the ASCII space and U+00A0 no-break space.
TRIM_CHARACTERS = " \u00a0"

# Epoch milliseconds outside years 0001-9999 are treated as unparsable.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

EPOCH_TEXT = "1970-01-01 00:00:00"

# An ISO value must start with a full calendar date to count as a time.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c: Column | str) -> Column:
    """ISO text such as ``2024-01-05T21:00:00.000`` to a zone-less timestamp.

    A bare year, ``n/a`` or any text without a full leading date gives NULL.
    """
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PREFIX), c.try_cast("timestamp_ntz"))


def epoch_millis(c: Column | str) -> Column:
    """Epoch-millisecond text (``1700000000000`` or ``1700000000000.0``) to a number.

    Out-of-range values give NULL rather than an overflow.
    """
    n = col(c).try_cast("decimal(38,0)")
    return F.when(n.between(MIN_EPOCH_MS, MAX_EPOCH_MS), n.cast("long"))


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms, timestamp_literal(EPOCH_TEXT))


def epoch_timestamp(c: Column | str) -> Column:
    """Epoch-millisecond text to a UTC wall-clock ``timestamp_ntz``."""
    return millis_to_timestamp(epoch_millis(c))


ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def zoned_iso_timestamp(c: Column | str) -> Column:
    """ISO text to UTC wall-clock time; an offset (``+00:00``, ``Z``) is applied, zone-less text is UTC."""
    c = col(c)
    instant = F.when(c.rlike(ISO_DATE_PREFIX), c.try_cast("timestamp"))
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(instant), timestamp_literal(EPOCH_TEXT))
    return F.when(c.rlike(ZONE_SUFFIX), zoned).otherwise(iso_timestamp(c))


def timestamp_literal(value: str | datetime) -> Column:
    """A zone-less timestamp literal from text or a naive datetime."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def iso_text(c: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS`` text."""
    return F.replace(F.substring(col(c).cast("timestamp_ntz").cast("string"), 1, 19), F.lit(" "), F.lit("T"))


# SQL-text forms of the parsers, for building a whole projection in one
# ``selectExpr`` call. Arguments are SQL expressions (quote column names with
# backticks).

def iso_timestamp_sql(expr: str) -> str:
    return f"CASE WHEN {expr} RLIKE '{ISO_DATE_PREFIX}' THEN try_cast({expr} AS TIMESTAMP_NTZ) END"


def epoch_timestamp_sql(expr: str) -> str:
    n = f"try_cast({expr} AS DECIMAL(38,0))"
    return (f"CASE WHEN {n} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} "
            f"THEN timestampadd(MILLISECOND, CAST({n} AS BIGINT), TIMESTAMP_NTZ '{EPOCH_TEXT}') END")


def coordinate_sql(expr: str) -> str:
    return f"nullif(try_cast({expr} AS DOUBLE), 0)"


def int_half_even_sql(expr: str) -> str:
    return f"try_cast(bround(try_cast({expr} AS DOUBLE), 0) AS INT)"


def trim_spaces_sql(expr: str) -> str:
    return f"btrim({expr}, '{TRIM_CHARACTERS}')"
