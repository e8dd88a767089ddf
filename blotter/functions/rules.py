"""Offense taxonomy: ordered keyword rules held as data.

Every feed labels offenses in its own words. A rule list maps a label to one
shared category and a 1-10 severity weight. Keywords are substrings of the
upper-cased label and **the first matching step wins**; no match, or a NULL
label, gives category ``other`` and severity 1. The feeds' lists genuinely
differ and are kept apart. dc is not keyword-based: its closed vocabulary is
looked up exactly in the ``offense_map`` table.

The rule lists are plain Python data, so a new feed or a corrected rule is a
data change. Each list folds into a single SQL ``CASE WHEN ... contains ...``
expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORIES = ("homicide", "violent", "sexual", "property", "vehicle", "disorder", "other")
"""The shared taxonomy, in its display order."""

DEFAULT_CATEGORY = "other"
DEFAULT_SEVERITY = 1

Rules = Sequence[tuple[object, Sequence[str]]]

# moco classifies on crimename2 alone. Category steps, first match wins.
MOCO_CATEGORY_RULES: Rules = (
    ("homicide", ("HOMICIDE", "MURDER", "MANSLAUGHTER")),
    ("sexual", ("RAPE", "SEX", "SODOMY", "FONDLING")),
    ("vehicle", ("CARJACK",)),
    ("violent", ("AGGRAVATED ASSAULT", "ROBBERY", "ASSAULT", "INTIMIDATION", "KIDNAP", "WEAPON")),
    ("property", ("ARSON", "BURGLARY")),
    ("vehicle", ("MOTOR VEHICLE THEFT", "FROM MOTOR VEHICLE")),
    ("property", ("THEFT", "LARCENY", "SHOPLIFT", "STOLEN", "FRAUD", "VANDALISM", "DESTRUCTION")),
    ("disorder", ("DRUG", "NARCOTIC", "DUI", "LIQUOR", "DISORDERLY", "PROSTITUTION", "GAMBLING")),
)

# moco severity steps, checked from 10 down.
MOCO_SEVERITY_RULES: Rules = (
    (10, ("HOMICIDE", "MURDER", "MANSLAUGHTER")),
    (9, ("RAPE", "SEX", "SODOMY", "FONDLING")),
    (8, ("AGGRAVATED ASSAULT",)),
    (7, ("ROBBERY", "CARJACK")),
    (6, ("ARSON",)),
    (5, ("ASSAULT", "KIDNAP", "BURGLARY")),
    (4, ("MOTOR VEHICLE THEFT", "WEAPON")),
    (3, ("THEFT", "LARCENY", "FROM MOTOR VEHICLE")),
    (2, ("DRUG", "NARCOTIC", "DUI", "LIQUOR", "DISORDERLY")),
)

# pgc category steps over the upper-cased offense text.
PGC_CATEGORY_RULES: Rules = (
    ("homicide", ("HOMICIDE", "MURDER")),
    ("sexual", ("SEX", "RAPE")),
    ("vehicle", ("THEFT FROM AUTO", "AUTO, STOLEN", "STOLEN VEHICLE", "CARJACK")),
    ("violent", ("ASSAULT", "ROBBERY", "WEAPON", "SHOOTING")),
    ("property", ("B & E", "BREAKING", "BURGLARY", "THEFT", "LARCENY", "VANDAL", "FRAUD", "ARSON")),
    ("disorder", ("DRUG", "NARCOT", "ALCOHOL", "DUI", "DISORDER")),
)

# pgc severity steps.
PGC_SEVERITY_RULES: Rules = (
    (10, ("HOMICIDE", "MURDER")),
    (9, ("SEX", "RAPE")),
    (8, ("SHOOTING",)),
    (7, ("ROBBERY", "CARJACK")),
    (6, ("ARSON",)),
    (5, ("ASSAULT", "B & E", "BURGLARY", "BREAKING")),
    (4, ("AUTO, STOLEN", "STOLEN VEHICLE", "WEAPON")),
    (3, ("THEFT", "LARCENY")),
    (2, ("DRUG", "NARCOT", "DUI")),
)

# NIBRS-style labels (fairfax and pwc): severity is decided first.
NIBRS_SEVERITY_RULES: Rules = (
    (10, ("HOMICIDE", "MURDER", "MANSLAUGHTER")),
    (9, ("RAPE", "SEX", "SODOMY", "FONDLING")),
    (8, ("AGGRAVATED",)),
    (7, ("ROBBERY", "CARJACK")),
    (6, ("ARSON",)),
    (5, ("ASSAULT", "KIDNAP", "BURGLARY", "BREAKING")),
    (4, ("MOTOR VEHICLE THEFT", "STOLEN", "WEAPON")),
    (3, ("THEFT", "LARCENY", "FRAUD", "VANDAL", "DESTRUCTION")),
    (2, ("DRUG", "NARCOT", "DUI", "LIQUOR", "DISORDER", "PROSTITUTION", "GAMBLING")),
)

# NIBRS categories: severity 10 is homicide and 9 sexual, then these steps.
NIBRS_SEVERITY_CATEGORIES = ((10, "homicide"), (9, "sexual"))
NIBRS_CATEGORY_RULES: Rules = (
    ("vehicle", ("CARJACK", "MOTOR VEHICLE THEFT", "FROM MOTOR VEHICLE")),
    ("violent", ("AGGRAVATED", "ROBBERY", "ASSAULT", "KIDNAP", "INTIMIDATION", "WEAPON")),
    ("property", ("ARSON", "BURGLARY", "BREAKING", "THEFT", "LARCENY", "STOLEN", "FRAUD", "VANDAL",
                  "DESTRUCTION", "COUNTERFEIT", "EMBEZZLE", "EXTORT")),
    ("disorder", ("DRUG", "NARCOT", "DUI", "LIQUOR", "DISORDER", "PROSTITUTION", "GAMBLING",
                  "PORNOGRAPHY")),
)


def _sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def first_match_sql(label: str, rules: Rules, default: object) -> str:
    """One SQL ``CASE`` expression over the column named ``label`` (already upper-cased).

    The whole rule list becomes a single expression string, parsed once by
    Spark, instead of one driver round trip per keyword test. A NULL label
    matches nothing.
    """
    branches = []
    for value, keywords in rules:
        cond = " OR ".join(f"contains(`{label}`, {_sql_literal(kw)})" for kw in keywords)
        branches.append(f"WHEN {cond} THEN {_sql_literal(value)}")
    return f"CASE {' '.join(branches)} ELSE {_sql_literal(default)} END"


def category_order(c: Column) -> Column:
    """Position of a category in the taxonomy's display order (unknown codes last)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in CATEGORIES]), c).cast("int"),
                      F.lit(len(CATEGORIES) + 1))
