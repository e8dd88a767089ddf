"""Display text for incidents: category labels and plain-English titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display label of each taxonomy category.
CATEGORY_LABELS = {
    "homicide": "Homicide / Fatal Violence",
    "violent": "Violent Crime",
    "sexual": "Sexual Offenses",
    "property": "Property Crime",
    "vehicle": "Vehicle-Related Crime",
    "disorder": "Drug / Alcohol / Disorder",
    "other": "Other / Unknown",
}

# Plain-English incident titles: ordered (regular expression, title) rules matched
# against the upper-cased offense label; the first match wins.
OFFENSE_TITLE_RULES = (
    ("HOMICIDE|MURDER|MANSLAUGHTER", "Homicide"),
    ("SEX ABUSE|RAPE|SEX OFFENSE|SODOMY|FONDLING|PEEPING", "Sexual assault or abuse"),
    ("CARJACK", "Carjacking"),
    ("THEFT F/AUTO|THEFT FROM AUTO|FROM MOTOR VEHICLE", "Theft from a parked vehicle"),
    ("MOTOR VEHICLE THEFT|AUTO, STOLEN|STOLEN VEHICLE", "Stolen vehicle"),
    ("ASSAULT W/DANGEROUS WEAPON|AGGRAVATED ASSAULT|ASSAULT, WEAPON", "Assault with a weapon"),
    ("ASSAULT|INTIMIDATION", "Assault or threats"),
    ("ROBBERY", "Robbery"),
    ("KIDNAP", "Kidnapping"),
    ("BURGLARY|B & E|BREAKING", "Burglary / break-in"),
    ("SHOPLIFT", "Shoplifting"),
    ("STOLEN PROP", "Stolen property"),
    ("THEFT|LARCENY", "Theft"),
    ("FRAUD|SWINDLE|FALSE PRETENSE|FORGERY|COUNTERFEIT", "Fraud"),
    ("VANDAL|DESTRUCTION", "Vandalism / property damage"),
    ("ARSON", "Arson"),
    ("WEAPON", "Weapons offense"),
    ("DRUG|NARCOT", "Drug offense"),
    ("DUI|DRIVING UNDER", "Driving under the influence"),
    ("LIQUOR|ALCOHOL", "Alcohol violation"),
    ("DISORDERLY", "Disorderly conduct"),
    ("PROSTITUTION", "Prostitution"),
    ("GAMBLING", "Gambling offense"),
    ("ACCIDENT", "Traffic accident"),
)

UNKNOWN_OFFENSE = "Unknown offense"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def category_label(category: str) -> Column:
    """Label of the category column ``category``; an unknown code stands for itself; NULL or empty is 'Unknown'."""
    branches = " ".join(f"WHEN `{category}` = {_q(code)} THEN {_q(label)}" for code, label in CATEGORY_LABELS.items())
    return F.expr(f"CASE {branches} WHEN coalesce(`{category}`, '') <> '' THEN `{category}` ELSE 'Unknown' END")


def jurisdiction_label(code: Column, label: Column) -> Column:
    """Label joined from the jurisdictions table, else the code, else 'Unknown'."""
    return F.when(F.coalesce(label, F.lit("")) != "", label) \
        .when(F.coalesce(code, F.lit("")) != "", code) \
        .otherwise(F.lit("Unknown"))


def friendly_offense_sql(offense_raw: str, upper: str) -> str:
    """SQL for the plain-English title of the label column ``offense_raw``.

    ``upper`` names a column holding the upper-cased label.
    """
    rules = " ".join(f"WHEN `{upper}` RLIKE {_q(pattern)} THEN {_q(title)}" for pattern, title in OFFENSE_TITLE_RULES)
    tidy = f"concat(upper(substring(`{offense_raw}`, 1, 1)), lower(substring(`{offense_raw}`, 2)))"
    return (f"CASE WHEN coalesce(`{offense_raw}`, '') = '' THEN {_q(UNKNOWN_OFFENSE)} {rules} "
            f"ELSE {tidy} END")


def offense_title(offense_raw: str, upper: str) -> Column:
    """The plain-English title alone, without the method."""
    return F.expr(friendly_offense_sql(offense_raw, upper))


def incident_title(offense_raw: str, method: str, upper: str) -> Column:
    """Title plus `` (method)`` in lower case when the method says something.

    Arguments are column names; ``upper`` holds the upper-cased offense label.
    """
    suffix = (f"CASE WHEN coalesce(`{method}`, '') <> '' AND NOT contains(lower(`{method}`), 'other') "
              f"THEN concat(' (', lower(`{method}`), ')') ELSE '' END")
    return F.expr(f"concat({friendly_offense_sql(offense_raw, upper)}, {suffix})")
