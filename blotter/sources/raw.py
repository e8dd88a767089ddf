"""Raw feed tables: every column a nullable string, exactly as the source sent it.

Raw batches are read with an explicit all-string schema, so a column that a
batch never carried reads as NULL instead of failing or being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDS = ("moco", "dc", "pgc", "fairfax", "pwc")
"""The five jurisdictions, each one feed."""

# Columns of each feed's raw table, in the order the sources publish them.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "moco": ("incident_id", "case_number", "start_date", "end_date", "offence_code", "nibrs_code",
             "crimename1", "crimename2", "crimename3", "location", "city", "state", "zip_code",
             "district", "latitude", "longitude", "victims"),
    "dc": ("CCN", "REPORT_DAT", "START_DATE", "END_DATE", "OFFENSE", "BLOCK", "WARD", "DISTRICT",
           "SHIFT", "LATITUDE", "LONGITUDE", "METHOD", "OBJECTID"),
    "pgc": ("incident_case_id", "id", "date", "clearance_code_inc_type", "offense", "inc_type",
            "street_address", "location", "address", "city", "zip_code", "pgpd_sector", "sector",
            "pgpd_beat", "latitude", "longitude"),
    "fairfax": ("UniqueID", "DateReported", "ReportDate", "BeginDate", "IBRCode", "IBRDescription",
                "IncidentNumber", "ViolationCodeReference_Descript", "EventDescription", "Category",
                "Station", "PatrolArea", "DISTRICT", "latitude", "longitude"),
    "pwc": ("InstanceID", "CaseNo", "OccurredOn", "OccurredBetween", "BlockAddress", "City", "State",
            "ZipCode", "IBRCode", "CrimeCategory", "latitude", "longitude"),
}

EXTRACT_DATE = "extract_date"


def raw_schema(feed: str) -> T.StructType:
    """All-string schema of a feed's raw table, including ``extract_date``."""
    return T.StructType([T.StructField(c, T.StringType(), True)
                         for c in RAW_COLUMNS[feed] + (EXTRACT_DATE,)])


def read_raw(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed's landed raw data (a file or a partitioned directory).

    Columns missing from some files are NULL; unknown extra columns are ignored.
    """
    return spark.read.schema(raw_schema(feed)).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five raw tables ``{feed}_raw`` of a data folder."""
    return {feed: read_raw(spark, table_path(data_dir, f"{feed}_raw"), feed) for feed in FEEDS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
