"""The incident fact table: one row per incident, rebuilt or folded incrementally.

Feeds republish records (overlap re-reads, corrections, one row per victim),
so the fact table keeps, per ``incident_key``, the version first in its feed's
dedupe order:

* moco, pgc: latest occurrence time, NULLs last;
* dc: latest report time, NULLs last;
* fairfax: highest severity, then latest report time;
* pwc: highest severity, then latest occurrence time.

Versions are collapsed with ``max(struct(rank..., payload...))`` grouped by
key. That is an ordinary partial + final aggregate: every map task keeps one
version per key before the shuffle, so a key that holds a large share of the
rows cannot overload a reducer. Ties on the rank go to the newer
``extract_date``, then to the greater payload, so the result is deterministic.

Stored snapshots are versioned folders: full versions and, for upserts,
delta versions holding only the re-ranked rows of the keys a batch touched
(see ``SnapshotStore``). A version counts only once Spark has written its
``_SUCCESS`` marker, so a reader never sees a partial snapshot and a writer
never overwrites the version being read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.normalize import FACT_COLUMNS, FACT_TYPES, typed_feed_rows
from blotter.session import materialize
from blotter.sources import fs

# Dedupe order per feed: (rank on severity first?, timestamp column ranked next).
DEDUPE_ORDER = {
    "moco": (False, "occurred_at"),
    "pgc": (False, "occurred_at"),
    "dc": (False, "reported_at"),
    "fairfax": (True, "reported_at"),
    "pwc": (True, "occurred_at"),
}

SNAPSHOT_COLUMNS = FACT_COLUMNS + ("extract_date",)


def snapshot_schema() -> T.StructType:
    types = dict(FACT_TYPES, extract_date="date")
    return T.StructType([T.StructField(c, T._parse_datatype_string(types[c]), True)
                         for c in SNAPSHOT_COLUMNS])


def version_rank() -> tuple[Column, Column]:
    """What versions of an incident are ranked on, greatest first: severity (0 where it does not count) and a time."""
    jur = F.col("jurisdiction")
    sev = None
    ts = None
    for feed, (by_severity, ts_col) in DEDUPE_ORDER.items():
        s = F.col("severity_weight").cast("int") if by_severity else F.lit(0)
        sev = F.when(jur == feed, s) if sev is None else sev.when(jur == feed, s)
        ts = F.when(jur == feed, F.col(ts_col)) if ts is None else ts.when(jur == feed, F.col(ts_col))
    return sev.otherwise(F.lit(0)), ts


def collapse_versions(rows: DataFrame) -> DataFrame:
    """One row per ``incident_key``: the version first in its feed's dedupe order.

    ``rows`` has the snapshot columns (fact columns plus ``extract_date``).
    """
    rank_sev, rank_ts = version_rank()
    payload = [c for c in SNAPSHOT_COLUMNS if c != "incident_key"]
    best = F.max(F.struct(rank_sev.alias("rank_severity"), rank_ts.alias("rank_time"),
                          F.col("extract_date").alias("rank_extract"), *[F.col(c) for c in payload]))
    return (rows.groupBy("incident_key").agg(best.alias("v"))
                .select("incident_key", *[F.col("v." + c).alias(c) for c in payload])
                .select(*SNAPSHOT_COLUMNS))


def build_snapshot_rows(feeds: dict[str, DataFrame], offense_map: DataFrame, as_of) -> DataFrame:
    """The deduplicated fact rows plus each winner's ``extract_date``."""
    return collapse_versions(typed_feed_rows(feeds, offense_map, as_of).select(*SNAPSHOT_COLUMNS))


def build_incidents(feeds: dict[str, DataFrame], offense_map: DataFrame, as_of) -> DataFrame:
    """Full rebuild of the fact table from every raw row of the feeds."""
    return build_snapshot_rows(feeds, offense_map, as_of).select(*FACT_COLUMNS)


YEAR = "occurred_year"
"""The partition column of full versions, null without a time."""

KEY_FILTERS = {
    "parquet.bloom.filter.enabled#incident_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.fpp#incident_key": "0.000001",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
    "parquet.bloom.filter.candidates.number#incident_key": "12",
}
"""Write options that give each row group of stored facts a Bloom filter on its keys.

One key in a million is taken for present by mistake, so that a list of
``KEYS_LISTED`` keys still skips 99 of 100 row groups that hold none of them.
Of twelve sizes, from 4 KB to 8 MB, each filter gets the least that suits its keys.
"""

KEYS_LISTED = 10_000
"""Most keys that a scan of stored facts is given as a list; beyond, it gets their range in each jurisdiction."""

KEYS_SENT = 500_000
"""Most keys that are sent to every task, some 30 MB, so that stored facts meet them where they are read.

Batches with more are written as a full version, so that a delta never holds more.
"""


def beside_stored(keys: DataFrame, n: int) -> DataFrame:
    """``n`` keys to join with stored facts: sent to every task, or, if too many, dealt out by key together with the facts.

    Left to itself, Spark may deal out the facts first and then find the keys
    few enough to send; a task then reads all that another one has dealt out.
    """
    return F.broadcast(keys) if n <= KEYS_SENT else keys.hint("merge")


def stored_rows_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose incident also occurs in ``batch`` (jurisdiction, incident_key).

    The batch's keys become a filter of the scan, which then reads only row
    groups whose Bloom filter may hold one of them. The keys of a larger batch
    are joined, and only row groups between their least and greatest are read.
    ``batch`` is read several times, so it should be stored.
    """
    keys = batch.select("incident_key").where("incident_key is not null").distinct()
    some = [r.incident_key for r in keys.limit(KEYS_LISTED + 1).collect()]
    if len(some) <= KEYS_LISTED:
        return stored.where(F.col("incident_key").isin(some))
    spans = batch.groupBy("jurisdiction").agg(F.min("incident_key").alias("low"), F.max("incident_key").alias("high")).collect()
    near = F.lit(False)
    for span in spans:
        near = near | ((F.col("jurisdiction") == span.jurisdiction) & F.col("incident_key").between(span.low, span.high))
    return stored.where(near).join(beside_stored(keys, keys.count()), "incident_key", "left_semi")


class SnapshotStore:
    """Versioned fact snapshots under one folder.

    A full version ``vNNNNNNNN`` holds every row, partitioned by jurisdiction
    and year of occurrence and sorted by time within files, so that a report on
    recent days skips older years, and row groups of earlier days in its own.
    A delta version ``dNNNNNNNN`` holds only the re-ranked rows of the keys one
    batch touched, so an upsert writes in proportion to the batch, not to the
    table. Readers take the latest full version and let each later delta
    replace its keys, newest last (merge on read); ``compact`` writes the
    result as a new full version. A version counts only once Spark has
    written its ``_SUCCESS`` marker, so a reader never sees a partial version
    and no version is ever overwritten.
    """

    MARKER = "_SUCCESS"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> list[tuple[int, str]]:
        return sorted((int(n[1:]), n[0]) for n in fs.list_children(self.spark, self.root)
                      if n[:1] in ("v", "d") and n[1:].isdigit())

    def _committed(self) -> list[tuple[int, str]]:
        return [(v, k) for v, k in self._entries()
                if fs.exists(self.spark, f"{self.root}/{k}{v:08d}/{self.MARKER}")]

    def committed_versions(self) -> list[int]:
        return [v for v, _ in self._committed()]

    def latest(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def path(self, version: int, kind: str = "v") -> str:
        return f"{self.root}/{kind}{version:08d}"

    def _read_path(self, path: str) -> DataFrame:
        return self.spark.read.schema(snapshot_schema()).parquet(path).select(*SNAPSHOT_COLUMNS)

    def pending_deltas(self) -> int:
        """Deltas committed since the latest full version."""
        n = 0
        for _, kind in reversed(self._committed()):
            if kind == "v":
                break
            n += 1
        return n

    def layers(self, version: int | None = None) -> list[tuple[int, str]]:
        """What the state as of a version (the latest by default) is read from: a full version and the deltas after it."""
        entries = [(v, k) for v, k in self._committed() if version is None or v <= version]
        base = max((v for v, k in entries if k == "v"), default=0)
        return [(v, k) for v, k in entries if v >= base]

    def rows_written(self, version: int, kind: str) -> DataFrame:
        """The rows that one version holds itself: all of a full one, a delta's touched incidents."""
        return self.read(version) if kind == "v" else self._read_path(self.path(version, kind))

    def read(self, version: int | None = None, since: datetime | None = None) -> DataFrame | None:
        """Rows as of a committed version (the latest by default), or None if there is none.

        With ``since``, only rows that occurred then or later; older years and
        row groups are not read.
        Each delta's keys are few enough to be sent to every task, so the
        anti-join scans the stored rows without shuffling them.
        """
        entries = self.layers(version)
        if not entries:
            return None
        base_v = next((v for v, k in entries if k == "v"), None)
        recent = F.lit(True) if since is None else F.col("occurred_at") >= F.lit(since).cast("timestamp_ntz")
        if base_v is None:
            rows = self.spark.createDataFrame([], snapshot_schema())
        else:
            stored = self.spark.read.schema(snapshot_schema().add(YEAR, "string")).parquet(self.path(base_v))
            years = F.lit(True) if since is None else F.col(YEAR) >= str(since.year)
            rows = stored.where(years & recent).select(*SNAPSHOT_COLUMNS)
        for v, k in entries:
            if k == "d":
                delta = self._read_path(self.path(v, "d"))
                replaced = F.broadcast(delta.select("incident_key"))
                rows = rows.join(replaced, "incident_key", "left_anti").unionByName(delta.where(recent))
        return rows

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is None:
            df = self.spark.createDataFrame([], snapshot_schema())
        return df

    def _next(self) -> int:
        taken = [v for v, _ in self._entries()]
        return (max(taken) + 1) if taken else 1

    def commit(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next full version; it becomes visible only when complete."""
        version = self._next()
        year = F.year("occurred_at").cast("string")
        (rows.select(*SNAPSHOT_COLUMNS, year.alias(YEAR)).sortWithinPartitions("jurisdiction", YEAR, "occurred_at")
             .write.options(**KEY_FILTERS).mode("errorifexists").partitionBy("jurisdiction", YEAR).parquet(self.path(version)))
        return version

    def commit_delta(self, rows: DataFrame) -> int:
        """Write the re-ranked rows of touched keys as the next delta version."""
        version = self._next()
        rows.select(*SNAPSHOT_COLUMNS).write.options(**KEY_FILTERS).mode("errorifexists").parquet(self.path(version, "d"))
        return version

    def superseded(self, n: int) -> list[str]:
        """Folders of versions that the latest ``n`` committed ones do not need, for a clean-up job to remove.

        A version needs the last full one at or before it and the deltas between.
        """
        committed = self._committed()
        if n < 1 or len(committed) <= n:
            return []
        oldest = committed[-n][0]
        first = max((v for v, k in committed if k == "v" and v <= oldest), default=0)
        return [self.path(v, k) for v, k in committed if v < first]

    def compact(self) -> int:
        """Fold the deltas into a new full version."""
        return self.commit(self.read_or_empty())


COMPACT_AFTER = 8
"""Deltas allowed on top of a full version before an upsert compacts them."""


def upsert(store: SnapshotStore, batch_rows: DataFrame) -> int:
    """Fold one batch of typed raw rows into the store as a delta; equal to a rebuild over both.

    The stored winner of every key in the batch competes with the batch's
    versions under the feed's order, so a milder later version never displaces
    a more severe one, and keys are never removed. Replaying a batch writes a
    delta identical to the current rows of its keys, which changes nothing.
    Of the stored facts, only row groups that may hold a key of the batch are read.
    A batch of over ``KEYS_SENT`` rows is ranked together with all stored facts
    instead, which become a new full version.
    """
    batch = materialize(batch_rows.select(*SNAPSHOT_COLUMNS))
    if batch.count() > KEYS_SENT:
        return store.commit(collapse_versions(store.read_or_empty().unionByName(batch)))
    stored = stored_rows_of(store.read_or_empty(), batch)
    version = store.commit_delta(collapse_versions(stored.unionByName(batch)))
    if store.pending_deltas() >= COMPACT_AFTER:
        version = store.compact()
    return version


def fold_batches(store: SnapshotStore, batches: list[DataFrame]) -> int | None:
    """Fold each batch in order, committing one new version per batch."""
    version = store.latest()
    for batch in batches:
        version = upsert(store, batch)
    return version
