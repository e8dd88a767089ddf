"""An index of stored incidents by the words of their text, for substring search.

Terms hold no spaces, so a text that contains a term has a word that contains
it. The index lists the days, per jurisdiction, on which each word occurs. A
search gathers the days that have all of its terms, and reads only their rows
of the fact table, where the exact substring test then decides. An incident's
common words are shared with others of its day, so the index stays smaller than
the facts; one entry for each piece of each text would outgrow them many times.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators import detail, search, warehouse
from blotter.session import materialize
from blotter.sources import fs

#: What can be searched: the text of an incident, or its case number alone.
TEXT, CASE = "text", "case"
_FOLDER = "words"
DAYS_LISTED = 100
"""Most days that a scan of stored facts is given one by one; beyond, it gets the first and the last."""


def _searched(field: str) -> Column:
    """The text of a field, from facts with their labels."""
    return search.searchable_text() if field == TEXT else F.coalesce(search.normalized_case_number(F.col("case_number")), F.lit(""))


def _words(field: str) -> Column:
    return F.transform(F.split(_searched(field), " "), lambda w: F.struct(F.lit(field).alias("field"), w.alias("word")))


def words_by_day(rows: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """One row per searchable field, word in it, jurisdiction and day of occurrence."""
    return (detail.with_display(rows, jurisdictions)
            .select("jurisdiction", F.to_date("occurred_at").alias("day"), F.explode(F.concat(_words(TEXT), _words(CASE))).alias("w"))
            .select("w.*", "jurisdiction", "day").where(F.col("word") != "").distinct())


class TextIndex:
    """The index of a ``SnapshotStore``, kept in a folder beside its versions.

    Each version of the facts has a part of its own, so an upsert adds entries
    for the incidents it touched alone. Entries of replaced rows stay until the
    facts are compacted; they only name days whose rows the exact test turns down.
    ``jurisdictions`` gives the labels that are searched; after a change of
    these, the next full version takes them over.
    """

    def __init__(self, store: warehouse.SnapshotStore, jurisdictions: DataFrame):
        self.store = store
        self.jurisdictions = jurisdictions

    def _path(self, version: int, kind: str) -> str:
        return f"{self.store.root}/{_FOLDER}/{kind}{version:08d}"

    def update(self) -> list[str]:
        """Index the versions that a reader of the facts needs and that have no part yet; returns all parts needed."""
        paths = []
        for version, kind in self.store.layers():
            path = self._path(version, kind)
            paths.append(path)
            if not fs.exists(self.store.spark, f"{path}/_SUCCESS"):
                (words_by_day(self.store.rows_written(version, kind), self.jurisdictions)
                 .sortWithinPartitions("field", "word").write.mode("overwrite").parquet(path))
        return paths

    def find(self, terms: list[str], field: str = TEXT, since: datetime | None = None) -> DataFrame:
        """Fact rows, of ``since`` or later if given, that may contain all ``terms`` in ``field``.

        None that does is missing; those that don't are incidents whose text had
        them before an upsert. Texts are in lower case and case numbers as
        ``normalize_case_query`` gives them. Without terms, all rows are returned.
        """
        facts = self.store.read(since=since)
        terms = sorted({term for term in terms if term})
        if facts is None or not terms:
            return self.store.read_or_empty() if facts is None else facts
        layers, parts = self.store.layers(), self.update()
        if len(layers) == 1:
            return self._matching(facts, parts[0], terms, field, since)
        keys = None
        for (version, kind), part in zip(layers, parts):
            found = self._matching(self.store.rows_written(version, kind), part, terms, field, since).select("jurisdiction", "incident_key")
            keys = found if keys is None else keys.unionByName(found)
        return warehouse.stored_rows_of(facts, materialize(keys))

    def _matching(self, rows: DataFrame, part: str, terms: list[str], field: str, since: datetime | None) -> DataFrame:
        """The rows of one version that contain all terms, read only from days that have them all by the version's part of the index."""
        listed = self.store.spark.read.parquet(part).where(F.col("field") == field)
        if since is not None:
            listed = listed.where(F.col("day") >= F.lit(since.date()))
            rows = rows.where(F.col("occurred_at") >= F.lit(since).cast("timestamp_ntz"))
        some, every = F.lit(False), F.lit(True)
        for k, term in enumerate(terms):
            some, every = some | F.contains(F.col("word"), F.lit(term)), every & F.col(f"has_{k}")
        has = [F.bool_or(F.contains(F.col("word"), F.lit(term))).alias(f"has_{k}") for k, term in enumerate(terms)]
        days = materialize(listed.where(some).groupBy("jurisdiction", "day").agg(*has).where(every)
                           .select(F.col("jurisdiction").alias("_jurisdiction"), F.col("day").alias("_day")))
        of_day = F.col("jurisdiction").eqNullSafe(F.col("_jurisdiction")) & F.to_date("occurred_at").eqNullSafe(F.col("_day"))
        shown = detail.with_display(rows.where(_within(days)).join(F.broadcast(days), of_day, "left_semi"), self.jurisdictions)
        for term in terms:
            shown = shown.where(F.contains(_searched(field), F.lit(term)))
        return shown.select(*rows.columns)


def _within(days: DataFrame) -> Column:
    """A condition on ``occurred_at`` by which a scan can skip row groups without any of the days."""
    spans = [(r[0], r[0]) for r in days.select("_day").distinct().limit(DAYS_LISTED + 1).collect()]
    if len(spans) > DAYS_LISTED:
        spans = [tuple(days.agg(F.min("_day"), F.max("_day")).first()), (None, None)]
    within = F.lit(False)
    for first, last in spans:
        if first is None:
            within = within | F.col("occurred_at").isNull()
        else:
            start, end = (F.lit(d).cast("timestamp_ntz") for d in (first, last + timedelta(days=1)))
            within = within | ((F.col("occurred_at") >= start) & (F.col("occurred_at") < end))
    return within


def is_indexed(store: warehouse.SnapshotStore) -> bool:
    """Whether the store has an index, which may lag behind its facts."""
    return fs.exists(store.spark, f"{store.root}/{_FOLDER}")
