"""Near-duplicate documents: MinHash banding, exact confirmation, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from blotter.llm.components import connected_components
from blotter.llm.frames import broadcast_if_small, content_key, without, without_repeats
from blotter.llm.words import MIX, hashes, spaced_words, texts
from blotter.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS_PER_BAND = 32, 4
#: Shingles that one task compares at a time; a cluster with more is crowded and cut into chunks.
CHUNK_SHINGLES = 2_000_000
#: Bytes of crowded clusters' centres that may be sent to every executor; beyond, they are shuffled to their members.
BROADCAST_BYTES = 32_000_000
#: Share of equal minima below which two sets cannot reach the threshold (over six standard errors off).
LEAST_AGREEMENT = 0.5

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 2**31, BANDS * ROWS_PER_BAND, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS_PER_BAND, dtype=np.uint32)[:, None]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, one without words none."""
    words = hashes(spaced_words(text or b""))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k:k + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (_FACTOR * x[at:at + 2048] + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima, different between bands."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS_PER_BAND).T:
        key = (key ^ column) * MIX
        key ^= key >> np.uint64(31)
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys, ends = [], [], [], [0]
        for text in texts(batch.column(1)):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            if len(shingles):
                keys.append(band_keys(signature(shingles)))
            ends.append(len(keys) * BANDS)
        flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in texts(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([signature(s).tobytes() for s in sets], pa.binary()), *batch.columns[3:]],
            ["doc_id", "cluster", "shingles", "minima", *batch.schema.names[3:]])


def _compared_with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for text, centre in zip(texts(batch.column("text")), texts(batch.column("shingles"))):
            own, other = shingle_set(text), np.frombuffer(centre, np.uint64)
            shared = len(np.intersect1d(own, other, assume_unique=True))
            near.append(100 * shared >= SIMILAR_PERCENT * (len(own) + len(other) - shared))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(near, pa.bool_())], ["doc_id", "cluster", "centre", "near"])


def _links(sets: list[np.ndarray], minima: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """For each set the position of the first set in its component, over all pairs at or above the threshold.

    Pairs without an open set are linked elsewhere. The set nearest to all
    others is compared first. What it links to is one component already, so only
    the remaining sets need to be compared with every other one, or only the
    open ones if these are fewer.
    """
    size = np.array([len(s) for s in sets])
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), size)
    by_token = np.argsort(token, kind="stable")
    owners = owner[by_token]
    count = np.bincount(token)
    first = np.cumsum(count) - count
    start = np.cumsum(size) - size

    def similar(u: int) -> np.ndarray:
        own = token[start[u]:start[u] + size[u]]
        own = own[count[own] > 1]
        n = count[own]
        at = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        return 100 * shared >= SIMILAR_PERCENT * (size + size[u] - shared)

    component = np.arange(len(sets))
    hub = int(np.argmax(np.bincount(owner, weights=count[token]) / size))
    star = similar(hub)
    star[hub] = True
    component[star] = np.flatnonzero(star)[0]
    for u in np.flatnonzero(~star if np.count_nonzero(~star) <= np.count_nonzero(is_open) else is_open):
        if np.count_nonzero((minima == minima[u]).mean(axis=1) >= LEAST_AGREEMENT) > 1:
            met = similar(u)
            met[u] = True
            joined = np.unique(component[met])
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
    return component


def _confirm(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id")
    ids = rows.doc_id.to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
    first = _links(sets, np.stack([np.frombuffer(m, np.uint32) for m in rows.minima]), rows.open.to_numpy(bool))
    linked = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})


def _around_centres(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """``doc_id``, ``cluster``, ``n_shingles``, ``centre`` and ``near`` (linked to it) of each member of a crowded cluster.

    The centre is the member that meets most others in its bands.
    """
    crowded = materialize(clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > CHUNK_SHINGLES))
    members = materialize(clusters.join(broadcast_if_small(crowded.select("cluster")), "cluster"))
    banded = (classes.select("doc_id", "bands").join(broadcast_if_small(members.select("doc_id", "cluster")), "doc_id")
              .select("cluster", "doc_id", F.explode("bands").alias("band")))
    met = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")), "band").groupBy("cluster", "doc_id").agg(F.sum("n").alias("n"))
    centres = materialize(met.groupBy("cluster").agg(F.max_by("doc_id", F.struct("n", "doc_id")).alias("doc_id"))
                          .join(members, ["cluster", "doc_id"]))
    n_bytes = 8 * (centres.agg(F.sum("n_shingles")).first()[0] or 0)
    sets = (docs.join(broadcast_if_small(centres.select("doc_id", "cluster")), "doc_id").select("doc_id", "cluster", "text")
            .mapInArrow(_with_shingles, "doc_id long, cluster long, shingles binary, minima binary")
            .groupBy("cluster").agg(F.first("doc_id").alias("centre"), F.first("shingles").alias("shingles")))
    compared = (docs.join(broadcast_if_small(members), "doc_id").join(F.broadcast(sets) if n_bytes <= BROADCAST_BYTES else sets, "cluster")
                .select("doc_id", "cluster", "centre", "text", "shingles")
                .mapInArrow(_compared_with_centre, "doc_id long, cluster long, centre long, near boolean"))
    near = compared.groupBy("doc_id", "cluster", "centre").agg(F.bool_and("near").alias("near"))
    return materialize(near.join(members, ["doc_id", "cluster"]))


def _to_compare(clusters: DataFrame, around: DataFrame) -> DataFrame:
    """``doc_id``, ``cluster``, whether it is open, and the cluster's number of open and of other chunks.

    Members linked to the centre of a crowded cluster are one component already.
    The others are open: they still have to meet every member. Where none is
    open, nothing is left to compare.
    """
    def chunks(of) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(of, F.col("n_shingles"))), F.lit(0)) / CHUNK_SHINGLES).cast("int")

    cut = materialize(around.groupBy("cluster").agg(chunks(~F.col("near")).alias("n_open"), chunks(F.col("near")).alias("n_near")))
    return (clusters.join(broadcast_if_small(around.where("near").select("doc_id", "near")), "doc_id", "left")
            .join(broadcast_if_small(cut), "cluster", "left")
            .select("doc_id", "cluster", F.col("near").isNull().alias("open"), F.coalesce("n_open", F.lit(1)).alias("n_open"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"))
            .where("n_open > 0"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two documents are linked when the sets of their distinct five-word
    shingles overlap by at least 75% of their union. ``component_id`` is the
    smallest id that a document reaches over links, and the one with that id
    is kept. Texts that are null or have no word are linked with nothing and
    kept. A row without an id stays alone with a null ``component_id`` and is
    kept; rows that repeat an id count as one document. Other columns are not
    read.

    Equal sets collapse to one representative before anything is compared.
    Representatives that share a band of minima form candidate clusters; within
    a cluster, links are confirmed on the full sets. Only chains of links leave
    a task, never all pairs. In a cluster too large for one task, every member is
    first compared with the cluster's centre; those not linked to it are then cut
    into chunks, and each chunk meets all chunks of the cluster.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, bands array<long>"))
    known = sketches.where("doc_id is not null and digest is not null")
    classes = materialize(known.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
                          .select("digest", "first.*"))

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = materialize(connected_components(banded.join(shared, "band").select("doc_id", "hub"))
                           .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                           .join(classes.select("doc_id", "n_shingles"), "doc_id"))

    around = _around_centres(docs, classes, clusters)
    members = broadcast_if_small(materialize(_to_compare(clusters, around)))
    sets = docs.join(members, "doc_id").select("doc_id", "cluster", "text", "open", "n_open", "n_near").mapInArrow(
        _with_shingles, "doc_id long, cluster long, shingles binary, minima binary, open boolean, n_open int, n_near int")
    # Chunks of open members are numbered first.
    tiled = (sets.withColumn("chunk", F.expr("if(open, pmod(xxhash64(doc_id), n_open), n_open + pmod(xxhash64(doc_id), n_near))"))
             .withColumn("other", F.explode(F.expr("sequence(0, n_open - 1 + if(open, n_near, 0))")))
             .select("doc_id", "cluster", "shingles", "minima", "open", F.least("chunk", "other").alias("i"),
                     F.greatest("chunk", "other").alias("j")))
    links = (tiled.groupBy("cluster", "i", "j").applyInPandas(_confirm, "a long, b long")
             .union(around.where("near").select("doc_id", "centre")))

    reached = connected_components(links).withColumnRenamed("node", "first_id")
    return (sketches.join(classes.select("digest", F.col("doc_id").alias("first_id")), "digest", "left")
            .join(reached, "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of near-duplicates.

    Rows are told apart by id and text, so those without an id, or that share
    one, are compared like all others. A row without an id is kept only if its
    group has none with an id.
    """
    docs = without_repeats(docs)
    keyed = docs.select(content_key().alias("key"), F.col("doc_id").cast("long").alias("id"))
    found = materialize(near_duplicates(docs.select(content_key().alias("doc_id"), "text"))
                        .select(F.col("doc_id").alias("key"), "component_id"))
    grouped = found.join(found.where("key != component_id").select("component_id").distinct(), "component_id", "left_semi")
    kept = (grouped.join(keyed, "key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select("first.key"))
    return without(docs, materialize(grouped.select("key").join(kept, "key", "left_anti")))


def documents_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicates among all rows of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
