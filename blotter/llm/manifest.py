"""Merkle manifest of a corpus: one root digest, and for every document the siblings that lead to it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.ordering import with_position
from blotter.llm.frames import broadcast_if_small, let
from blotter.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that are built at once, from groups of 2 ** ``BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 8
#: From this level on, so many leaves meet in a node that few nodes are left.
HIGH_LEVEL = 8
#: High nodes, of up to 2 kB each, that may be sent to every executor; more are shuffled.
BROADCAST_NODES = 50_000


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of all parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def document_digest(**changed: Column) -> Column:
    """Digest of a document's columns, some perhaps ``changed``.

    Each is ``-`` if null, or else its number of bytes, a colon and its value.
    """
    values = [changed.get(c, F.col(c)).cast("string") for c in COLUMNS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a document's digest and its ``proof``."""
    return F.aggregate(proof, leaf, lambda h, s: digest(F.when(s.is_left, F.concat(s.digest, h)).otherwise(F.concat(h, s.digest))))


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves until one node is left."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _above(nodes: Column) -> Column:
    """The next level: every two nodes make one, and so does a last one alone."""
    return let(nodes, lambda x: F.transform(
        F.sequence(F.lit(0), F.size(x) - 1, F.lit(2)), lambda i: digest(x[i], F.coalesce(F.get(x, i + 1), F.lit("")))))


def _siblings(nodes: Column, level: int, first: Column) -> Column:
    """Each node's level, place in it and sibling, an empty text if it has none."""
    return let(nodes, lambda x: F.transform(x, lambda _, i: F.struct(
        F.lit(level).alias("level"), (first + i).alias("place"),
        F.array(F.coalesce(F.get(x, i.bitwiseXOR(F.lit(1))), F.lit(""))).alias("path"))))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node below a root (tree, level, place, path) and every root (tree, root) over ``leaves`` (tree, height, place, digest)."""
    nodes, roots, level, rows = None, None, 0, leaves
    while True:
        blocks = (rows.groupBy("tree", "height", F.shiftright("place", BLOCK_LEVELS).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("level_0")))
        for k in range(BLOCK_LEVELS):
            blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("height") > level + k, _above(F.col(f"level_{k}"))))
        below = [F.when(F.col("height") > level + k, _siblings(F.col(f"level_{k}"), level + k, F.shiftleft("block", BLOCK_LEVELS - k)))
                 for k in range(BLOCK_LEVELS)]
        top = F.coalesce(*[F.col(f"level_{k}") for k in range(BLOCK_LEVELS, -1, -1)])[0]
        blocks = materialize(blocks.select("tree", "height", F.col("block").alias("place"), top.alias("digest"),
                                           F.flatten(F.filter(F.array(*below), F.isnotnull)).alias("nodes")))
        level += BLOCK_LEVELS
        found, done = blocks.select("tree", F.inline("nodes")), blocks.where(F.col("height") <= level).select("tree", F.col("digest").alias("root"))
        nodes, roots = (nodes.union(found), roots.union(done)) if level > BLOCK_LEVELS else (found, done)
        rows = blocks.where(F.col("height") > level).drop("nodes")
        if rows.isEmpty():
            return nodes, roots


def _lengthened(rows: DataFrame, nodes: DataFrame, level: Column, step: int) -> DataFrame:
    """``rows`` with the paths of their ancestors ``step`` levels up joined to their own."""
    ahead = nodes.select("tree", F.col("level").alias("_level"), F.col("place").alias("_place"), F.col("path").alias("_path"))
    if step >= HIGH_LEVEL:
        ahead = broadcast_if_small(ahead, BROADCAST_NODES)
    keyed = rows.withColumn("_level", level + step).withColumn("_place", F.shiftright("place", step))
    return (keyed.join(ahead, ["tree", "_level", "_place"], "left")
            .withColumn("path", F.coalesce(F.concat("path", "_path"), "path")).drop("_level", "_place", "_path"))


def _proven(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, height, place, digest, ...) with a ``proof`` each, and the roots.

    At first every node knows its own sibling. Joined with its ancestor at the end
    of what it knows, it then knows twice as many levels, and so on until every leaf's
    path reaches its root. Nodes that no leaf will ask for again are left out.
    """
    nodes, roots = _trees(leaves)
    height = leaves.agg(F.max("height")).first()[0] or 0
    paths = leaves.withColumn("path", F.expr("cast(array() as array<string>)"))
    paths = _lengthened(paths, nodes.where("level = 0"), F.lit(0), 0)
    step = 1
    while step < height:
        paths = _lengthened(paths, nodes.where(F.col("level") == step), F.lit(0), step)
        nodes = materialize(_lengthened(nodes.where(f"level > 0 and level % {2 * step} = 0"),
                                        nodes.where(f"level % {2 * step} = {step}"), F.col("level"), step))
        step *= 2
    proof = F.expr("transform(path, (s, i) -> struct(s as digest, shiftright(place, i) % 2 = 1 as is_left))")
    return paths.withColumn("proof", proof).drop("path"), roots


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    return with_position(rows, [F.col(c).asc_nulls_first() for c in order], "place", dtype="long").withColumn("place", F.col("place") - 1)


def merkle_manifest(docs: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row of ``docs`` (doc_id, source, lang, n_chars, text).

    ``leaf`` is the digest of the row's five columns. The leaves of each language,
    by id, form a tree whose root is ``subroot``; the subroots, by language, form the
    tree of ``root``. ``proof`` holds a leaf's siblings on its way to the root, each an
    empty text where there is none, and on which side they stand: ``folded_root``
    tells from it whether a document is still the one in the manifest. Names
    in ``carried`` are further columns to keep; they must not clash with the others.

    Nulls count as values of their own and go first: documents without a language
    form a tree too. Rows that share an id go by their digest; repeated rows are
    leaves of their own. No rows, no manifest. Only digests are shuffled, never texts.
    """
    leaves = materialize(docs.select("doc_id", "lang", document_digest().alias("leaf"), *carried))
    leaves = materialize(_placed(leaves, ["lang", "doc_id", "leaf"]))
    langs = materialize(leaves.groupBy("lang").agg(F.min("place").alias("tree"), _height(F.count("*")).alias("height")))
    named = broadcast_if_small(langs.withColumnRenamed("lang", "_lang"))
    leaves = (leaves.join(named, F.col("lang").eqNullSafe(F.col("_lang")))
              .withColumn("place", F.col("place") - F.col("tree")).withColumn("digest", F.col("leaf")).drop("lang", "_lang"))
    proven, subroots = _proven(leaves)

    tops = _placed(materialize(langs.join(subroots, "tree")), ["lang"]).select(
        F.lit(0).alias("tree"), "place", F.col("root").alias("digest"), F.col("tree").alias("of"))
    tops = materialize(tops.withColumn("height", F.lit(langs.select(_height(F.count("*"))).first()[0])))
    upper, roots = _proven(tops)
    upper = materialize(upper.join(F.broadcast(roots), "tree")
                        .select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("_upper")))
    return (proven.join(broadcast_if_small(upper, BROADCAST_NODES), "tree")
            .select("doc_id", "leaf", "subroot", "root", F.concat("proof", "_upper").alias("proof"), *carried))
