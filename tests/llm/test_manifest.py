import hashlib

from pyspark.sql import functions as F

from blotter.llm import manifest as m
from tests.llm.rows import frame, odd_documents, prose


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def check(docs):
    """Every proof leads to the root of a tree built in plain Python, and no proof fits a changed document."""
    docs = docs.withColumn("changed", m.document_digest(source=F.concat(F.coalesce("source", F.lit("")), F.lit("!"))))
    rows = m.merkle_manifest(docs, ["changed"]).join(
        docs.select(m.document_digest().alias("leaf"), "lang").distinct(), "leaf").select(
        "*", m.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        m.folded_root(F.col("changed"), F.col("proof")).alias("refuted")).collect()
    assert len(rows) == docs.count()
    trees = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf)):
        trees.setdefault(r.lang, []).append(r)
    subroots = {lang: root_of([r.leaf for r in tree]) for lang, tree in trees.items()}
    root = root_of([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))])
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root != r.refuted for r in rows)


def documents(spark, *sizes):
    """Short documents, so many of each language."""
    return frame(spark, [(7 * k - 900, prose(k, 3), f"l{lang}", "a") for lang, n in enumerate(sizes) for k in range(n)]
                 ).withColumn("n_chars", F.length("text"))


def test_proofs_lead_to_the_root(spark, monkeypatch):
    for name, value in (("BLOCK_LEVELS", 3), ("BROADCAST_NODES", 0)):
        monkeypatch.setattr(m, name, value)
    check(documents(spark, 1, 2, 3, 600, 257))


def test_odd_rows(spark):
    check(odd_documents(spark).withColumn("n_chars", F.lit(None).cast("int")))
    check(documents(spark, 1))
    assert m.merkle_manifest(documents(spark, 1).where("false")).count() == 0
