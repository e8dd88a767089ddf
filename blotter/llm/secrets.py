"""Secrets in documents: long tokens and values of credentials that a random forest tells from harmless ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import content_key, hashed_sample
from blotter.session import materialize

#: A token of this many characters or more may be a secret wherever it stands.
LONG = 16
_CREDENTIAL = (r"(?i:(?:secret|token|passw(?:or)?d|passphrase|pwd|credentials?|auth(?:orization)?|(?:api|access|private)[_.\- ]?key)"
               r"(?:[_\-]?(?:key|value|[0-9]{1,3}))?)")
# What stands between the sign that assigns and the value.
_OPENING = r"""[>=]?+[ \t]{0,8}+(?:(?i:bearer|basic)[ \t]{1,4}+)?+["'`]?+"""
_QUOTED = "|".join(rf"(?<={q})(?!{q})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+){{0,200}}+(?={q})" for q in "\"'`")
#: A value of any length and characters, quoted or without spaces, that is assigned to the name of a credential.
ASSIGNED = (rf"""[=:](?<={_CREDENTIAL}["'`\]]{{0,2}}[ \t]{{0,8}}[=:])(?!:){_OPENING}"""
            rf"""(?:{_QUOTED}|[^\s"'`]*[^\s"'`,;.)}}\]>])""")
#: A long token with its inner dots. An equals sign belongs to it as padding only, not before a value.
TOKEN = (rf"""[A-Za-z0-9_+/\-][A-Za-z0-9_+/.\-]{{{LONG - 2},}}[A-Za-z0-9_+/\-]"""
         rf"""(?:(?<!{_CREDENTIAL})={{1,2}}+(?!["'`]?[^\s"'`,;.)}}\]>]))?+""")
CANDIDATE = f"({ASSIGNED}|{TOKEN})"
#: Characters before and after a token that are looked at.
AROUND = 40
#: About how many labelled findings of each kind are learned from.
FINDINGS_PER_KIND = 10_000
#: Most frequent neighbouring words that count as a dictionary.
DICTIONARY_WORDS = 300
MASK = "[secret]"
#: Bytes of found secrets that may be sent to every executor; beyond, documents are shuffled to them.
BROADCAST_BYTES = 32_000_000

_NAMED = r"(?i)(secret|token|passw|api.?key|access.?key|private.?key|pwd|credential|bearer|auth)[^\n]{0,12}$"
_ASSIGNED = r"""[=:]>?\s*(?:(?i:bearer|basic)\s+)?["'`]?$"""
# Unquoted values that stand for something else: variables, calls, types and small numbers.
_REFERENCE = r"(?i)^([$<{%].*|null|none|nil|true|false|undefined|str|string|-?[0-9]{1,3})$|[(\[]"
_IDENTIFIER = r"(?i)(commit|sha|md5|checksum|digest|uuid|guid|order|invoice|version|example|placeholder)[^\n]{0,12}$"
_FEATURES = ["length", "transitions", "digits", "capitals", "kinds", "hexadecimal", "dictionary", "named", "assigned",
             "identifier", "trial_path"]


def _opening(match: Column) -> Column:
    """The part of a match before the value; a long token has none."""
    return F.regexp_extract(match, f"^[=:]{_OPENING}", 0)


def _value(match: Column) -> Column:
    return F.substr(match, F.length(_opening(match)) + 1)


def candidates(docs: DataFrame) -> DataFrame:
    """Every long token and credential's value of ``docs``, with the characters around it and the path or source of its document."""
    tokens = docs.select(content_key().alias("key"), F.col("source").cast("string").alias("path"), F.col("text").cast("string").alias("text")
                         ).where(F.col("text").rlike(CANDIDATE))
    between = tokens.select("key", "path", F.regexp_extract_all("text", F.lit(CANDIDATE)).alias("match"),
                            F.split("text", CANDIDATE, -1).alias("gap"))

    def piece(pieces: str, i: Column) -> Column:
        return F.coalesce(F.get(pieces, i), F.lit(""))

    # A neighbouring token is part of the surroundings: it may be the name that this one is assigned to.
    rows = F.transform("match", lambda m, i: F.struct(
        _value(m).alias("token"),
        F.right(F.concat(piece("gap", i - 1), piece("match", i - 1), piece("gap", i), _opening(m)), F.lit(AROUND)).alias("before"),
        F.left(F.concat(piece("gap", i + 1), piece("match", i + 1), piece("gap", i + 2)), F.lit(AROUND)).alias("after")))
    return between.select("key", "path", F.explode(rows).alias("c")).select("key", "path", "c.*").distinct()


def dictionary(found: DataFrame) -> list[str]:
    """The most frequent words next to tokens."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(\p{L}{3,})"))).alias("w"))
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest looks at to each token."""
    token, n = F.col("token"), F.length("token")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")

    def without(pattern: str, text: Column = token) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    known = without("(?i)" + "|".join(sorted(words, key=lambda w: (-len(w), w)))) if words else n
    return found.withColumns({
        "length": F.least(n, F.lit(1000)).cast("double"),
        "transitions": (F.length(F.regexp_replace(shape, r"(.)\1+", "$1")) - 1) / n,
        "digits": 1 - without("[0-9]") / n,
        "capitals": 1 - without("[A-Z]") / n,
        "kinds": F.size(F.array_distinct(F.split(F.substring("token", 1, 200), ""))).cast("double"),
        "hexadecimal": token.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "dictionary": 1 - known / n,
        "named": F.col("before").rlike(_NAMED).cast("double"),
        "assigned": F.col("before").rlike(_ASSIGNED).cast("double"),
        "identifier": F.col("before").rlike(_IDENTIFIER).cast("double"),
        "trial_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|mock|fixture"), F.lit(False)).cast("double"),
    })


def findings_by_convention(found: DataFrame) -> DataFrame:
    """Labelled findings from the corpus itself, for when nobody has labelled any.

    What ``_of_a_credential`` can tell keeps its label. A token that is neither
    named nor assigned is harmless. Others stay unlabelled.
    """
    named, assigned = F.col("before").rlike(_NAMED), F.col("before").rlike(_ASSIGNED)
    return found.withColumn("secret", F.coalesce(_of_a_credential(), F.when(~named & ~assigned, 0.0))).where("secret is not null")


def _of_a_credential() -> Column:
    """1 for a literal value assigned to the name of a credential, 0 for a reference or a plain word there, else null.

    A value with digits is literal, and so is one without spaces that is quoted
    or follows an equals sign directly, as in env files.
    """
    before, token = F.col("before"), F.col("token")
    quoted = before.rlike("[\"'`]$")
    literal = token.rlike("[0-9]") | (quoted & ~token.rlike(r"\s")) | before.endswith("=")
    label = F.when(~quoted & (token.rlike(_REFERENCE) | ~literal), 0.0).when(literal, 1.0)
    return F.when(before.rlike(_NAMED) & before.rlike(_ASSIGNED), label)


def fit(findings: DataFrame, words: list[str]) -> PipelineModel | None:
    """Train the forest on findings labelled in ``secret``; null if they are not of both kinds."""
    some = [hashed_sample(findings.where(F.col("secret") == kind), FINDINGS_PER_KIND, "token", "before", "after")
            for kind in (0.0, 1.0)]
    sample = materialize(features(some[0].union(some[1]), words).select("secret", *_FEATURES))
    if sample.select("secret").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=6, featureSubsetStrategy="sqrt", seed=7)
    return PipelineModel([inputs, forest.fit(inputs.transform(sample))])


def secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``key``, ``n_candidates`` and ``secrets`` of each text of ``docs`` (doc_id, text, source) that has a candidate.

    ``findings`` has tokens with before, after, path and a 0/1 ``secret``;
    without them, labels are taken from naming conventions in ``docs``, and values
    of credentials keep theirs. The forest judges all others; if there are no
    labels of one kind, none of these is a secret.
    """
    found = materialize(candidates(docs))
    words = dictionary(found)
    model = fit(findings if findings is not None else findings_by_convention(found), words)
    if model is None:
        judged = found.withColumn("is_secret", F.lit(False))
    else:
        judged = model.transform(features(found, words)).withColumn("is_secret", vector_to_array("probability")[1] > 0.5)
    if findings is None:
        judged = judged.withColumn("is_secret", F.coalesce(_of_a_credential() == 1, F.col("is_secret")))
    return judged.groupBy("key").agg(F.count("*").alias("n_candidates"),
                                     F.array_sort(F.collect_set(F.when(F.col("is_secret"), F.col("token")))).alias("secrets"))


def redacted(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; all rows and columns stay.

    Long secrets are masked wherever they occur in their text, short ones only
    as values of credentials, since they may be parts of ordinary words.
    """
    found = materialize(secrets(docs, findings).where(F.size("secrets") > 0).select("key", F.struct("secrets").alias("found")))
    n_bytes = found.agg(F.sum(F.length(F.array_join("found.secrets", "")) + 64)).first()[0] or 0
    found = F.broadcast(found) if n_bytes <= BROADCAST_BYTES else found
    rows = docs.select(F.struct("*").alias("doc"), content_key().alias("key")).join(found, "key", "left")
    longest_first = F.expr(f"array_sort(filter(found.secrets, s -> length(s) >= {LONG}), (a, b) -> length(b) - length(a))")
    text = F.col("doc.text").cast("string")
    match = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE)), lambda m: F.when(
        F.array_contains("found.secrets", _value(m)), F.concat(_opening(m), F.lit(MASK))).otherwise(m))
    pieces = F.zip_with(F.split(text, CANDIDATE, -1), match, lambda g, m: F.concat(g, F.coalesce(m, F.lit(""))))
    masked = F.when(F.col("found").isNull(), F.col("doc.text")).otherwise(
        F.aggregate(longest_first, F.array_join(pieces, ""), lambda t, s: F.replace(t, s, F.lit(MASK))))
    return rows.select(*[masked.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def documents_secrets(spark, data_dir: str) -> DataFrame:
    """How many candidates and secrets each row of ``documents`` has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secrets(docs).select("key", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), content_key().alias("key")).join(found, "key", "left")
            .select("doc_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
                    F.coalesce("n_secrets", F.lit(0)).alias("n_secrets"), (F.coalesce("n_secrets", F.lit(0)) > 0).alias("has_secret")))
