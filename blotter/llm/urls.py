"""URL rules: which pages a list of hosts and paths allows or blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import broadcast_if_small
from blotter.session import materialize

ALLOW, BLOCK = "allow", "block"
# Host, path and verdict: sites of example.com are allowed but for their English pages, other than those under www.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
         ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]
#: Hexadecimal digits of a digest that rules are first looked up by.
SHORT_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path after it; both empty for anything else."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _depth(text: str, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def _expression(host: Column, path: Column, labels: Column, slashes: Column) -> Column:
    """The last labels of a host, and a path up to a slash."""
    start = F.when(slashes == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), slashes), F.lit("/")))
    return F.concat(F.call_function("substring_index", host, F.lit("."), -labels), F.lit("\n"), start)


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url).

    A rule (host, path, verdict) fits its host and all subdomains if the url's
    path starts with the rule's. The longest host wins, then the longest path,
    then ``block``. Pages that no rule fits have a null ``rule`` and are allowed.
    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Rows with null hosts or paths are no rules. Repeated rows are each
    judged; other columns are not read.

    Every address is expanded into the host suffixes and path prefixes that
    rules have, and looked up by the start of their digests; whole digests and
    the rule's own path then confirm a find. Rules may be many: they are
    broadcast only if few.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
    rules = materialize(rules.withColumns({"labels": _depth("rule_host", ".") + 1, "slashes": _depth("rule_path", "/")})
                        .withColumn("digest", F.sha2(_expression(F.col("rule_host"), F.col("rule_path"), F.col("labels"), F.col("slashes")), 256))
                        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS)).drop("labels", "slashes")
                        .withColumn("shape", F.struct(_depth("rule_host", ".") + 1, _depth("rule_path", "/"))))
    shapes = [(r.shape[0], r.shape[1]) for r in rules.select("shape").distinct().collect()]
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    shape = F.explode(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("slashes")) for a, b in sorted(shapes)]))

    addresses = pages.select("host", "path").where("host != ''").distinct()
    asked = (addresses.select("host", "path", shape.alias("s"))
             .where((_depth("host", ".") + 1 >= F.col("s.labels")) & (_depth("path", "/") >= F.col("s.slashes")))
             .withColumn("asked", F.sha2(_expression(F.col("host"), F.col("path"), F.col("s.labels"), F.col("s.slashes")), 256))
             .withColumn("short", F.substring("asked", 1, SHORT_DIGITS)))
    fits = (asked.join(broadcast_if_small(rules.drop("shape")), "short")
            .where((F.col("asked") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))))
    best = F.max(F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict"),
                          F.concat("rule_host", "rule_path").alias("rule")))
    judged = fits.groupBy("host", "path").agg(best.alias("best"))
    return (pages.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")))


def pages_url_verdicts(spark, data_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on every row of ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
