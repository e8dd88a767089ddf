"""The rule lists as evaluated by Spark agree with a plain first-match loop, on made-up labels."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import rules as R

RULE_SETS = [R.MOCO_CATEGORY_RULES, R.MOCO_SEVERITY_RULES, R.PGC_CATEGORY_RULES, R.PGC_SEVERITY_RULES,
             R.NIBRS_SEVERITY_RULES, R.NIBRS_CATEGORY_RULES]
KEYWORDS = sorted({kw for rules in RULE_SETS for _, kws in rules for kw in kws})


def first_match(label, rules, default):
    if label is None:
        return default
    for value, keywords in rules:
        if any(kw in label for kw in keywords):
            return value
    return default


def _default(rules):
    return R.DEFAULT_SEVERITY if isinstance(rules[0][0], int) else R.DEFAULT_CATEGORY


labels = st.one_of(st.none(), st.lists(st.sampled_from(KEYWORDS + ["X", " ", "-", "/", "it's"]), max_size=4)
                   .map(lambda parts: "".join(parts)))


@settings(max_examples=15, deadline=None)
@given(st.lists(labels, min_size=1, max_size=25))
def test_rule_chains_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "label string")
    defaults = [_default(rules) for rules in RULE_SETS]
    exprs = [F.expr(R.first_match_sql("label", rules, d)).cast("string").alias(f"r{i}")
             for i, (rules, d) in enumerate(zip(RULE_SETS, defaults))]
    for row in df.select("label", *exprs).collect():
        for i, rules in enumerate(RULE_SETS):
            assert row[f"r{i}"] == str(first_match(row.label, rules, defaults[i])), (row.label, i)
