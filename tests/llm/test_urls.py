from blotter.llm import urls


def verdicts(spark, addresses, rules=urls.RULES):
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(addresses)], "page_id long, url string, host string, rule string")
    return [(r.rule, r.verdict) for r in urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()]


def test_the_longest_rule_wins(spark):
    assert verdicts(spark, ["http://example.com/en/1", "https://WWW.Example.com/en/?q", "http://a.b.com/x", "http://com", "http://n.net/es/",
                            "http://n.net/es", "http://xexample.com/en/1", "http://x.org/en/", "x.com/en/", None, ""]) == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), (None, "allow"), ("net/es/", "block"),
        (None, "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_rule_paths_may_end_anywhere(spark):
    rules = [("a.org", "/ads", "block"), ("a.org", "/ads/good", "allow"), ("org", "", "block"), (None, "/", "block")]
    assert verdicts(spark, ["http://a.org/adserver/1", "http://a.org/ads/goods", "http://b.org", "http://a.com/"], rules) == [
        ("a.org/ads", "block"), ("a.org/ads/good", "allow"), ("org", "block"), (None, "allow")]


def test_no_pages_and_no_rules(spark):
    assert verdicts(spark, ["http://a.com/"], [("a", "b", None)]) == [(None, "allow")]
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert urls.judge(pages.where("false"), spark.createDataFrame(urls.RULES, "host string, path string, verdict string")).count() == 0
