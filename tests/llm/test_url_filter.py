import re

import pytest
from pyspark.sql import functions as F

from recordflow.llm.url_filter import Rule, build_cascades, is_listed, judge_urls

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "x.org", "/a")]


@pytest.mark.parametrize("level_bytes, count", [(64 << 20, 1), (1000, 3)])
def test_cascades_are_exact_over_their_universe(spark, level_bytes, count):
    universe = spark.range(20000).select(F.concat(F.lit("h"), "id").alias("key"))
    listed = spark.range(3000).select(F.concat(F.lit("h"), F.col("id") * 5).alias("key"))
    cascades = build_cascades(universe, listed, level_bytes)
    assert len(cascades) == count
    assert all(len(c.levels) > 1 for c in cascades)  # chance hits did occur
    got = universe.where(is_listed(spark, cascades, F.array("key"))).select("key")
    assert got.exceptAll(listed).isEmpty() and listed.exceptAll(got).isEmpty()


def test_verdicts_equal_a_plain_reading_of_the_rules(spark):
    urls = [None, "", "no-scheme/x", "http://", "http://EXAMPLE.org/es/1", "https://a.example.org/es",
            "https://notexample.org/es/", "ftp://x.org/abc?q", "http://x.org?/a", "http://b.com/x#y",
            "http://sub.bad.com", "http://bad.com:80/", "http://u://bad.com/", "http://É.com/\n/z"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)],
                                  "page_id int, url string, rule string")
    blocked = spark.createDataFrame([("bad.com",), ("unseen.com",), (None,)], "host string")
    rows = judge_urls(pages, RULES, blocked).collect()
    assert len(rows) == len(urls)
    for r in rows:
        m = re.search(r"://([^/?#]*)([^?#]*)", r.url or "", re.S)
        host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
        path = m[2] if m else ""
        fits = [x for x in RULES if ("." + host).endswith("." + x.host) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        listed = host == "bad.com" or host.endswith(".bad.com")
        assert (r.host, r.path) == (host, path)
        assert r.rule == (best.host + best.path if best else None)
        assert r.verdict == (best.verdict if best else "block" if listed else "allow")


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(pages, RULES, spark.createDataFrame([], "host string")).count() == 0
