"""URL rules and trees; hosts and pages are made up."""

from __future__ import annotations

from wattrise.llm.urls import judge_urls, rule_of

RULES = [rule_of("allow", "org/"), rule_of("block", "example.org/es/"), rule_of("block", "net/ads")]


def _judge(spark, urls, rules=RULES):
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert set(found) == set(range(len(urls)))
    return [found[k] for k in range(len(urls))]


def test_the_longest_fitting_rule_decides(spark):
    urls = ["http://WWW.Example.ORG/es/1?a=/x", "https://example.org/en", "http://notexample.org/es/", "http://example.org", "http://a.net/ads1#/b"]
    found = _judge(spark, urls)
    assert [r.host for r in found] == ["www.example.org", "example.org", "notexample.org", "example.org", "a.net"]
    assert [r.path for r in found] == ["/es/1", "/en", "/es/", "", "/ads1"]
    assert [r.rule for r in found] == ["example.org/es/", "org/", "org/", None, "net/ads"]
    assert [r.verdict for r in found][:3] == ["block", "allow", "allow"] and found[4].verdict == "block"


def test_odd_urls(spark):
    found = _judge(spark, [None, "", "example.org/es/", "://", "a\n://b?c://d/e", "http://x.org/" + "y" * 100_000])
    assert [(r.host, r.path[:3]) for r in found] == [("", ""), ("", ""), ("", ""), ("", ""), ("b", ""), ("x.org", "/yy")]
    assert {r.verdict for r in found} == {"allow"}
    assert _judge(spark, []) == []
    assert [r.verdict for r in _judge(spark, ["http://a.b/"], [])] == ["allow"]


def test_trees_learn_the_look_of_blocked_urls(spark):
    good = [f"http://site{k}.{s}/article/title-of-{k}" for k in range(150) for s in ("org", "com")]
    bad = [f"http://t{k}.{s}/ads{k * 7919}?id={k * 31}&ref={k * 17}&x=1" for k in range(150) for s in ("net", "com")]
    found = _judge(spark, good + bad)
    free = [(r.verdict, k < len(good)) for k, r in enumerate(found) if r.rule is None]
    right = sum((verdict == "allow") == is_good for verdict, is_good in free)
    assert len(free) == 300 and right >= 285
