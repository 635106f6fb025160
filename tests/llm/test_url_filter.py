import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.llm import jobs, url_filter
from claimlens.llm.url_filter import Rule, judge
from claimlens.llm.url_labels import labelled_urls


@pytest.mark.parametrize("url, host, path", [
    ("HTTPS://Blog.Example.ORG/En/1?q=a/b#c", "blog.example.org", "/En/1"), ("http://a.com?x=/y", "a.com", ""), ("http://a.com#/y", "a.com", ""),
    ("ftp://user@h:80/p://q", "user@h:80", "/p://q"), ("no scheme.org/a", "", ""), ("://x/y\nz", "x", "/y\nz"), (None, "", ""), ("", "", "")])
def test_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(*url_filter.host_and_path(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_rules_match_a_plain_search(spark):
    rng = random.Random(2)
    urls = [f"http://{rng.choice(['', 'a.', 'myexample.', 'example.'])}{rng.choice(['example.org', 'org', 'com', 'x.com', 'net'])}"
            f"{rng.choice(['/es/', '/en/12', '/en/2', '/fr/1', '/de/', '', '/'])}" for _ in range(300)] + [None, ""]
    found = judge(spark.createDataFrame([(u, 1) for u in urls], "url string, rule int"), jobs.URL_RULES).collect()
    for r in found:
        fits = [rule for rule in jobs.URL_RULES if ("." + r.host).endswith("." + rule.host) and r.path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        assert r.rule == (best and best.name)
        assert r.verdict == best.verdict if best else r.verdict in ("allow", "block")


def test_unseen_urls_are_told_apart(spark):
    def urls(hosts, n):
        return [(f"https://{random.Random(i).choice(hosts)}{i}.net/{'casino' if i % 2 else 'news'}/{i}", i % 2) for i in range(n)]

    labelled = spark.createDataFrame(urls(["a", "b"], 300), "url string, blocked int")
    found = judge(spark.createDataFrame(urls(["c", "d"], 200), "url string, truth int"), [Rule("allow", "org", "/")], labelled=labelled).collect()
    assert sum((r.verdict == "block") == bool(r.truth) for r in found) >= 195


def test_copies_of_a_url_are_learned_from_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(url_filter, "fit", lambda rows: seen.extend(rows["host"]) or np.zeros(url_filter.BUCKETS + 1))
    labelled = spark.createDataFrame([(f"http://{'abc'[i] if i < 3 else 'a'}/x", 1) for i in range(50)], "url string, blocked int")
    judge(labelled.select("url"), [], labelled=labelled, most_labelled=3)
    assert sorted(seen) == ["a", "b", "c"]


def test_nothing_to_learn_from(spark):
    assert not url_filter.fit(pd.DataFrame({"host": [], "path": [], "blocked": []})).any()
    pages = spark.createDataFrame([("http://a/b",)], "url string")
    assert judge(pages.limit(0), jobs.URL_RULES).collect() == []
    assert judge(pages, []).first().verdict in ("allow", "block")


# Made up for the test; none of these hosts is in the labelled table.
def test_hand_labels_tell_unseen_hosts_apart(spark, tmp_path):
    bad = ["https://casino-royal-win.example.net/en/44", "http://www.mega-slots.net/en/9", "https://m.discount-pills.com/en/3", "http://adult-stars.net/en/123",
           "http://lucky-bets.example.com/en/2087.html"]
    good = ["https://www.morning-news.net/de/8", "http://villagehall.example.net/de/123", "https://blog.painters.net/de/77.html", "http://m.cheese-maker.net/de/5120"]
    assert not {u.split('/')[2] for u in bad + good} & {u.split('/')[2] for u, _ in labelled_urls()}
    spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert [verdicts[i] for i in range(9)] == [(None, "block")] * 5 + [(None, "allow")] * 4


def test_every_page_has_a_verdict(spark, sf_small):
    rows = jobs.url_verdicts(spark, sf_small).collect()
    assert len(rows) == spark.read.parquet(f"{sf_small}/pages.parquet").count()
