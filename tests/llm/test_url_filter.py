import pytest

from tarmac.llm.url_filter import judge_urls, page_labels, page_verdicts, reputations

URLS = [
    (1, "http://Example.ORG/es/1?x#y"), (2, "https://a.example.org/en/12"), (3, "https://a.example.org/en/2#t"), (4, "x.com/fr/1"), (5, None), (6, "http://b.com/fr/://x"), (7, "http://b.com"),
    (8, "http://b.com/de/"), (9, "http://notexample.org/es/"), (10, "http://org"), (11, "ftp://c.net?u=http://d.org/"),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(*u, "x") for u in URLS], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("http://x.net", 1)], "url string, good int")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes).collect()}
    assert rows[1] == ("example.org", "/es/1", "example.org/es/", "block")
    assert rows[2] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert rows[3] == ("a.example.org", "/en/2", "org/", "allow")
    assert rows[4][:3] == ("", "", None) and rows[5][:3] == ("", "", None)
    assert rows[6] == ("b.com", "/fr/://x", "com/fr/", "allow")
    assert rows[7][:3] == ("b.com", "", None) and rows[8][2:] == ("com/de/", "block")
    assert rows[9][2] == "org/" and rows[10][:3] == ("org", "", None) and rows[11][:3] == ("c.net", "", None)
    assert judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_shrinkage(spark):
    seen = [("good.a.com", True)] * 50 + [("bad.b.com", False)] * 50 + [("new.b.com", None), ("new.a.com", None)]
    rows = {r.host: r for r in reputations(spark.createDataFrame(seen, "host string, good boolean")).collect()}
    assert rows["good.a.com"].share > 0.9 and rows["bad.b.com"].bound < 0.1
    assert rows["new.b.com"].share < 0.3 < 0.7 < rows["new.a.com"].share
    assert abs(rows["new.b.com"].share - (0 + 10 * 0.5) / 60) < 1e-9
    assert rows["new.a.com"].bound < rows["good.a.com"].bound


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    seen = [("www.good.co.uk", True)] * 50 + [("www.bad.co.uk", False)] * 50 + [("new.good.co.uk", None), ("new.bad.co.uk", None), ("co.uk", None)]
    outcomes = spark.createDataFrame(seen, "host string, good boolean")
    rows = {r.host: r.share for r in reputations(outcomes).collect()}
    assert rows["new.bad.co.uk"] < 0.3 < 0.7 < rows["new.good.co.uk"] and abs(rows["co.uk"] - 0.5) < 1e-9


def test_verdicts_match_counts_by_hand(spark, tmp_path):
    """Made-up outcomes; the lower bound of each host's beta distribution, worked out level by level."""
    seen = [("http://GOOD.site.net:8080/a", 1)] * 40 + [("http://u:p@bad.site.net", 0)] * 40 + [("http://other.net/", 0), ("http://other.net/", None), ("http://other.net/", 7), (None, 1), ("good.site.net", 0)]
    pages = [(1, "http://good.site.net/x"), (2, "https://bad.site.net:443"), (3, "http://fresh.site.net"), (4, "http://else.where"), (5, None), (1, "http://good.site.net/x")]
    spark.createDataFrame([(i, *s) for i, s in enumerate(seen)], "page_id long, url string, good int").write.parquet(f"{tmp_path}/page_outcomes.parquet")
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")

    counts = {"good.site.net": (40, 40), "bad.site.net": (0, 40), "other.net": (0, 1)}
    want = {}
    for page, host in ((1, "good.site.net"), (2, "bad.site.net"), (3, "fresh.site.net"), (4, "else.where")):
        mean = 0.5
        for parent in ("", host.rsplit(".", 1)[-1], ".".join(host.split(".")[-2:])):
            inside = [v for k, v in counts.items() if not parent or k == parent or k.endswith("." + parent)]
            mean = (sum(g for g, _ in inside) + 10 * mean) / (sum(n for _, n in inside) + 10)
        good, n = counts.get(host, (0, 0))
        a, b = good + 10 * mean, n - good + 10 * (1 - mean)
        want[page] = a / (a + b) - (a * b / ((a + b) ** 2 * (a + b + 1))) ** 0.5
    rows = page_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == 6
    for r in rows:
        assert r.page_id == 5 or (r.bound == pytest.approx(want[r.page_id]) and r.verdict == ("allow" if want[r.page_id] >= 0.2 else "block"))
    assert {r.page_id: r.verdict for r in rows}[1] == "allow" and {r.page_id: r.verdict for r in rows}[2] == "block"
    labels = {tuple(r) for r in page_labels(spark, str(tmp_path)).collect()}
    assert labels == {(1, "good.site.net", 40, 0), (2, "bad.site.net", 0, 40), (3, "fresh.site.net", 0, 0), (4, "else.where", 0, 0), (5, None, 0, 0)}
