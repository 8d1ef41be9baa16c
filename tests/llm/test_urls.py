from conftest import tables
from streetlake.llm import queries, urls


def _judge(url, rules, default="allow"):
    """Rule by rule, as the rules are stated."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, default))
    return host, path, best[3], best[4]


def test_every_page_matches_the_plain_reading(spark):
    for folder in ("odd", "sf0.01"):
        urls_of = {r.page_id: r.url for r in spark.read.parquet(tables(folder) + "/pages.parquet").select("page_id", "url").collect()}
        got = queries.url_verdicts(spark, tables(folder)).collect()
        assert len(got) >= len(urls_of)
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == _judge(urls_of[r.page_id], queries.URL_RULES)


def test_odd_urls_and_partial_paths(spark):
    # Made up for the test.
    rules = [("b.net", "/x/y", "block"), ("net", "/x/", "allow"), ("a.b.net", "/x", "allow"), ("net", "/x/", "block"), ("net", "", "block")]
    given = [None, "", "b.net/x/y", "http://", "HTTP://A.B.NET/x/yz?q#f", "s://b.net/x/yes/", "s://b.net/x/no", "s://xb.net/x/y",
             "s://b.net", "s://.net/x/", "s://b.net:80/x/y", "s://c/?u=http://b.net/x/y", "s://é.net/x/y\nz", "s://b.net/" + "x/" * 200]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(given * 2)], "page_id int, url string, host string")
    got = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(given)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == _judge(given[r.page_id % len(given)], rules), given[r.page_id % len(given)]


def test_empty_table(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert urls.judge(spark.createDataFrame([], "page_id int, url string"), rules).count() == 0
    page = spark.createDataFrame([(1, "http://a.b/c")], "page_id int, url string")
    assert urls.judge(page, rules, "block").collect()[0].verdict == "block"
