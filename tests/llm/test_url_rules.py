"""URL rules against a loop over all rules, on made-up pages."""

import os
import random

import duckdb
from tests.helpers import as_bag, rows

from creditlens.llm import url_rules

PAGES = "page_id long, url string, html string, host string"


def _plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))
    host, slash, path = rest[:end].partition("/")
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    path = slash + path
    fits = [(h.count("."), len(p), v, h + p) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


def test_rules_fit_as_in_a_loop(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "ROWS_IN_RANGE", 40)
    rng = random.Random(2)
    hosts = ["com", "a.com", "b.a.com", "c.b.a.com", "aa.com", "net", "x.net", "b-a.com", "A.com", ""]
    paths = ["", "/", "/e", "/en", "/en/", "/en/x", "/en/x/y", "/f", "/é"]
    rules = sorted({(rng.choice(hosts[:8]), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(25)})
    rules = list({r[:2]: r for r in rules}.values())
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=://b.com/', '#/en/'])}" for _ in range(600)]
    urls += ["http://hot.a.com/en/"] * 300 + [None, "", "no scheme", "://", "x://://net/", "http://a.com\n/en/", "http://" + "s." * 3000 + "a.com/en/" + "p" * 50000]
    pages = spark.createDataFrame([(i // 2, u, None, "h") for i, u in enumerate(urls)], PAGES)
    table = spark.createDataFrame(rules + [(None, "/", "block"), ("a.com", "/", None)], "host string, path string, verdict string")
    got = url_rules.judge_pages(pages, table)
    assert as_bag(got.collect()) == as_bag([(i // 2, *_plain(u, rules)) for i, u in enumerate(urls)])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", None, None)], PAGES)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert rows(url_rules.judge_pages(pages, none, otherwise="block")) == [(1, "a.com", "/", None, "block")]
    assert url_rules.judge_pages(pages.limit(0), none).isEmpty()


def test_judged_pages_match_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tables}/pages.parquet')")
    assert as_bag(url_rules.judged_pages(spark, tables).collect()) == as_bag(con.execute(url_rules.PAGES_BY_RULE_SQL).fetchall())
