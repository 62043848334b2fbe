from __future__ import annotations

import re

from playlog.llm import jobs, url_filter
from playlog.sources.tables import read_table


def expected(url):
    rest = url.partition("://")[2] if url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in jobs.URL_RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start) and len(rule) > len(best or ""):
            best = rule
    return host, path, best, jobs.URL_RULES.get(best, "allow")


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.EXAMPLE.NET/en/x?y", "x://net/", "x://net", "x://a.b.net/en/", "x://notnet/",
            "x://example.com/de", "x://example.com/de/a#b", "x://fr.org/fr/", "x://user@q.org/fr/é?/://", "x://..net//", "x://É.net/",
            "x://" + "a." * 20_000 + "example.net/en/", "x://" + "a." * 20_000 + "fr"]
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_pages_table(spark, small_dir):
    urls = {r.page_id: r.url for r in read_table(spark, small_dir, "pages").collect()}
    got = {r.page_id: tuple(r)[1:] for r in jobs.judged_pages(spark, small_dir).collect()}
    assert got == {i: expected(u) for i, u in urls.items()}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    import numpy as np

    monkeypatch.setattr(url_filter, "digests", lambda keys: np.array([7 for _ in keys], np.uint64))
    (tmp_path / "rules").write_bytes(url_filter.rule_list({"a.org/": "block", "b.org/": "allow"}))
    rules = url_filter.Rules(str(tmp_path / "rules"))
    places = rules.find([b"b.org/", b"c.org/", b"a.org/"])
    assert places[1] == -1 and [int(rules.blocks[places[i]]) for i in (0, 2)] == [0, 1]
