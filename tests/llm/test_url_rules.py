from __future__ import annotations

from shelfcast.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/x", "block"), ("net", "/x", "allow"), (None, "/", "block"), ("org", "", "block")]
URLS = ["http://www.Example.com/en/1", "https://a.example.com/en/?q", "http://example.com", "http://example.com/fr#x",
        "http://notexample.com/en/", "http://com/", "http://a.b.net/xyz", "http://net?x", "x.org", None, "", "http://",
        "http://X.ORG", "http://é.org/é", "a://b://c.com/", "http://www.Example.com/en/1"]


def brute(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_same_as_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "h", "r", "v") for i, u in enumerate(URLS)],
                                  "page_id int, url string, host string, rule string, prefix string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge(pages, rules).collect()
    assert {r.doc.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == dict(enumerate(map(brute, URLS)))
    assert len(found) == len(URLS)
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}
