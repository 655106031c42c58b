import random
import re

from ledgerlake.llm.url_rules import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("allow", "a.example.org", ""), ("block", "a.example.org", "/en/12"), ("allow", "net", "/é")]


def judged(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_fitting_rule_wins(spark):
    rng = random.Random(3)
    hosts = ["example.org", "EXAMPLE.org", "a.example.org", "b.a.example.org", "badexample.org", "x.com", "com", "x.net", "", "org."]
    paths = ["", "/", "/es", "/es/x", "/en/1", "/en/12?q=/es/", "/en/2#a", "/fr/1", "/de/", "/é1", "/Es/", "?a", "#b"]
    urls = [rng.choice(["http://", "https://", "://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    urls += [None, "", "no scheme/es/", "http://a.example.org/en/12\n3", "x://y://example.org/", "http://" + "a." * 500 + "example.org/es/"]
    rows = list(enumerate(urls)) + [(1, urls[1]), (None, urls[2])]
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in rows], "page_id long, url string, host string, open string")
    got = [tuple(r) for r in judge_urls(pages, RULES).collect()]
    assert sorted(got, key=lambda r: str(r)) == sorted(((i, *judged(u)) for i, u in rows), key=lambda r: str(r))


def test_blocking_wins_over_allowing_the_same_place_and_tables_may_be_empty(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a")], "page_id long, url string")
    assert judge_urls(pages, [("allow", "x.org", "/a"), ("block", "x.org", "/a")]).first().verdict == "block"
    assert judge_urls(pages, [], default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), RULES).count() == 0
