import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.revisits import UPDATABLE, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, block string, own string"


def slow_outcome(records, revisit):
    _, url, at, _, own, *_ = revisit
    own = {k.lower(): v for k, v in (own or {}).items()}
    before = [r for r in records if r[3] == "response" and url and r[1] == url and r[2] and at and r[2] < at]
    if not before:
        return None, "missing", None
    response = max(before, key=lambda r: (r[2], r[0]))
    stored = {k.lower(): v for k, v in (response[4] or {}).items()}
    for name in ("etag", "last-modified"):
        if own.get(name) is not None and stored.get(name) is not None:
            if own[name].removeprefix("W/") != stored[name].removeprefix("W/"):
                return response[0], "changed", None
            return response[0], "resolved", stored | {k: v for k, v in own.items() if k in UPDATABLE}
    return response[0], "unverified", None


def test_latest_earlier_response_with_matching_validator(spark):
    rng = random.Random(2)
    start, records = datetime(2024, 1, 1), []
    for i in range(600):
        url = rng.choice(["http://a.org/"] * 6 + ["http://b.org/x", "http://c.org/?q", None])
        headers = {k: v for k, v in (("ETag", rng.choice(['"1"', 'W/"1"', '"2"'])), ("Last-Modified", rng.choice("ab")),
                                     ("Content-Type", "text/html"), ("Cache-Control", str(i))) if rng.random() < 0.7}
        at = start + timedelta(minutes=rng.randrange(150)) if rng.random() < 0.98 else None
        records.append((i, url, at, rng.choice(["response", "revisit", "revisit", "request"]), headers if i % 50 else None, "x", "x"))
    want = {r[0]: slow_outcome(records, r) for r in records if r[3] == "revisit"}
    for blocks in (1, 13):
        got = resolve_revisits(spark.createDataFrame(records, SCHEMA), blocks).collect()
        assert len(got) == len(want)
        assert {r.record_id: (r.response_id, r.outcome, r.headers) for r in got} == want
    assert {o for _, o, _ in want.values()} == {"missing", "changed", "resolved", "unverified"}


def test_no_rows(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("url, want", [
    ("HTTP://Ex.org:80/A?b=C#d", "http://ex.org/A?b=C"), ("https://ex.org:443", "https://ex.org/"), ("http://ex.org:443/", "http://ex.org:443/"),
    ("http://ex.org?x", "http://ex.org/?x"), ("no url", "no url"), ("", "")])
def test_canonical_urls(spark, url, want):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == want
