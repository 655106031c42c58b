import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import ranking
from tests.llm.texts import documents, odd_documents, prose


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(rows, items, count):
    docs = [(doc_id, Counter(found)) for doc_id, text in rows if (found := terms(text))]
    total = sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for item_id in {i for i, _ in items if i is not None}:
        asked = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c in docs:
            m = 50 + 50 * c.total() * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("count, bucket, first, block", [(50, 1024, 4096, 1 << 19), (3, 8, 20, 1 << 19), (5, 16, 4, 100)])
def test_ranks_as_scoring_all_does(spark, monkeypatch, count, bucket, first, block):
    for name, value in (("BUCKET", bucket), ("FIRST", first), ("BLOCK_TERMS", block)):
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(count)
    rows = odd_documents() + [(1000 + i, prose(rng, rng.choice([2, 10, 100])), "a", "en") for i in range(300)]
    rows += [(None, "café river stone", "a", "en"), (2000, "Café; river-stone", "a", "en"), (1999, "stone café river", "a", "en")]
    items = [(i, prose(rng, rng.choice([1, 5, 40]))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "unheard-of"), (3, "river of light"), (43, "Café river stone stone"), (None, "river")]
    got = ranking.rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), count)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == score_all([r[:2] for r in rows], items, count)


def test_no_rows(spark):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranking.rank_documents(documents(spark, []), items).count() == 0
    assert ranking.rank_documents(documents(spark), items.limit(0)).count() == 0
