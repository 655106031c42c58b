import re
from collections import defaultdict

import pytest

from ledgerlake.llm.mixing import apportion, mix_plan, mixed_documents
from tests.llm.texts import documents, odd_documents


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Hands out and reshares the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        given = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if given[s] > repeats * sizes[s]]
        if not above:
            return full | given
        full |= {s: repeats * sizes[s] for s in above}
        left = share * sum(sizes.values()) - sum(full.values())


def test_highest_quotients_get_the_seats(spark):
    weights = {"a": 53, "b": 24, "c": 23, "d": 0, "e": 1}
    for seats in (0, 1, 2, 7, 100, 1003):
        quotients = sorted(((w / (2 * k + 1), -ord(p)) for p, w in weights.items() if w for k in range(seats)), reverse=True)[:seats]
        want = {p: sum(-q[1] == ord(p) for q in quotients) for p in weights}
        parties = spark.createDataFrame([(p, w, seats) for p, w in weights.items()], "party string, weight long, seats long")
        got = {r.party: r.won for r in apportion(parties, [], "weight", "seats", ["party"], "won").collect()}
        assert got == want


def test_sources_come_near_their_targets(spark):
    rows = odd_documents()
    plan = mix_plan(documents(spark, rows), shards=8).collect()
    sizes, taken, source = defaultdict(int), defaultdict(int), {r[0]: r[2] for r in rows}
    for doc_id, text, name, _ in rows:
        sizes[name] += size(text)
    assert sorted((r.doc_id, r.size) for r in plan) == sorted((r[0], size(r[1])) for r in rows)
    want = targets(sizes)
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(x.words * x.times for x in r.runs)
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for name in sizes:
        assert taken[name] == pytest.approx(want[name], abs=32)
    again = mix_plan(documents(spark, rows[::-1]).repartition(5), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_mix_holds_the_words_that_the_plan_takes(spark):
    docs = documents(spark, odd_documents()[:-2])
    plan = mix_plan(docs, shards=4)
    mixed = mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    got, texts = defaultdict(list), {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        got[r.doc_id].append(r.text)
    for r in plan.collect():
        assert sum(map(size, got[r.doc_id])) == r.taken
        if r.taken == 2 * r.size and r.size:
            assert got[r.doc_id] == [texts[r.doc_id]] * 2


def test_no_rows_and_no_words(spark):
    assert mix_plan(documents(spark, [])).count() == 0
    plan = mix_plan(documents(spark, [(1, None, None, None), (2, " ", "a", None)]))
    assert [r.taken for r in plan.collect()] == [0, 0]
    assert mixed_documents(documents(spark), plan).count() == 0
