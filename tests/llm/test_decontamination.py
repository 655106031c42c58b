import random
import re

import pytest

from ledgerlake.llm.decontamination import find_leaks, without_leaks
from tests.llm.texts import documents, odd_documents, prose


def shingles(text, size=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_finds_every_contained_item_and_no_other(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, rng.choice([6, 12, 31, 32, 90])), "x") for i in range(40)] + [(40, None, "x"), (41, "", "x"), (42, "river stone", "x"), (3, "the same id again here now", "x")]
    rows = odd_documents()
    for i in range(60):
        words = items[rng.randrange(40)][1].split(" ")
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((400 + i, prose(rng, rng.choice([0, 50, 3000])) + " " + re.sub("[a-m]", lambda m: m[0].upper(), " ".join(words)) + " \n" + prose(rng, 20), "a", "en"))
    rows += [(600, "River, STONE!", "a", "en"), (601, "a river stone", "a", "en")]
    benchmark = spark.createDataFrame(items, "item_id long, text string, words string")
    want = {}
    for doc_id, text, *_ in rows:
        for item_id, item, _ in items:
            own = shingles(item)
            held = shingles(text, max(map(len, own), default=5))
            if own and len(own & held) / len(own) >= 0.8:
                want[doc_id, item_id] = (len(own & held), len(own))
    got = find_leaks(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.shared, r.shingles) for r in got} == want and len(want) > 20 and len(got) == len(want)
    assert all(r.containment == pytest.approx(r.shared / r.shingles) for r in got)

    clean = without_leaks(documents(spark, rows), benchmark)
    assert clean.columns == documents(spark).columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in rows if r[0] not in {d for d, _ in want})


def test_finds_tiny_items_inside_longer_documents(spark):
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "forty two"), (3, "one two three four")], "item_id long, text string")
    texts = ["the capital is paris, of course, as all know", "It is forty-two", "two forty parish", "zero one two three four five six", "paris", "one two three"]
    got = find_leaks(documents(spark, [(i, t, "a", "en") for i, t in enumerate(texts)]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.shared, r.shingles) for r in got) == [(0, 1, 1, 1), (1, 2, 1, 1), (3, 3, 1, 1), (4, 1, 1, 1)]


def test_no_rows(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark), benchmark.limit(0)).count() == 0
