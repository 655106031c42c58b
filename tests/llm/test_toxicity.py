import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import toxicity
from ledgerlake.llm.words import Words
from tests.llm.texts import documents, odd_documents, prose

FUNCTION = {"en": "the of and to", "de": "der die und das"}


def labelled(seed, count):
    """Made-up texts; toxic ones hold made-up bad words, in either language."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(count):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = (prose(rng, rng.choice([5, 30, 300])) + " " + FUNCTION[lang]).split()
        for _ in range(3 * toxic):
            bad = rng.choice(["zorgle", "blarft"]) if lang == "en" else "quatzel" + rng.choice("abcdefgh") + str(rng.randrange(9))
            words.insert(rng.randrange(len(words) + 1), bad)
        rows.append((i, " ".join(words), "s", lang))
        labels.append((i, toxic))
    return rows, labels


def test_judges_texts_that_it_never_saw(spark):
    rows, labels = labelled(1, 500)
    table = spark.createDataFrame(labels + [(None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    network = toxicity.train(docs, table.where("doc_id < 400 or doc_id is null"))
    scored = docs.select("doc_id", toxicity.toxicity(network, F.col("text")).alias("score")).collect()
    unseen = [(r.score >= toxicity.FLAGGED) == bool(dict(labels)[r.doc_id]) for r in scored if r.doc_id >= 400]
    assert sum(unseen) / len(unseen) > 0.95
    kept = toxicity.without_toxic(docs, table)
    assert kept.columns == docs.columns and 0.6 * len(rows) < kept.count() < 0.8 * len(rows)

    odd = documents(spark).select(toxicity.toxicity(network, F.col("text")).alias("score")).collect()
    assert len(odd) == len(odd_documents()) and all(0 <= r.score < toxicity.FLAGGED for r in odd)


def test_nothing_is_flagged_without_toxic_labels(spark):
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        assert toxicity.without_toxic(documents(spark), some).count() == len(odd_documents())
    assert toxicity.without_toxic(documents(spark, []), labels).count() == 0


def test_word_hashes_follow_words_alone():
    texts = ["One two", "two", None, "", "x" * 3_000_000 + " two,ONE", "é two"]
    whole = Words(pa.array(texts))
    name = {int(h): whole.text(i, 1) for i, h in enumerate(whole.hashes)}
    assert whole.first.tolist() == [0, 2, 3, 3, 3, 6, 8]
    assert [name[int(h)] for h in whole.hashes][:3] == ["one", "two", "two"] and len(set(name.values())) == len(name) == 4


def test_learns_from_long_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 5000) + " zorgle blarft" * (i < 20) + prose(rng, 50), "s", "en") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(60)], "doc_id long, toxic int")
    for total_words in (6_000_000, 60_000):
        network = toxicity.train(documents(spark, rows), labels, total_words=total_words)
        scored = documents(spark, rows).select("doc_id", toxicity.toxicity(network, F.col("text")).alias("score")).collect()
        assert {r.doc_id for r in scored if r.score >= toxicity.FLAGGED} == set(range(20))


def test_takes_whole_labelled_texts_up_to_a_number_of_words(spark):
    docs = documents(spark, [(i, "one two three", "s", "en") for i in range(30)] + [(40, "x " * 1000, "s", "en"), (41, None, "s", "en"), (42, "", "s", "en")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] * 2 + [(40, 1), (41, 1), (42, 1), (7, 0), (None, 1)], "doc_id long, toxic int")
    count = lambda *limits: [sum(r.toxic == toxic for r in toxicity.training_rows(docs, labels, *limits)) for toxic in (1, 0)]
    assert count(100, 100, 10**6) == [15, 15]  # document 7 has both labels, 40 is the fifteenth toxic one
    assert count(100, 4, 10**6) == [15, 4]
    assert count(100, 100, 9)[1] == 3 and 1 <= count(100, 100, 9)[0] <= 3


def test_scores_are_those_of_sliding_each_filter_by_hand():
    network, table = toxicity.Network(3), toxicity._language_table()
    network.threshold[:] = np.linspace(-1, 1, len(network.threshold))
    texts = ["the one of two", "die eine", None, "", "word", "un mot et deux que trois " * 9]
    for text, score in zip(texts, network.scores(toxicity.encode(pa.array(texts), table))):
        one = toxicity.encode(pa.array([text], pa.string()), table)
        vectors = [network.word[w] + network.prefix[p] for w, p in zip(one.words, one.prefixes)]
        logit, weights = float(network.bias), iter(network.out)
        for kernel in network.kernel:
            for number in range(toxicity.FILTERS):
                heard = [sum(float(v @ kernel[k, :, number]) for k, v in enumerate(vectors[at:at + len(kernel)])) for at in range(len(vectors))]
                logit += float(next(weights)) * max([0.0, *heard])
        above = logit - network.threshold[one.language[0]] + math.log(toxicity.FLAGGED / (1 - toxicity.FLAGGED))
        assert score == pytest.approx(1 / (1 + math.exp(-above)), abs=1e-5)


def test_scoring_many_texts_takes_little_memory():
    texts, network, table = pa.array(["some words of a text " * 20] * 5000, pa.large_string()), toxicity.Network(), toxicity._language_table()
    tracemalloc.start()
    scores = toxicity.text_scores(network, texts, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 5000 and peak < 25e6
