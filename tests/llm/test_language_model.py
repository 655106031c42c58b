import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_model as lm
from ledgerlake.llm.words import Words
from tests.llm.texts import documents, odd_documents


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def two_languages(rng, texts):
    """Made-up sentences in which words of two kinds alternate, in one of two vocabularies."""
    out = []
    for _ in range(texts):
        language = rng.choice("xz")
        words = [f"{kind}{language}{min(int(rng.expovariate(0.05)), 400)}" for _ in range(rng.randrange(5, 60)) for kind in ("noun", "verb")]
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows():
    return odd_documents() + [(1000 + i, t, "a", "en") for i, t in enumerate(two_languages(random.Random(5), 400))] + [(None, "stone \x00 \x00a", "a", "en")]


@pytest.fixture(params=[1 << 17, 50])
def split(request, spark, rows, monkeypatch):
    """The texts, with few frequent words in one case, so that most are looked up in the join."""
    monkeypatch.setattr(lm, "FREQUENT", request.param)
    return documents(spark, rows).withColumn("held_out", F.col("doc_id") % 5 == 2)


def test_scores_are_those_of_counting_by_hand(split, rows):
    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in lm.score_texts(split).collect())
    held = lambda doc_id: doc_id is not None and doc_id % 5 == 2
    count = Counter(t for doc_id, text, *_ in rows if not held(doc_id) for t in tokens(text))
    size = count.total() + len(count) + 1
    want = Counter()
    for doc_id, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((count[t] + 1) / size) for t in own)
        want[doc_id, held(doc_id), len(own), sum(count[t] > 0 for t in own), count.total(), round(base, 5)] += 1
    assert got == want


def test_scores_multiply_class_and_word_probabilities(split, rows, monkeypatch):
    kept = []
    learn = lm.learn
    monkeypatch.setattr(lm, "learn", lambda docs: kept.append(learn(docs)) or kept[0])
    got = sorted((r.doc_id or -1, r.n_tokens, r.score) for r in lm.score_texts(split).collect())
    model = kept[0]
    learned = {r.hash: r.learned for r in model.words.collect()}

    def one(token):
        words = Words(pa.array([token]), letters=lm.TOKEN_LETTERS)
        kind = model.classes.of_unit[model.classes.units(words)[0][0]]
        n = learned[int(words.hashes.view(np.int64)[0])]
        return kind, (math.log10(n - model.discount) if n else model.unseen[kind]) - model.within[kind], n

    known = {t: one(t) for _, text, *_ in rows for t in tokens(text)[:-1]}
    want = []
    for doc_id, text, *_ in rows:
        before, score = 0, 0.0
        for token in tokens(text):
            kind, within, _ = known[token] if token else (0, 0.0, 0)
            score += model.follows[before, kind] + within
            before = kind
        want.append((doc_id or -1, len(tokens(text)), score))
    assert [g[:2] for g in got] == [w[:2] for w in sorted(want)]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in sorted(want)], abs=1e-6)

    assert (10 ** model.follows).sum(1) == pytest.approx(np.ones(lm.CLASSES))
    for kind in {k for k, _, n in known.values() if n}:
        of_kind = [within for k, within, n in known.values() if k == kind and n]
        rest = (len(of_kind) + 1) * 10 ** (model.unseen[kind] - model.within[kind])
        assert sum(10 ** w for w in of_kind) + rest == pytest.approx(1)


def test_classes_make_unseen_texts_more_probable(spark):
    texts = two_languages(random.Random(6), 600)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 4 == 0)
    base, score, n = lm.score_texts(docs).where("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    # Language and kind of the next word are certain: that is nearly two bits, or 0.6 powers of ten, a word.
    assert (score - base) / n > 0.5


def test_gain_of_a_move_is_the_change_in_probability():
    rng = np.random.default_rng(0)
    units, classes = 40, rng.integers(1, lm.CLASSES, 40)
    pairs = rng.integers(0, 30, (units, units))
    pairs[7, 7] = 0

    def table(classes):
        out = np.zeros((lm.CLASSES, lm.CLASSES))
        np.add.at(out, (classes[:, None], classes[None, :]), pairs)
        return out

    def worth(t):
        return lm._information(t).sum() - lm._information(t.sum(0)).sum() - lm._information(t.sum(1)).sum()

    after, before = (np.bincount(classes, n, lm.CLASSES) for n in (pairs[7], pairs[:, 7]))
    gain = lm.gains(table(classes), classes[7], after, before)
    for kind in range(1, lm.CLASSES, 9):
        moved = classes.copy()
        moved[7] = kind
        assert gain[kind] - gain[classes[7]] == pytest.approx(worth(table(moved)) - worth(table(classes)))


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "a stone", "a", "en"), (2, None, "a", "en")])
    assert lm.score_texts(docs.limit(0).withColumn("held_out", F.lit(False))).count() == 0
    got = lm.score_texts(docs.withColumn("held_out", F.lit(True))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(r.score < 0 for r in got)
