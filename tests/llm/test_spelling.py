import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import spelling
from tests.llm.texts import documents, odd_documents


def near(word, alphabet):
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts} | {word[:i] + c + word[i:] for i in cuts for c in alphabet}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in alphabet}) - {word}


def brute_force(texts, times=10):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    alphabet = set("".join(n))
    rows = {}
    for word in n:
        around = [w for w in near(word, alphabet) if w in n]
        form = min(around, key=lambda w: (-n[w], w), default=None)
        rows[word] = [form if form and n[form] >= times * n[word] else None, len(around)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row += [root]
    return {(w, f, root, n[w], k, n.get(f)) for w, (f, k, root) in rows.items()}


def misspelt_texts(rng):
    """Made-up words with rarer spellings of them, and still rarer ones of those."""
    syllables = ["tion", "ver", "é", "ñas", "ing", "o", "ber", "ÿ", "a", "ß", "Ér"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(3, 7))) for _ in range(60)]
    out = []
    for word in words:
        out += [word] * 300
        for _ in range(6):
            i = rng.randrange(len(word))
            other = rng.choice([word[:i] + word[i + 1:], word[:i] + "e" + word[i:], word[:i] + "x" + word[i + 1:]])
            out += [other] * rng.choice([1, 2, 9, 30, 31])
            out += [other.replace("o", "u", 1)] * rng.choice([1, 2, 3])
    rng.shuffle(out)
    return [rng.choice([" ", ", ", "-", "7"]).join(out[i:i + 500]) for i in range(0, len(out), 500)]


@pytest.mark.parametrize("cell", [50_000, 40])
def test_finds_what_comparing_all_words_finds(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    texts = misspelt_texts(random.Random(cell)) + [None, "", "short", "x" * 3000 + " " + "x" * 3000, "x" * 2999 + " " + "x" * 2999]
    rows = [(i, t, "a", "en") for i, t in enumerate(texts)] + odd_documents()
    got = spelling.group_spellings(documents(spark, rows)).collect()
    want = brute_force([r[1] for r in rows])
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    chains = {r.word: r.form for r in got}
    assert any(chains.get(form) for form in chains.values())


def test_trees_find_every_word_in_reach():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 4, (3000, spelling.AXES)) * (np.arange(spelling.AXES) < 5)
    tree = spelling.Tree(counts, 8)
    leaf = np.repeat(np.arange(len(tree.first) - 1), np.diff(tree.first))[np.argsort(tree.members)]
    for more, fewer in spelling.REACH.values():
        seen = set(zip(*tree.search(counts[:200], more, fewer)))
        for row in range(200):
            step = counts - counts[row]
            close = (step.clip(0).sum(1) <= more) & ((-step).clip(0).sum(1) <= fewer)
            assert all((row, leaf[i]) in seen for i in np.flatnonzero(close))


def test_no_rows(spark):
    assert spelling.group_spellings(documents(spark, [])).count() == 0
    assert spelling.group_spellings(documents(spark, [(1, None, "a", "en")])).count() == 0
