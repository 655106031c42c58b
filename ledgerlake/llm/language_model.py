"""How probable texts are to a class-based bigram model of words.

Each word belongs to a class. A word's probability is that of its class after the
class of the word before, times that of the word within its class:

    P(word | before) = P(class(word) | class(before)) * P(word | class(word))

Classes come from exchange clustering: starting from arbitrary ones, each word moves
to the class in which the texts become most probable, and again until few words move
or the rounds are used up. The most frequent words are clustered one by one; all
others by their last letters, so a word never seen has a class as well. The counts
behind all this cover every text to learn from. Only tables of fixed size reach the
driver or all tasks: the most frequent words, and the classes. Other words meet their
counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.largest import largest
from ledgerlake.llm.words import Words, mixed, slices
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

# What a byte counts as: 0 for white space, A-Z in lower case; the zero byte, part of words, as the free number 32.
TOKEN_LETTERS = np.array([0 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b or 32 for b in range(256)], np.uint8)
# Words whose counts every task holds; the first of them are clustered one by one.
FREQUENT, CLUSTERED, ENDINGS = 1 << 17, 7167, 1024
# Clustered units: 0 is the end of a text, then words, then endings.
UNITS = 1 + CLUSTERED + ENDINGS
CLASSES, ROUNDS = 64, 10
# Counts are merged within a task once there are so many.
MERGED = 1 << 21
COUNTED = "hash long, ending int, total long, learned long"
SCORED = """row long, doc_id long, held_out boolean, n_tokens long, known long, base double, model double,
            rare array<struct<hash long, n long, class int>>"""


def _endings(words: Words) -> np.ndarray:
    """A number below ENDINGS for the last three bytes of each word."""
    total = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        total = total * np.uint64(256) + np.where(at >= words.starts, words.letters[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mixed(total + np.uint64(1)) % np.uint64(ENDINGS)).astype(np.int64)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, where each stood first, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0]) if len(keys) else np.zeros(0, int)
    return keys[order[new]], order[new], *(np.add.reduceat(v[order], new) if len(new) else v[:0] for v in values)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words occur in all texts, and in those to learn from."""
    def merged(parts: list[tuple]) -> tuple:
        hashes, endings, total, learned = (np.concatenate(x) for x in zip(*parts))
        hashes, at, total, learned = _sum_by(hashes, total, learned)
        return hashes, endings[at], total, learned

    def rows(part: tuple) -> pa.RecordBatch:
        hashes, endings, total, learned = part
        return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(endings.astype(np.int32)), pa.array(total), pa.array(learned)],
                                          ["hash", "ending", "total", "learned"])

    parts, size = [], 0
    for batch in batches:
        learn = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        for low, high in slices(batch["text"]):
            words = Words(batch["text"][low:high], letters=TOKEN_LETTERS)
            learned = np.repeat(learn[low:high], np.diff(words.first)).astype(np.int64)
            parts.append(merged([(words.hashes.view(np.int64), _endings(words), np.ones(len(learned), np.int64), learned)]))
            size += len(parts[-1][0])
            if size > MERGED:
                parts = [merged(parts)]
                size = len(parts[0][0])
                if size > MERGED // 2:
                    yield rows(parts.pop())
                    size = 0
    if parts:
        yield rows(merged(parts))


@dataclass
class Classes:
    """Which class each word has: the most frequent ones by hash, others by ending."""

    hashes: np.ndarray  # of the frequent words, sorted
    counts: np.ndarray
    unit: np.ndarray  # 0 for words that are clustered by ending
    of_unit: np.ndarray

    def units(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its unit, its place among the frequent ones, and whether it is one."""
        own = words.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, own), max(0, len(self.hashes) - 1))
        frequent = self.hashes[at] == own if len(self.hashes) else np.zeros(len(own), bool)
        unit = self.unit[at] if len(self.hashes) else np.zeros(len(own), np.int64)
        return np.where(frequent & (unit > 0), unit, 1 + CLUSTERED + _endings(words)), at, frequent


def _with_ends(first: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' units in a row, each text followed by its end, and the places of the ends."""
    ends = first[1:] + np.arange(len(first) - 1)
    out = np.zeros(len(units) + len(ends), np.int64)
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word] = units
    return out, ends


def _neighbours(classes: Classes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often units follow each other; a text starts after the end of another."""
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = Words(batch["text"][low:high], letters=TOKEN_LETTERS)
                units, _ = _with_ends(words.first, classes.units(words)[0])
                pairs, n = np.unique(np.r_[0, units[:-1]] * UNITS + units, return_counts=True)
                keys, _, counts = _sum_by(np.r_[keys, pairs], np.r_[counts, n])
                if len(keys) > MERGED:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    return count


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def gains(table: np.ndarray, own: int, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """What the log probability of the texts gains when a unit goes from class ``own`` to each class.

    ``table[a, b]`` counts class b after a; ``after`` and ``before`` count the classes
    next to the unit. Counts of it beside itself are taken as those of its old class.
    """
    rest = table.astype(float)
    rest[own] -= after
    rest[:, own] -= before
    rest = np.maximum(rest, 0)
    follow, lead = rest.sum(1) + before, rest.sum(0) + after  # the neighbours' own totals stay the same
    gain = (_information(rest + after) - _information(rest)).sum(1) + (_information(rest + before[:, None]) - _information(rest)).sum(0)
    both = rest.diagonal()
    gain += _information(both + after + before) - _information(both + after) - _information(both + before) + _information(both)
    return gain - _information(follow + after.sum()) + _information(follow) - _information(lead + before.sum()) + _information(lead)


def _mover(classes: np.ndarray, table: np.ndarray, turn: int):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best class for each unit whose turn it is."""
        for batch in batches:
            units, best = [], []
            for unit, beside in zip(batch["unit"].to_pylist(), batch["beside"]):
                if unit == 0 or (unit + turn) % 2:
                    continue
                other, after, before = (beside.values.field(i).to_numpy() for i in range(3))
                after, before = (np.bincount(classes[other], n, CLASSES) for n in (after, before))
                gain = gains(table, classes[unit], after, before)
                units.append(unit)
                best.append(1 + int(gain[1:].argmax()))  # class 0 is that of ends
            yield pa.RecordBatch.from_arrays([pa.array(units, pa.int64()), pa.array(best, pa.int64())], ["unit", "class"])

    return move


def _class_pairs(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES)
        for batch in batches:
            pair = batch["pair"].to_numpy()
            total += np.bincount(classes[pair // UNITS] * CLASSES + classes[pair % UNITS], batch["n"].to_numpy(), len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64))], ["pair", "n"])

    rows = pairs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CLASSES * CLASSES, np.int64)
    table[rows["pair"]] = rows["n"]
    return table.reshape(CLASSES, CLASSES)


def cluster(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering of units from how often they follow each other (pair, n).

    Returns each unit's class and how often classes follow each other. In one round
    every second unit may move, so that neighbours do not chase each other. The result
    of the most probable round stays.
    """
    classes = np.r_[0, 1 + np.arange(UNITS - 1) % (CLASSES - 1)]
    left, right, none = F.floor(F.col("pair") / UNITS).cast("int"), (F.col("pair") % UNITS).cast("int"), F.lit(0).cast("long")
    beside = (pairs.select(left.alias("unit"), F.struct(right.alias("other"), F.col("n").alias("after"), none.alias("before")).alias("beside"))
              .unionByName(pairs.select(right.alias("unit"), F.struct(left.alias("other"), none.alias("after"), F.col("n").alias("before")).alias("beside"))))
    beside = staged(beside.groupBy("unit").agg(F.collect_list("beside").alias("beside")), "neighbours")
    best = None
    for turn in range(ROUNDS + 1):
        table = _class_pairs(pairs, classes)
        worth = (_information(table).sum() - _information(table.sum(0)).sum() - _information(table.sum(1)).sum())
        if best is None or worth > best[0]:
            best = worth, classes.copy(), table
        if turn < ROUNDS:
            moved = beside.mapInArrow(_mover(classes, table, turn), "unit long, class long").toPandas()
            classes = classes.copy()
            classes[moved["unit"]] = moved["class"]
    return best[1], best[2]


@dataclass
class Model:
    """``words`` counts every word (hash, learned); all else has a fixed size."""

    words: DataFrame
    classes: Classes
    tokens: int
    types: int
    texts: int
    discount: float
    follows: np.ndarray  # log10 of each class's probability after each class
    within: np.ndarray  # log10 of the count by which words of a class are divided
    unseen: np.ndarray  # log10 of the count that an unseen word of a class has


def learn(docs: DataFrame) -> Model:
    """A model of the ``docs`` (text) that are not held_out.

    Each known word gives up a part of its count, ``discount``, to the words of its
    class that were never seen; these are taken to be as many as the known ones and one more.
    """
    counted = docs.select("text", "held_out").mapInArrow(_count_words, COUNTED).groupBy("hash").agg(
        F.first("ending").alias("ending"), F.sum("total").alias("total"), F.sum("learned").alias("learned"))
    words = staged(counted, "word-counts")
    known = F.col("learned") > 0
    tokens, types, once, twice = (int(x or 0) for x in words.agg(
        F.sum("learned"), F.count_if(known), F.count_if(F.col("learned") == 1), F.count_if(F.col("learned") == 2)).first())
    texts = docs.where(~F.col("held_out")).count()
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5

    frequent = largest(words, "total", FREQUENT).toPandas()
    frequent = frequent.sort_values("hash", ignore_index=True)
    by_count = frequent["learned"].where(frequent["learned"] > 0).rank(ascending=False, method="first").fillna(FREQUENT + 1).to_numpy(np.int64)
    unit = np.where(by_count <= CLUSTERED, by_count, 0)
    classes = Classes(frequent["hash"].to_numpy(np.int64), frequent["learned"].to_numpy(np.int64), unit, np.zeros(UNITS, np.int64))
    pairs = docs.where(~F.col("held_out")).select("text").mapInArrow(_neighbours(classes), "pair long, n long")
    classes.of_unit, table = cluster(staged(pairs.groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs"))

    size, kinds = np.zeros((2, CLASSES))
    by_ending = words.where(known).groupBy("ending").agg(F.sum("learned").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    alone = frequent[unit > 0]
    for numbers, total, values in ((size, by_ending["n"], alone["learned"]), (kinds, by_ending["kinds"], alone["learned"] > 0)):
        np.add.at(numbers, classes.of_unit[1 + CLUSTERED + by_ending["ending"].to_numpy(np.int64)], total)
        np.subtract.at(numbers, classes.of_unit[1 + CLUSTERED + alone["ending"].to_numpy(np.int64)], values)
        np.add.at(numbers, classes.of_unit[unit[unit > 0]], values)
    seen = (table.sum(0) + 1) / (table.sum() + CLASSES)
    follows = np.log10((table + CLASSES * seen) / (table.sum(1, keepdims=True) + CLASSES))
    return Model(words, classes, tokens + texts, types + (texts > 0), texts, discount, follows, np.log10(size + 1),
                 np.log10((discount * kinds + 1) / (kinds + 1)))


def _scorer(model: Model):
    classes, log_size, discount = model.classes, np.log10(model.tokens + model.types + 1), model.discount
    follows, within, unseen, texts = model.follows, model.within, model.unseen, model.texts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All but what a text's rarer words add, which come along with their classes."""
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch[low:high]
                words = Words(part["text"], letters=TOKEN_LETTERS)
                unit, at, frequent = classes.units(words)
                units, ends = _with_ends(words.first, unit)
                kind = classes.of_unit[units]
                row = np.repeat(np.arange(high - low), np.diff(words.first) + 1)
                before = np.r_[0, kind[:-1]]
                own = np.delete(kind, ends)
                text = np.delete(row, ends)
                count = np.where(frequent, classes.counts[at] if len(classes.counts) else 0, 0)
                emitted = np.where(count > 0, np.log10(np.maximum(count - discount, discount / 2)), unseen[own]) * frequent - within[own]
                total = lambda rows, values: np.bincount(rows, values, high - low)
                base = total(text, np.log10(count + 1.0) * frequent) + np.log10(texts + 1) - (np.diff(words.first) + 1) * log_size
                known = total(text, frequent & (count > 0)).astype(np.int64) + (texts > 0)
                sums = total(row, follows[before, kind]) + total(text, emitted)
                rare = np.flatnonzero(~frequent)
                order = rare[np.lexsort((words.hashes[rare], text[rare]))]
                new = np.flatnonzero(np.r_[True, (np.diff(text[order]) != 0) | (np.diff(words.hashes[order]) != 0)]) if len(order) else order
                one = order[new]
                lists = pa.StructArray.from_arrays([pa.array(words.hashes[one].view(np.int64)), pa.array(np.diff(np.r_[new, len(order)])),
                                                    pa.array(own[one].astype(np.int32))], ["hash", "n", "class"])
                first = pa.array(np.searchsorted(text[one], np.arange(high - low + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["held_out"], pa.array(np.diff(words.first) + 1), pa.array(known), pa.array(base),
                     pa.array(sums), pa.ListArray.from_arrays(first, lists)],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """How probable each of ``docs`` (doc_id, text, held_out) is to a model of those not held out.

    Tokens are runs without ASCII white space, A-Z in lower case, and one end for each
    text; a null text is empty. Returns, for each row, doc_id, held_out, n_tokens,
    n_known (tokens that the model has seen), train_tokens (that it learned from),
    base_score (by word counts alone, each plus one) and score, both log10 of the
    text's probability. Perplexity is ``10 ** (-score / n_tokens)``. Repeated rows count
    each, a null held_out counts as false, and without texts to learn from all words
    are as rare. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    model = learn(docs)
    scored = staged(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_scorer(model), SCORED), "scored-texts")
    counts = model.words.select(F.col("hash").alias("word"), "learned")
    unseen = F.element_at(F.array(*(F.lit(float(x)) for x in model.unseen)), F.col("class") + 1)
    seen = F.col("learned") > 0
    rare = (scored.select("row", F.inline("rare")).join(counts, F.col("hash") == F.col("word"), "left")
            .groupBy(F.col("row").alias("of")).agg(
                F.sum(F.when(seen, F.col("n")).otherwise(0)).alias("more_known"),
                F.sum(F.col("n") * F.log10(F.coalesce("learned", F.lit(0)) + 1)).alias("more_base"),
                F.sum(F.col("n") * F.when(seen, F.log10(F.col("learned") - model.discount)).otherwise(unseen)).alias("more")))
    add = lambda value, more: F.col(value) + F.coalesce(more, F.lit(0))
    return (scored.join(rare, F.col("row") == F.col("of"), "left")
            .select("doc_id", "held_out", "n_tokens", add("known", "more_known").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
                    add("base", "more_base").alias("base_score"), add("model", "more").alias("score")))
