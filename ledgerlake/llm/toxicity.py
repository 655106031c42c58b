"""Scoring texts for toxicity with a small convolutional network.

A word is the sum of two embeddings, picked by the hash of the word and of its
first letters, so unseen forms of a known word still say something. Filters one to
three words wide slide over the whole text, each keeps its highest response
anywhere, and a logistic layer weighs these. The network is trained with numpy on a
bounded sample of labelled texts.

How high toxic texts score differs by language. The language is guessed from the
function words of the text itself, and each has a threshold of its own, found on
labelled texts left out of training. Scores are shifted so that every language's
threshold lies at the same value, FLAGGED.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import Words, slices
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

SCORED_BYTES = 1 << 18
FLAGGED = 0.7
BUCKETS = 1 << 16
PREFIX_BYTES = 4
WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 8
FUNCTION_WORDS = [
    "the of and to in is that it for with was be are this from",
    "der die und das den ist nicht ein eine zu von mit sich auf dem",
    "le les des et est une dans que pour qui pas sur du au avec",
    "el los las una y que por con del para como su al se lo",
]


@dataclass
class Encoded:
    """Texts as embedding rows: ``first[i]:first[i + 1]`` are the words of text i."""

    first: np.ndarray
    words: np.ndarray
    prefixes: np.ndarray
    language: np.ndarray


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.uint16)


def _language_table() -> np.ndarray:
    table = np.zeros((BUCKETS, len(FUNCTION_WORDS)), np.uint8)
    for number, words in enumerate(FUNCTION_WORDS):
        table[_slot(Words(pa.array([words])).hashes), number] = 1
    return table


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, values.shape[1]), np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def encode(texts: pa.Array, table: np.ndarray) -> Encoded:
    """Language 0 stands for texts without any function word known."""
    found = Words(texts, prefix=PREFIX_BYTES)
    words = _slot(found.hashes)
    counts = _sums(table[words], found.first)
    return Encoded(found.first, words, _slot(found.prefixes), np.where(counts.any(1), counts.argmax(1) + 1, 0))


class Network:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.word = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        self.prefix = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        self.kernel = [rng.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = np.float32(-1)
        self.threshold = np.zeros(len(FUNCTION_WORDS) + 1)

    def responses(self, x: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
        """Each filter's response at every word; ``left`` counts the words from there to the text's end."""
        out = []
        for kernel in self.kernel:
            total = x @ kernel[0]
            for k in range(1, len(kernel)):
                total[:-k] += (x[k:] @ kernel[k]) * (left[:-k, None] > k)
            out.append(total)
        return out

    def _inputs(self, texts: Encoded) -> tuple[np.ndarray, np.ndarray]:
        left = np.repeat(texts.first[1:], np.diff(texts.first)) - np.arange(len(texts.words))
        return self.word[texts.words] + self.prefix[texts.prefixes], left

    def logits(self, texts: Encoded) -> np.ndarray:
        """A text without words has no response."""
        pooled = np.zeros((len(texts.first) - 1, len(self.out)), np.float32)
        filled = np.flatnonzero(np.diff(texts.first))
        if len(filled):
            best = [np.maximum.reduceat(r, texts.first[filled]) for r in self.responses(*self._inputs(texts))]
            pooled[filled] = np.maximum(np.concatenate(best, axis=1), 0)
        return pooled @ self.out + self.bias

    def scores(self, texts: Encoded) -> np.ndarray:
        above = self.logits(texts).astype(float) - self.threshold[texts.language]
        return 1 / (1 + np.exp(-np.clip(above + np.log(FLAGGED / (1 - FLAGGED)) + 1e-9, -500, 500)))

    def start_from_counts(self, texts: list[Encoded], toxic: np.ndarray) -> None:
        """The first embedding number starts as how much more often toxic texts have the word."""
        ratio = toxic.sum() / max(1, (~toxic).sum())
        for table, slots in ((self.word, [t.words for t in texts]), (self.prefix, [t.prefixes for t in texts])):
            seen = np.zeros((2, BUCKETS))
            for s, y in zip(slots, toxic):
                seen[int(y), np.unique(s)] += 1
            table[:, 0] = np.log((seen[1] + 2) / (seen[0] * ratio + 2)) / 2
        for kernel in self.kernel:
            kernel[:, 0] = np.abs(kernel[:, 0])

    def train(self, texts: list[Encoded], toxic: np.ndarray, epochs: int, rate: float = 0.05, seed: int = 0) -> None:
        """Adagrad on the log loss, toxic and other texts weighing the same."""
        rng = np.random.default_rng(seed)
        weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
        squares = {id(a): np.full_like(a, 0.1) for a in (self.word, self.prefix, self.out, *self.kernel)}

        def step(array, gradient, rows=None):
            if rows is None:
                squares[id(array)] += gradient ** 2
                array -= rate * gradient / np.sqrt(squares[id(array)])
            else:
                np.add.at(squares[id(array)], rows, gradient ** 2)
                np.subtract.at(array, rows, rate * gradient / np.sqrt(squares[id(array)][rows]))

        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // 32)):
                batch = _joined([texts[i] for i in chosen])
                x, left = self._inputs(batch)
                responses = self.responses(x, left)
                at = [np.stack([r[a:b].argmax(0) + a for a, b in zip(batch.first, batch.first[1:])]) for r in responses]
                pooled = np.concatenate([np.take_along_axis(r, a, 0) for r, a in zip(responses, at)], axis=1)
                logit = np.maximum(pooled, 0) @ self.out + self.bias
                error = ((1 / (1 + np.exp(-logit)) - toxic[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
                back = error[:, None] * self.out * (pooled > 0)
                step(self.out, error @ np.maximum(pooled, 0))
                self.bias -= np.float32(rate * error.sum())
                for number, (kernel, where) in enumerate(zip(self.kernel, at)):
                    pull = back[:, number * FILTERS:(number + 1) * FILTERS]
                    gradient = np.zeros_like(kernel)
                    for k in range(len(kernel)):
                        inside = left[where] > k
                        rows = np.minimum(where + k, len(x) - 1)
                        g = pull * inside
                        gradient[k] = np.einsum("nf,nfd->df", g, x[rows])
                        into = (g[..., None] * kernel[k].T).reshape(-1, SIZE)
                        used = np.flatnonzero(g.ravel())
                        for table, slots in ((self.word, batch.words), (self.prefix, batch.prefixes)):
                            step(table, into[used], slots[rows.ravel()[used]])
                    step(kernel, gradient)

    def calibrate(self, texts: list[Encoded], toxic: np.ndarray, least: int = 5) -> None:
        """A threshold for each language with enough labelled texts, else that for all."""
        both = _joined(texts)
        logits = self.logits(both)
        self.threshold[:] = best_cut(logits, toxic)
        for language in range(1, len(self.threshold)):
            own = both.language == language
            if min(toxic[own].sum(), (~toxic[own]).sum()) >= least:
                self.threshold[language] = best_cut(logits[own], toxic[own])


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1 score, halfway to the next lower value."""
    if not toxic.any():
        return float(logits.max(initial=0)) + 1
    order = np.argsort(-logits, kind="stable")
    values, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(values) + 1) + toxic.sum())
    f1[:-1][values[:-1] == values[1:]] = -1  # equal values can't be parted
    cut = int(f1.argmax())
    return float(values[cut] + values[cut + 1]) / 2 if cut + 1 < len(values) else float(values[cut]) - 1


def _joined(texts: list[Encoded]) -> Encoded:
    return Encoded(np.cumsum([0, *(len(t.words) for t in texts)]), np.concatenate([t.words for t in texts]),
                   np.concatenate([t.prefixes for t in texts]), np.concatenate([t.language for t in texts]))


def _encoder(table: np.ndarray):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = encode(batch["text"][row:row + 1], table)
                if len(text.words):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][row:row + 1], batch["toxic"][row:row + 1], pa.array([len(text.words)]), pa.array([text.words.tobytes()]),
                         pa.array([text.prefixes.tobytes()]), pa.array(text.language, pa.int64())],
                        ["doc_id", "toxic", "size", "words", "prefixes", "language"])

    return encoded


def training_rows(docs: DataFrame, labels: DataFrame, toxic_texts: int, other_texts: int, total_words: int) -> list[Row]:
    """The labelled texts to learn from, whole, in the order of a hash of doc_id.

    Of each label as many are taken as asked for, until they have ``total_words``
    together; the text that reaches this is the last, however long it is.
    """
    once = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
    once = once.where("toxic = other").select("labelled", "toxic")  # a text with both labels says nothing
    chosen = None
    for toxic, count in ((1, toxic_texts), (0, other_texts)):
        some = once.where(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(count)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = staged(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                   .select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("long").alias("toxic"))
                   .mapInArrow(_encoder(_language_table()), "doc_id long, toxic long, size long, words binary, prefixes binary, language long"),
                   "labelled-texts")
    before = F.sum("size").over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "words")) - F.col("size")
    return texts.withColumn("before", before).where(F.col("before") < total_words).orderBy(F.xxhash64("doc_id"), "doc_id", "words").collect()


def train(docs: DataFrame, labels: DataFrame, toxic_texts: int = 1500, other_texts: int = 3000, total_words: int = 6_000_000,
          epochs: int = 6) -> Network:
    """A network for ``docs`` (doc_id, text) from ``labels`` (doc_id, toxic 0 or 1).

    It learns from the whole texts of at most ``toxic_texts`` and ``other_texts``
    labelled rows, fewer if these are very long; one in four is set aside to calibrate
    the thresholds. Only their word hashes reach the driver. Without any toxic label,
    nothing is flagged. Null labels, ids and texts are left out, as are ids with both
    labels; repeated labels count once, and repeated documents each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = training_rows(docs, labels, toxic_texts, other_texts, total_words)
    network = Network()
    texts = [Encoded(np.array([0, len(r["words"]) // 2]), np.frombuffer(r["words"], np.uint16),
                     np.frombuffer(r["prefixes"], np.uint16), np.array([r["language"]])) for r in rows]
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    if not toxic.any():
        network.bias = np.float32(-20)
        return network
    aside = np.arange(len(rows)) % 4 == 3
    learn = [t for t, a in zip(texts, aside) if not a]
    if toxic[~aside].any():
        network.start_from_counts(learn, toxic[~aside])
        network.train(learn, toxic[~aside], epochs)
    check = aside if toxic[aside].any() else ~aside
    network.calibrate([t for t, c in zip(texts, check) if c], toxic[check])
    return network


def text_scores(network: Network, texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Scores take many times the bytes of their texts while they are worked out, and Python
    processes keep what they once needed, so few texts are scored at once."""
    return np.concatenate([np.zeros(0), *(network.scores(encode(texts[low:high], table)) for low, high in slices(texts, SCORED_BYTES))])


def toxicity(network: Network, text: Column) -> Column:
    """Scores from 0 to 1 of whole texts, toxic from FLAGGED on. Null counts as empty."""
    table = _language_table()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores(network, pa.array(texts, pa.large_string(), from_pandas=True), table))

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a network trained on ``labels`` flags."""
    return docs.where(toxicity(train(docs, labels), F.col("text")) < FLAGGED)
