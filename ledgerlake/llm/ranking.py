"""Ranking documents for short texts by their common words, with pruning by vector length.

A document is a vector: for each word asked for, its impact, which grows with how
often the document has it and how rare it is, and shrinks with the document's
length. A query scores the sum of its words' impacts. Vectors are taken longest
first, in buckets. By the Cauchy-Schwarz inequality no score in a bucket exceeds the
length of its first vector times that of the query, so a query that already has
better documents skips the bucket, and soon all later ones. In the buckets that are
left, bounds on single coordinates leave few vectors: one without any of the words
that could still make a difference can't reach the list. Only these are scored, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.largest import largest
from ledgerlake.llm.words import Words, slices
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

# Queries are worked off in blocks of about this many distinct words.
BLOCK_TERMS = 1 << 19
BUCKET = 1024
# How many of the longest vectors, at most, are scored first, to know what the others have to beat.
FIRST = 4096
VECTORS = "doc_id long, size long, terms array<int>, counts array<int>"
IMPACTS = "doc_id long, length double, terms array<int>, impacts array<long>"


@dataclass
class Queries:
    """Some queries: ``terms[first[i]:first[i + 1]]`` are numbers of the words of query ``ids[i]``."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Queries:
        rows = rows.orderBy("item_id", "term").toPandas()
        hashes, terms = np.unique(rows["term"].to_numpy(np.int64), return_inverse=True)
        ids, first = np.unique(rows["item_id"].to_numpy(np.int64), return_index=True)
        return cls(ids, np.r_[first, len(rows)], terms, hashes, np.zeros(len(ids), np.int64))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            words = Words(batch["text"][low:high])
            ids = batch["item_id"][low:high].take(pa.array(np.repeat(np.arange(high - low), np.diff(words.first))))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.hashes.view(np.int64))], ["item_id", "term"])


def _lists(first: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _counter(hashes: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text with words, how many it has, and how often each that is asked for."""
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = Words(batch["text"][low:high])
                sizes = np.diff(words.first)
                own = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                asked = hashes[at] == own
                found, counts = np.unique(np.repeat(np.arange(high - low), sizes)[asked] * len(hashes) + at[asked], return_counts=True)
                rows = np.flatnonzero(sizes)
                first = np.r_[np.searchsorted(found, rows * len(hashes)), len(found)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high].take(pa.array(rows)), pa.array(sizes[rows]), _lists(first, found % len(hashes), pa.int32()),
                     _lists(first, counts, pa.int32())], ["doc_id", "size", "terms", "counts"])

    return count


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's values start, and all values."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], lists.flatten().to_numpy()


def _weigher(weights: np.ndarray, documents: int, words: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, terms = _flat(batch["terms"])
            often = _flat(batch["counts"])[1].astype(np.int64)
            size = 100 - 50 + 50 * batch["size"].to_numpy() * documents // words
            impacts = weights[terms] * (1_000_000_000 * often // (1000 * often + 20 * np.repeat(size, np.diff(first))))
            squares = np.r_[0, np.cumsum(impacts.astype(float) ** 2)]
            # The margin makes up for rounding, so that no length comes out too short.
            length = np.sqrt(squares[first[1:]] - squares[first[:-1]] + squares[-1] * 1e-12)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(length), batch["terms"], _lists(first, impacts, pa.int64())],
                                             ["doc_id", "length", "terms", "impacts"])

    return weigh


class Bucket:
    """Vectors by document and by coordinate."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.first, self.terms = _flat(batch["terms"])
        self.impacts = _flat(batch["impacts"])[1]
        docs = np.repeat(np.arange(len(batch)), np.diff(self.first))
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.searchsorted(self.terms[order], np.arange(width + 1))
        self.docs, self.values = docs[order], self.impacts[order]
        self.most = np.zeros(width, np.int64)
        filled = np.flatnonzero(np.diff(self.by_term))
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.values, self.by_term[filled])

    def reaching(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``least`` or more for these words, and their scores."""
        terms = terms[np.argsort(self.most[terms], kind="stable")]
        bound = np.cumsum(self.most[terms])
        needed = int(np.searchsorted(bound, max(least, 1)))  # the words before can't do it alone
        entries = np.concatenate([np.arange(self.by_term[t], self.by_term[t + 1]) for t in terms[needed:]] or [np.zeros(0, int)])
        held = np.bincount(self.docs[entries], self.values[entries], len(self.first) - 1)
        rest = bound[needed - 1] if needed else 0
        docs = np.flatnonzero((held > 0) & (held + rest >= least))
        sizes = self.first[docs + 1] - self.first[docs]
        at = np.repeat(self.first[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        impacts = np.where(np.isin(self.terms[at], terms), self.impacts[at], 0)
        scores = np.add.reduceat(impacts, np.cumsum(sizes) - sizes) if len(docs) else np.zeros(0, np.int64)
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def _searcher(queries: Queries, count: int):
    lengths = np.sqrt(np.diff(queries.first)) * (1 + 1e-9)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each query among these, which come longest first."""
        least = queries.least.copy()
        best = [(np.zeros(0, np.int64),) * 3 for _ in queries.ids]
        for batch in batches:
            for low in range(0, len(batch), BUCKET):
                part = batch[low:low + BUCKET]
                open_ones = np.flatnonzero(lengths * part["length"][0].as_py() >= least)
                if not len(open_ones):
                    continue
                bucket = Bucket(part, len(queries.hashes))
                ids, missing = part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                bounds = np.add.reduceat(bucket.most[queries.terms], queries.first[:-1])
                for i in open_ones[bounds[open_ones] >= least[open_ones]]:
                    docs, scores = bucket.reaching(queries.terms[queries.first[i]:queries.first[i + 1]], least[i])
                    if not len(docs):
                        continue
                    all_ids, none, score = (np.r_[a, b] for a, b in zip(best[i], (ids[docs], missing[docs], scores)))
                    order = np.lexsort((all_ids, none, -score))[:count]
                    best[i] = all_ids[order], none[order], score[order]
                    if len(order) == count:
                        least[i] = max(least[i], score[order[-1]])
        for item, (ids, none, scores) in zip(queries.ids, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids, mask=none.astype(bool)), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return search


def _best(found: DataFrame, count: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _rank(docs: DataFrame, queries: Queries, count: int) -> DataFrame:
    vectors = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_counter(queries.hashes), VECTORS), "term-counts")
    documents, words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    holding = np.zeros(len(queries.hashes), np.int64)
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding[held["term"]] = held["count"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    impacts = staged(vectors.where(F.size("terms") > 0).mapInArrow(_weigher(weights, documents, words), IMPACTS), "impacts")

    found_schema = "item_id long, doc_id long, score long"
    first = largest(impacts, "length", FIRST).repartition(1).sortWithinPartitions(F.desc("length"))
    known = (_best(first.mapInArrow(_searcher(queries, count), found_schema), count, "item_id")
             .where(F.col("rank") == count).select("item_id", "score").toPandas())
    queries.least[np.searchsorted(queries.ids, known["item_id"])] = known["score"]
    found = impacts.sortWithinPartitions(F.desc("length")).mapInArrow(_searcher(queries, count), found_schema)
    some = _best(found.withColumn("part", F.spark_partition_id() % 64), count, "item_id", "part")
    return _best(some, count, "item_id").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Words are runs of letters, digits and characters outside ASCII, with A-Z in lower
    case. Returns item_id, rank (from 1), doc_id and score, above 0; of equal scores the
    smaller doc_id comes first, null last. An item's words count once each, and rows
    that repeat an item_id are one item; items without an id are left out. Null and
    empty texts match nothing. Repeated documents are ranked each. Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    asked = staged(asked.mapInArrow(_query_terms, "item_id long, term long").distinct(), "query-terms")
    blocks = -(-asked.count() // BLOCK_TERMS)
    ranked = None
    for block in range(blocks):
        some = Queries.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        if len(some.ids):
            more = _rank(docs, some, count)
            ranked = more if ranked is None else ranked.unionByName(more)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if ranked is None else ranked
