"""Finding benchmark items inside training documents.

An item counts as leaked when a document holds most of its shingles (runs of five
words), however long the document is. Ordinary MinHash compares texts of like size
and misses a short item in a long document, so here only the items are sketched:
an item's sketch is its shingles of smallest hash. Items are partitioned by size,
doubling from one partition to the next, and a partition's sketches are one deeper
than the number of shingles that its largest item may miss. A document that holds
enough of an item therefore always holds part of its sketch.

An item of fewer words than a shingle is looked up as a run of its own length.

Documents are scanned once. A fixed-size bitmap of the sketches passes over texts
without any of them; of the others, shingles that occur in an item are kept. Where a
kept shingle is in an item's sketch, document and item are a candidate pair, and the
share of the item's shingles that the document holds is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import HashFilter, Words, slices
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

SHINGLES = "id long, text_key long, shingles array<struct<hash: long, words: string>>"


def _shingler(size: int, sketched: HashFilter | None = None, known: HashFilter | None = None,
              shorter: tuple[int, ...] = ()):
    """Distinct shingles of each text, and runs of the ``shorter`` numbers of words:
    all, or those known if one is sketched."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = Words(batch["text"][low:high])
                hashes, at, length = words.grams(size, shorter)
                rows = words.row_of(at)
                if known is not None:
                    near = np.zeros(high - low, bool)
                    near[rows[sketched.passes(hashes)]] = True
                    keep = near[rows] & known.passes(hashes)
                    hashes, at, length, rows = hashes[keep], at[keep], length[keep], rows[keep]
                order = np.lexsort((hashes, rows))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(rows[order]) > 0) | (np.diff(hashes[order]) != 0)
                keep = order[new]
                found = pa.StructArray.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)),
                     pa.array([words.text(a, n) for a, n in zip(at[keep], length[keep])], pa.string())], ["hash", "words"])
                bounds = np.searchsorted(rows[keep], np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][low:high], batch["text_key"][low:high], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)],
                    ["id", "text_key", "shingles"])

    return shingle


def _keyed(texts: DataFrame, id_column: str) -> DataFrame:
    """Rows that share an id are told apart by their texts."""
    text = F.coalesce("text", F.lit(""))
    return texts.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _bitmap(hashes: DataFrame) -> HashFilter:
    """Built on the executors and gathered in pieces of fixed number and size."""
    slot = F.shiftrightunsigned("hash", 64 - HashFilter.BITS) + 1  # these functions count from 1
    pieces = (hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros(1 << HashFilter.BITS, np.uint8)
    for piece in pieces:
        part = np.unpackbits(np.frombuffer(piece["bits"], np.uint8), bitorder="little")
        start = (piece["piece"] - 1) * len(part)
        bits[start:start + len(part)] |= part
    return HashFilter(np.packbits(bits, bitorder="little"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns doc_id, item_id, shared (distinct shingles of the item that the
    document holds), shingles (that the item has) and containment, at least the one
    asked for. An item of fewer words than a shingle is one shingle by itself, held by
    every document in which its words follow each other. Texts without words, null
    ones included, match nothing. Of rows that repeat an id, the best match counts.
    """
    ship_package(docs.sparkSession)
    items = (_keyed(benchmark, "item_id").distinct().mapInArrow(_shingler(shingle_words), SHINGLES)
             .withColumn("size", F.size("shingles")).select("id", "text_key", "size", F.inline("shingles")))
    by_hash = Window.partitionBy("id", "text_key").orderBy("hash")
    largest = F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1
    depth = F.floor((1 - containment) * largest + 1e-9) + 1
    items = staged(items.withColumn("sketched", F.row_number().over(by_hash) <= depth)
                   .select(F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), "size", "hash", "words", "sketched"),
                   "benchmark-shingles")

    length = F.size(F.split("words", " "))
    shorter = tuple(r["length"] for r in items.select(length.alias("length")).where(F.col("length") < shingle_words).distinct().collect())
    scan = _shingler(shingle_words, _bitmap(items.where("sketched")), _bitmap(items), shorter)
    held = staged(_keyed(docs, "doc_id").mapInArrow(scan, SHINGLES).where(F.size("shingles") > 0), "known-shingles")

    # Candidates share part of a sketch; only for these are all shingles counted.
    words = F.transform("shingles", lambda s: s["words"])
    candidates = (held.select("id", "text_key", F.inline("shingles")).join(items.where("sketched"), ["hash", "words"])
                  .select("id", "text_key", "item_id", "item_key", "size").distinct())
    documents = held.select(F.col("id").alias("doc_id"), F.col("text_key").alias("doc_key"), words.alias("held"))
    whole = items.groupBy(F.col("item_id").alias("of_item"), F.col("item_key").alias("of_key")).agg(F.collect_list("words").alias("own"))
    pairs = (candidates.join(documents, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("doc_key")))
             .join(whole, F.col("item_id").eqNullSafe(F.col("of_item")) & (F.col("item_key") == F.col("of_key")))
             .withColumn("shared", F.size(F.array_intersect("held", "own")).cast("long")))
    share = F.col("shared") / F.col("size")
    best = F.max(F.struct(share.alias("containment"), "shared", F.col("size").cast("long").alias("shingles"))).alias("best")
    return (pairs.where(share >= containment - 1e-9).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.shared", "best.shingles", "best.containment"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all their columns stay."""
    leaks = find_leaks(docs, benchmark, containment, shingle_words)
    leaked = staged(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")
