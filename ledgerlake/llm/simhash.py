"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are cut into six parts. Two that differ in at most four bits agree on
two parts at least, so each is dealt to one bucket for every pair of parts, and
only fingerprints of one bucket are compared. Equal fingerprints are compared once.

Comparisons are bit-sliced: plane k holds bit k of 64 fingerprints in each machine
word. Adding up the differing planes with carry-save counters moves 64 distances
forward at once, and words whose 64 distances all exceed the limit are dropped
before the remaining planes are read. In a large bucket, members of one group are not
compared once that is known, so a bucket full of near copies takes far fewer than
all pairs. A bucket too large for one task is cut into blocks, and each pair of
blocks is a task's work. Links that join the groups are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
# Shingle hashes whose bits are counted at once.
COUNTED = 1 << 14
PARTS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
# Buckets up to this size are compared pair by pair, many buckets at once.
SMALL_BUCKET = 32
SEEKERS = 256
# Larger buckets are cut into blocks of about this many fingerprints.
BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit k is set when it is set in over half of the text's shingle hashes."""
    words = text.translate(LOWER).split()  # at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(words) - shingle_words + 1)
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    for low in range(0, count, COUNTED):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[low:low + COUNTED], ends[low:low + COUNTED])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed number) of each whole text."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                                for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, bits long")


def planes(bits: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of all fingerprints, 64 to a word."""
    padded = np.zeros(-(-len(bits) // 64) * 64, "<u8")
    padded[:len(bits)] = bits
    columns = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(columns.T), axis=1, bitorder="little").view("<u8")


def within(differing: Iterator[np.ndarray] | np.ndarray, radius: int, seekers: np.ndarray | None = None) -> np.ndarray:
    """For planes of fingerprints, a bit for each that has at most ``radius`` bits set.

    With ``seekers``, an array of fingerprints, the bits that differ from each of
    them are counted instead: row i of the result is for seeker i.
    """
    words = differing.shape[1]
    rows = 1 if seekers is None else len(seekers)
    result = np.zeros((rows, words), np.uint64)
    active, stored = np.arange(words), differing
    counters = [np.zeros((rows, words), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros((rows, words), np.uint64)
    for k in range(64):
        carry = stored[k][None, :]
        if seekers is not None:
            carry = carry ^ (np.uint64(0) - (seekers >> np.uint64(k) & np.uint64(1)))[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over = over | carry
        if k % 8 == 7:
            far = over | _greater(counters, radius)
            alive = ~(far == ~np.uint64(0)).all(0)
            if k == 63:
                result[:, active] = ~far
            elif not alive.any():
                return result
            elif not alive.all():
                active, stored, over = active[alive], stored[:, alive], over[:, alive]
                counters = [c[:, alive] for c in counters]
    return result


def _greater(counters: list[np.ndarray], limit: int) -> np.ndarray:
    greater, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if limit >> i & 1:
            equal = equal & counters[i]
        else:
            greater, equal = greater | equal & counters[i], equal & ~counters[i]
    return greater


def _set_bits(words: np.ndarray, length: int) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(words).view(np.uint8), bitorder="little")[:length].astype(bool)


def links_of_small(bits: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All close pairs within buckets; ``ends[i]`` is where the bucket of row i ends."""
    left, right, at = [], [], np.arange(len(bits))
    for step in range(1, SMALL_BUCKET):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        close = at[_set_bits(within(planes(bits[at] ^ bits[at + step]), radius)[0], len(at))]
        left.append(close)
        right.append(close + step)
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after joining the groups of each a[i] and b[i]; the least number stays."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        to = np.arange(len(group))
        np.minimum.at(to, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (to[to] != to).any():
            to = to[to]
        group = to[group]


def links_of_large(bits: np.ndarray, radius: int, second: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that join close rows to groups, one less than a group has rows.

    With ``second``, a mask of rows, only pairs of one such row and one other count.
    Planes are built once. Each row is compared with all that have not had their turn,
    256 rows at a time, but for those known to be in the group that all 256 are of.
    """
    stored, group = planes(bits), np.arange(len(bits))
    waiting = np.ones(len(bits), bool) if second is None else ~second
    while waiting.any():
        rows = np.flatnonzero(waiting)
        groups, sizes = np.unique(group[rows], return_counts=True)
        largest = groups[sizes.argmax()]
        targets = waiting if second is None else second
        if sizes.max() > SEEKERS:
            rows, targets = rows[group[rows] == largest], targets & (group != largest)
        rows = rows[:SEEKERS]
        wanted = np.packbits(np.r_[targets, np.zeros(-len(bits) % 64, bool)], bitorder="little").view("<u8")
        words = np.flatnonzero(wanted)
        if len(words):
            close = within(stored[:, words], radius, bits[rows]) & wanted[words]
            at, word = np.nonzero(close)
            row, bit = np.nonzero(np.unpackbits(close[at, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            group = _merge(group, rows[at[row]], words[word[row]] * 64 + bit)
        waiting[rows] = False
    members = np.flatnonzero(group != np.arange(len(bits)))
    return group[members], members


def _linker(radius: int):
    """Rows come sorted by cell: part pair, shared bits, blocks, second, fingerprint, first id."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero(np.r_[True, (np.diff(rows[:3]) != 0).any(0), True])
            sizes = np.diff(new)
            ends, size = np.repeat(new[1:], sizes), np.repeat(sizes, sizes)
            second, bits, ids = rows[3].astype(bool), rows[4].view(np.uint64), rows[5]
            small = np.where((size <= SMALL_BUCKET) & (rows[2] == 0), ends, 0)
            found = [tuple(links_of_small(bits, small, radius))]
            for low, high in zip(new[:-1], new[1:]):
                if high - low > SMALL_BUCKET or rows[2, low]:
                    halves = second[low:high]
                    found.append(tuple(x + low for x in links_of_large(bits[low:high], radius, halves if halves.any() else None)))
            a, b = (ids[np.concatenate(x).astype(np.int64)] for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        kept = np.zeros((6, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(0))
            cut = last[-1] + 1 if len(last) else 0  # the last cell may go on
            if cut:
                yield links(rows[:, :cut])
            kept = rows[:, cut:]
        if kept.shape[1]:
            yield links(kept)

    return link


def _in_cells(buckets: DataFrame) -> DataFrame:
    """``buckets`` (parts, shared, bits, first_id), those of over BLOCK rows cut into blocks.

    Cell 0 is a whole bucket. Each block of a large one has a cell for itself, and one
    with each other block, whose rows come second; so every pair of rows meets in one task.
    """
    large = (buckets.groupBy("parts", "shared").count().where(F.col("count") > BLOCK)
             .select(F.col("parts").alias("large_parts"), F.col("shared").alias("large_shared"), F.ceil(F.col("count") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    return (buckets.join(staged(large, "large-buckets"), (F.col("parts") == F.col("large_parts")) & (F.col("shared") == F.col("large_shared")), "left")
            .withColumn("own", own).withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                                                  .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
            .select("parts", "shared", F.coalesce(1 + F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"), F.lit(0)).alias("cell"),
                    F.coalesce(F.col("own") > F.col("other"), F.lit(False)).cast("long").alias("second"), "bits", "first_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Groups of texts in ``docs`` (doc_id, text) linked by close fingerprints.

    Returns, for each row, doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id that can be reached over fingerprints differing in at most
    ``radius`` bits (4 at most). Words are split at ASCII white space and A-Z count as
    lower case. A text with fewer words than a shingle is one shingle; one without
    words, null included, has fingerprint zero. Rows without doc_id take part only
    through others with the same fingerprint, else their component is null.
    """
    if not 0 < radius <= 4:
        raise ValueError("fingerprints can be linked at 1 to 4 differing bits")
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    masks = [sum(((1 << width) - 1) << at for at, width in pair) for pair in combinations(PARTS, 2)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))
    buckets = (distinct.where(F.col("first_id").isNotNull())
               .select("bits", "first_id", F.posexplode(masks).alias("parts", "mask"))
               .select(F.col("parts").cast("long").alias("parts"), F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits",
                       "first_id"))
    links = (_in_cells(buckets).repartition("parts", "shared", "cell").sortWithinPartitions("parts", "shared", "cell")
             .mapInArrow(_linker(radius), "a long, b long"))
    groups = connected_components(links)
    named = (distinct.join(groups, F.col("first_id") == F.col("node"), "left")
             .select(F.col("bits").alias("known"), F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(named, F.col("bits") == F.col("known"), "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one text of each group, the one of smallest doc_id; all columns stay."""
    groups = near_duplicates(docs, shingle_words, radius)
    copies = staged(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "near-copies")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")
