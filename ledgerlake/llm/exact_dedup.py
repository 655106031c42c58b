"""Exact de-duplication through an index of live text digests.

Texts are equal when they are identical after deleting ASCII white space. The
index spreads digests over buckets by their leading bits. A bucket keeps its
digests with what is known of each (copies, and the row that stays) and, in
front of them, a cuckoo filter: most new digests miss the filter and are stored
at once, a hit is verified against the stored digests, and a filter that
overflows is rebuilt twice as large from them. Digests can be deleted again.

Copies are merged in every input partition before any shuffle, so a text that
makes up a third of all rows arrives at its bucket as one row per partition.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ship_package
from ledgerlake.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_BITS = 16
# A partition hands its merged digests on when it holds this many.
MERGED_AT_ONCE = 200_000
# What a change does to the index, in the order in which a bucket applies them.
STORED, DELETE, INSERT = 0, 1, 2
ENTRY = "digest binary, keep_id long, keep_chars long, copies long"


class CuckooFilter:
    """A set of 64-bit keys that may report false hits but no false misses."""

    SLOTS, KICKS = 4, 64

    def __init__(self, buckets: int = 16):
        self.mask = buckets - 1
        self.cells = array("H", bytes(2 * self.SLOTS * buckets))

    def _place(self, key: int) -> tuple[int, int]:
        return (key >> 48) or 1, key & self.mask

    def _other(self, mark: int, place: int) -> int:
        return place ^ (mark * 0x5BD1E995 >> 7 & self.mask)

    def _find(self, mark: int, place: int) -> int:
        for cell in range(place * self.SLOTS, (place + 1) * self.SLOTS):
            if self.cells[cell] == mark:
                return cell
        return -1

    def __contains__(self, key: int) -> bool:
        mark, place = self._place(key)
        return self._find(mark, place) >= 0 or self._find(mark, self._other(mark, place)) >= 0

    def insert(self, key: int) -> bool:
        """False when no room was found; the filter must then be rebuilt."""
        mark, place = self._place(key)
        for kick in range(self.KICKS):
            for at in (place, self._other(mark, place)):
                free = self._find(0, at)
                if free >= 0:
                    self.cells[free] = mark
                    return True
            place = self._other(mark, place)
            cell = place * self.SLOTS + kick % self.SLOTS
            mark, self.cells[cell] = self.cells[cell], mark
        return False

    def delete(self, key: int) -> None:
        mark, place = self._place(key)
        for at in (place, self._other(mark, place)):
            cell = self._find(mark, at)
            if cell >= 0:
                self.cells[cell] = 0
                return


class LiveDigests:
    """One bucket: stored digests behind a cuckoo filter."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.entries: dict[bytes, tuple] = {}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "little")

    def insert(self, digest: bytes, keep_id: int | None, keep_chars: int, copies: int) -> None:
        key = self._key(digest)
        if key in self.filter and (known := self.entries.get(digest)):
            best = min(known[:2], (keep_id, keep_chars), key=lambda x: (-x[1], x[0] is None, x[0] or 0))
            self.entries[digest] = (*best, known[2] + copies)
            return
        self.entries[digest] = (keep_id, keep_chars, copies)
        if not self.filter.insert(key):
            self._resize()

    def delete(self, digest: bytes) -> None:
        key = self._key(digest)
        if key in self.filter and self.entries.pop(digest, None):
            self.filter.delete(key)

    def _resize(self) -> None:
        buckets = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(self._key(digest)) for digest in self.entries):
                return
            buckets *= 2

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*((digest, *entry) for digest, entry in self.entries.items()))) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_SCHEMA = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("keep_chars", pa.int64()),
                     ("copies", pa.int64())])


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live = LiveDigests()
    for batch in batches:
        for digest, doc_id, chars in zip(*(c.to_pylist() for c in batch.columns)):
            live.insert(digest, doc_id, chars, 1)
        if len(live.entries) >= MERGED_AT_ONCE:
            yield live.batch(_SCHEMA)
            live = LiveDigests()
    yield live.batch(_SCHEMA)


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket, then by kind of change."""
    live, at = LiveDigests(), None
    for batch in batches:
        for bucket, change, digest, *entry in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != at:
                if live.entries:
                    yield live.batch(_SCHEMA)
                live, at = LiveDigests(), bucket
            if change == DELETE:
                live.delete(digest)
            else:
                live.insert(digest, *entry)
    yield live.batch(_SCHEMA)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space) and n_chars
    (code points of the text as it is) of every row; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.length(text).cast("long").alias("n_chars"))


def update_index(inserted: DataFrame | None = None, index: DataFrame | None = None,
                 deleted: DataFrame | None = None) -> DataFrame:
    """The index after deleting digests and then inserting others.

    ``inserted`` has the columns of ``digests()``, ``deleted`` a column
    ``digest``, and ``index`` is what an earlier call returned. An entry holds a
    live digest, its number of copies, and the id and length of the row that
    stays: the longest, then the smallest id, a null id last.
    """
    changes = []
    for kind, df in ((STORED, index), (DELETE, deleted), (INSERT, inserted)):
        if df is None:
            continue
        ship_package(df.sparkSession)
        if kind == INSERT:
            df = df.select("digest", "doc_id", "n_chars").mapInArrow(_merge_partition, ENTRY)
        elif kind == DELETE:
            df = df.select("digest", *(F.lit(0).cast("long").alias(c) for c in ("keep_id", "keep_chars", "copies")))
        bucket = F.conv(F.substring(F.hex("digest"), 1, BUCKET_BITS // 4), 16, 10).cast("int")
        changes.append(df.select(bucket.alias("bucket"), F.lit(kind).alias("change"), "digest", "keep_id", "keep_chars",
                                 "copies"))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more)
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "change").mapInArrow(_apply_changes, ENTRY))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the id of the row that stays for
    its text, how many rows share the text, and whether it is the one kept.

    Rows that repeat both id and text cannot be told apart and are marked
    alike. An empty table gives an empty result; other columns are ignored.
    """
    rows = staged(digests(docs), "digests")
    index = update_index(rows).withColumnRenamed("digest", "live")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (rows.join(index, F.col("digest") == F.col("live"), "left")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"), kept.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
