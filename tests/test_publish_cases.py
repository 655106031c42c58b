"""Publishing a small made-up archive: every kind of range, later runs, and reading back."""

import datetime as dt
import os
import struct
import tempfile

import pyarrow.parquet as pq
import pytest
import zstandard

from ledgerlake.operators import catalog
from ledgerlake.plans import backfill as publish
from ledgerlake.streaming import archive_stream, publisher
from ledgerlake.tables import TABLE_NAMES, Tables

RUN_TIME = "2030-01-01T00:00:00Z"
FILES = "path string, length bigint, modified_at timestamp, content binary"


def ledger(seq, payload_seq=None):
    data = struct.pack(">IIIqqq32s32s32sI", 1, payload_seq or seq, 20, 1_600_000_000 + seq, 1, 2, bytes([seq]) * 32,
                       bytes([seq - 1]) * 32, b"t" * 32, 0)
    content = zstandard.ZstdCompressor().compress(data)
    return f"file:///srv/archives/fjord/ledgers/FFFFFFFF--0-63999/{0xFFFFFFFF - seq:08X}--{seq}.xdr.zst", len(content), dt.datetime(2029, 1, 1, 0, seq), content


def tables(spark, small, ledgers, size=5):
    """Tables that hold nothing but these ledgers and one era of ranges of ``size``."""
    base = Tables(spark, small)
    own = {n: spark.createDataFrame([], getattr(base, n).schema) for n in TABLE_NAMES}
    own["ledger_files"] = spark.createDataFrame(ledgers, FILES)
    own["era_configs"] = spark.createDataFrame([("thaw", "r3", "fjord", 1, 0, size, True)], own["era_configs"].schema)
    return Tables(spark, small, own)


def new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def plain_session(spark):
    """A session that overwrites whole tables unless a writer says otherwise."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "static")
    yield spark
    spark.conf.set(name, before)


def test_later_runs_keep_what_is_published(plain_session, small):
    spark, root = plain_session, new_root()
    for day, top in enumerate((10, 17, 25), start=1):
        publish.run_backfill(spark, tables(spark, small, [ledger(s) for s in range(1, top + 1)]), root, f"2030-01-0{day}T00:00:00Z")
    manifests = spark.read.parquet(f"{root}/manifests").collect()
    assert len(manifests) == 6  # 16-17 was clipped to what had arrived, and 16-20 is another range
    for m in manifests:
        folder = os.path.join(root, os.path.dirname(m.path))
        start, end = map(int, folder.rpartition("=")[2].split("-"))
        data = [n for n in os.listdir(folder) if n.endswith(".parquet")]
        assert len(data) == 1 and pq.ParquetFile(os.path.join(folder, data[0])).metadata.num_rows == end - start + 1
    writes = spark.read.parquet(f"{root}/lineage_writes")
    assert writes.count() == 6 and catalog.lineage_chain(writes).filter("not matches").count() == 0


def test_status_and_row_count_of_every_range(spark, small):
    ledgers = [ledger(s) for s in range(1, 26) if s != 12] + [ledger(3)]
    t = tables(spark, small, ledgers)
    key = publish.P.manifest_key(*(publish.F.lit(x) for x in ("fjord", "thaw", "r3", 1, 5)))
    stored = spark.range(1).select(key.alias("object_key"), publish.F.lit(1).cast("long").alias("size"),
                                   publish.F.lit(None).cast("timestamp").alias("modified_at"), publish.F.lit(None).cast("string").alias("checksum_sha256"))
    t = Tables(spark, small, {**t._cache, "store_objects": stored})
    want = {1: ("skipped", 5), 6: ("published", 5), 11: ("failed", 4), 16: ("blocked", 5), 21: ("blocked", 5)}
    result = publish.run_backfill(spark, t, new_root(), RUN_TIME)
    assert {r.ledger_start: (r.status, r.row_count) for r in result.statuses.collect()} == want
    some = publish.Selection(networks=["fjord"], eras=["thaw"], start=16, end=22, overwrite=True)
    result = publish.run_backfill(spark, t, new_root(), RUN_TIME, selection=some)
    assert {r.ledger_start: r.status for r in result.statuses.collect()} == {16: "published", 21: "published"}


def test_nothing_published_reads_back_as_nothing(spark, small):
    root = new_root()
    assert publish.bronze_scan(spark, root, "fjord", 0, 99).count() == 0
    publish.run_backfill(spark, tables(spark, small, [ledger(s, s + 1) for s in range(1, 6)]), root, RUN_TIME)
    assert publish.bronze_scan(spark, root, "fjord", 0, 99).count() == 0


def test_a_file_that_does_not_hold_its_range_is_never_committed(spark):
    files = spark.createDataFrame([("k", 1, 5, 5, 1, 5, True), ("bad", 6, 10, 4, 6, 10, True)],
                                  "data_key string, ledger_start long, ledger_end long, row_count long, first_seq long, last_seq long, sorted boolean")
    with pytest.raises(RuntimeError, match="bad"):
        publish.check_written(files)
    publish.check_written(files.limit(1))


def test_stream_over_a_table_of_many_files_keeps_small_state(spark, small):
    """An early failed range holds all later ones back; their bytes are not kept."""
    ledgers = [ledger(s, 99 if s == 2 else None) for s in range(1, 21)]
    table = f"{new_root()}/ledger_files.parquet"
    for k in range(4):
        spark.createDataFrame(ledgers[5 * k:5 * k + 5], FILES).coalesce(1).write.mode("append").parquet(table)
    root = new_root()
    handler = publisher.StreamPublisher(tables(spark, small, ledgers), root, RUN_TIME)
    archive_stream.follow(archive_stream.listing_stream(spark, table, files_per_trigger=1), handler, f"{root}/checkpoint").awaitTermination()
    assert [(r.ledger_start, r.status, r.row_count) for r in publisher.stream_statuses(spark, root).collect()] == [(1, "failed", 4)]
    state = spark.read.parquet(f"{root}/open/batch=3")
    assert state.count() == 15 and "content" not in state.columns
