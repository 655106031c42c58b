"""Streaming followers: brute-force agreement, restart equivalence, publishing."""

import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import backfill as publish
from ledgerlake.streaming import archive_stream
from ledgerlake.tables import Tables
from tests.brute import Archive, name_seq, network_of


def expected_emitted(listings):
    order = sorted((r for r in listings if name_seq(r["path"]) is not None),
                   key=lambda r: (r["modified_at"], r["path"]))
    start = defaultdict(lambda: None)
    for r in order:
        n, s = network_of(r["path"]), name_seq(r["path"])
        start[n] = s if start[n] is None else min(start[n], s)
    top, out = {}, []
    for r in order:
        n, s = network_of(r["path"]), name_seq(r["path"])
        if s >= start[n] and (n not in top or s > top[n]):
            out.append((n, r["path"], s))
        top[n] = max(top.get(n, s), s)
    return sorted(out)


def expected_batches(emitted, sizes):
    by = defaultdict(list)
    for n, _, s in emitted:
        by[n].append(s)
    out = []
    for n, seqs in by.items():
        if n not in sizes:
            continue
        seqs = sorted(seqs)
        for b in range(0, len(seqs), sizes[n]):
            chunk = seqs[b:b + sizes[n]]
            out.append((n, b // sizes[n], min(chunk), max(chunk), len(chunk)))
    return sorted(out)


@pytest.fixture(scope="module")
def model(medium):
    return Archive(medium)


def test_tail_and_batches_match_model(spark, medium, model):
    emitted = expected_emitted(model.listings)
    got = sorted(tuple(r) for r in jobs.stream_archive(spark, medium).select("network", "path", "seq").collect())
    assert got == emitted
    sizes = {e["network"]: e["partition_size"] for e in model.eras if e["era_id"] == "p22"}
    got = sorted(tuple(r) for r in jobs.stream_batches(spark, medium).collect())
    assert got == expected_batches(emitted, sizes)


def test_restart_continues_without_repeats(spark, medium, model):
    """Listing rows split into arrival-ordered files, consumed in two runs."""
    table = pq.read_table(os.path.join(medium, "ledger_files.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: (r["modified_at"], r["path"]))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [rows[k * len(rows) // 4:(k + 1) * len(rows) // 4] for k in range(4)]

    def drop(k):
        pq.write_table(pa.Table.from_pylist(chunks[k], schema=table.schema), os.path.join(src, f"part-{k}.parquet"))
        os.utime(os.path.join(src, f"part-{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    starts = (spark.createDataFrame([(n, s) for n, _, s in expected_emitted(model.listings)], "network string, s bigint")
              .groupBy("network").agg(F.min("s").alias("start_seq")))
    sizes = spark.createDataFrame([(e["network"], e["partition_size"]) for e in model.eras if e["era_id"] == "p22"],
                                  "network string, size bigint")
    follower = archive_stream.ArchiveFollower(root, starts, sizes)
    ck = os.path.join(root, "_checkpoint")
    for k in (0, 1):
        drop(k)
    archive_stream.follow(archive_stream.listing_stream(spark, src, files_per_trigger=1), follower, ck) \
        .awaitTermination()
    first = archive_stream.emitted_files(spark, root).count()
    for k in (2, 3):
        drop(k)
    archive_stream.follow(archive_stream.listing_stream(spark, src, files_per_trigger=1), follower, ck) \
        .awaitTermination()
    got = sorted(tuple(r) for r in archive_stream.emitted_files(spark, root).collect())
    assert 0 < first < len(got)
    assert got == expected_emitted(model.listings)
    sizes_d = {e["network"]: e["partition_size"] for e in model.eras if e["era_id"] == "p22"}
    batches = sorted(tuple(r) for r in archive_stream.count_batches_so_far(spark, root).collect())
    assert batches == expected_batches(got, sizes_d)


def test_stream_publish_agrees_with_bounded_job(spark, medium):
    streamed = {(r.network, r.era_id, r.ledger_start): (r.ledger_end, r.status, r.row_count)
                for r in jobs.stream_publish(spark, medium).collect()}
    t = Tables(spark, medium)
    plan = publish.backfill_plan(t, t.lineage_writes, t.store_objects.select("object_key"))
    eras = {(e.network, e.era_id): e for e in t.era_configs.collect()}
    idx = defaultdict(set)
    for r in jobs.archive_index(spark, medium).collect():
        idx[r.network].add(r.seq)
    want = {}
    for r in plan.collect():
        era = eras[(r.network, r.era_id)]
        full_end = r.ledger_start + era.partition_size - 1
        if era.ledger_end:
            full_end = min(full_end, era.ledger_end)
        complete = r.ledger_end == full_end and all(s in idx[r.network] for s in range(r.ledger_start, full_end + 1))
        if complete and r.status in ("published", "failed", "skipped"):
            want[(r.network, r.era_id, r.ledger_start)] = (r.ledger_end, r.status, r.row_count)
    assert streamed == want
    assert {"published", "skipped"} <= {v[1] for v in want.values()}


def test_stream_publish_in_batches_with_restart(spark, medium):
    """The listing arrives as four arrival-ordered files, consumed in two runs;
    the outcome equals one batch over everything, and nothing is published twice."""
    from ledgerlake.operators import audit
    from ledgerlake.streaming import publisher

    table = pq.read_table(os.path.join(medium, "ledger_files.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: (r["modified_at"], r["path"]))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [rows[k * len(rows) // 4:(k + 1) * len(rows) // 4] for k in range(4)]

    def drop(k):
        pq.write_table(pa.Table.from_pylist(chunks[k], schema=table.schema), os.path.join(src, f"part-{k}.parquet"))
        os.utime(os.path.join(src, f"part-{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = publisher.StreamPublisher(Tables(spark, medium), root, jobs.RUN_TIME)
    ck = os.path.join(root, "_checkpoint")
    for part in ((0, 1), (2, 3)):
        for k in part:
            drop(k)
        archive_stream.follow(archive_stream.listing_stream(spark, src, files_per_trigger=1), handler, ck) \
            .awaitTermination()
    got = sorted(tuple(r) for r in publisher.stream_statuses(spark, root).collect())
    once = sorted(tuple(r) for r in jobs.stream_publish(spark, medium).collect())
    assert got == once
    # One manifest and one audit event per published range, and the chain verifies.
    out = os.path.join(root, "publish")
    published = [r for r in got if r[5] == "published"]
    assert published
    assert spark.read.parquet(os.path.join(out, "manifests")).count() == len(published)
    events = spark.read.parquet(os.path.join(out, "audit_files"))
    assert events.count() == len(published)
    assert audit.audit_verify(events).count() == 0


def test_a_replayed_batch_keeps_its_decisions(spark, medium):
    """The same micro-batch delivered again after its effects were written
    (as when the stream fails before recording it) changes nothing."""
    from ledgerlake.streaming import publisher

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = publisher.StreamPublisher(Tables(spark, medium), root, jobs.RUN_TIME)
    batch = Tables(spark, medium).ledger_files
    handler(batch, 0)
    first = sorted(tuple(r) for r in publisher.stream_statuses(spark, root).collect())
    handler(batch, 0)
    assert sorted(tuple(r) for r in publisher.stream_statuses(spark, root).collect()) == first
    published = [r for r in first if r[5] == "published"]
    out = os.path.join(root, "publish")
    assert published
    assert spark.read.parquet(os.path.join(out, "manifests")).count() == len(published)
    assert spark.read.parquet(os.path.join(out, "audit_files")).count() == len(published)
