"""Tables the jobs write: the partitioned bronze table, snapshots and fail-fast checks."""

import hashlib
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import catalog, decode
from ledgerlake.plans import backfill
from ledgerlake.sources import snapshots
from ledgerlake.tables import Tables


def test_bronze_table_has_one_sorted_file_per_range(spark, medium):
    t = Tables(spark, medium)
    rows = decode.bronze_rows(t.ledger_files, t.era_configs, jobs.RUN_TIME, with_range=True)
    out = os.path.join(tempfile.mkdtemp(prefix="bronze-", dir="/tmp"), "bronze")
    decode.write_bronze_table(rows, out)
    files = []
    for folder, _, names in os.walk(out):
        files += [os.path.join(folder, n) for n in names if n.endswith(".parquet")]
    # Every range folder sits below its network and era folders and holds one file.
    folders = [os.path.relpath(os.path.dirname(f), out).split(os.sep) for f in files]
    assert all(len(p) == 3 and p[0].startswith("network=") and p[1].startswith("era_id=")
               and p[2].startswith("range=") for p in folders)
    assert len(set(map(tuple, folders))) == len(files)
    stored = spark.read.parquet(out)
    assert stored.count() == rows.count()
    # Each range label matches the sequences stored under it, in ascending order
    # (ledgers without an era are grouped by archive directory, whose name ends in its bounds).
    assert stored.filter(F.col("range").isNull()).count() == 0
    labelled = stored.select("ledger_sequence", *(F.regexp_extract("range", "([0-9]+)-([0-9]+)$", i).cast("bigint").alias(c)
                                                  for i, c in ((1, "s"), (2, "e"))))
    assert labelled.filter((F.col("ledger_sequence") < F.col("s")) | (F.col("ledger_sequence") > F.col("e"))).count() == 0
    for f in files[:20]:
        seqs = [r.ledger_sequence for r in spark.read.parquet(f).select("ledger_sequence").collect()]
        assert seqs == sorted(seqs)


def test_sequence_mismatches_fail_fast(spark, medium):
    lf = Tables(spark, medium).ledger_files
    assert decode.sequence_mismatches(lf).count() > 0
    with pytest.raises(Exception, match="sequence mismatch"):
        decode.sequence_mismatches(lf, fail_fast=True).collect()


def test_snapshot_replaces_the_table_whole(spark, medium):
    t = Tables(spark, medium)
    root = os.path.join(tempfile.mkdtemp(prefix="snap-", dir="/tmp"), "lineage")
    state = catalog.upsert_lineage(t.lineage_writes)
    snapshots.write_snapshot(state.limit(3), root)
    snapshots.write_snapshot(state, root)
    back = snapshots.read_snapshot(spark, root)
    assert back.count() == state.count()
    assert sorted(back.collect()) == sorted(state.collect())


def test_jobs_return_their_stored_tables(spark, medium):
    t = Tables(spark, medium)
    assert sorted(jobs.upsert_lineage(spark, medium).collect()) == sorted(
        catalog.upsert_lineage(t.lineage_writes).collect())
    quality = jobs.upsert_quality(spark, medium)
    assert quality.filter(F.col("passed") & F.col("error_message").isNotNull()).count() == 0
    assert quality.select("dataset_id", "ledger_start", "ledger_end").distinct().count() == quality.count()


def test_one_pass_gives_bronze_and_quarantine(spark, medium):
    t = Tables(spark, medium)
    judged = decode.judged_rows(t.ledger_files, t.era_configs, jobs.RUN_TIME)
    assert sorted(decode.quarantine_of(judged).collect()) == sorted(decode.archive_quarantine(t.ledger_files).collect())
    kept = ["network", "ledger_sequence", "era_id", "range", "tx_count", "operation_count", "xdr_sha256"]
    want = decode.bronze_rows(t.ledger_files, t.era_configs, jobs.RUN_TIME, with_range=True)
    as_text = lambda df: sorted(map(str, df.select(*kept).collect()))
    assert as_text(judged.filter("accepted")) == as_text(want)


def test_facts_of_right_and_wrong_files(spark):
    root = tempfile.mkdtemp(prefix="facts-", dir="/tmp")
    stored = {"1-4": [1, 2, 3, 4], "5-8": [5, 7, 6, 8], "9-12": [9, 10, 12], "13-14": [13, 13]}
    for label, sequences in stored.items():
        folder = os.path.join(root, f"bronze/n/e/v/ledgers_lcm_raw/range={label}")
        os.makedirs(folder)
        pq.write_table(pa.table({"ledger_sequence": pa.array(sequences, pa.int64())}), f"{folder}/part.parquet", row_group_size=2)
    facts = backfill.file_facts(backfill.listed_files(spark, root))
    rows = {f"{r.ledger_start}-{r.ledger_end}": r for r in facts.collect()}
    assert {k: (r.row_count, r.first_seq, r.last_seq, r.sorted) for k, r in rows.items()} == {
        "1-4": (4, 1, 4, True), "5-8": (4, 5, 8, False), "9-12": (3, 9, 12, True), "13-14": (2, 13, 13, False)}
    for r in rows.values():
        with open(os.path.join(root, r.data_key), "rb") as file:
            data = file.read()
        assert (r.byte_size, r.checksum) == (len(data), "sha256:" + hashlib.sha256(data).hexdigest())
    backfill.check_written(facts.filter("ledger_start = 1"))
    for wrong in (5, 9, 13):
        with pytest.raises(RuntimeError, match="do not hold their ranges"):
            backfill.check_written(facts.filter(F.col("ledger_start") == wrong))
