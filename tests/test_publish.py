"""The bounded publish job: files, manifests, lineage, audit, reruns."""

import hashlib
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import audit
from ledgerlake.plans import backfill as publish
from ledgerlake.sources import documents
from ledgerlake.tables import Tables

RUN_TIME = "2024-07-01T00:00:00Z"


@pytest.fixture(scope="module")
def published(spark, medium):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, medium)
    first = publish.run_backfill(spark, t, root, RUN_TIME)
    statuses = {(r.network, r.era_id, r.ledger_start): r for r in first.statuses.collect()}
    files = first.files.collect()
    manifests = first.manifests.collect()
    events = first.appended_events.collect()
    second = publish.run_backfill(spark, t, root, RUN_TIME)
    return {"root": root, "statuses": statuses, "files": files, "manifests": manifests, "events": events,
            "second": second.statuses.collect(), "second_files": second.files, "t": t}


def test_statuses_cover_every_range(published):
    kinds = {r.status for r in published["statuses"].values()}
    assert {"published", "skipped"} <= kinds
    done = [r for r in published["statuses"].values() if r.status == "published"]
    assert len(done) == len(published["files"]) > 0


def test_one_sorted_file_per_published_range(published):
    by_range = {}
    for f in published["files"]:
        key = (f.network, f.era_id, f.ledger_start)
        assert key not in by_range
        by_range[key] = f
        path = f.file_path.replace("file:", "", 1)
        seqs = pq.read_table(path, columns=["ledger_sequence"]).column(0).to_pylist()
        assert seqs == sorted(seqs) and len(seqs) == len(set(seqs)) == f.row_count
        assert f.sorted and f.first_seq == f.ledger_start and f.last_seq == f.ledger_end
        data = open(path, "rb").read()
        assert f.checksum == "sha256:" + hashlib.sha256(data).hexdigest() and f.byte_size == len(data)
        folder = os.path.dirname(path)
        assert [n for n in os.listdir(folder) if n.endswith(".parquet")] == [os.path.basename(path)]
        assert not [n for n in os.listdir(folder) if ".tmp." in n]
    for key, st in published["statuses"].items():
        if st.status == "published":
            assert by_range[key].row_count == st.row_count == st.ledger_end - st.ledger_start + 1


def test_manifests_parse_back(published):
    files = {(f.network, f.era_id, f.ledger_start): f for f in published["files"]}
    for m in published["manifests"]:
        doc = json.loads(m.document)
        f = files[(m.network, m.era_id, m.ledger_start)]
        assert doc["partition"] == {"start": m.ledger_start, "end": m.ledger_end, "era_id": m.era_id,
                                    "version": m.version_label, "network": m.network}
        table = doc["tables"]["ledgers_lcm_raw"]
        assert table == {"file": f.file, "checksum": f.checksum, "row_count": f.row_count, "byte_size": f.byte_size}
        assert "git_sha" not in doc["producer"] and doc["created_at"] == RUN_TIME
        assert m.manifest_path == m.dir + "_manifest.json"
        on_disk = os.path.join(published["root"], m.manifest_path)
        assert json.load(open(on_disk)) == doc


def test_rerun_publishes_nothing(published):
    assert {r.status for r in published["second"]} <= {"skipped", "failed", "blocked"}
    assert published["second_files"] is None


def test_audit_events_chain_and_verify(spark, published):
    rows = [(f"audit/spark/{e.file_name}", e.body) for e in published["events"]]
    log = spark.createDataFrame(rows, "path string, body string")
    assert audit.audit_verify(log).count() == 0
    hashes = audit.audit_hash_json(log)
    assert hashes.filter(~F.col("matches")).count() == 0
    ids = [json.loads(b)["event_id"] for _, b in rows]
    assert len(ids) == len(set(ids))


def test_lineage_snapshot_links_prev_hash(spark, published):
    from ledgerlake.sources import snapshots
    state = snapshots.read_snapshot(spark, os.path.join(published["root"], "catalog", "lineage"))
    own = state.filter(F.col("producer_version") == f"{publish.PRODUCER_NAME}@{publish.PRODUCER_VERSION}")
    assert own.count() == len(published["files"])
    checksums = {f.checksum for f in published["files"]}
    assert own.filter(~F.col("checksum").isin(list(checksums))).count() == 0


def test_bronze_scan_reads_published_rows(spark, published):
    rows = publish.bronze_scan(spark, published["root"], "mainnet", 0, 10**12).collect()
    want = sum(f.row_count for f in published["files"] if f.network == "mainnet")
    assert len(rows) == want


def test_codec_names():
    assert publish.parquet_codec("zstd") == "zstd"
    assert publish.parquet_codec("none") == "none"
    assert publish.parquet_codec("lz4") == "snappy"
    assert publish.parquet_codec(None) == "snappy"


def test_manifest_table_flags_torn_documents(spark):
    # Made-up manifest bodies: one whole, one cut off mid-way.
    whole = json.dumps({"partition": {"start": 1, "end": 2, "era_id": "e", "version": "v", "network": "n"},
                        "tables": {"t": {"file": "f", "checksum": "c", "row_count": 2, "byte_size": 9}},
                        "producer": {"name": "p", "version": "1"}, "created_at": "x"})
    df = spark.createDataFrame([("bronze/n/e/v/t/range=1-2/_manifest.json", whole),
                                ("bronze/n/e/v/t/range=3-4/_manifest.json", whole[:40])], "path string, body string")
    got = {r.path_start: (r.valid, r.file, r.git_sha) for r in documents.manifest_load(df).collect()}
    assert got == {1: (True, "f", None), 3: (False, None, None)}


def _published_state(spark, root):
    lineage = sorted((r.dataset_id, r.ledger_start, r.ledger_end, r.checksum is not None)
                     for r in spark.read.parquet(os.path.join(root, "lineage_writes")).collect())
    manifests = sorted(r.path for r in spark.read.parquet(os.path.join(root, "manifests")).collect())
    events = spark.read.parquet(os.path.join(root, "audit_files"))
    ids = sorted(json.loads(r.body)["event_id"] for r in events.collect())
    verdicts = sorted({(r.dataset_id, r.ledger_start, r.passed)
                       for r in spark.read.parquet(os.path.join(root, "quality_log")).collect()})
    ok_runs = sorted({(r.network, r.era_id, r.ledger_start)
                      for r in spark.read.parquet(os.path.join(root, "run_log")).filter("status = 'ok'").collect()})
    return (lineage, manifests, ids, verdicts, ok_runs), events


@pytest.mark.parametrize("step", ["manifests", "lineage", "audit", "quality", "runs"])
def test_a_stopped_run_converges_on_rerun(spark, medium, published, step, monkeypatch):
    """Stop a run just before a publish step, rerun, and expect a clean run's tables."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, medium)
    real_docs, real_append = publish.sidecars.write_documents, publish.snapshots.append_log

    def stop():
        raise RuntimeError("stopped for the test")

    if step == "manifests":
        monkeypatch.setattr(publish.sidecars, "write_documents", lambda *a, **k: stop())
    else:
        target = {"lineage": "lineage_writes", "audit": "audit_files", "quality": "quality_log",
                  "runs": "run_log"}[step]
        monkeypatch.setattr(publish.snapshots, "append_log",
                            lambda df, path: stop() if path.endswith(target) else real_append(df, path))
    with pytest.raises(RuntimeError, match="stopped for the test"):
        publish.run_backfill(spark, t, root, RUN_TIME)
    monkeypatch.setattr(publish.sidecars, "write_documents", real_docs)
    monkeypatch.setattr(publish.snapshots, "append_log", real_append)
    publish.run_backfill(spark, t, root, RUN_TIME)
    state, events = _published_state(spark, root)
    clean, _ = _published_state(spark, published["root"])
    assert state == clean
    assert audit.audit_verify(events).count() == 0
