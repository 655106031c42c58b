"""Completing half-published ranges of a small made-up archive."""

import glob
import hashlib
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators import audit, catalog
from ledgerlake.plans import backfill as publish
from ledgerlake.plans import repair
from ledgerlake.tables import Tables
from tests.test_publish_cases import ledger, new_root, tables

LATER, LATEST = "2030-02-01T00:00:00Z", "2030-03-01T00:00:00Z"


def published(spark, small, ranges):
    """What publishing ``ranges`` ranges of five ledgers leaves, as tables and as files."""
    root = new_root()
    t = tables(spark, small, [ledger(s) for s in range(1, 5 * ranges + 1)])
    publish.run_backfill(spark, t, root, "2030-01-01T00:00:00Z")
    objects = []
    for path in sorted(glob.glob(f"{root}/bronze/**/*", recursive=True)):
        if os.path.isfile(path) and not os.path.basename(path).startswith((".", "_S")):
            data = open(path, "rb").read()
            objects.append((os.path.relpath(path, root), len(data), hashlib.sha256(data).hexdigest()))
    rows = {name: spark.read.parquet(f"{root}/{name}").collect() for name in ("manifests", "lineage_writes", "audit_files")}
    return t, objects, rows


def start_of(text):
    return int(text.partition("range=")[2].partition("-")[0])


def state(spark, small, t, objects, rows, registered=True):
    own = {n: spark.createDataFrame(rows[n], getattr(t, n).schema) for n in rows}
    own["store_objects"] = spark.createDataFrame([(k, n, None, c) for k, n, c in objects], "object_key string, size long, modified_at timestamp, checksum_sha256 string")
    own["datasets"] = catalog.register_datasets(t.datasets, t.era_configs, LATER).select(*t.datasets.columns) if registered else t.datasets
    return Tables(spark, small, own)


def written(root):
    return {name: len(glob.glob(f"{root}/{name}/part-*")) for name in ("manifests", "lineage_writes", "audit_files", "datasets")}


def test_missing_records_are_written_once(spark, small):
    t, objects, rows = published(spark, small, 9)
    event_start = lambda r: json.loads(r.body)["partition"]["ledger_start"]
    before = {n: list(r) for n, r in rows.items()}
    rows["manifests"] = [r for r in rows["manifests"] if start_of(r.path) not in (1, 31, 41)]
    rows["manifests"] = [r if start_of(r.path) != 6 else type(r)(**{**r.asDict(), "body": r.body[:40]}) for r in rows["manifests"]]
    rows["lineage_writes"] = [r for r in rows["lineage_writes"] if r.ledger_start not in (1, 11, 31)]
    rows["audit_files"] = [r for r in rows["audit_files"] if event_start(r) not in (11, 31, 41)]
    # The file of 16 has grown by a byte, that of 21 is gone, and 26 is listed without a digest.
    objects = [(k, n + (k.endswith(".parquet") and start_of(k) == 16), None if start_of(k) == 26 else c) for k, n, c in objects
               if not (k.endswith(".parquet") and start_of(k) == 21)]
    broken = state(spark, small, t, objects, rows)

    root = new_root()
    got = {r.ledger_start: r for r in repair.repair(spark, broken, root, LATER).collect()}
    assert {s: (r.missing, r.outcome) for s, r in got.items()} == {
        1: (["lineage", "manifest"], "completed"), 6: (["manifest"], "completed"), 11: (["audit", "lineage"], "completed"), 16: ([], "damaged"),
        21: ([], "no_data"), 31: (["audit", "lineage", "manifest"], "no_facts"), 41: (["audit", "manifest"], "completed")}
    lineage = {r.ledger_start: r for r in before["lineage_writes"]}
    for start, r in got.items():
        told = lineage[start]
        assert (r.checksum, r.row_count, r.byte_size) == ((None,) * 3 if start == 31 else (told.checksum, told.row_count, told.byte_size))

    # The new records say what the lost ones said, as files and in the tables.
    known = repair.with_repairs(spark, broken, root)
    again = {r.ledger_start: r for r in catalog.upsert_lineage(known.lineage_writes).collect()}
    assert all(again[s].checksum == lineage[s].checksum and again[s].storage_path == lineage[s].storage_path for s in (1, 11))
    for r in before["manifests"]:
        if start_of(r.path) in (1, 6, 41):
            assert json.load(open(f"{root}/{r.path}"))["tables"] == json.loads(r.body)["tables"]
    events = audit.valid_events(known.audit_files)
    chains = {r.ledger_start: r.emitter for r in events.where("ledger_start in (6, 11, 41)").collect()}
    assert chains[6] == chains[41] == "spark" and chains[11].startswith("repair-")
    # Only the links over events that are still missing are broken.
    assert {(r.ledger_start, r.problem) for r in audit.audit_verify(known.audit_files).collect()} == {(16, "broken_link"), (36, "broken_link")}
    assert not glob.glob(f"{root}/bronze/**/*.parquet", recursive=True)

    files = written(root)
    rest = repair.repair(spark, broken, root, LATEST).collect()
    assert {r.ledger_start: r.outcome for r in rest} == {16: "damaged", 21: "no_data", 31: "no_facts"}
    assert written(root) == files and all(files[name] for name in ("manifests", "lineage_writes", "audit_files")) and not files["datasets"]


def test_only_an_event_with_the_right_digest_is_believed(spark, small):
    t, objects, rows = published(spark, small, 2)
    rows["manifests"], rows["lineage_writes"] = [], []
    forged = [type(r)(**{**r.asDict(), "body": r.body.replace('"row_count":5', '"row_count":4')}) if '"ledger_start":6' in r.body else r for r in rows["audit_files"]]
    left, root = state(spark, small, t, objects, {**rows, "audit_files": forged}, registered=False), new_root()
    got = repair.repair(spark, left, root, LATER).collect()
    assert {(r.ledger_start, r.outcome, r.row_count) for r in got} == {(1, "completed", 5), (6, "no_facts", None)}
    # The dataset was not registered either; now it is, or its lineage would be missing again.
    assert repair.with_repairs(spark, left, root).datasets.count() == 1
    assert [r.ledger_start for r in repair.repair(spark, left, root, LATEST).collect()] == [6]


def test_intact_and_empty_stores_need_nothing(spark, small):
    t, objects, rows = published(spark, small, 2)
    whole = state(spark, small, t, objects, rows)
    root = new_root()
    assert repair.repair(spark, whole, root, LATER).count() == 0
    assert repair.repair(spark, t, root, LATER).count() == 0 and not any(written(root).values())
