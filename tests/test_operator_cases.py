"""Small cases for the era, range, catalog and audit operators, with made-up inputs."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import catalog, eras, ranges
from ledgerlake.sources.documents import AUDIT_EVENT_SCHEMA

ERA_SCHEMA = ("era_id string, version_label string, network string, ledger_start bigint, ledger_end bigint, "
              "partition_size bigint, active boolean")


def era_table(spark, rows):
    return spark.createDataFrame(rows, ERA_SCHEMA)


# Three eras of one network: the second is closed, and there is a hole before the third.
FJORD = [("thaw", "r3", "fjord", 37, 61, 7, True), ("melt", "r4", "fjord", 62, 90, 7, False), ("frost", "r7", "fjord", 97, 0, 7, True)]


def test_every_sequence_goes_to_the_era_that_holds_it(spark):
    idx = spark.createDataFrame([(f"p{s}", "fjord", s) for s in range(30, 130)], "path string, network string, seq bigint")
    for rows in (FJORD, [(*era[:-1], False) for era in FJORD]):
        # Without any active era, all count as active.
        active = {era[0] for era in rows if era[-1]} or {era[0] for era in rows}
        want = {}
        for seq in range(30, 130):
            owner = next((era[0] for era in rows if era[3] <= seq <= (era[4] or seq)), None)
            want[seq] = ("no_era" if owner is None else "ok" if owner in active else "inactive", owner, owner)
        assert {r.seq: (r.status, r.era_id, r.any_era_id) for r in eras.era_route(idx, era_table(spark, rows)).collect()} == want


def test_conflicts(spark):
    thaw, melt, frost = FJORD
    found = lambda *rows: sorted((r.era_id, r.problem) for r in eras.era_conflicts(era_table(spark, rows)).collect())
    assert found(*FJORD) == []
    assert found(thaw, (*melt[:3], 61, *melt[4:])) == [("thaw", "overlap")]
    assert {problem for _, problem in found((*thaw[:4], 0, *thaw[5:]), frost)} == {"open_not_last", "overlap"}


def test_requests_are_cut_at_era_ends(spark):
    table = era_table(spark, [(*era[:-1], True) for era in FJORD])
    split = lambda a, b: sorted((r.era_id, r.piece_start, r.piece_end, r.covered) for r in eras.era_split(
        spark.createDataFrame([("fjord", a, b)], "network string, range_start bigint, range_end bigint"), table).collect())
    assert split(45, 75) == [("melt", 62, 75, True), ("thaw", 45, 61, True)]
    assert {covered for *_, covered in split(85, 99)} == {False}
    asked = spark.createDataFrame([("fjord", 40, 46), ("fjord", 60, 63), ("fjord", 88, 93)],
                                  "network string, ledger_start bigint, ledger_end bigint")
    got = {r.ledger_start: (r.status, r.era_id) for r in eras.era_for_range(asked, table).collect()}
    assert got == {40: ("ok", "thaw"), 60: ("spans_eras", None), 88: ("no_era", None)}


def test_range_buckets_anchor_and_clip(spark):
    spans = spark.createDataFrame([("n", "e", "v", 1000, 1024, 10), ("n", "f", "v", 5, 4, 10)],
                                  "network string, era_id string, version_label string, span_start bigint, "
                                  "span_end bigint, size bigint")
    got = [(r.range_index, r.ledger_start, r.ledger_end)
           for r in ranges.range_buckets(spans).orderBy("range_index").collect()]
    assert got == [(0, 1000, 1009), (1, 1010, 1019), (2, 1020, 1024)]


SPAN_1000 = [("n", "e", "v", 1000, 1009, 5)]


LINEAGE = ("dataset_id string, ledger_start bigint, ledger_end bigint, row_count bigint, byte_size bigint, "
           "checksum string, prev_hash string, storage_path string, storage_uri string, producer_version string, "
           "producer_git_sha string, source_type string, source_location string, created_at timestamp")


def test_upsert_keeps_first_write_columns(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    writes = spark.createDataFrame([
        ("d", 1, 10, 10, 100, "sha256:a", None, "path-1", "uri-1", "p@1", None, "local", "src-1", t1),
        ("d", 1, 10, 9, 90, "sha256:b", "sha256:x", "path-2", None, "p@2", "g", "gcs", "src-2", t2),
        ("d", 5, 14, 10, 100, "sha256:c", None, "path-3", None, "p@1", None, "local", "src-1", t2)], LINEAGE)
    got = {(r.ledger_start, r.ledger_end): r for r in catalog.upsert_lineage(writes).collect()}
    r = got[(1, 10)]
    assert (r.row_count, r.checksum, r.prev_hash, r.storage_uri) == (9, "sha256:b", "sha256:x", None)
    assert (r.storage_path, r.producer_version, r.source_type) == ("path-1", "p@1", "local")
    assert len(got) == 2


def gaps(spark, mode):
    t = dt.datetime(2024, 1, 1)
    bounds_ds = spark.createDataFrame([("d", "ledger", "ledgers_lcm_raw", "v", "e", "n")],
                                      "dataset_id string, domain string, dataset string, version string, "
                                      "era_id string, network string")
    era = era_table(spark, [("e", "v", "n", 0, 120, 10, True)])
    rows = [("d", s, e, 1, 1, f"sha256:{s}", None, "p", None, "p@1", None, "l", "s", t)
            for s, e in [(10, 19), (20, 29), (40, 49), (60, 99), (65, 70), (80, 89), (110, 130)]]
    lineage = spark.createDataFrame(rows, LINEAGE)
    fn = catalog.coverage_gaps_interior if mode == "interior" else catalog.coverage_gaps_complete
    return sorted((r.gap_start, r.gap_end) for r in fn(lineage, bounds_ds, era).collect())


def test_coverage_gap_modes(spark):
    assert gaps(spark, "interior") == [(30, 39), (50, 59), (71, 79)]
    assert gaps(spark, "complete") == [(0, 9), (30, 39), (50, 59), (100, 109)]


def event_frame(spark, doc):
    return spark.createDataFrame([(json.dumps(doc),)], "body string") \
        .select(F.from_json("body", AUDIT_EVENT_SCHEMA).alias("ev"))


def test_plain_xdr_names_only_on_request(spark):
    from ledgerlake.sources.archive import archive_index
    # Made-up listing: one compressed ledger file, one plain .xdr file and a note.
    root = "file:///srv/archives/n/ledgers/FFFFFFFF--0-63999/"
    listing = spark.createDataFrame(
        [(root + "FFFFFFFE--1.xdr.zst",), (root + "FFFFFFFD--2.xdr",), (root + "notes.txt",)], "path string")
    assert sorted(r.seq for r in archive_index(listing).collect()) == [1]
    assert sorted(r.seq for r in archive_index(listing, admit_plain_xdr=True).collect()) == [1, 2]
