"""Property tests: operators against brute-force models over generated inputs.

Each example packs many generated cases into one DataFrame (one network or
dataset per case), so one Spark job checks them all. Inputs are made up for
the tests.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerlake.operators import catalog, eras, ranges

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
SPAN_SCHEMA = ("network string, era_id string, version_label string, span_start bigint, span_end bigint, "
               "size bigint")
ERA_SCHEMA = ("era_id string, version_label string, network string, ledger_start bigint, ledger_end bigint, "
              "partition_size bigint, active boolean")

spans_st = st.lists(st.tuples(st.integers(1, 500), st.integers(0, 120), st.integers(1, 17)), min_size=1, max_size=12)


@SETTINGS
@given(spans_st)
def test_ranges_tile_their_span(spark, cases):
    rows = [(f"n{i}", "e", "v", s, s + length - 1, size) for i, (s, length, size) in enumerate(cases)]
    got = {}
    for r in ranges.range_buckets(spark.createDataFrame(rows, SPAN_SCHEMA)).collect():
        got.setdefault(r.network, []).append((r.range_index, r.ledger_start, r.ledger_end))
    for net, _, _, s, e, size in rows:
        want = [(k, a, min(a + size - 1, e)) for k, a in enumerate(range(s, e + 1, size))]
        assert sorted(got.get(net, [])) == want


eras_st = st.lists(st.tuples(st.integers(0, 60), st.integers(-1, 40)), min_size=1, max_size=4)


@SETTINGS
@given(st.lists(st.tuples(eras_st, st.integers(0, 80), st.integers(0, 60)), min_size=1, max_size=8))
def test_era_pieces_tile_their_range(spark, cases):
    era_rows, req_rows, model = [], [], {}
    for i, (era_list, lo, length) in enumerate(cases):
        net, hi = f"n{i}", lo + length
        req_rows.append((net, lo, hi))
        bounds = []
        for j, (start, extent) in enumerate(era_list):
            end = 0 if extent < 0 else start + extent
            era_rows.append((f"e{j}", "v", net, start, end, 10, True))
            bounds.append((f"e{j}", start, end))
        pieces = []
        for era_id, start, end in bounds:
            a, b = max(lo, start), min(hi, end if end else hi)
            if a <= b:
                pieces.append((era_id, a, b))
        counts = [sum(1 for _, a, b in pieces if a <= x <= b) for x in range(lo, hi + 1)]
        covered = bool(pieces) and all(c == 1 for c in counts)
        model[net] = sorted((p[0], p[1], p[2], covered) for p in pieces) or [(None, None, None, False)]
    req = spark.createDataFrame(req_rows, "network string, range_start bigint, range_end bigint")
    out = eras.era_split(req, spark.createDataFrame(era_rows, ERA_SCHEMA))
    got = {}
    for r in out.collect():
        got.setdefault(r.network, []).append((r.era_id, r.piece_start, r.piece_end, r.covered))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in model.items()}


lineage_st = st.lists(st.tuples(st.integers(0, 90), st.integers(0, 25)), max_size=8)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 60), lineage_st), min_size=1, max_size=8))
def test_complete_gaps_are_the_uncovered_intervals(spark, cases):
    # Eras here are bounded (an end of 0 would mean unbounded).
    ds_rows, era_rows, lin_rows, model = [], [], [], {}
    for i, (lo, length, ranges_) in enumerate(cases):
        net, hi = f"n{i}", lo + length
        ds_id = f"d{i}"
        ds_rows.append((ds_id, net, "e", "v"))
        era_rows.append(("e", "v", net, lo, hi, 10, True))
        covered = set()
        for k, (s, extent) in enumerate(ranges_):
            lin_rows.append((ds_id, s, s + extent, f"c{k}"))
            covered.update(range(s, s + extent + 1))
        gaps, cur = [], None
        for x in range(lo, hi + 1):
            if x not in covered:
                cur = [x, x] if cur is None else [cur[0], x]
            elif cur is not None:
                gaps.append(tuple(cur))
                cur = None
        if cur is not None:
            gaps.append(tuple(cur))
        model[ds_id] = gaps
    datasets = spark.createDataFrame(ds_rows, "dataset_id string, network string, era_id string, version string")
    lineage = spark.createDataFrame(lin_rows, "dataset_id string, ledger_start bigint, ledger_end bigint, "
                                              "checksum string")
    out = catalog.coverage_gaps_complete(lineage, datasets, spark.createDataFrame(era_rows, ERA_SCHEMA))
    got = {}
    for r in out.collect():
        got.setdefault(r.dataset_id, []).append((r.gap_start, r.gap_end))
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in model.items() if v}


FIELDS = [("version",), ("event_type",), ("event_id",), ("timestamp",), ("partition", "network"),
          ("partition", "era_id"), ("partition", "version_label"), ("partition", "ledger_start"),
          ("partition", "ledger_end"), ("tables", "t", "checksum"), ("tables", "t", "row_count"),
          ("tables", "t", "storage_path"), ("tables", "t", "byte_size"), ("producer", "name"),
          ("producer", "version"), ("producer", "git_sha")]
