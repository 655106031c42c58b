"""Decode-based jobs against the plain-Python model of the archive rules.

Each test runs over the sf0.01 tables and over the small odd tables, which
repeat rows and keys and hold NULLs.
"""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from tests.brute import Archive, sha, utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def model(tables):
    return Archive(tables)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_decompress_payloads(spark, tables, model):
    got = {r.path: (r.compressed, None if r.payload is None else sha(bytes(r.payload)), r.error)
           for r in jobs.decompress_payloads(spark, tables).collect()}
    want = {p: (p.lower().endswith(".zst"), None if o["payload"] is None else sha(o["payload"]), o["inflate_error"])
            for p, o in model.objects.items()}
    assert got == want


def test_decode_ledgers(spark, tables, model):
    got = rows(jobs.decode_ledgers(spark, tables), "path", "name_seq", "meta_version", "ledger_sequence",
               "ledger_hash", "tx_count_raw", "error")
    want = sorted((p, o["name_seq"], o.get("meta_version"), o.get("ledger_sequence"), o.get("ledger_hash"),
                   o.get("tx_count_raw"), o["error"]) for p, o in model.index.items())
    assert got == want
    # The faults the archive is known to hold are all reported.
    errors = Counter(r[-1] for r in got)
    assert errors["bad_frame"] > 0 and errors["malformed"] > 0 and errors["unreadable"] > 0


def test_quarantine_reasons(spark, tables, model):
    got = {r.path: (r.network, r.name_seq, r.reason) for r in jobs.archive_quarantine(spark, tables).collect()}
    assert got == model.quarantine()
    assert {"not_ledger_name", "unreadable", "bad_frame"} <= {v[2] for v in got.values()}


def test_sequence_mismatches(spark, tables, model):
    got = rows(jobs.sequence_mismatches(spark, tables), "path", "name_seq", "payload_seq")
    want = sorted((p, o["name_seq"], o["ledger_sequence"]) for p, o in model.index.items()
                  if o["error"] is None and o["ledger_sequence"] != o["name_seq"])
    assert got == want and want


def test_ledger_summary_counts(spark, tables, model):
    got = rows(jobs.ledger_summary(spark, tables), "network", "ledger_sequence", "meta_version", "total_coins",
               "fee_pool", "tx_set_hash", "tx_count", "operation_count")
    want = sorted((o["network"], o["ledger_sequence"], o["meta_version"], o["total_coins"], o["fee_pool"],
                   o["tx_set_hash"], o["tx_count"], o["operation_count"]) for o in model.good.values())
    assert got == want


def test_bronze_rows(spark, tables, model):
    got = rows(jobs.bronze_rows(spark, tables), "network", "ledger_sequence", "era_id", "bronze_version",
               "xdr_sha256", "xdr_byte_length", "close_time", "previous_ledger_hash")
    want = sorted((o["network"], o["ledger_sequence"], *model.era_of(o["network"], o["ledger_sequence"]),
                   sha(o["payload"]), len(o["payload"]), utc(o["close_epoch"]), o["previous_ledger_hash"])
                  for o in model.good.values())
    assert got == want


def test_payload_fingerprint(spark, tables, model):
    got = {(r.network, r.ledger_sequence): (sha(bytes(r.xdr_bytes)), r.xdr_byte_length, r.xdr_sha256)
           for r in jobs.payload_fingerprint(spark, tables).collect()}
    want = {(o["network"], o["ledger_sequence"]): (sha(o["payload"]), len(o["payload"]), sha(o["payload"]))
            for o in model.good.values()}
    assert got == want


def _links(model):
    by = model.good_by_network()
    breaks, segs = [], []
    for net, ledgers in by.items():
        seqs = sorted(ledgers)
        start = None
        for i, x in enumerate(seqs):
            prev = ledgers.get(x - 1)
            cont = prev is not None and ledgers[x]["previous_ledger_hash"] == prev["ledger_hash"]
            if prev is not None and not cont:
                breaks.append((net, x, ledgers[x]["previous_ledger_hash"], prev["ledger_hash"]))
            if not cont:
                if start is not None:
                    segs.append((net, start[0], seqs[i - 1], seqs[i - 1] - start[0] + 1, start[1]))
                kind = "start" if i == 0 else ("hole" if prev is None else "link")
                start = (x, kind)
        segs.append((net, start[0], seqs[-1], seqs[-1] - start[0] + 1, start[1]))
    return sorted(breaks), sorted(segs)


def test_ledger_chain_breaks_and_segments(spark, tables, model):
    breaks, segs = _links(model)
    assert rows(jobs.ledger_chain_breaks(spark, tables), "network", "ledger_sequence", "previous_ledger_hash",
                "expected_hash") == breaks
    assert rows(jobs.ledger_chain_segments(spark, tables), "network", "first_seq", "last_seq", "ledgers",
                "break_kind") == segs
    assert breaks


def test_validate_partitions(spark, tables, model):
    goods = defaultdict(list)
    for o in model.good.values():
        goods[o["network"]].append(o["ledger_sequence"])
    want = []
    for net, era, ver, _, s, e in model.ranges():
        seqs = sorted(x for x in goods[net] if s <= x <= e)
        errs = []
        n, m = len(seqs), e - s + 1
        if n == 0:
            errs.append("partition has no ledgers")
        if n != m:
            errs.append(f"ledger count mismatch: have {n}, expected {m} (range {s}-{e})")
        errs += [f"ledger gap detected: {a} -> {b}" for a, b in zip(seqs, seqs[1:]) if b != a + 1]
        if n and seqs[0] != s:
            errs.append(f"first ledger {seqs[0]} doesn't match partition start {s}")
        if n and seqs[-1] != e:
            errs.append(f"last ledger {seqs[-1]} doesn't match partition end {e}")
        want.append((net, era, ver, s, e, not errs, tuple(errs), n))
    got = sorted((r.network, r.era_id, r.version_label, r.ledger_start, r.ledger_end, r.passed, tuple(r.errors),
                  r.row_count) for r in jobs.validate_partitions(spark, tables).collect())
    assert got == sorted(want)
    assert any(not w[5] for w in want)


def test_count_batches(spark, tables, model):
    sizes = {e["network"]: e["partition_size"] for e in model.eras if e["era_id"] == "p22"}
    want = []
    for net, ledgers in model.good_by_network().items():
        if net not in sizes:
            continue
        seqs = sorted(ledgers)
        size = sizes[net]
        for b in range(0, len(seqs), size):
            chunk = seqs[b:b + size]
            want.append((net, b // size, chunk[0], chunk[-1], len(chunk)))
    assert rows(jobs.count_batches(spark, tables), "network", "batch_index", "first_seq", "last_seq",
                "ledger_count") == sorted(want)


def test_ledger_reports(spark, tables, model):
    by = defaultdict(list)
    for o in model.good.values():
        by[o["network"]].append(o)
    largest = []
    for net, ls in by.items():
        top = sorted(ls, key=lambda o: (-o["tx_count"], o["ledger_sequence"]))[:20]
        largest += [(net, i + 1, o["ledger_sequence"], o["tx_count"], len(o["payload"]), o["length"])
                    for i, o in enumerate(top)]
    assert rows(jobs.largest_ledgers(spark, tables), "network", "rank", "ledger_sequence", "tx_count",
                "xdr_byte_length", "compressed_bytes") == sorted(largest)

    daily = defaultdict(list)
    for o in model.good.values():
        daily[(o["network"], utc(o["close_epoch"]).date())].append(o)
    want = []
    for (net, day), ls in daily.items():
        mx = max(o["tx_count"] for o in ls)
        busiest = min(o["ledger_sequence"] for o in ls if o["tx_count"] == mx)
        want.append((net, day, len(ls), sum(o["tx_count"] for o in ls), sum(o["operation_count"] for o in ls),
                     mx, busiest))
    assert rows(jobs.daily_ledger_activity(spark, tables), "network", "day", "ledgers", "transactions",
                "operations", "max_tx", "busiest_seq") == sorted(want)

    prof = defaultdict(list)
    for o in model.good.values():
        prof[(o["network"], o["meta_version"], o["protocol_version"])].append(o)
    want = [(k[0], k[1], k[2], len(ls), min(o["ledger_sequence"] for o in ls), max(o["ledger_sequence"] for o in ls),
             sum(o["tx_count"] for o in ls), sum(o["operation_count"] for o in ls)) for k, ls in prof.items()]
    assert rows(jobs.protocol_version_profile(spark, tables), "network", "meta_version", "protocol_version",
                "ledgers", "min_seq", "max_seq", "transactions", "operations") == sorted(want)


def test_approximate_reports_within_bounds(spark, tables, model):
    by = model.good_by_network()
    for r in jobs.close_interval_quantiles(spark, tables).collect():
        ls = by[r.network]
        vals = sorted(ls[x]["close_epoch"] - ls[x - 1]["close_epoch"] for x in ls if x - 1 in ls)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
    seqs = defaultdict(set)
    for o in model.index.values():
        seqs[o["network"]].add(o["name_seq"])
    for r in jobs.approx_distinct_ledgers(spark, tables).collect():
        hashes = {o["ledger_hash"] for o in model.good.values() if o["network"] == r.network}
        assert abs(r.distinct_hashes - len(hashes)) <= 0.02 * len(hashes)
        assert abs(r.distinct_seqs - len(seqs[r.network])) <= 0.02 * len(seqs[r.network])


def test_source_reconcile(spark, tables, model):
    datasets = {r["dataset_id"]: r["network"] for r in pq.read_table(os.path.join(tables, "datasets.parquet")).to_pylist()}
    good = {n: set(ledgers) for n, ledgers in model.good_by_network().items()}
    got = jobs.source_reconcile(spark, tables).collect()
    ranges = {(r.dataset_id, r.ledger_start, r.ledger_end): r for r in jobs.upsert_lineage(spark, tables).collect()}
    committed = [r for r in got if r.dataset_id is not None]
    assert len(committed) == len(ranges)
    left = {n: set(s) for n, s in good.items()}
    for r in committed:
        network, lo, hi = datasets.get(r.dataset_id), r.ledger_start, r.ledger_end
        n = sum(lo <= s <= hi for s in good.get(network, ())) if network else None
        claimed = ranges[r.dataset_id, lo, hi].row_count
        assert (r.network, r.claimed_rows, r.archive_rows) == (network, claimed, n)
        assert r.verdict == ("unknown_dataset" if network is None else "match" if n == claimed else "differs")
        left[network] = {s for s in left.get(network, ()) if not lo <= s <= hi}
    runs = [(r.network, s) for r in got if r.dataset_id is None for s in range(r.ledger_start, r.ledger_end + 1)]
    assert sorted(runs) == sorted((n, s) for n, ledgers in left.items() for s in ledgers)
