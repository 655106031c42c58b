"""Reports and re-linked chains against plain-Python models of the same tables."""

import hashlib
import json
from collections import Counter, defaultdict

from ledgerlake import jobs
from ledgerlake.tables import Tables


def test_integrity_report(spark, medium):
    listed, paths = Counter(), defaultdict(set)
    key = lambda path: (path.split("/")[5], path.split("/")[-2])
    for (path,) in Tables(spark, medium).ledger_files.select("path").collect():
        listed[key(path)] += 1
        paths[key(path)].add(path)
    indexed, rejected, mismatched, good = defaultdict(set), Counter(), Counter(), defaultdict(dict)
    for r in jobs.archive_index(spark, medium).collect():
        indexed[r.network, r.range_dir].add(r.seq)
    for r in jobs.archive_quarantine(spark, medium).collect():
        rejected[key(r.path)] += 1
    for r in jobs.sequence_mismatches(spark, medium).collect():
        mismatched[key(r.path)] += 1
    for r in jobs.decode_ledgers(spark, medium).collect():
        if r.error is None and r.ledger_sequence == r.name_seq:
            good[key(r.path)][r.name_seq] = (r.ledger_hash, r.previous_ledger_hash)
    hashes = {(d[0], s): h for d, ledgers in good.items() for s, (h, _) in ledgers.items()}
    want = {}
    for d in listed:
        broken = sum(hashes.get((d[0], s - 1), before) != before for s, (_, before) in good[d].items())
        span = max(indexed[d]) - min(indexed[d]) + 1 if indexed[d] else 0
        want[d] = (listed[d], len(paths[d]), len(indexed[d]), len(good[d]), rejected[d], mismatched[d], span - len(good[d]), broken)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.archive_integrity_report(spark, medium).collect()} == want


def test_build_time_quantiles(spark, medium):
    seconds = defaultdict(list)
    for r in Tables(spark, medium).run_log.collect():
        if r.build_seconds is not None:
            seconds[r.network, r.era_id].append(r.build_seconds)
    for r in jobs.build_time_quantiles(spark, medium).collect():
        own = sorted(seconds[r.network, r.era_id])
        values = [v for v in r if isinstance(v, float)]
        assert len(values) == 2
        for value, share in zip(values, (0.5, 0.95)):
            rank = share * len(own)
            assert own[max(0, int(rank) - 2)] <= value <= own[min(len(own) - 1, int(rank) + 1)]


def test_chains_are_linked_from_scratch(spark, medium):
    bodies = {}
    for path, body in Tables(spark, medium).audit_files.select("path", "body").collect():
        bodies[path] = max(body, bodies.get(path, ""))
    chains = defaultdict(list)
    for path, body in bodies.items():
        try:
            event = json.loads(body)
        except ValueError:
            continue
        part = event["partition"]
        chains[path.split("/")[-2], part["network"], part["era_id"], part["version_label"]].append((part["ledger_start"], path, event))
    want = {}
    for events in chains.values():
        head = ""
        for _, path, event in sorted(events, key=lambda e: e[:2]):
            event["chain"] = {"prev_event_hash": head, "event_hash": ""}
            text = json.dumps(event, separators=(",", ":"), ensure_ascii=False)
            for sign in "<>&":
                text = text.replace(sign, f"\\u{ord(sign):04x}")
            before, head = head, "sha256:" + hashlib.sha256(text.encode()).hexdigest()
            want[path] = (before, head)
    got = {r.path: (r.new_prev_hash, r.new_event_hash) for r in jobs.audit_chain(spark, medium).collect()}
    assert got == want
