"""Committed ranges against the archived ledgers, counted one by one."""

import random

from ledgerlake.operators import catalog


def test_ranges_and_unpublished_runs(spark):
    rng = random.Random(7)
    networks = {"d1": "a", "d2": "a", "d3": "b"}
    good = [(n, s) for n in "abc" for s in range(1, 400) if rng.random() < 0.9]
    ranges = {(rng.choice(["d1", "d2", "d3", "gone"]), start, start + rng.randrange(-2, 30)) for start in (rng.randrange(350) for _ in range(25))}
    held = {(networks.get(d), s) for d, lo, hi in ranges for s in range(lo, hi + 1)}
    want, run = set(), []
    for d, lo, hi in ranges:
        n = sum((networks.get(d), s) in set(good) for s in range(lo, hi + 1))
        claimed = n if lo % 2 else n + 1
        want.add((networks.get(d), d, lo, hi, claimed, *((n, "match" if claimed == n else "differs") if d in networks else (None, "unknown_dataset"))))
    for network, s in [*sorted(set(good) - held), (None, 0)]:
        if run and run[-1] != (network, s - 1):
            want.add((run[0][0], None, run[0][1], run[-1][1], 0, len(run), "unpublished"))
            run = []
        run.append((network, s))

    lineage = spark.createDataFrame([w[1:5] for w in want if w[1]], "dataset_id string, ledger_start long, ledger_end long, row_count long")
    datasets = spark.createDataFrame(list(networks.items()), "dataset_id string, network string")
    ledgers = spark.createDataFrame(good + good[:50], "network string, seq long")
    rows = lambda *tables: sorted((tuple(r) for r in catalog.source_reconcile(*tables).collect()), key=repr)
    assert rows(lineage, datasets, ledgers) == sorted(want, key=repr)
    assert rows(lineage.limit(0), datasets, ledgers.limit(0)) == []
    assert {r[-1] for r in rows(lineage.limit(0), datasets, ledgers)} == {"unpublished"}


def test_walks_through_long_chains_and_cycles(spark):
    # Made-up chains: 70 ranges in a row, a cycle that is entered midway, a link to nowhere and a single range.
    links = [("long", i, f"s{i}", f"s{i - 1}" if i else "") for i in range(70)]
    links += [("cycle", i, f"s{i}", f"s{i - 1}" if i else "s5") for i in range(9)] + [("lost", 1, "x", "nowhere"), ("one", 1, "x", None), ("self", 1, "x", "x")]
    lineage = spark.createDataFrame([(d, i * 10, i * 10 + 9, c, p, i) for d, i, c, p in links],
                                    "dataset_id string, ledger_start long, ledger_end long, checksum string, prev_hash string, created_at long")
    got = sorted((r.dataset_id, r.depth, r.ledger_start // 10, r.stop_reason) for r in catalog.lineage_chain_walk(lineage).collect())
    want = [("long", d, 70 - d, "root" if d == 70 else None) for d in range(1, 71)]
    want += [("cycle", d, 9 - d, "cycle" if d == 9 else None) for d in range(1, 10)]
    want += [("lost", 1, 1, "dangling"), ("one", 1, 1, "root"), ("self", 1, 1, "cycle")]
    assert got == sorted(want)
