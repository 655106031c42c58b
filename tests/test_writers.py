"""Several writers on one output root: who gets which ledger, stops, restarts and races."""

import json
import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import audit, claims
from ledgerlake.plans import repair, writers
from ledgerlake.sources import shared_log
from ledgerlake.sources.filesystem import create_once
from tests.test_publish_cases import ledger, new_root, tables

TIME = "2030-01-01T00:00:00Z"


def test_every_ledger_goes_to_the_request_submitted_first(spark):
    rng = random.Random(8)
    requests = []
    for i in range(80):
        start = rng.randrange(400)
        requests.append((f"r{i:02}", rng.choice("ab"), f"2030-01-01 00:00:{rng.randrange(9):02}", start, start + rng.randrange(-5, 90), rng.choice([1, 7, 30, 500])))
    requests += [("z1", "c", "2030-01-01 00:00:01", 0, 2**32 - 1, 2**31), ("z2", "c", "2030-01-01 00:00:00", 5, 5, 3)]
    taken = [("a", 50, 70), ("a", 60, 80), ("b", 0, 9), ("b", 9, 0), ("unasked", 0, 999)]
    owner = {}
    for dataset in "ab":
        for x in range(600):
            asking = [(at, by) for by, d, at, a, b, _ in requests if d == dataset and a <= x <= b]
            if asking and not any(d == dataset and a <= x <= b for d, a, b in taken):
                owner[dataset, x] = min(asking)[1]
    df = spark.createDataFrame(requests, "request_id string, dataset_id string, at string, ledger_start long, ledger_end long, partition_size long")
    got = claims.divide(df.withColumn("submitted_at", F.to_timestamp("at")), spark.createDataFrame(taken, "dataset_id string, ledger_start long, ledger_end long")).collect()
    of = {r[0]: r for r in requests}
    assert {(r.ledger_start, r.ledger_end) for r in got if r.request_id == "z1"} == {(0, 4), (6, 2**31 - 1), (2**31, 2**32 - 1)}
    small = [r for r in got if r.request_id[0] == "r"]
    held = Counter((of[r.request_id][1], x, r.request_id) for r in small for x in range(r.ledger_start, r.ledger_end + 1))
    assert held == Counter((d, x, by) for (d, x), by in owner.items())
    steps = set()
    for r in small:  # no piece crosses a step of its request, and none could be joined to the next
        _, dataset, _, start, _, size = of[r.request_id]
        assert (r.ledger_start - start) // size == (r.ledger_end - start) // size
        steps.add((r.request_id, r.ledger_end + 1, (r.ledger_end - start) // size))
    assert not any((r.request_id, r.ledger_start, (r.ledger_start - of[r.request_id][3]) // of[r.request_id][5]) in steps for r in small)


def test_one_of_many_creates_a_file(spark):
    path = f"{new_root()}/log/1"
    with ThreadPoolExecutor(16) as pool:
        made = list(pool.map(lambda i: create_once(spark, path, str(i)), range(16)))
    assert sum(made) == 1 and open(path).read() == str(made.index(True)) and os.listdir(os.path.dirname(path)) == ["1"]


def test_entries_of_many_writers_build_on_each_other(spark):
    root = f"{new_root()}/log"
    add = lambda i: shared_log.append(spark, root, "n long", lambda known: known.agg((F.count(F.lit(1))).alias("n")))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(6)))
    assert sorted(r.n for r in shared_log.read(spark, root, "n long").collect()) == list(range(6))
    shared_log.append(spark, root, "n long", lambda known: known.where("false"))
    assert sum(name.isdigit() for name in os.listdir(root)) == 6 == sum(name.startswith("entry") for name in os.listdir(root))


def asked(spark, small, rows, ledgers):
    """Tables with these made-up requests: id, writer, seconds, start, end and size."""
    t = tables(spark, small, ledgers)
    requests = spark.createDataFrame([(i, w, f"2030-01-01 00:00:{s:02}", a, b, size) for i, w, s, a, b, size in rows],
                                     "request_id string, writer_id string, at string, ledger_start long, ledger_end long, partition_size long")
    t._cache["copy_requests"] = requests.select(
        "request_id", "writer_id", F.lit("fjord").alias("network"), F.lit("thaw").alias("era_id"), F.lit("r3").alias("version_label"),
        "ledger_start", "ledger_end", "partition_size", F.lit(False).alias("allow_overwrite"), F.to_timestamp("at").alias("submitted_at"))
    return t


def test_a_stopped_writer_goes_on_and_no_ledger_is_committed_twice(spark, small, monkeypatch):
    rows = [("r1", "ann", 1, 1, 20, 10), ("r2", "ben", 0, 8, 0, 6), ("r3", "cat", 2, 1, 30, 30), ("r4", "cat", 3, 9, 2, 5), ("r5", "dan", 3, 8, 9, 5)]
    # Ledger 16 is missing, and the archive ends at 29.
    t, root = asked(spark, small, rows, [ledger(s) for s in range(1, 30) if s != 16]), new_root()
    commit, stopped = writers.commit, []

    def stop_once(spark, root, files):
        if files.where("ledger_start = 1").count() and not stopped:
            stopped.append(True)
            raise RuntimeError("stopped for the test")
        commit(spark, root, files)

    monkeypatch.setattr(writers, "commit", stop_once)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        writers.publish_together(spark, t, root, TIME)
    pieces = lambda: {(r.request_id, r.ledger_start, r.ledger_end, r.status) for r in writers.outcomes(spark, root).collect()}
    others = {("r2", 8, 13, "published"), ("r2", 14, 19, "incomplete"), ("r2", 20, 25, "published"), ("r2", 26, 29, "published"),
              ("r3", None, None, "covered"), ("r4", None, None, "rejected"), ("r5", None, None, "covered")}
    assert pieces() == others | {("r1", 1, 7, "incomplete")}

    done = writers.publish_together(spark, t, root, TIME)
    assert pieces() == others | {("r1", 1, 7, "published")}
    held = Counter()
    for r in done.where("status = 'published'").collect():
        held.update(x.ledger_sequence for x in spark.read.parquet(f"{root}/{r.data_key}").select("ledger_sequence").collect())
        manifest = json.load(open(f"{root}/{r.data_key.partition('/attempt=')[0]}/_manifest.json"))
        assert r.data_key.endswith(manifest["tables"]["ledgers_lcm_raw"]["file"]) and manifest["partition"]["start"] == r.ledger_start
    assert held == Counter(dict.fromkeys([*range(1, 14), *range(20, 30)], 1))
    known = repair.with_repairs(spark, t, root)
    assert known.lineage_writes.count() == known.manifests.count() == known.audit_files.count() == 4
    assert audit.audit_verify(known.audit_files).count() == 0

    files = sorted(os.listdir(f"{root}/commits"))
    writers.publish_together(spark, t, root, TIME)
    assert sorted(os.listdir(f"{root}/commits")) == files and repair.with_repairs(spark, t, root).lineage_writes.count() == 4


def test_two_runs_of_one_writer_commit_a_range_once(spark, small):
    t, root = asked(spark, small, [("r1", "ann", 1, 1, 10, 5)], [ledger(s) for s in range(1, 11)]), new_root()
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda _: writers.publish_claims(spark, t, root, "ann", TIME), range(2)))
    assert sorted((r.ledger_start, r.ledger_end) for r in shared_log.read(spark, f"{root}/commits", writers.COMMITS).collect()) == [(1, 5), (6, 10)]


def test_no_requests(spark, small):
    assert writers.publish_together(spark, asked(spark, small, [], [ledger(1)]), new_root(), TIME).count() == 0


def test_the_listing_is_read_once_for_all_writers(spark, small):
    rows = [(f"r{i}", f"writer {i}", i, 5 * i + 1, 5 * i + 5, 5) for i in range(4)]
    t = asked(spark, small, rows, [ledger(s) for s in range(1, 21)])
    read, listing = spark.sparkContext.accumulator(0), t.ledger_files

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    t._cache["ledger_files"] = listing.mapInArrow(counted, listing.schema)
    assert [r.status for r in writers.publish_together(spark, t, new_root(), TIME).collect()] == ["published"] * 4
    assert read.value == 2 * listing.count()  # once for the highest sequences, once for the files
