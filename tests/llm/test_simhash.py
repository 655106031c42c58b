import random
import re
import time

import numpy as np
import xxhash

from ledgerlake.llm import simhash
from ledgerlake.llm.components import connected_components
from tests.llm.texts import documents, odd_documents, prose


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)) if hashes else 0


def slow_components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    long = prose(rng, 400).split(" ")
    rows = odd_documents()[:-2]
    for i in range(40):  # a chain of ever more edited copies
        long[rng.randrange(len(long))] = f"new{i}"
        rows.append((1000 + i, " ".join(long), "a", "en"))
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = slow_components(ids, linked)
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in ids}
    assert len(set(want.values())) < len(ids) - 10

    kept = simhash.without_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_missing_and_no_rows(spark):
    rows = [(None, "a b c d e", "s", "en"), (7, "a b c d e", "s", "en"), (7, "a b c d e", "s", "en"), (None, "other words entirely", "s", "en")]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in got) == ["(7, 7)", "(7, 7)", "(None, 7)", "(None, None)"]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def random_clusters(rng, clusters, size, most):
    out = []
    for _ in range(clusters):
        center = rng.getrandbits(64)
        out += [center ^ sum(1 << k for k in set(rng.choices(range(64), k=rng.randrange(most)))) for _ in range(size)]
    return np.array(out, np.uint64)


def test_bit_sliced_distances():
    bits = random_clusters(random.Random(6), 20, 20, 9)
    seekers = bits[:7]
    for radius in (1, 2, 3, 4):
        got = simhash.within(simhash.planes(bits), radius, seekers)
        for row, seeker in zip(got, seekers):
            want = np.bitwise_count(bits ^ seeker) <= radius
            assert (simhash._set_bits(row, len(bits)) == want).all()


def test_large_and_small_buckets_join_the_same_groups():
    for size, clusters in ((3, 9), (60, 4)):
        bits = np.unique(random_clusters(random.Random(7), clusters, size, 5))
        far = [(a, b) for a in range(len(bits)) for b in range(a) if int(bits[a] ^ bits[b]).bit_count() <= 4]
        want = slow_components(range(len(bits)), far)
        large = list(zip(*simhash.links_of_large(bits, 4)))
        assert slow_components(range(len(bits)), large) == want and len(large) == len(bits) - len(set(want.values()))
        if len(bits) <= simhash.SMALL_BUCKET:
            small = zip(*simhash.links_of_small(bits, np.full(len(bits), len(bits)), 4))
            assert slow_components(range(len(bits)), small) == want


def test_two_blocks_are_linked_across():
    bits = np.unique(random_clusters(random.Random(17), 300, 4, 5))
    second = np.array([random.Random(int(b)).random() < 0.5 for b in bits])
    far = [(a, b) for a in range(len(bits)) for b in range(a) if second[a] != second[b] and int(bits[a] ^ bits[b]).bit_count() <= 4]
    assert slow_components(range(len(bits)), list(zip(*simhash.links_of_large(bits, 4, second)))) == slow_components(range(len(bits)), far)


def test_large_buckets_take_little_time():
    rng = np.random.default_rng(1)
    unrelated = rng.integers(0, 1 << 62, 8000, np.uint64)
    copies = np.unique(unrelated[0] ^ (np.uint64(1) << rng.integers(0, 64, (8000, 3), np.uint64)).sum(1, np.uint64))
    for bits, groups in ((unrelated, 8000), (copies, 1)):
        start = time.perf_counter()
        a, _ = simhash.links_of_large(bits, 4)
        assert len(a) == len(bits) - groups and time.perf_counter() - start < 5


def test_buckets_cut_into_blocks_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(18)
    long = prose(rng, 300).split(" ")
    rows = []
    for i in range(150):
        long[rng.randrange(len(long))] = f"new{i}"
        rows.append((i, " ".join(long), "a", "en"))
    groups = lambda: {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    whole = groups()
    monkeypatch.setattr(simhash, "BLOCK", 10)
    assert groups() == whole and 1 < len({c for _, c in whole}) < 100


def test_every_close_pair_shares_a_bucket():
    rng = random.Random(8)
    for _ in range(300):
        apart = sum(1 << k for k in rng.sample(range(64), 4))
        parts = [not apart >> at & (1 << width) - 1 for at, width in simhash.PARTS]
        assert sum(parts) >= 2
    assert sum(width for _, width in simhash.PARTS) == 64


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(139, 500), (7, 7), (900, 901), (901, 900)]
    rng.shuffle(edges)
    nodes = {n for e in edges for n in e}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = slow_components(nodes, edges)
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if n != c}
