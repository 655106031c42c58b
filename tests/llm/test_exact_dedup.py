import hashlib
import random
import re

from ledgerlake.llm import exact_dedup
from tests.llm.texts import documents, odd_documents


def test_keeps_the_longest_then_smallest_id(spark):
    rows = odd_documents()
    groups = {}
    for doc_id, text, *_ in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(plain, []).append((-len(text or ""), doc_id))
    want = sorted((d, min(g)[1], len(g), (n, d) == min(g), hashlib.sha256(p.encode()).hexdigest()) for p, g in groups.items() for n, d in g)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(documents(spark)).collect())) == want


def test_no_rows(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).collect() == []


def test_rows_without_id_stay_last(spark):
    got = exact_dedup.exact_duplicates(documents(spark, [(None, "a b", "s", "en"), (5, "a b", "s", "en")])).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in got} == {(None, 5, False), (5, 5, True)}


def test_filter_never_misses_and_forgets_deleted_keys():
    rng = random.Random(1)
    keys = [rng.getrandbits(64) for _ in range(3000)]
    filled = exact_dedup.CuckooFilter(1024)
    assert all(filled.insert(k) for k in keys)
    assert all(k in filled for k in keys)
    for key in keys[:1500]:
        filled.delete(key)
    assert all(k in filled for k in keys[1500:])
    assert sum(k in filled for k in keys[:1500]) < 15


def test_full_filter_reports_overflow_and_bucket_grows():
    rng = random.Random(2)
    small = exact_dedup.CuckooFilter(16)
    assert not all(small.insert(rng.getrandbits(64)) for _ in range(100))
    live = exact_dedup.LiveDigests()
    digests = [rng.randbytes(32) for _ in range(2000)]
    for i, digest in enumerate(digests * 2):
        live.insert(digest, i, 1, 1)
    assert len(live.entries) == 2000 and {e[2] for e in live.entries.values()} == {2}
    assert live.filter.mask + 1 >= 512


def test_index_deletes_before_it_inserts(spark):
    rows = exact_dedup.digests(documents(spark, [(1, "one", "s", "en"), (2, "two", "s", "en"), (3, "one", "s", "en")]))
    index = exact_dedup.update_index(rows)
    assert index.count() == 2
    gone = rows.where("doc_id = 1").select("digest")
    assert [r.keep_id for r in exact_dedup.update_index(index=index, deleted=gone).collect()] == [2]
    again = exact_dedup.update_index(rows.where("doc_id = 3"), index, gone).collect()
    assert sorted((r.keep_id, r.copies) for r in again) == [(2, 1), (3, 1)]
