import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import token_files as tf
from ledgerlake.session import new_run_dir
from tests.llm.texts import documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tf.default_tokenizer())


def written(spark, docs):
    path = new_run_dir(spark, "test-tokens")
    tf.write_token_files(docs, path, tf.default_tokenizer(), 2)
    return path


def test_files_hold_the_librarys_ids_in_order(spark, tokenizer):
    rows = odd_documents()
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    path = written(spark, documents(spark, rows).repartition(7))
    got = tf.read_token_files(spark, path).orderBy("doc_id", "start").collect()
    assert [tuple(r) for r in got] == want
    digests = tf.read_token_files(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long").collect()
    assert {r.start: r.tokens for r in digests} == {w[1]: zlib.crc32(np.array(w[3], "<u4").tobytes()) for w in want}


def test_no_documents(spark):
    assert tf.read_token_files(spark, written(spark, documents(spark, []))).count() == 0


def test_splits_like_the_tokenizer(tokenizer):
    rng = random.Random(4)
    with open(tf.default_tokenizer(), encoding="utf-8") as file:
        encode = tf.Encoder(file.read())
    some = [chr(c) for c in (*range(1, 0x250), *range(0x370, 0x600), *range(0x2000, 0x20A0), 0x3000, 0xA7CE, 0xFEFF, 0x1F600, 0x11DE0)] + [" "] * 300 + ["'s", "'ll"] * 30
    for _ in range(2000):
        text = "".join(rng.choices(some, k=rng.randrange(1, 60)))
        assert encode(text) == encode.whole(text)


def test_codes_are_optimal_and_limited():
    rng = np.random.default_rng(0)
    for counts, limit in ((rng.integers(0, 50, 40), 16), (2 ** np.arange(30), 16), (np.ones(5, np.int64), 3), (np.array([0, 7]), 16)):
        lengths = tf.code_lengths(counts, limit)
        assert ((lengths > 0) == (counts > 0)).all() and lengths.max() <= limit
        assert sum(2.0 ** -lengths[counts > 0]) <= 1
    import heapq
    heap = [int(c) for c in rng.integers(1, 1000, 200)]
    lengths, total = tf.code_lengths(np.array(heap)), 0
    cost = int((lengths * np.array(heap)).sum())
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    assert cost == total


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for sizes in ([0, 1, 127, 128, 129, 0, 1000, 0], [5], [0]):
        ids = np.minimum(rng.geometric(0.01, sum(sizes)), 999).astype(np.uint16)
        lengths = tf.code_lengths(np.bincount(ids, minlength=1000))
        codes, first = tf.canonical_codes(lengths), np.r_[0, np.cumsum(sizes)]
        data, starts, runs = tf.pack(ids, first, codes, lengths)
        assert (tf.unpack(data, starts, np.array(sizes), runs, tf.decode_table(codes, lengths)) == ids).all()
