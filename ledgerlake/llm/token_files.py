"""Token ids of documents, stored as Huffman-coded blocks.

A token file set is a folder with two Parquet tables:

* ``codes``: id, bits. The canonical Huffman code of all ids, from their counts in
  the whole collection; sorted by bits and id, codes count up.
* ``blocks``: one row per document, in ascending doc_id order within each range
  ``part`` (ranges ascend too): doc_id, part, start (ids before it in its range),
  n_tokens, payload (its codes, first bit first, from a byte's start) and checkpoints
  (the bits that each run of CHECKPOINT ids takes, as 16-bit numbers).

A block is decoded on its own, and a long one from any checkpoint. The decoder looks
the next bits up in one table and moves all runs of many blocks forward together.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlake.llm.words import slices
from ledgerlake.session import ship_package
from ledgerlake.staging import staged

CHECKPOINT = 128
CODE_BITS = 16
BLOCKS = "doc_id long, part int, n_tokens long, payload binary, checkpoints binary"
# How byte-level BPE splits a text before merging: each piece is encoded by itself.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that some version of Unicode does not know yet: libraries disagree on which are letters.
RARE = re.compile("[%s\U00010000-\U0010FFFF]" % "".join(chr(c) for c in range(1 << 16) if unicodedata.category(chr(c)) == "Cn"))
KNOWN_PIECES = 800_000


class Pieces(dict):
    """The ids of each piece of text, asked of a byte-level model when first met."""

    def __init__(self, tokenizer, dtype: np.dtype):
        # The model sees each byte as one letter; these characters have every byte that UTF-8 uses.
        some = map(chr, (*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x40000), 0x100000))
        self.letters = {byte: letter for c in some
                        for byte, letter in zip(c.encode(), "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)))}
        self.model, self.code = tokenizer.model, "H" if dtype.itemsize == 2 else "I"

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = self[piece] = array(self.code, [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library, given as JSON.

    The model of a byte-level BPE tokenizer is asked once for each distinct piece;
    texts with added tokens or rare characters, and other tokenizers, take whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (not parts.get("normalizer") and not split.get("add_prefix_space", True)
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True))
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        self.pieces = Pieces(self.tokenizer, self.dtype) if self.by_piece else {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self.by_piece or RARE.search(text) or any(t in text for t in self.added):
            return self.whole(text)
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def token_ids(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian, as wide as the vocabulary needs) of each whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for low, high in slices(batch["text"]):
                ids = pa.array([encoder(t or "") + end for t in batch["text"][low:high].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Bits of each symbol in the best prefix code of at most ``limit`` bits (package-merge)."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    leaves, packages, levels = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        merged = merged[order][:len(merged) // 2 * 2]
        packages = merged.reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counting up in the order of length, then symbol."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    # Written as fractions of the longest code, each starts where the last one ends.
    longest = int(lengths.max(initial=0))
    steps = 1 << (longest - lengths[used])
    codes = np.zeros(len(lengths), np.int64)
    codes[used] = (np.cumsum(steps) - steps) >> (longest - lengths[used])
    return codes


def pack(ids: np.ndarray, first: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the ids ``first[i]:first[i + 1]`` for each block i: all bytes, where
    each block starts in them, and the bits of each run of CHECKPOINT ids."""
    size = lengths[ids]
    bits = np.r_[0, np.cumsum(size)]
    counts = np.diff(first)
    starts = np.r_[0, np.cumsum(-(-(bits[first[1:]] - bits[first[:-1]]) // 8))]
    at = bits[:-1] + np.repeat(8 * starts[:-1] - bits[first[:-1]], counts)
    words = np.zeros(starts[-1] // 4 + 3, np.uint64)
    if len(ids):
        # Each code lies within 64 bits from the 32-bit word that it starts in.
        value = codes[ids].astype(np.uint64) << (64 - size - (at & 31)).astype(np.uint64)
        new = np.flatnonzero(np.r_[True, np.diff(at >> 5) > 0])
        word = at[new] >> 5
        words[word] += np.add.reduceat(value >> np.uint64(32), new)
        words[word + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), new)
    ends = _run_starts(first, counts)
    return words.astype(">u4").view(np.uint8)[:starts[-1]], starts, np.diff(np.r_[bits[ends], bits[-1]]).astype("<u2")


def _run_starts(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each run of CHECKPOINT ids starts; a block's last run may be shorter."""
    runs = -(-counts // CHECKPOINT)
    inside = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(first[:-1], runs) + inside * CHECKPOINT


def decode_table(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every value of the next bits: the id that they start with and its length."""
    longest = int(lengths.max(initial=1))
    table = np.zeros(1 << longest, np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(codes[used] << (longest - lengths[used]))]
    table[:int((1 << (longest - lengths[used])).sum())] = np.repeat(used << 8 | lengths[used], 1 << (longest - lengths[used]))
    return table


def unpack(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, runs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of all blocks, one after the other: the reverse of ``pack``."""
    longest = len(table).bit_length() - 1
    n_runs = -(-counts // CHECKPOINT)
    bits = np.cumsum(runs.astype(np.int64)) - runs
    first_run = np.cumsum(n_runs) - n_runs
    at = bits + np.repeat(8 * starts[:len(counts)] - np.r_[bits, 0][first_run], n_runs)
    padded = np.concatenate([data, np.zeros(CHECKPOINT * 4 + 8, np.uint8)]).astype(np.uint32)
    ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    out = np.empty((CHECKPOINT, len(at)), np.int64)
    for step in range(CHECKPOINT):
        entry = table[ahead[np.minimum(at >> 3, len(ahead) - 1)] >> (32 - longest - (at & 7)) & (1 << longest) - 1]
        out[step] = entry >> 8
        at = at + (entry & 255)
    size = np.full(len(at), CHECKPOINT)
    last = (first_run + n_runs - 1)[counts > 0]
    size[last] = (counts[counts > 0] - 1) % CHECKPOINT + 1
    return out.T[np.arange(CHECKPOINT) < size[:, None]]


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and where each value starts in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into a token file set at ``path``.

    ``tokenizer`` is a JSON file of the tokenizers library; ``end_id`` closes every
    document. Null and empty texts hold the end id alone. Rows that share a doc_id
    stay separate, and a null doc_id comes first. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    encoded = staged(token_ids(docs, definition, end_id), "token-ids")
    symbols = max(_encoder(definition).tokenizer.get_vocab_size(), end_id + 1)
    dtype = _encoder(definition).dtype

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(symbols, np.int64)
        for batch in batches:
            for low, high in slices(batch["ids"]):
                total += np.bincount(_flat(batch["ids"][low:high])[0].view(dtype), minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(symbols, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    (spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1)
     .write.parquet(f"{path}/codes"))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = encoded.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    bounds = np.unique(np.array(bounds, np.float64))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["ids"]):
                data, first = _flat(batch["ids"][low:high])
                first = first // dtype.itemsize
                payload, starts, runs = pack(data.view(dtype), first, codes, lengths)
                ids = batch["doc_id"][low:high]
                part = np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy().astype(np.float64), "left")
                run_starts = np.r_[0, np.cumsum(-(-np.diff(first) // CHECKPOINT))]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(part, pa.int32()), pa.array(np.diff(first)), _binary(payload, starts), _binary(runs, 2 * run_starts)],
                    ["doc_id", "part", "n_tokens", "payload", "checkpoints"])

    before = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "payload").rowsBetween(Window.unboundedPreceding, -1)
    (encoded.mapInArrow(compress, BLOCKS).withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .withColumn("part", F.lpad(F.col("part").cast("string"), 6, "0"))  # folders in the order of doc_id
     .write.option("compression", "none").partitionBy("part").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, value: Callable[[np.ndarray], object] | None = None,
                     kind: str = "array<int>") -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of every document.

    ``value`` makes something of type ``kind`` of a document's ids in place of the ids.
    """
    ship_package(spark)
    table = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in table), default=0) + 1, np.int64)
    for row in table:
        lengths[row["id"]] = row["bits"]
    lookup = decode_table(canonical_codes(lengths), lengths)
    blocks = spark.read.schema(BLOCKS + ", start long").parquet(f"{path}/blocks")
    # One row for each range, of which there are as many as the writer had partitions.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    offset, total = {}, 0
    for row in sizes:
        offset[row["part"]], total = total, total + row["n"]
    schema = StructType.fromDDL(f"doc_id long, start long, n_tokens long, tokens {kind}")
    tokens_type = to_arrow_type(schema["tokens"].dataType)
    make = value or (lambda ids: ids.tolist())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["payload"]):
                some = batch.slice(low, high - low)
                data, starts = _flat(some["payload"])
                counts = some["n_tokens"].to_numpy()
                ids = unpack(data, starts, counts, _flat(some["checkpoints"])[0].view("<u2"), lookup)
                first = np.r_[0, np.cumsum(counts)]
                start = some["start"].to_numpy() + np.array([offset[p] for p in some["part"].to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(start), some["n_tokens"],
                     pa.array([make(ids[a:b]) for a, b in zip(first, first[1:])], tokens_type)],
                    ["doc_id", "start", "n_tokens", "tokens"])

    return blocks.select("doc_id", "part", "start", "n_tokens", "payload", "checkpoints").mapInArrow(decode, schema)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
