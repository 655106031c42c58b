"""Executor-side inflation and decoding of archive objects.

One ``mapInArrow`` pass takes the stored object bytes, inflates zstd frames
and decodes the ledger record layout into typed columns. It is the only
place where payload bytes cross into Python; everything else about a ledger
is computed with built-in expressions afterwards.

Record layout (all big-endian), as found in the archives this library reads:

===========  =====  ================================================
offset       bytes  field
===========  =====  ================================================
0            4      meta_version (0, 1 or 2)
4            4      ledger sequence
8            4      protocol_version
12           8      close time, Unix seconds (signed)
20           8      total_coins (signed)
28           8      fee_pool (signed)
36           32     ledger_hash
68           32     previous_ledger_hash
100          32     tx_set_hash
132          4      transaction count n
136          12*n   per transaction: operation count, result-present
                    flag (0/1), result count
===========  =====  ================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

HEADER_BYTES = 136
TX_ENTRY_BYTES = 12
KNOWN_META_VERSIONS = (0, 1, 2)

# Error labels, in the order they are tested.
ERR_UNREADABLE = "unreadable"
ERR_BAD_FRAME = "bad_frame"
ERR_MALFORMED = "malformed"
ERR_BAD_VERSION = "bad_version"

INFLATED_FIELDS = [
    T.StructField("compressed", T.BooleanType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("inflate_error", T.StringType()),
]

DECODED_FIELDS = [
    T.StructField("meta_version", T.IntegerType()),
    T.StructField("ledger_sequence", T.LongType()),
    T.StructField("protocol_version", T.LongType()),
    T.StructField("close_epoch", T.LongType()),
    T.StructField("total_coins", T.LongType()),
    T.StructField("fee_pool", T.LongType()),
    T.StructField("ledger_hash", T.StringType()),
    T.StructField("previous_ledger_hash", T.StringType()),
    T.StructField("tx_set_hash", T.StringType()),
    T.StructField("tx_count_raw", T.LongType()),
    T.StructField("tx_ops", T.ArrayType(T.IntegerType())),
    T.StructField("tx_results", T.ArrayType(T.IntegerType())),
    T.StructField("error", T.StringType()),
]

_HEADER = struct.Struct(">IIIqqq32s32s32sI")


def inflate(path: str | None, content: bytes | None, dctx=None) -> tuple[bool, bytes | None, str | None]:
    """Whether an object is compressed, its inflated bytes and the error, if any."""
    compressed = path is not None and path.lower().endswith(".zst")
    if content is None:
        return compressed, None, ERR_UNREADABLE
    if not compressed:
        return compressed, content, None
    if len(content) == 0:
        return compressed, None, ERR_BAD_FRAME
    try:
        import zstandard
        dctx = dctx or zstandard.ZstdDecompressor()
        params = zstandard.get_frame_parameters(content)
        if params.content_size != zstandard.CONTENTSIZE_UNKNOWN:
            out = dctx.decompress(content)
        else:
            obj = dctx.decompressobj()
            out = obj.decompress(content)
            if not obj.eof:
                return compressed, None, ERR_BAD_FRAME
        return compressed, out, None
    except Exception:
        return compressed, None, ERR_BAD_FRAME


def _int_list_array(lists: list, masks: list | None) -> pa.Array:
    """Build ``list<int32>`` from per-row numpy arrays (None for a NULL list)."""
    offsets = np.zeros(len(lists) + 1, dtype=np.int32)
    parts, valid_parts = [], []
    for i, arr in enumerate(lists):
        n = 0 if arr is None else len(arr)
        offsets[i + 1] = offsets[i] + n
        if n:
            parts.append(arr)
            if masks is not None:
                valid_parts.append(masks[i])
    values = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, dtype=np.int32)
    if masks is not None and valid_parts:
        value_array = pa.array(values, mask=~np.concatenate(valid_parts))
    else:
        value_array = pa.array(values, type=pa.int32())
    null_rows = np.array([arr is None for arr in lists], dtype=bool)
    return pa.ListArray.from_arrays(pa.array(offsets), value_array, mask=pa.array(null_rows))


def _decode(payload: bytes):
    """Decode one inflated payload; returns a tuple of DECODED_FIELDS values."""
    size = len(payload)
    if size < HEADER_BYTES:
        return (None,) * 12 + (ERR_MALFORMED,)
    (meta, seq, proto, close, coins, fees, lh, ph, th, n) = _HEADER.unpack_from(payload, 0)
    if size != HEADER_BYTES + TX_ENTRY_BYTES * n:
        return (None,) * 12 + (ERR_MALFORMED,)
    if meta not in KNOWN_META_VERSIONS:
        return (meta, seq) + (None,) * 10 + (ERR_BAD_VERSION,)
    entries = np.frombuffer(payload, dtype=">u4", offset=HEADER_BYTES).reshape(n, 3)
    ops = entries[:, 0].astype(np.int64)
    flags = entries[:, 1] != 0
    results = entries[:, 2].astype(np.int64)
    return (meta, seq, proto, close, coins, fees, lh.hex(), ph.hex(), th.hex(), n,
            ops, (results, flags), None)


def _arrow_batches(batches: Iterator[pa.RecordBatch], path_col: str, content_col: str,
                   decode: bool, keep_payload: bool, out_schema: pa.Schema):
    import zstandard
    dctx = zstandard.ZstdDecompressor()
    for batch in batches:
        paths = batch.column(batch.schema.get_field_index(path_col)).to_pylist()
        contents = batch.column(batch.schema.get_field_index(content_col)).to_pylist()
        inflated = [inflate(p, c, dctx) for p, c in zip(paths, contents)]
        columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)
                   if name != content_col}
        columns["compressed"] = pa.array([x[0] for x in inflated], type=pa.bool_())
        payloads = [x[1] for x in inflated]
        columns["payload"] = pa.array(payloads if keep_payload else [None] * len(payloads),
                                      type=pa.binary())
        columns["inflate_error"] = pa.array([x[2] for x in inflated], type=pa.string())
        if decode:
            rows = [(None,) * 12 + (err,) if err is not None else _decode(pl)
                    for (_, pl, err) in inflated]
            cols = list(zip(*rows)) if rows else [[] for _ in range(13)]
            columns["meta_version"] = pa.array(cols[0], type=pa.int32())
            for j, name in enumerate(["ledger_sequence", "protocol_version", "close_epoch",
                                      "total_coins", "fee_pool"], start=1):
                columns[name] = pa.array(cols[j], type=pa.int64())
            for j, name in enumerate(["ledger_hash", "previous_ledger_hash", "tx_set_hash"], start=6):
                columns[name] = pa.array(cols[j], type=pa.string())
            columns["tx_count_raw"] = pa.array(cols[9], type=pa.int64())
            columns["tx_ops"] = _int_list_array(list(cols[10]), None)
            res = list(cols[11])
            columns["tx_results"] = _int_list_array(
                [None if r is None else r[0] for r in res],
                [None if r is None else r[1] for r in res])
            columns["error"] = pa.array(cols[12], type=pa.string())
        yield pa.RecordBatch.from_arrays([columns[f.name] for f in out_schema], schema=out_schema)


def inflate_and_decode(df: DataFrame, path_col: str = "path", content_col: str = "content",
                       decode: bool = True, keep_payload: bool = True) -> DataFrame:
    """Replace ``content_col`` by the inflated payload and decoded fields.

    Adds ``compressed``, ``payload`` (NULL unless ``keep_payload``),
    ``inflate_error`` and, when ``decode``, the fields of DECODED_FIELDS.
    ``error`` holds the first failure: the inflate error, ``malformed`` or
    ``bad_version``. Select only the columns you need before calling: the
    Python stage sees every input column.
    """
    base = [f for f in df.schema.fields if f.name != content_col]
    fields = base + INFLATED_FIELDS + (DECODED_FIELDS if decode else [])
    schema = T.StructType(fields)
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        return _arrow_batches(batches, path_col, content_col, decode, keep_payload, arrow_schema)

    return df.mapInArrow(run, schema)
