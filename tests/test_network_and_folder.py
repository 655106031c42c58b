"""Archives in the network's own format, and folders of archive files."""

import hashlib
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from ledgerlake.operators.network import account_origins


@pytest.fixture(scope="module")
def records(medium):
    """(network, sequence in the name, inflated bytes) of every file that inflates."""
    out = {}
    for row in pq.read_table(os.path.join(medium, "network_files.parquet")).to_pylist():
        if row["content"] and row["path"].endswith(".xdr.zst"):
            try:
                data = zstandard.ZstdDecompressor().decompressobj().decompress(row["content"])
            except zstandard.ZstdError:
                continue
            out[row["path"]] = (row["path"].split("/")[-4], int(row["path"].split("--")[-1].split(".")[0]), data)
    return list(out.values())


def test_origins_of_accounts(spark):
    # Made-up openings: a chain of 40, an account that funds many, reopened accounts, one that names itself.
    rng = random.Random(3)
    pairs = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("c3", f"m{i}") for i in range(60)] + [("self", "self"), ("self", "x")]
    pairs += [(f"r{rng.randrange(12)}", f"r{rng.randrange(12)}") for _ in range(80)]
    payments, want, latest = [], [], {}
    for i, (funder, account) in enumerate(pairs):
        place = (i // 7, i // 3 % 2 + i % 7, i)
        payments.append(("n", *place, "create", funder, account, "native", 5))
        payments.append(("n", *place[:2], 1000 + i, "payment", account, funder, "native", 5))
    for network, *place, kind, funder, account, _, _ in sorted(payments):
        if kind == "create":
            origin, depth = latest.get(funder, (funder, 0))
            latest[account] = origin, depth + 1
            want.append((network, *place, account, funder, origin, depth + 1))
    table = spark.createDataFrame(payments, "network string, ledger_sequence long, apply_index int, operation_index int, kind string, "
                                            "from_account string, to_account string, asset string, amount long")
    assert sorted(map(tuple, account_origins(table).collect())) == sorted(want)
    assert max(w[-1] for w in want) >= 40
    assert account_origins(table.limit(0)).count() == 0
