"""Tables from archives in the network's own record format: ledgers, transactions,
transfers, account balances, statements and the origin of accounts.

Python only reads the bytes of a record. A record lists its transactions twice: as they
were submitted, in no meaningful order, and as they were processed, named by their
hashes. The two are matched here by hashing what was submitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.functions import network_record as R
from ledgerlake.functions import paths as P
from ledgerlake.functions.payload import inflate
from ledgerlake.operators.sequences import prior_last
from ledgerlake.sources.archive import latest_per_path
from ledgerlake.staging import staged

CHANGES = "array<struct<kind: int, account: string, balance: bigint, last_modified_ledger: bigint>>"
# What can be read of a ledger.
LEDGER = {
    "ledger_hash": "string", "previous_ledger_hash": "string", "tx_set_hash": "string", "protocol_version": "bigint",
    "close_epoch": "bigint", "total_coins": "bigint", "fee_pool": "bigint", "payload": "binary", "version": "int",
    "submitted": "array<struct<signed: binary, source: string, payer: string, memo: string, operations: "
                 "array<struct<kind: int, source: string, target: string, asset: string, amount: bigint>>>>",
    "processed": "array<struct<tx_hash: string, fee_charged: bigint, result_code: int, moved: array<bigint>>>",
    "fee_changes": CHANGES, "meta_changes": CHANGES, "later_changes": CHANGES,
}
# A record takes many times its bytes as Python objects, so a task holds those of about so many bytes at once.
HELD_BYTES = 1 << 20
TRANSACTION_LISTS = ["close_epoch", "submitted", "processed"]
CHANGE_LISTS = ["fee_changes", "meta_changes", "later_changes"]
TRANSFER_KINDS = {R.CREATE: "create", R.PAYMENT: "payment", R.MERGE: "merge"}


def read_records(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The fields ``schema`` of the good records in ``batches`` (path, content, network, range_dir
    and name_seq), given out whenever HELD_BYTES of them have been read."""
    for batch in batches:
        rows, held = [], 0
        for values in zip(*batch.columns):
            path, content, network, range_dir, name_seq = (v.as_py() for v in values)
            payload = inflate(path, content)[1]
            try:
                record = R.read_record(payload or b"")
            except R.BadRecord:
                continue
            if record["ledger_sequence"] == name_seq:
                row = record | {"network": network, "range_dir": range_dir, "payload": payload}
                rows.append({f.name: row[f.name] for f in schema})
                held += len(payload)
            if held > HELD_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def network_ledgers(network_files: DataFrame, columns: list[str]) -> DataFrame:
    """One row per good ledger file: network, range_dir, ledger_sequence and the named
    ``columns`` of LEDGER. Good records decode whole and hold the ledger that their
    file is named for."""
    schema = T.StructType.fromDDL(", ".join(f"{c} {k}" for c, k in
                                            {"network": "string", "range_dir": "string", "ledger_sequence": "bigint",
                                             **{c: LEDGER[c] for c in columns}}.items()))
    arrow_schema = to_arrow_schema(schema)
    named = network_files.select("path", "modified_at", "content").filter(P.ledger_name_seq(F.col("path")).isNotNull())
    network = F.regexp_extract("path", r"/([^/]+)/ledgers/", 1)
    return (latest_per_path(named, ["content"])
            .select("path", "content", network.alias("network"), P.parent_segment(F.col("path")).alias("range_dir"),
                    P.ledger_name_seq(F.col("path")).alias("name_seq"))
            .mapInArrow(lambda batches: read_records(batches, arrow_schema), schema))


def bronze_ledgers(network_files: DataFrame) -> DataFrame:
    """Good ledgers with payload and counts, as ``decode.bronze_of`` takes them.

    Version 0 counts submitted transactions and their operations. Later versions count
    processed transactions and the operation results that each reports itself, so a
    refused transaction and a fee-bump add none.
    """
    ledgers = network_ledgers(network_files, [c for c in LEDGER if c not in CHANGE_LISTS])
    total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, n: a + n)
    own = lambda tx: F.when(tx["result_code"].isin(R.SUCCESS, R.FAILED), F.size(tx["moved"])).otherwise(0)
    first = F.col("version") == 0
    return (ledgers.withColumn("close_time", F.timestamp_seconds("close_epoch"))
            .withColumn("tx_count", F.when(first, F.size("submitted")).otherwise(F.size("processed")))
            .withColumn("operation_count", F.when(first, total(F.transform("submitted", lambda tx: F.size(tx["operations"]))))
                        .otherwise(total(F.transform("processed", own))))
            .drop("submitted", "processed", "version"))


def _transaction_hash(network: Column, signed: Column) -> Column:
    network_id = F.unhex(F.sha2(F.concat(network, F.lit(" ; invented network")), 256))
    return F.sha2(F.concat(network_id, signed), 256)


def matched_transactions(ledgers: DataFrame) -> DataFrame:
    """One row per processed transaction of ``ledgers`` (with TRANSACTION_LISTS): its place
    and outcome, and ``sent``, the submitted transaction with its hash, NULL if there is none.

    Both lists go through one shuffle by ledger and hash, so a ledger with very many
    transactions is spread over tasks.
    """
    types = {f.name: f.dataType.elementType for f in ledgers.select("submitted", "processed").schema}
    done_type = T.StructType([T.StructField("apply_index", T.IntegerType()), *types["processed"].fields])
    sent = F.transform("submitted", lambda tx: F.struct(
        _transaction_hash(F.col("network"), tx["signed"]).alias("tx_hash"), tx.alias("sent"), F.lit(None).cast(done_type).alias("done")))
    done = F.transform("processed", lambda tx, i: F.struct(
        tx["tx_hash"].alias("tx_hash"), F.lit(None).cast(types["submitted"]).alias("sent"),
        F.struct((i + 1).cast("int").alias("apply_index"), *[tx[f].alias(f) for f in types["processed"].names]).alias("done")))
    ledger = ["network", "ledger_sequence", "close_epoch"]
    both = ledgers.select(*ledger, F.inline(F.concat(sent, done)))
    return (both.groupBy(*ledger, "tx_hash").agg(F.first("sent", ignorenulls=True).alias("sent"), F.collect_list("done").alias("done"))
            .select("network", "ledger_sequence", F.timestamp_seconds("close_epoch").alias("close_time"), "sent", F.inline("done")))


def _successful() -> Column:
    return F.col("result_code").isin(R.SUCCESS, R.INNER_SUCCESS)


def transactions_of(matched: DataFrame) -> DataFrame:
    """Who sent each transaction, who paid, what it cost and how it ended."""
    return matched.select(
        "network", "ledger_sequence", "apply_index", "close_time", "tx_hash", F.col("sent.source").alias("source_account"),
        F.col("sent.payer").alias("fee_account"), "fee_charged", "result_code", _successful().alias("successful"),
        F.when(F.col("sent").isNotNull(), F.size("sent.operations")).alias("operation_count"), F.col("sent.memo").alias("memo"))


def payments_of(matched: DataFrame) -> DataFrame:
    """Every payment, account funding and account merge that took effect. A merge
    moves the balance that its result reports."""
    operations = (matched.filter(_successful() & F.col("sent").isNotNull())
                  .select("network", "ledger_sequence", "apply_index", "moved", F.col("sent.source").alias("sender"),
                          F.posexplode("sent.operations").alias("at", "operation"))
                  .filter(F.col("operation.kind").isin(*TRANSFER_KINDS)))
    kind = F.col("operation.kind")
    names = F.create_map(*[F.lit(x) for pair in TRANSFER_KINDS.items() for x in pair])
    return operations.select(
        "network", "ledger_sequence", "apply_index", (F.col("at") + 1).alias("operation_index"), names[kind].alias("kind"),
        F.coalesce("operation.source", "sender").alias("from_account"), F.col("operation.target").alias("to_account"),
        F.col("operation.asset").alias("asset"),
        F.when(kind == R.MERGE, F.get("moved", F.col("at"))).otherwise(F.col("operation.amount")).alias("amount"))


def changes_of(ledgers: DataFrame) -> DataFrame:
    """The account changes of ``ledgers`` (with CHANGE_LISTS), numbered by ``at`` in the order in
    which they count: all fees first, then what transactions did, then what followed them."""
    return (ledgers.select("network", "ledger_sequence", F.posexplode(F.concat(*CHANGE_LISTS)).alias("at", "change"))
            .select("network", "ledger_sequence", "at", "change.*"))


def network_transactions(network_files: DataFrame) -> DataFrame:
    return transactions_of(matched_transactions(network_ledgers(network_files, TRANSACTION_LISTS)))


def network_payments(network_files: DataFrame) -> DataFrame:
    return payments_of(matched_transactions(network_ledgers(network_files, TRANSACTION_LISTS)))


def account_balances(network_files: DataFrame) -> DataFrame:
    """The latest native balance of every account that is still open."""
    changes = changes_of(network_ledgers(network_files, CHANGE_LISTS)).filter(F.col("kind") != R.STATE_BEFORE)
    last = changes.groupBy("network", "account").agg(
        F.max_by(F.struct("kind", "balance", "last_modified_ledger"), F.struct("ledger_sequence", "at")).alias("last"))
    return (last.filter(F.col("last.kind") != R.REMOVED)
            .select("network", "account", "last.balance", "last.last_modified_ledger"))


def account_statements(network_files: DataFrame) -> DataFrame:
    """Every account's statement: one row per ledger that changed the account.

    opening_balance and closing_balance come from the recorded changes; fees, received and sent from
    the transactions. ``unexplained`` is what they leave open within the ledger, ``missed`` what changed
    since the account's previous row (NULL in its first), which ledgers missing from the archive cause.
    """
    ledgers = staged(network_ledgers(network_files, [*TRANSACTION_LISTS, *CHANGE_LISTS]), "network-ledgers")
    matched = staged(matched_transactions(ledgers), "network-transactions")
    key = ["network", "account", "ledger_sequence"]
    real = F.col("kind") != R.STATE_BEFORE
    held = changes_of(ledgers).groupBy(*key).agg(
        F.min_by("kind", F.when(real, F.col("at"))).alias("first_kind"),
        F.min_by("balance", F.when(~real, F.col("at"))).alias("before"),
        F.max_by(F.struct("balance"), F.when(real, F.col("at"))).alias("after"))
    held = held.filter(F.col("after").isNotNull()).select(
        *key, F.when(F.col("first_kind") == R.CREATED, 0).otherwise(F.col("before")).alias("opening_balance"),
        F.coalesce("after.balance", F.lit(0)).alias("closing_balance"))

    zero = F.lit(0).cast("bigint")
    fees = transactions_of(matched).select("network", F.col("fee_account").alias("account"), "ledger_sequence",
                                           F.col("fee_charged").alias("fees"), zero.alias("received"), zero.alias("sent"))
    sides = F.array(F.struct(F.col("to_account").alias("account"), F.col("amount").alias("received"), zero.alias("sent")),
                    F.struct(F.col("from_account").alias("account"), zero.alias("received"), F.col("amount").alias("sent")))
    moved = (payments_of(matched).filter(F.col("asset") == "native")
             .select("network", "ledger_sequence", zero.alias("fees"), F.inline(sides)))
    sums = ["fees", "received", "sent"]
    flows = fees.unionByName(moved).groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums])

    rows = held.join(flows, key, "left").withColumns({c: F.coalesce(c, zero) for c in sums})
    rows = prior_last(rows, ["network", "account"], ["ledger_sequence"], "closing_balance", "previous")
    expected = F.col("opening_balance") - F.col("fees") + F.col("received") - F.col("sent")
    return rows.select(*key, "opening_balance", *sums, "closing_balance", (F.col("closing_balance") - expected).alias("unexplained"),
                       (F.col("opening_balance") - F.col("previous")).alias("missed"))


def account_origins(payments: DataFrame) -> DataFrame:
    """Each opening of an account traced back to the account where its money trail begins.

    ``payments`` is the table of ``network_payments``. An opening leads to its funder's latest
    earlier opening, and so on; ``depth`` counts the openings on the trail. Every round joins
    each trail with the trail it has reached, which doubles its length, so a trail of a million
    openings takes 20 rounds.
    """
    place = ["ledger_sequence", "apply_index", "operation_index"]
    opened = payments.filter(F.col("kind") == "create").select(
        "network", F.struct(*place).alias("opening"), F.col("to_account").alias("account"), F.col("from_account").alias("funder"))
    # Each opening stands among the openings of its funder, to find the latest one before it.
    asked = opened.select("network", F.col("funder").alias("party"), "opening", F.lit(0).alias("turn"), F.lit(None).cast(opened.schema["opening"].dataType).alias("own"),
                          "account", "funder")
    own = opened.select("network", F.col("account").alias("party"), "opening", F.lit(1).alias("turn"), F.col("opening").alias("own"),
                        F.lit(None).cast("string").alias("account"), F.lit(None).cast("string").alias("funder"))
    linked = prior_last(asked.unionByName(own), ["network", "party"], ["opening", "turn"], "own", "up").filter(F.col("own").isNull())
    trails = staged(linked.select("network", "opening", "account", "funder", F.col("funder").alias("origin"), F.lit(1).alias("depth"), "up"),
                    "account-trails")
    while not trails.filter(F.col("up").isNotNull()).isEmpty():
        reached = trails.select("network", F.col("opening").alias("up"), F.col("origin").alias("further_origin"),
                                F.col("depth").alias("further"), F.col("up").alias("further_up"))
        trails = staged(trails.join(reached, ["network", "up"], "left")
                        .select("network", "opening", "account", "funder", F.coalesce("further_origin", "origin").alias("origin"),
                                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"), F.col("further_up").alias("up")),
                        "account-trails")
    return trails.select("network", "opening.*", "account", "funder", "origin", "depth")
