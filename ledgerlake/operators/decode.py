"""Decode jobs: from listed archive objects to typed ledger rows.

Two plans, picked by whether the raw payload is needed downstream:

* Without the payload, objects are inflated and decoded where they are read
  (no shuffle of bytes at all) and only the small decoded rows are reduced to
  the latest listing per path.
* With the payload, listings are first reduced per path on the compressed
  bytes, the smaller form, and inflated after that single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.functions.payload import DECODED_FIELDS, inflate_and_decode
from ledgerlake.operators.eras import attach_segment, era_segments
from ledgerlake.sources.archive import fail_on_rows, latest_per_path, with_name_fields

# What is kept of a decoded ledger; its per-transaction lists are counted where it is decoded.
FIELDS = [f.name for f in DECODED_FIELDS if f.name not in ("tx_ops", "tx_results", "error")] + ["tx_count", "operation_count"]


def decompress_payloads(ledger_files: DataFrame) -> DataFrame:
    """One row per distinct path: compressed flag, inflated payload, error."""
    latest = latest_per_path(ledger_files.select("path", "modified_at", "content"), ["content"])
    out = inflate_and_decode(latest, decode=False, keep_payload=True)
    return out.select("path", "compressed", "payload", F.col("inflate_error").alias("error"))


def decoded_entries(ledger_files: DataFrame, keep_payload: bool = False, fields: list[str] = FIELDS) -> DataFrame:
    """Index entries decoded: one row per distinct ledger-named path.

    Columns: path, network, name_seq, range_dir, modified_at, length, error (NULL
    when the payload decoded), the decoded ``fields`` and, with
    ``keep_payload``, payload. Name the fields you need: only they are shuffled.
    """
    named = (ledger_files.filter(P.ledger_name_seq(F.col("path")).isNotNull())
             .select("path", "modified_at", "length", "content"))
    if keep_payload:
        latest = latest_per_path(named, ["modified_at", "length", "content"])
        out = with_counts(inflate_and_decode(latest)).select("path", "modified_at", "length", "payload", "error", *fields)
    else:
        out = latest_per_path(with_counts(inflate_and_decode(named, keep_payload=False)),
                              ["modified_at", "length", "error", *fields])
    return with_name_fields(out).drop("dir_start", "dir_end")


def good_filter() -> F.Column:
    """A decoded entry is good when it decoded and its payload sequence equals its name's."""
    return F.col("error").isNull() & (F.col("ledger_sequence") == F.col("name_seq"))


def with_counts(df: DataFrame) -> DataFrame:
    """Add tx_count and operation_count.

    Meta version 0 counts submitted operations; versions 1 and 2 count
    operation results, a transaction without results adding 0.
    """
    zero = F.lit(0).cast("bigint")
    ops = F.aggregate("tx_ops", zero, lambda acc, x: acc + x)
    results = F.aggregate("tx_results", zero, lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return (df.withColumn("tx_count", F.size("tx_ops").cast("int"))
            .withColumn("operation_count",
                        F.when(F.col("meta_version") == 0, ops).otherwise(results).cast("int")))


def good_ledgers(ledger_files: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Good files with counts and close_time."""
    return (decoded_entries(ledger_files, keep_payload).filter(good_filter())
            .withColumn("close_time", F.timestamp_seconds("close_epoch")))


def decode_ledgers(ledger_files: DataFrame) -> DataFrame:
    """Header fields of every index entry, with the first decode error."""
    d = decoded_entries(ledger_files)
    return d.select("path", "name_seq", "meta_version", "ledger_sequence", "protocol_version",
                    F.timestamp_seconds("close_epoch").alias("close_time"), "ledger_hash",
                    "previous_ledger_hash", "tx_count_raw", "error")


def sequence_mismatches(ledger_files: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Entries whose payload decodes but names another sequence than the file.

    With ``fail_fast`` the job stops at the first mismatch instead."""
    d = decoded_entries(ledger_files, fields=["ledger_sequence"])
    out = (d.filter(F.col("error").isNull() & (F.col("ledger_sequence") != F.col("name_seq")))
           .select("network", "path", "name_seq", F.col("ledger_sequence").alias("payload_seq")))
    if fail_fast:
        out = out.withColumn("_why", F.concat(F.col("path"), F.lit(" holds sequence "),
                                              F.col("payload_seq").cast("string")))
        out = fail_on_rows(out, "_why", "sequence mismatch").drop("_why")
    return out


def ledger_summary(ledger_files: DataFrame) -> DataFrame:
    g = good_ledgers(ledger_files)
    return g.select("network", "ledger_sequence", "meta_version", "total_coins", "fee_pool",
                    "tx_set_hash", "tx_count", "operation_count")


def payload_fingerprint(ledger_files: DataFrame) -> DataFrame:
    g = decoded_entries(ledger_files, keep_payload=True, fields=["ledger_sequence"]).filter(good_filter())
    return g.select("network", "ledger_sequence", F.col("payload").alias("xdr_bytes"),
                    F.octet_length("payload").alias("xdr_byte_length"),
                    F.sha2("payload", 256).alias("xdr_sha256"))


BRONZE_COLUMNS = [
    "ledger_sequence", "ledger_hash", "previous_ledger_hash", "close_time", "protocol_version",
    "total_coins", "fee_pool", "tx_set_hash", "tx_count", "operation_count", "xdr_bytes",
    "xdr_byte_length", "xdr_sha256", "bronze_version", "era_id", "network", "ingested_at",
]


def bronze_rows(ledger_files: DataFrame, eras: DataFrame, ingested_at: str,
                with_range: bool = False) -> DataFrame:
    """The 17-column raw ledger table for every good file of the listing."""
    return bronze_of(good_ledgers(ledger_files, keep_payload=True), eras, ingested_at, with_range)


def bronze_of(good: DataFrame, eras: DataFrame, ingested_at: str, with_range: bool = False, *more: str) -> DataFrame:
    """The 17-column raw ledger table for ``good`` ledgers with their payloads.

    era_id and bronze_version come from the one era of the network holding
    the sequence (active or not); no era or two eras leave both NULL.
    ``ingested_at`` is a fixed parameter, so reruns produce identical rows.
    ``with_range`` adds ``range``, the label S-E of the era's partition
    holding the ledger (cut from the era start in steps of its size), or its
    archive directory when it has no era. ``more`` names columns to keep.
    """
    routed = attach_segment(good, era_segments(eras), seq_col="ledger_sequence")
    start = F.col("sole_start") + F.floor((F.col("ledger_sequence") - F.col("sole_start")) /
                                          F.col("sole_size")).cast("bigint") * F.col("sole_size")
    end = F.least(start + F.col("sole_size") - 1, F.coalesce(F.col("sole_end"), start + F.col("sole_size") - 1))
    # Ledgers in no era, or in two, are grouped by their archive directory.
    label = F.when(F.col("sole_start").isNotNull(), F.concat_ws("-", start.cast("string"), end.cast("string"))) \
        .otherwise(F.col("range_dir"))
    extra = [label.alias("range")] if with_range else []
    return routed.select(
        "ledger_sequence", "ledger_hash", "previous_ledger_hash", "close_time", "protocol_version",
        "total_coins", "fee_pool", "tx_set_hash", "tx_count", "operation_count",
        F.col("payload").alias("xdr_bytes"), F.octet_length("payload").alias("xdr_byte_length"),
        F.sha2("payload", 256).alias("xdr_sha256"),
        F.col("sole_version").alias("bronze_version"), F.col("sole_era_id").alias("era_id"),
        "network", F.to_timestamp(F.lit(ingested_at)).alias("ingested_at"), *extra, *more)


def judged_rows(ledger_files: DataFrame, eras: DataFrame, ingested_at: str) -> DataFrame:
    """One row per listed path, from a single decode pass: a bronze row with its ``range`` where
    the object is a good ledger file (``accepted``), else only path and ``reason`` count."""
    latest = latest_per_path(ledger_files.select("path", "modified_at", "content"), ["content"])
    decoded = with_counts(inflate_and_decode(latest.withColumn("content_bytes", F.octet_length("content"))))
    judged = with_name_fields(decoded).withColumn("reason", rejection()).withColumn("accepted", F.col("reason").isNull())
    judged = (judged.withColumn("payload", F.when(F.col("accepted"), F.col("payload")))
              .withColumn("close_time", F.timestamp_seconds("close_epoch")))
    return bronze_of(judged, eras, ingested_at, True, "path", "reason", "accepted")


def quarantine_of(judged: DataFrame) -> DataFrame:
    """The quarantine table of ``judged_rows``."""
    return with_name_fields(judged.filter(~F.col("accepted")).select("path", "reason")).select("path", "network", "name_seq", "reason")


def write_bronze_table(rows: DataFrame, path: str, *above: str) -> None:
    """Write bronze rows (with ``range``) partitioned by network, era and range, below
    folders for the columns ``above``.

    Rows are shuffled by the partition key first, so each range is written by
    one task as one file, sorted by sequence; a range is bounded by its era's
    partition size, whatever the size of its network.
    """
    keys = [*above, "network", "era_id", "range"]
    (rows.repartition(*keys).sortWithinPartitions(*keys, "ledger_sequence")
     .write.partitionBy(*keys).parquet(path))


def rejection() -> F.Column:
    """Why an inflated and decoded object cannot become a bronze row; NULL when it can."""
    return (F.when(F.col("name_seq").isNull(), F.lit("not_ledger_name"))
            .when(F.col("content_bytes").isNull(), F.lit("unreadable"))
            .when(F.col("content_bytes") == 0, F.lit("empty"))
            .when(F.col("inflate_error").isNotNull(), F.lit("bad_frame"))
            .when(F.col("error") == "malformed", F.lit("bad_payload"))
            .when(F.col("error") == "bad_version", F.lit("bad_version"))
            .when(F.col("ledger_sequence") != F.col("name_seq"), F.lit("sequence_mismatch")))


def judged_objects(ledger_files: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed path with network, range_dir, name_seq, the decoded
    ``fields`` and reason: why it cannot become a bronze row, NULL when it can."""
    base = ledger_files.select("path", "modified_at", "content", F.octet_length("content").alias("content_bytes"))
    keep = ["content_bytes", "inflate_error", "error", "ledger_sequence", *fields]
    latest = with_name_fields(latest_per_path(inflate_and_decode(base, keep_payload=False), keep))
    return latest.select("path", "network", "range_dir", "name_seq", *fields, rejection().alias("reason"))


def archive_quarantine(ledger_files: DataFrame) -> DataFrame:
    """Every listed object that cannot become a bronze row, with its first reason."""
    return judged_objects(ledger_files).filter(F.col("reason").isNotNull()).select("path", "network", "name_seq", "reason")
