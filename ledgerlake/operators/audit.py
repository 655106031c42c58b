"""The hash-chained audit log: digests, re-linking, heads, verification, retention.

A chain is (emitter, network, era_id, version_label) in ledger_start order.
Verification needs only the stored neighbours (a window per chain). Re-linking
is a true fold, each digest depending on the one before, so it runs as one
pandas group per chain; a chain has one event per published range, not per
ledger, and chains are re-linked in parallel.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.hashing import (PREV_PLACEHOLDER, canonical_event_json, compact_event_hash,
                                          json_event_hash)
from ledgerlake.sources.documents import audit_table, parse_audit

CHAIN_KEY = ["emitter", "network", "era_id", "version_label"]


def valid_events(audit_files: DataFrame) -> DataFrame:
    """Valid distinct events: the flat columns plus the parsed struct ``ev``."""
    return audit_table(parse_audit(audit_files).filter(F.col("valid")), "ev")


def audit_hash_json(audit_files: DataFrame) -> DataFrame:
    ev = valid_events(audit_files)
    computed = json_event_hash(F.col("ev"), F.col("ev.chain.prev_event_hash"))
    return ev.select("path", F.col("event_hash").alias("stored_hash"), computed.alias("computed_hash"),
                     (F.col("event_hash") == computed).alias("matches"))


def audit_hash_compact(audit_files: DataFrame) -> DataFrame:
    ev = valid_events(audit_files)
    return ev.select("path", compact_event_hash(F.col("ev")).alias("compact_hash"))


RELINK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("emitter", T.StringType()),
    T.StructField("network", T.StringType()), T.StructField("era_id", T.StringType()),
    T.StructField("version_label", T.StringType()), T.StructField("position", T.LongType()),
    T.StructField("new_prev_hash", T.StringType()), T.StructField("new_event_hash", T.StringType()),
])


def _relink(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fold one chain: each event's previous hash is the new hash before it."""
    pdf = pdf.sort_values(["ledger_start", "path"], kind="mergesort")
    head = pdf["seed"].iloc[0]
    head = "" if head is None or (isinstance(head, float) and pd.isna(head)) else head
    prevs, hashes = [], []
    for before, after in zip(pdf["json_head"], pdf["json_tail"]):
        digest = "sha256:" + hashlib.sha256((before + head + after).encode("utf-8")).hexdigest()
        prevs.append(head)
        hashes.append(digest)
        head = digest
    return pd.DataFrame({
        "path": pdf["path"].values, "emitter": pdf["emitter"].values, "network": pdf["network"].values,
        "era_id": pdf["era_id"].values, "version_label": pdf["version_label"].values,
        "position": range(1, len(pdf) + 1), "new_prev_hash": prevs, "new_event_hash": hashes})


def relink(events: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Re-link chains of ``events`` (columns path, emitter, network, era_id,
    version_label, ledger_start and the event struct ``ev``).

    ``seeds`` (CHAIN_KEY + head_hash) continues existing chains; without a
    seed a chain starts from ''. The JSON text is built by Spark with a
    placeholder for the previous hash, so Python only concatenates and hashes.
    """
    text = canonical_event_json(F.col("ev"), F.lit(PREV_PLACEHOLDER))
    e = events.select("path", *CHAIN_KEY, "ledger_start",
                      F.substring_index(text, PREV_PLACEHOLDER, 1).alias("json_head"),
                      F.substring_index(text, PREV_PLACEHOLDER, -1).alias("json_tail"))
    if seeds is not None:
        e = e.join(seeds.select(*CHAIN_KEY, F.col("head_hash").alias("seed")), CHAIN_KEY, "left")
    else:
        e = e.withColumn("seed", F.lit(None).cast("string"))
    return e.groupBy(*CHAIN_KEY).applyInPandas(_relink, RELINK_SCHEMA)


def audit_chain(audit_files: DataFrame) -> DataFrame:
    return relink(valid_events(audit_files))


def chain_heads_of(events: DataFrame) -> DataFrame:
    """Per chain: the stored hash and end of the event with the highest start."""
    return events.groupBy(*CHAIN_KEY).agg(
        F.max_by(F.struct("event_hash", "ledger_end", "path"), "ledger_start").alias("_h"),
        F.count("*").alias("event_count")).select(
        *CHAIN_KEY, F.col("_h.event_hash").alias("head_hash"), F.col("_h.ledger_end").alias("head_ledger_end"),
        "event_count", F.col("_h.path").alias("head_path"))


def chain_heads(audit_files: DataFrame) -> DataFrame:
    return chain_heads_of(audit_table(parse_audit(audit_files)).filter(F.col("valid"))).drop("head_path")


def audit_verify(audit_files: DataFrame) -> DataFrame:
    """Problems per event: hash_mismatch, broken_link, bad_start, unparsable."""
    parsed = parse_audit(audit_files)
    bad = (parsed.filter(~F.col("valid"))
           .select("path", "emitter", F.lit(None).cast("string").alias("network"),
                   F.lit(None).cast("string").alias("era_id"), F.lit(None).cast("bigint").alias("ledger_start"),
                   F.lit("unparsable").alias("problem")))
    ev = valid_events(audit_files)
    w = Window.partitionBy(*CHAIN_KEY).orderBy("ledger_start", "path")
    ev = (ev.withColumn("_pred", F.lag("event_hash").over(w))
          .withColumn("_pos", F.row_number().over(w))
          .withColumn("_calc", json_event_hash(F.col("ev"), F.col("ev.chain.prev_event_hash"))))
    problems = F.array_compact(F.array(
        F.when(F.col("event_hash") != F.col("_calc"), F.lit("hash_mismatch")),
        F.when((F.col("_pos") > 1) & (F.col("prev_event_hash") != F.col("_pred")), F.lit("broken_link")),
        F.when((F.col("_pos") == 1) & (F.col("prev_event_hash") != ""), F.lit("bad_start"))))
    found = ev.select("path", "emitter", "network", "era_id", "ledger_start",
                      F.explode(problems).alias("problem"))
    return found.unionByName(bad)


def audit_retention(audit_files: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Events more than ``days`` whole days old at ``as_of``, except chain heads."""
    ev = audit_table(parse_audit(audit_files)).filter(F.col("valid"))
    heads = chain_heads_of(ev).select(F.col("head_path").alias("path"))
    t = F.to_timestamp("timestamp")
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days + 1))
    return (ev.withColumn("event_time", t).filter(F.col("event_time") <= cutoff)
            .join(heads, "path", "left_anti").select("path", "event_id", "event_time"))
