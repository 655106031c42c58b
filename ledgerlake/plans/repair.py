"""Completing half-published ranges from whichever record of them survives.

A range is published when its data file has a manifest, a lineage row and an audit
event. A stopped or partly lost run leaves some of these out. Each of the three
states the same facts about the file, so one that is left tells what the others
said. The stored file is held against these facts first, and is never touched.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.functions.hashing import json_event_hash
from ledgerlake.operators import audit, catalog, reports
from ledgerlake.plans import backfill
from ledgerlake.sources import documents, sidecars, snapshots
from ledgerlake.staging import staged
from ledgerlake.tables import Tables

RANGE = ["network", "era_id", "version", "ledger_start", "ledger_end"]
FACTS = ["checksum", "row_count", "byte_size"]
REPORT = [*RANGE, "missing", *FACTS, "outcome"]


@dataclass
class Records:
    """What is known about published ranges: the store's listing and the three kinds of record."""

    store_objects: DataFrame
    manifests: DataFrame
    lineage_writes: DataFrame
    audit_files: DataFrame
    datasets: DataFrame


def with_repairs(spark: SparkSession, t: Tables, root: str) -> Records:
    """The tables ``t`` together with what earlier repairs wrote below ``root``."""
    known = Records(t.store_objects, t.manifests, t.lineage_writes, t.audit_files, t.datasets)
    for name in ("manifests", "lineage_writes", "audit_files", "datasets"):
        own = getattr(known, name)
        known = replace(known, **{name: own.unionByName(snapshots.read_log(spark, os.path.join(root, name), own))})
    return known


def _of_path(df: DataFrame, *columns) -> DataFrame:
    """Rows whose ``path`` lies in the folder of a range, with that range's key."""
    part = lambda i: F.regexp_extract("path", P.STORE_KEY_PATTERN, i)
    return df.where(part(1) != "").select(part(1).alias("network"), part(2).alias("era_id"), part(3).alias("version"),
                                          part(5).try_cast("bigint").alias("ledger_start"), part(6).try_cast("bigint").alias("ledger_end"), *columns)


def judge_ranges(known: Records) -> DataFrame:
    """Every range that anything is known of: what it lacks, its facts, and whether it can be completed.

    ``missing`` names the absent records, sorted. The facts are those of the manifest,
    else of the lineage row, else of an audit event with the right digest. ``outcome``
    is ``no_data`` without a data file, ``no_facts`` without any facts, ``damaged`` when
    the file's size or digest differs from them, else ``completed``. ``data_key`` is the
    data file; of several the first by name counts.
    """
    inventory = reports.store_inventory(known.store_objects, keep_checksum=True)
    manifests = documents.manifest_load(known.manifests).where("valid")
    lineage = catalog.upsert_lineage(known.lineage_writes).join(known.datasets.select("dataset_id", "network", "era_id", "version"), "dataset_id")
    events = audit.valid_events(known.audit_files).withColumnRenamed("version_label", "version")
    ranges = reports.store_reconcile(inventory, known.manifests, lineage, events).select(*RANGE)

    facts = F.struct(*FACTS)
    table = F.array_sort(F.map_entries("ev.tables"))[0]["value"]
    told = F.when(F.col("event_hash") == json_event_hash(F.col("ev"), F.col("ev.chain.prev_event_hash")),
                  F.struct("path", F.struct(*(table[name].alias(name) for name in FACTS)).alias("facts")))
    records = {
        "manifest": _of_path(manifests, "path", facts.alias("facts")).groupBy(*RANGE).agg(F.min_by("facts", F.struct("path", "facts")).alias("by_manifest")),
        "lineage": lineage.groupBy(*RANGE).agg(F.min_by(facts, "dataset_id").alias("by_lineage")),
        "audit": events.groupBy(*RANGE).agg(F.min(told)["facts"].alias("by_audit"), F.lit(True).alias("has_event")),
        "data": inventory.where((F.col("kind") == "data") & F.col("network").isNotNull())
                .groupBy("network", "era_id", "version", F.col("range_start").alias("ledger_start"), F.col("range_end").alias("ledger_end"))
                .agg(F.min(F.struct(F.col("object_key").alias("data_key"), "size", "checksum_sha256")).alias("data")),
    }
    for record in records.values():
        ranges = ranges.join(record, RANGE, "left")
    absent = {"audit": F.col("has_event").isNull(), "lineage": F.col("by_lineage").isNull(), "manifest": F.col("by_manifest").isNull()}
    differs = ((F.col("data.size") != F.col("facts.byte_size")) |
               (F.concat(F.lit("sha256:"), F.lower("data.checksum_sha256")) != F.lower("facts.checksum")))
    outcome = (F.when(F.col("data").isNull(), "no_data").when(F.col("facts").isNull(), "no_facts")
               .when(F.coalesce(differs, F.lit(False)), "damaged").otherwise("completed"))
    return (ranges.withColumn("facts", F.coalesce("by_manifest", "by_lineage", "by_audit"))
            .select(*RANGE, F.array_compact(F.array(*(F.when(gone, name) for name, gone in absent.items()))).alias("missing"),
                    "facts.*", outcome.alias("outcome"), "data.data_key"))


def _lacking(files: DataFrame, record: str) -> DataFrame:
    return files.where(F.array_contains("missing", record))


def lineage_rows(files: DataFrame, known: Records, run_time: str) -> DataFrame:
    """Lineage writes of ``files``, each linked to what its dataset held before."""
    new = files.select(
        "dataset_id", "ledger_start", "ledger_end", *FACTS, F.lit(None).cast("string").alias("prev_hash"), F.col("data_key").alias("storage_path"),
        F.lit(None).cast("string").alias("storage_uri"), F.lit(f"{backfill.PRODUCER_NAME}@{backfill.PRODUCER_VERSION}").alias("producer_version"),
        F.lit(None).cast("string").alias("producer_git_sha"), F.lit("repair").alias("source_type"),
        F.regexp_extract("data_key", "^(.*/)", 1).alias("source_location"), F.to_timestamp(F.lit(run_time)).alias("created_at"))
    own = known.lineage_writes.join(new.select("dataset_id").distinct(), "dataset_id", "left_semi")
    both = own.select(*new.columns, F.lit(False).alias("new")).unionByName(new.withColumn("new", F.lit(True)))
    return both.withColumn("prev_hash", catalog.expected_prev_hash()).where("new").select(*known.lineage_writes.columns)


def chained_events(files: DataFrame, known: Records, run_time: str) -> DataFrame:
    """An audit event for each of ``files`` (path, body), linked into a chain.

    It goes to the end of its dataset's chain if all events there are of lower ranges.
    A chain is kept in the order of its ranges and only ever grows at the end, so events
    missing from its middle form a chain of this run's own.
    """
    events = backfill.audit_event_rows(files.withColumnRenamed("version", "version_label"), run_time)
    heads = audit.chain_heads_of(audit.valid_events(known.audit_files)).select(
        F.col("network").alias("n"), F.col("era_id").alias("e"), F.col("version_label").alias("v"), F.col("emitter").alias("chain"), "head_ledger_end")
    follows = ((F.col("network") == F.col("n")) & (F.col("era_id") == F.col("e")) & (F.col("version_label") == F.col("v"))
               & (F.col("ledger_start") > F.col("head_ledger_end")))
    emitters = events.join(heads, follows, "left").groupBy("event_id").agg(F.min("chain").alias("chain"))
    # An event is logged once, so a chain named after its first event is new.
    own = F.concat(F.lit("repair-"), F.regexp_extract(F.min("event_id").over(Window.partitionBy("network", "era_id", "version_label", "chain")), "[^_]*$", 0))
    return backfill.chain_new_events(events.join(emitters, "event_id").withColumn("emitter", F.coalesce("chain", own)).drop("chain"),
                                     known.audit_files).select("path", "body")


def repair(spark: SparkSession, t: Tables, root: str, run_time: str) -> DataFrame:
    """Write the missing records of every range that can be completed, below ``root``.

    Returns one row for each range that lacked something or can't be completed. Manifests
    and events are written as files and logged; lineage rows, and the datasets that they
    belong to, are logged. Events come last: a run that stops midway leaves at least one
    record, and the next run completes the rest. A run after success writes nothing.
    """
    known = with_repairs(spark, t, root)
    judged = staged(judge_ranges(known).where((F.size("missing") > 0) | (F.col("outcome") != "completed")), "judged-ranges")
    files = judged.where("outcome = 'completed'")
    registered = known.datasets.where((F.col("domain") == "ledger") & (F.col("dataset") == P.PRIMARY_TABLE)).select(
        "network", "era_id", "version", F.col("dataset_id").alias("known_id"))
    files = staged(files.join(registered, ["network", "era_id", "version"], "left")
                   .withColumn("dataset_id", F.coalesce("known_id", P.dataset_id(F.col("version"), F.col("era_id"), F.col("network"))))
                   .withColumn("file", backfill.file_in_range(F.col("data_key"))), "ranges-to-complete")

    manifests = backfill.manifest_documents(_lacking(files, "manifest").withColumnRenamed("version", "version_label"), run_time)
    record(manifests.select(F.col("manifest_path").alias("path"), F.col("document").alias("body")), root, "manifests", as_files=True)
    lineage = _lacking(files, "lineage")
    now = F.to_timestamp(F.lit(run_time))
    record(lineage.where("known_id is null").select(
        "dataset_id", F.lit("ledger").alias("domain"), F.lit(P.PRIMARY_TABLE).alias("dataset"), "version", "era_id", "network",
        F.lit(None).cast("string").alias("description"), now.alias("created_at"), now.alias("updated_at")).distinct(), root, "datasets")
    record(lineage_rows(lineage, known, run_time), root, "lineage_writes")
    record(chained_events(_lacking(files, "audit"), known, run_time), root, "audit_files", as_files=True)
    return judged.select(*REPORT)


def record(rows: DataFrame, root: str, name: str, as_files: bool = False) -> None:
    """Append ``rows`` to the log ``name``, after writing them as documents if asked to."""
    rows = staged(rows, name)
    if rows.isEmpty():
        return
    if as_files:
        sidecars.write_documents(rows, root).count()
    snapshots.append_log(rows, os.path.join(root, name))
