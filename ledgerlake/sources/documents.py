"""Parsing the JSON sidecar documents: partition manifests and audit events.

Bodies are parsed with ``from_json`` against explicit schemas, so a torn or
foreign document becomes a row flagged ``valid = false`` rather than a
failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("partition", T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("era_id", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("network", T.StringType())])),
    T.StructField("tables", T.MapType(T.StringType(), T.StructType([
        T.StructField("file", T.StringType()), T.StructField("checksum", T.StringType()),
        T.StructField("row_count", T.LongType()), T.StructField("byte_size", T.LongType())]))),
    T.StructField("producer", T.StructType([
        T.StructField("name", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("git_sha", T.StringType())])),
    T.StructField("created_at", T.StringType()),
])

# Field order matters: the audit digest is taken over the JSON in this order.
AUDIT_EVENT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("partition", T.StructType([
        T.StructField("network", T.StringType()), T.StructField("era_id", T.StringType()),
        T.StructField("version_label", T.StringType()), T.StructField("ledger_start", T.LongType()),
        T.StructField("ledger_end", T.LongType())])),
    T.StructField("tables", T.MapType(T.StringType(), T.StructType([
        T.StructField("checksum", T.StringType()), T.StructField("row_count", T.LongType()),
        T.StructField("storage_path", T.StringType()), T.StructField("byte_size", T.LongType())]))),
    T.StructField("producer", T.StructType([
        T.StructField("name", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("git_sha", T.StringType())])),
    T.StructField("chain", T.StructType([
        T.StructField("prev_event_hash", T.StringType()), T.StructField("event_hash", T.StringType())])),
])

_JSON_OPTS = {"mode": "PERMISSIVE"}


def _all_set(*cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def _first_table(tables: F.Column) -> F.Column:
    return F.array_sort(F.map_entries(tables))[0]


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """path, body, the parsed document ``m``, ``tables`` map, path bounds and validity."""
    m = F.from_json("body", MANIFEST_SCHEMA, _JSON_OPTS)
    df = manifests.select("path", "body", m.alias("m"))
    entries = F.map_values(F.col("m.tables"))
    tables_ok = F.coalesce(F.size(F.col("m.tables")) > 0, F.lit(False)) & F.forall(
        entries, lambda v: v["file"].isNotNull() & v["checksum"].isNotNull() &
        v["row_count"].isNotNull() & v["byte_size"].isNotNull())
    valid = (_all_set(F.col("m.partition.start"), F.col("m.partition.end"), F.col("m.partition.era_id"),
                      F.col("m.partition.version"), F.col("m.partition.network"), F.col("m.producer.name"),
                      F.col("m.producer.version"), F.col("m.created_at")) & F.coalesce(tables_ok, F.lit(False)))
    bound = r"range=([0-9]+)-([0-9]+)/"
    return df.select(
        "path", "body",
        F.regexp_extract("path", bound, 1).try_cast("bigint").alias("path_start"),
        F.regexp_extract("path", bound, 2).try_cast("bigint").alias("path_end"),
        valid.alias("valid"), "m")


def manifest_table(parsed: DataFrame) -> DataFrame:
    """Flat typed manifest rows; every parsed field NULL when invalid."""
    t = _first_table(F.col("m.tables"))
    v = F.col("valid")

    def g(c):
        return F.when(v, c)
    return parsed.select(
        "path", "path_start", "path_end", "valid",
        g(F.col("m.partition.network")).alias("network"), g(F.col("m.partition.era_id")).alias("era_id"),
        g(F.col("m.partition.version")).alias("version"),
        g(F.col("m.partition.start")).alias("ledger_start"), g(F.col("m.partition.end")).alias("ledger_end"),
        g(t["key"]).alias("table_name"), g(t["value"]["file"]).alias("file"),
        g(t["value"]["checksum"]).alias("checksum"), g(t["value"]["row_count"]).alias("row_count"),
        g(t["value"]["byte_size"]).alias("byte_size"),
        g(F.col("m.producer.name")).alias("producer_name"),
        g(F.col("m.producer.version")).alias("producer_version"),
        g(F.col("m.producer.git_sha")).alias("git_sha"), g(F.col("m.created_at")).alias("created_at"),
        g(F.col("m.tables")).alias("tables"))


def manifest_load(manifests: DataFrame) -> DataFrame:
    return manifest_table(parse_manifests(manifests)).drop("tables")


def parse_audit(audit_files: DataFrame) -> DataFrame:
    """One row per distinct path: path, emitter, body, parsed event ``ev`` and validity.

    A path delivered several times is kept once (its greatest body, so the
    choice does not depend on arrival order).
    """
    once = audit_files.groupBy("path").agg(F.max("body").alias("body"))
    ev = F.from_json("body", AUDIT_EVENT_SCHEMA, _JSON_OPTS)
    df = once.select("path", "body", ev.alias("ev"),
                     F.nullif(F.regexp_extract("path", r"(?:^|/)audit/([^/]+)/", 1), F.lit("")).alias("emitter"))
    tables_ok = F.coalesce(F.size(F.col("ev.tables")) > 0, F.lit(False)) & F.forall(
        F.map_values(F.col("ev.tables")), lambda v: v["checksum"].isNotNull() & v["row_count"].isNotNull())
    valid = (_all_set(F.col("ev.version"), F.col("ev.event_type"), F.col("ev.event_id"), F.col("ev.timestamp"),
                      F.col("ev.partition.network"), F.col("ev.partition.era_id"),
                      F.col("ev.partition.version_label"), F.col("ev.partition.ledger_start"),
                      F.col("ev.partition.ledger_end"), F.col("ev.chain.prev_event_hash"),
                      F.col("ev.chain.event_hash")) & F.coalesce(tables_ok, F.lit(False)))
    return df.withColumn("valid", valid)


def audit_table(parsed: DataFrame, *more: str) -> DataFrame:
    """Flat typed audit rows; parsed fields NULL when invalid. ``more`` names
    columns of ``parsed`` to keep beside them."""
    t = _first_table(F.col("ev.tables"))
    v = F.col("valid")

    def g(c):
        return F.when(v, c)
    return parsed.select(
        "path", "emitter", g(F.col("ev.event_id")).alias("event_id"),
        g(F.col("ev.timestamp")).alias("timestamp"),
        g(F.col("ev.partition.network")).alias("network"), g(F.col("ev.partition.era_id")).alias("era_id"),
        g(F.col("ev.partition.version_label")).alias("version_label"),
        g(F.col("ev.partition.ledger_start")).alias("ledger_start"),
        g(F.col("ev.partition.ledger_end")).alias("ledger_end"),
        g(t["key"]).alias("table_name"), g(t["value"]["checksum"]).alias("checksum"),
        g(t["value"]["row_count"]).alias("row_count"),
        g(F.col("ev.chain.prev_event_hash")).alias("prev_event_hash"),
        g(F.col("ev.chain.event_hash")).alias("event_hash"), "valid", *more)


def audit_log_load(audit_files: DataFrame) -> DataFrame:
    return audit_table(parse_audit(audit_files))
