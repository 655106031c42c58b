"""The bounded publish job: plan every range, write what is ready, record it.

Order of effects per published range: bronze data file, manifest (the commit
marker), lineage, quality, audit event, progress, run log. Each later step
catches up by anti-join on the step before, so a crash between steps is
repaired by the next run, and a rerun after success publishes nothing.

All ranges are handled together as DataFrames. One pass decodes the headers of
every listed file and keeps a small row for each (network, sequence, good),
from which ranges are counted, planned and judged. Only the payloads of ranges
to publish are then inflated, shuffled once by range and written as one sorted
file per range, in one Spark job per dataset (network, era, version), the
number of which is fixed by configuration.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.functions.hashing import json_event_hash
from ledgerlake.operators import audit, catalog, monitor, quality, ranges
from ledgerlake.operators.decode import BRONZE_COLUMNS, decoded_entries, good_filter, good_ledgers
from ledgerlake.operators.eras import era_conflicts
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.sources import archive, documents, sidecars, snapshots
from ledgerlake.sources.filesystem import remove_own
from ledgerlake.session import shared_dir
from ledgerlake.tables import Tables

# Identity written into manifests, lineage and audit events.
PRODUCER_NAME = "ledgerlake"
PRODUCER_VERSION = "1.0.0"
# The emitter (audit folder) of the events this job writes.
EMITTER = "spark"
RANGE_KEY = ["network", "era_id", "version_label", "ledger_start"]
CODECS = {"snappy": "snappy", "zstd": "zstd", "none": "none"}


def parquet_codec(name: str | None) -> str:
    """Writer codec for a configured name; unknown names mean snappy."""
    return CODECS.get((name or "").lower(), "snappy")


@dataclass
class PublishRoot:
    """The output root of one publishing service and its state tables."""
    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def bronze(self) -> str:
        return self.path("bronze")


def dataset_conflicts(eras: DataFrame) -> DataFrame:
    return era_conflicts(eras).select("network").distinct()


def publish_spans(t: Tables) -> DataFrame:
    """Active era spans of networks whose era list has no conflict."""
    return ranges.active_spans(t.era_configs, archive.named_sequences(t.ledger_files)).join(
        dataset_conflicts(t.era_configs), "network", "left_anti")


def listing_in_ranges(ledger_files: DataFrame, spans: DataFrame, chosen: DataFrame,
                      eras: DataFrame | None = None) -> DataFrame:
    """Listing rows whose file name places them in one of the ``chosen`` ranges.

    Placement uses only the path, so rows of other ranges are dropped before
    any payload is inflated or shuffled: a rerun over a mostly published
    archive decodes only what is still pending.
    """
    named = archive.with_name_fields(ledger_files).filter(F.col("name_seq").isNotNull())
    placed = ranges.assign_ranges(named, spans, "name_seq", eras)
    # The chosen ranges are some of the ranges cut from the spans, which
    # count cheaply from the (small) span table itself.
    keys = broadcast_if_small(chosen.select(*RANGE_KEY), bounded_by=ranges.range_buckets(spans))
    return placed.join(keys, RANGE_KEY, "left_semi").select(*ledger_files.columns)


@dataclass
class Selection:
    """Which ranges a run handles: all, or those of some networks and eras that
    overlap start..end. ``overwrite`` publishes a range although the store holds
    its manifest, unless the catalog has it too."""
    networks: list[str] | None = None
    eras: list[str] | None = None
    start: int | None = None
    end: int | None = None
    overwrite: bool = False

    def of(self, rng: DataFrame) -> DataFrame:
        for column, chosen in (("network", self.networks), ("era_id", self.eras)):
            if chosen is not None:
                rng = rng.filter(F.col(column).isin(chosen))
        if self.start is not None:
            rng = rng.filter(F.col("ledger_end") >= self.start)
        if self.end is not None:
            rng = rng.filter(F.col("ledger_start") <= self.end)
        return rng


def listed_points(ledger_files: DataFrame) -> DataFrame:
    """(network, seq, _good) of every ledger file of the listing, headers decoded."""
    return decoded_entries(ledger_files, fields=["ledger_sequence"]).select("network", F.col("name_seq").alias("seq"),
                                                F.coalesce(good_filter(), F.lit(False)).alias("_good"))


def backfill_plan(t: Tables, lineage_writes: DataFrame, store_keys: DataFrame, spans: DataFrame | None = None,
                  points: DataFrame | None = None, selection: Selection | None = None) -> DataFrame:
    """Status of every selected range: skipped, failed, blocked or published.

    ``store_keys`` lists existing store objects (column object_key).
    A range fails unless its good entries are exactly start..end once each
    and no index entry in it is undecodable or mismatched; a range after a
    failure in the same era is blocked. row_count is counted for every range,
    skipped ones too. ``spans`` (see ``publish_spans``) and ``points`` (see
    ``listed_points``) are passed by callers that have computed them already.
    """
    selection = selection or Selection()
    spans = publish_spans(t) if spans is None else spans
    points = listed_points(t.ledger_files) if points is None else points
    rng = selection.of(ranges.range_buckets(spans))
    reasons = catalog.pending_partitions(rng, lineage_writes, store_keys, selection.overwrite)
    pts = points.select("network", "seq", "_good", (~F.col("_good")).alias("_bad"))
    per = (ranges.assign_ranges(pts, spans, eras=t.era_configs).groupBy(*RANGE_KEY)
           .agg(F.count_if("_good").alias("_n_good"),
                F.countDistinct(F.when(F.col("_good"), F.col("seq"))).alias("_d_good"),
                F.count_if("_bad").alias("_n_bad")))
    j = rng.join(reasons, RANGE_KEY + ["ledger_end"]).join(per, RANGE_KEY, "left")
    m = F.col("ledger_end") - F.col("ledger_start") + 1
    complete = ((F.coalesce(F.col("_n_good"), F.lit(0)) == m) & (F.coalesce(F.col("_d_good"), F.lit(0)) == m) &
                (F.coalesce(F.col("_n_bad"), F.lit(0)) == 0))
    first = (F.when(F.col("reason") != "pending", F.lit("skipped"))
             .when(~complete, F.lit("failed")))
    w = (Window.partitionBy("network", "era_id", "version_label").orderBy("range_index")
         .rowsBetween(Window.unboundedPreceding, -1))
    j = j.withColumn("_first", first).withColumn(
        "_failed_before", F.max(F.coalesce(F.col("_first") == "failed", F.lit(False)).cast("int")).over(w))
    status = F.coalesce(F.col("_first"), F.when(F.col("_failed_before") == 1, F.lit("blocked")),
                        F.lit("published"))
    return j.select("network", "era_id", "version_label", "range_index", "ledger_start", "ledger_end",
                    status.alias("status"),
                    F.coalesce(F.col("_d_good"), F.lit(0)).cast("bigint").alias("row_count"))


def _bronze_select(ingested_at: str) -> list:
    return [
        "ledger_sequence", "ledger_hash", "previous_ledger_hash", "close_time", "protocol_version",
        "total_coins", "fee_pool", "tx_set_hash", "tx_count", "operation_count",
        F.col("payload").alias("xdr_bytes"), F.octet_length("payload").alias("xdr_byte_length"),
        F.sha2("payload", 256).alias("xdr_sha256"), F.col("version_label").alias("bronze_version"),
        "era_id", "network", F.to_timestamp(F.lit(ingested_at)).alias("ingested_at"),
        F.concat_ws("-", F.col("ledger_start").cast("string"), F.col("ledger_end").cast("string")).alias("range")]


def stage(rows: DataFrame, path: str) -> None:
    """Write staged bronze rows partitioned by dataset key (network, era, version)."""
    (rows.withColumn("_n", F.col("network")).withColumn("_e", F.col("era_id"))
     .withColumn("_v", F.col("bronze_version"))
     .write.partitionBy("_n", "_e", "_v").parquet(path))


def bronze_for_ranges(t: Tables, spans: DataFrame, chosen: DataFrame, ingested_at: str) -> DataFrame:
    """Bronze rows of the good ledgers inside the ``chosen`` ranges, stamped
    with each range's era and version, plus a ``range`` label S-E."""
    # A good ledger's payload sequence equals its name's, so the rows of the
    # chosen ranges' listing land in exactly those ranges.
    listing = listing_in_ranges(t.ledger_files, spans, chosen, t.era_configs)
    good = good_ledgers(listing, keep_payload=True)
    rows = ranges.assign_ranges(good, spans, "ledger_sequence", t.era_configs)
    return rows.select(*_bronze_select(ingested_at))


def write_bronze_files(spark: SparkSession, staged: DataFrame, out: PublishRoot, datasets: list, codec: str,
                       max_parallel: int = 8, attempt: str | None = None) -> None:
    """One Parquet file per range of the ``staged`` rows, ascending by
    sequence, under ``bronze/N/E/V/ledgers_lcm_raw/range=S-E/``. Rewriting a
    range replaces only that range's folder (dynamic partition overwrite).
    One Spark job per dataset key; ``staged`` is partitioned by that key, so
    each job reads only its own part. With ``attempt``, files go to a folder of
    this name within the range's, and nothing else in it is replaced."""
    folders = {"range": F.col("range")} if attempt is None else {"range": F.col("range"), "attempt": F.lit(attempt)}

    def one(key):
        net, era, ver = key
        part = staged.filter((F.col("_n") == net) & (F.col("_e") == era) & (F.col("_v") == ver))
        target = out.path("bronze", net, era, ver, P.PRIMARY_TABLE)
        (part.repartition("range").sortWithinPartitions("range", "ledger_sequence")
         .select(*BRONZE_COLUMNS, *(value.alias(name) for name, value in folders.items()))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", parquet_codec(codec))
         .partitionBy(*folders).parquet(target))

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(datasets) or 1))) as pool:
        list(pool.map(one, datasets))


FACTS_SCHEMA = ("file_path string, byte_size bigint, checksum string, row_count bigint, first_seq bigint, last_seq bigint, "
                "sorted boolean")
DIGEST_CHUNK_BYTES = 8 << 20


def _footer_facts(source) -> tuple:
    """Row count and bounds from the footer of a Parquet file, and whether its sequences
    strictly increase, the only thing that needs their column."""
    import numpy as np
    import pyarrow.parquet as pq

    file = pq.ParquetFile(source)
    column = file.schema_arrow.names.index("ledger_sequence")
    groups = [file.metadata.row_group(i).column(column).statistics for i in range(file.num_row_groups)]
    increasing, last = True, None
    for batch in file.iter_batches(columns=["ledger_sequence"]):
        values = batch.column(0).to_numpy(zero_copy_only=False)
        if len(values):
            increasing &= bool(np.all(np.diff(values) > 0)) and (last is None or values[0] > last)
            last = values[-1]
    return (file.metadata.num_rows, min((g.min for g in groups), default=None), max((g.max for g in groups), default=None), increasing)


def _file_facts(batches):
    """Each file's size and sha256, read in chunks of fixed size, and what its footer says."""
    import hashlib

    import pandas as pd

    for pdf in batches:
        rows = []
        for uri in pdf["file_path"]:
            filesystem, path = sidecars.open_filesystem(unquote(uri))
            h, n = hashlib.sha256(), 0
            with filesystem.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(DIGEST_CHUNK_BYTES):
                    h.update(chunk)
                    n += len(chunk)
            with filesystem.open_input_file(path) as source:
                rows.append((uri, n, "sha256:" + h.hexdigest(), *_footer_facts(source)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FACTS_SCHEMA.split(", ")])


def written_files(spark: SparkSession, out: PublishRoot, published: DataFrame, datasets: list) -> DataFrame:
    """``file_facts`` of the data files of the ``published`` ranges. Folders of other
    ranges are pruned by name."""
    label = F.concat_ws("-", F.col("ledger_start").cast("string"), F.col("ledger_end").cast("string")).alias("range")
    stored = []
    for net, era, ver in datasets:
        own = published.filter((F.col("network") == net) & (F.col("era_id") == era) & (F.col("version_label") == ver))
        files = listed_files(spark, out.path("bronze", net, era, ver, P.PRIMARY_TABLE))
        stored.append(files.join(own.select(label), "range", "left_semi").drop("range"))
    return file_facts(reduce(DataFrame.unionByName, stored))


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files below ``folder``, a path or pattern, with the range each is stored under.
    They are listed, not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder)
    path = F.col("_metadata.file_path")
    return files.select(path.alias("file_path"), F.regexp_extract(path, "/range=([^/]+)/", 1).alias("range"))


def file_in_range(data_key: F.Column) -> F.Column:
    """A data file's name within the folder of its range."""
    return F.regexp_replace(data_key, r"^.*/range=[^/]+/", "")


def file_facts(files: DataFrame) -> DataFrame:
    """Facts of each file in ``files`` (file_path), read back from storage: key, range fields,
    checksum (sha256: + hex of the file bytes), size, row count, first and last sequence, and
    whether sequences strictly increase in stored row order.

    One task reads a file in chunks, so a file of any size takes little memory.
    """
    key = F.regexp_extract("file_path", r"(bronze/.*)$", 1)
    spread = files.select("file_path").repartition("file_path")
    return (spread.mapInPandas(_file_facts, FACTS_SCHEMA)
            .withColumn("data_key", key)
            .withColumn("network", F.regexp_extract("data_key", P.STORE_KEY_PATTERN, 1))
            .withColumn("era_id", F.regexp_extract("data_key", P.STORE_KEY_PATTERN, 2))
            .withColumn("version_label", F.regexp_extract("data_key", P.STORE_KEY_PATTERN, 3))
            .withColumn("ledger_start", F.regexp_extract("data_key", P.STORE_KEY_PATTERN, 5).cast("bigint"))
            .withColumn("ledger_end", F.regexp_extract("data_key", P.STORE_KEY_PATTERN, 6).cast("bigint"))
            .withColumn("file", file_in_range(F.col("data_key"))))


def check_written(files: DataFrame) -> None:
    """Raise unless every written file holds exactly its range, in order. Runs
    before any manifest is written, so a bad file is never committed."""
    size = F.col("ledger_end") - F.col("ledger_start") + 1
    right = ((F.col("row_count") == size) & F.col("sorted") & (F.col("first_seq") == F.col("ledger_start")) &
             (F.col("last_seq") == F.col("ledger_end")))
    wrong = [r.data_key for r in files.filter(~F.coalesce(right, F.lit(False))).select("data_key").limit(5).collect()]
    if wrong:
        raise RuntimeError(f"written files do not hold their ranges: {', '.join(wrong)}")


def manifest_documents(files: DataFrame, created_at: str) -> DataFrame:
    """Manifest document, folder and path of every partition file."""
    d = P.partition_dir(F.col("network"), F.col("era_id"), F.col("version_label"), F.col("ledger_start"),
                        F.col("ledger_end"))
    doc = F.struct(
        F.struct(F.col("ledger_start").alias("start"), F.col("ledger_end").alias("end"), "era_id",
                 F.col("version_label").alias("version"), "network").alias("partition"),
        F.create_map(F.lit(P.PRIMARY_TABLE), F.struct("file", "checksum", "row_count", "byte_size")).alias("tables"),
        F.struct(F.lit(PRODUCER_NAME).alias("name"), F.lit(PRODUCER_VERSION).alias("version"),
                 F.lit(None).cast("string").alias("git_sha")).alias("producer"),
        F.lit(created_at).alias("created_at"))
    return files.select("network", "era_id", "version_label", "ledger_start", "ledger_end",
                        d.alias("dir"), F.concat(d, F.lit("_manifest.json")).alias("manifest_path"),
                        F.to_json(doc).alias("document"))


def event_id(network, era_id, version, start, end) -> F.Column:
    """``pas_evt_`` plus 16 hex digits determined by the dataset key and range."""
    text = F.concat_ws("|", network, era_id, version, start.cast("string"), end.cast("string"))
    return F.concat(F.lit("pas_evt_"), F.substring(F.sha2(text, 256), 1, 16))


def audit_event_rows(files: DataFrame, timestamp: str) -> DataFrame:
    """One unchained audit event per partition file, as columns and struct ``ev``."""
    c = F.col
    ev = F.struct(
        F.lit("1.1").alias("version"), F.lit("bronze_partition").alias("event_type"),
        event_id(c("network"), c("era_id"), c("version_label"), c("ledger_start"), c("ledger_end")).alias("event_id"),
        F.lit(timestamp).alias("timestamp"),
        F.struct("network", "era_id", "version_label", "ledger_start", "ledger_end").alias("partition"),
        F.create_map(F.lit(P.PRIMARY_TABLE), F.struct("checksum", "row_count", c("data_key").alias("storage_path"),
                                                      "byte_size")).alias("tables"),
        F.struct(F.lit(PRODUCER_NAME).alias("name"), F.lit(PRODUCER_VERSION).alias("version"),
                 F.lit("").alias("git_sha")).alias("producer"),
        F.struct(F.lit("").alias("prev_event_hash"), F.lit("").alias("event_hash")).alias("chain"))
    return files.select("network", "era_id", "version_label", "ledger_start", "ledger_end", "row_count",
                        F.col("data_key").alias("storage_path"), ev.alias("ev")) \
        .select("*", F.col("ev.event_id").alias("event_id"), F.col("ev.timestamp").alias("timestamp"))


def chain_new_events(events: DataFrame, existing_audit: DataFrame, emitter: str = EMITTER) -> DataFrame:
    """Events not yet in the log, linked after each chain's current head.

    They go to the chains of ``emitter``, or each to that of its own column of this
    name. Returns event_id, file_name, path and the JSON body with both chain
    hashes filled in.
    """
    known = audit.valid_events(existing_audit)
    fresh = events.join(known.select("event_id").distinct(), "event_id", "left_anti")
    if "emitter" not in fresh.columns:
        fresh = fresh.withColumn("emitter", F.lit(emitter))
    heads = audit.chain_heads_of(known).drop("head_path")
    fname = F.concat_ws("_", "network", "era_id", "version_label",
                        F.concat_ws("-", F.col("ledger_start").cast("string"), F.col("ledger_end").cast("string")))
    fresh = (fresh.withColumn("file_name", F.concat(fname, F.lit(".json")))
             .withColumn("path", F.concat(F.lit("audit/"), F.col("emitter"), F.lit("/"), F.col("file_name"))))
    linked = audit.relink(fresh.select("path", *audit.CHAIN_KEY, "ledger_start", "ev"), heads)
    j = fresh.join(linked.select("path", "new_prev_hash", "new_event_hash"), "path")
    final = F.struct(*[F.col("ev")[f] for f in ["version", "event_type", "event_id", "timestamp", "partition",
                                                  "tables", "producer"]],
                     F.struct(F.col("new_prev_hash").alias("prev_event_hash"),
                              F.col("new_event_hash").alias("event_hash")).alias("chain"))
    return j.select("event_id", "file_name", "path", F.to_json(final).alias("body"),
                    json_event_hash(F.col("ev"), F.col("new_prev_hash")).alias("_check"), "new_event_hash")


def committed_ranges(spark: SparkSession, manifest_log: str, like: DataFrame) -> DataFrame | None:
    """File facts of every range committed by a manifest in ``manifest_log``
    (None when the log is empty): network, era_id, version_label, bounds,
    row_count, byte_size, checksum and the data key."""
    if not snapshots.has_rows(spark, manifest_log):
        return None
    log = snapshots.read_log(spark, manifest_log, like)
    once = log.groupBy("path").agg(F.max("body").alias("body"))
    m = documents.manifest_table(documents.parse_manifests(once)).filter(F.col("valid"))
    return m.select("network", "era_id", F.col("version").alias("version_label"), "ledger_start", "ledger_end",
                    "row_count", "byte_size", "checksum",
                    F.concat(F.regexp_replace("path", r"_manifest\.json$", ""), F.col("file")).alias("data_key"))


@dataclass
class BackfillResult:
    statuses: DataFrame
    files: DataFrame | None
    manifests: DataFrame | None
    events: DataFrame | None
    appended_events: DataFrame | None
    run_dir: str


def _lineage_rows(t: Tables, out: PublishRoot, files: DataFrame, all_writes: DataFrame,
                  created_at: str) -> DataFrame:
    """Lineage writes of ``files``, each linked to what the dataset held before it."""
    c = F.col
    source = F.regexp_extract("path", r"^(.*)/[^/]+/[^/]+$", 1)
    src = (archive.with_name_fields(t.ledger_files.select("path")).filter(c("name_seq").isNotNull())
           .groupBy("network").agg(F.min(source).alias("source_location")))
    root_uri = out.root.rstrip("/") + "/" if ":/" in out.root else f"file://{os.path.abspath(out.root)}/"
    new = files.join(src, "network", "left").select(
        P.dataset_id(c("version_label"), c("era_id"), c("network")).alias("dataset_id"), "ledger_start", "ledger_end",
        "row_count", "byte_size", "checksum", F.lit(None).cast("string").alias("prev_hash"),
        c("data_key").alias("storage_path"), F.concat(F.lit(root_uri), c("data_key")).alias("storage_uri"),
        F.lit(f"{PRODUCER_NAME}@{PRODUCER_VERSION}").alias("producer_version"),
        F.lit(None).cast("string").alias("producer_git_sha"), F.lit("archive").alias("source_type"),
        "source_location", F.to_timestamp(F.lit(created_at)).alias("created_at"))
    both = all_writes.select(*new.columns, F.lit(False).alias("_new")).unionByName(new.withColumn("_new", F.lit(True)))
    return both.withColumn("prev_hash", catalog.expected_prev_hash()).filter("_new").drop("_new")


def run_backfill(spark: SparkSession, t: Tables, out_root: str, run_time: str,
                 codec: str = "snappy", planner=None, selection: Selection | None = None) -> BackfillResult:
    """Plan and publish the active eras of networks without era conflicts, all
    or those of ``selection``.

    ``out_root`` holds the service's own tables; running again with the same
    root continues from them, so a second run after success writes nothing.
    ``planner(t, lineage_writes, store_keys)`` replaces the range statuses and the
    decoded points behind them (the stream uses it to publish only ranges that
    are complete).
    """
    out = PublishRoot(out_root)
    run_dir = out.path("_runs", uuid.uuid4().hex[:12])
    lineage_log = out.path("lineage_writes")
    manifest_log = out.path("manifests")
    audit_log = out.path("audit_files")
    run_log_path = out.path("run_log")
    all_writes = t.lineage_writes.unionByName(snapshots.read_log(spark, lineage_log, t.lineage_writes))
    own_manifests = snapshots.read_log(spark, manifest_log, t.manifests)
    store_keys = t.store_objects.select("object_key").unionByName(
        own_manifests.select(F.col("path").alias("object_key")))

    # The spans (one row per active era) need the highest sequence of every
    # network; computing them once keeps each later step from rescanning the
    # listing for it.
    shared_dir(spark)
    spans = publish_spans(t).checkpoint()
    if planner:
        plan, points = planner(t, all_writes, store_keys)
    else:
        listed_points(t.ledger_files).write.parquet(os.path.join(run_dir, "points"))
        points = spark.read.parquet(os.path.join(run_dir, "points"))
        plan = backfill_plan(t, all_writes, store_keys, spans, points, selection)
    plan.write.parquet(os.path.join(run_dir, "plan"))
    plan = spark.read.parquet(os.path.join(run_dir, "plan"))
    # A range this root already committed is never written again (a replayed
    # stream batch may still call it published); the steps after the
    # manifest catch up on it below.
    own_keys = own_manifests.select(
        *[F.regexp_extract("path", P.STORE_KEY_PATTERN, i).alias(c)
          for i, c in ((1, "network"), (2, "era_id"), (3, "version_label"))],
        *[F.regexp_extract("path", P.STORE_KEY_PATTERN, i).try_cast("bigint").alias(c)
          for i, c in ((5, "ledger_start"), (6, "ledger_end"))])
    published = plan.filter(F.col("status") == "published").join(own_keys, [*RANGE_KEY, "ledger_end"], "left_anti")

    # Dataset keys with something to publish: bounded by the era configuration.
    keys = [tuple(r) for r in published.select("network", "era_id", "version_label").distinct().collect()]
    if keys:
        staged = os.path.join(run_dir, "staged")
        stage(bronze_for_ranges(t, spans, published, run_time), staged)
        write_bronze_files(spark, spark.read.parquet(staged), out, keys, codec)
        remove_own(spark, staged)

    files = manifests = events = appended = None
    if keys:
        written_files(spark, out, published, keys).write.parquet(os.path.join(run_dir, "files"))
        files = spark.read.parquet(os.path.join(run_dir, "files"))
        check_written(files)
        # Manifests: the commit marker, written after the data files.
        manifests = manifest_documents(files, run_time)
        docs = manifests.select(F.col("manifest_path").alias("path"), F.col("document").alias("body"))
        sidecars.write_documents(docs, out.root).count()
        snapshots.append_log(docs, manifest_log)
        events = audit_event_rows(files, run_time)

    # Lineage and audit events for every range a manifest of this root
    # commits and that lacks them: this run's ranges, and any left behind by
    # a run that stopped between steps.
    recorded = committed_ranges(spark, manifest_log, t.manifests)
    if recorded is not None:
        c = F.col
        own_lineage = snapshots.read_log(spark, lineage_log, t.lineage_writes)
        unrecorded = (recorded.withColumn("dataset_id", P.dataset_id(c("version_label"), c("era_id"), c("network")))
                      .join(own_lineage.select(*catalog.LINEAGE_KEY), catalog.LINEAGE_KEY, "left_anti"))
        # Lineage, appended to the write log; the catalog state is a new snapshot.
        lineage = _lineage_rows(t, out, unrecorded, all_writes, run_time)
        snapshots.append_log(lineage, lineage_log)
        all_writes = t.lineage_writes.unionByName(snapshots.read_log(spark, lineage_log, t.lineage_writes))
        snapshots.write_snapshot(catalog.upsert_lineage(all_writes), out.path("catalog", "lineage"))
        # Audit events not yet logged, linked after the current heads of this
        # emitter's chains (event ids follow from the range, so a logged event
        # is never appended twice).
        existing = t.audit_files.unionByName(snapshots.read_log(spark, audit_log, t.audit_files))
        appended = chain_new_events(audit_event_rows(recorded, run_time), existing)
        appended.write.parquet(os.path.join(run_dir, "appended_events"))
        appended = spark.read.parquet(os.path.join(run_dir, "appended_events"))
        sidecars.write_documents(appended.select("path", "body"), out.root).count()
        snapshots.append_log(appended.select("path", "body"), audit_log)

    # Quality verdicts of every range that was validated (not skipped).
    validated = plan.filter(F.col("status") != "skipped")
    good = points.filter(F.col("_good")).select("network", F.col("seq").alias("ledger_sequence"))
    verdicts = quality.validate_partitions(validated.select("network", "era_id", "version_label", "ledger_start",
                                                            "ledger_end"),
                                           good, spans, t.era_configs)
    qlog = out.path("quality_log")
    new_quality = catalog.upsert_quality([(verdicts, run_time)])
    if recorded is not None:
        # Committed ranges without a verdict (a run stopped before this step)
        # passed validation before they were published.
        have = snapshots.read_log(spark, qlog, new_quality).select(*catalog.LINEAGE_KEY).unionByName(
            new_quality.select(*catalog.LINEAGE_KEY))
        passed = recorded.select("network", "era_id", "version_label", "ledger_start", "ledger_end",
                                 F.lit(True).alias("passed"), F.array().cast("array<string>").alias("errors"))
        caught_up = catalog.upsert_quality([(passed, run_time)]).join(have, catalog.LINEAGE_KEY, "left_anti")
        new_quality = new_quality.unionByName(caught_up)
    snapshots.append_log(new_quality, qlog)
    qstate = snapshots.read_log(spark, qlog, new_quality)
    latest_q = qstate.groupBy(*catalog.LINEAGE_KEY).agg(
        F.max_by(F.struct("passed", "error_message", "created_at"), "created_at").alias("_q")) \
        .select(*catalog.LINEAGE_KEY, "_q.*")
    snapshots.write_snapshot(latest_q, out.path("catalog", "quality"))
    snapshots.write_snapshot(latest_q.filter(~F.col("passed")), out.path("catalog", "quality_failures"))

    # Run log, then the progress table (one checkpoint per network and era).
    status_map = (F.when(F.col("status") == "published", F.lit("ok"))
                  .when(F.col("status") == "failed", F.lit("failed")).otherwise(F.lit("skipped")))
    sizes = files.select(*RANGE_KEY, F.col("byte_size").alias("_bytes")) if files is not None else None
    runrows = plan if sizes is None else plan.join(sizes, RANGE_KEY, "left")
    if sizes is None:
        runrows = runrows.withColumn("_bytes", F.lit(None).cast("bigint"))
    runrows = runrows.select(
        "network", "era_id", "version_label", "ledger_start", "ledger_end", status_map.alias("status"),
        F.when(F.col("status") == "failed", F.lit("validation")).alias("error_kind"),
        F.lit(1).alias("attempts"),
        F.when(F.col("status") == "published", F.col("row_count")).alias("row_count"),
        F.when(F.col("status") == "published", F.col("_bytes")).alias("byte_size"),
        F.lit(None).cast("double").alias("build_seconds"), F.lit(None).cast("double").alias("upload_seconds"),
        F.lit(None).cast("double").alias("commit_seconds"), F.to_timestamp(F.lit(run_time)).alias("finished_at"))
    if recorded is not None:
        # Committed ranges whose successful attempt was never logged.
        logged_ok = snapshots.read_log(spark, run_log_path, runrows).unionByName(runrows) \
            .filter(F.col("status") == "ok").select(*RANGE_KEY)
        missed = (recorded.join(logged_ok, RANGE_KEY, "left_anti")
                  .select("network", "era_id", "version_label", "ledger_start", "ledger_end",
                          F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error_kind"),
                          F.lit(1).alias("attempts"), "row_count", "byte_size",
                          F.lit(None).cast("double").alias("build_seconds"),
                          F.lit(None).cast("double").alias("upload_seconds"),
                          F.lit(None).cast("double").alias("commit_seconds"),
                          F.to_timestamp(F.lit(run_time)).alias("finished_at")))
        runrows = runrows.unionByName(missed)
    snapshots.append_log(runrows, run_log_path)
    snapshots.write_snapshot(monitor.progress_table(spark.read.parquet(run_log_path)), out.path("catalog", "progress"))
    return BackfillResult(plan, files, manifests, events, appended, run_dir)


def bronze_scan(spark: SparkSession, out_root: str, network: str, start: int, end: int) -> DataFrame:
    """Published bronze rows of ``network`` with start <= sequence <= end,
    across all eras: only files named by manifests whose range overlaps."""
    out = PublishRoot(out_root)
    nothing = spark.createDataFrame([], "ledger_sequence bigint, ledger_hash string, era_id string, "
                                        "bronze_version string, tx_count int")
    if not snapshots.has_rows(spark, out.path("manifests")):
        return nothing
    man = documents.manifest_table(documents.parse_manifests(spark.read.parquet(out.path("manifests"))))
    picked = (man.filter(F.col("valid") & (F.col("network") == network) & (F.col("ledger_end") >= start) &
                         (F.col("ledger_start") <= end))
              .select(F.concat(F.regexp_replace("path", r"_manifest\.json$", ""), F.col("file")).alias("key")))
    files = [out.path(r.key) for r in picked.collect()]
    if not files:
        return nothing
    rows = spark.read.parquet(*files)
    return (rows.filter((F.col("network") == network) & F.col("ledger_sequence").between(start, end))
            .select("ledger_sequence", "ledger_hash", "era_id", "bronze_version", "tx_count")
            # The last range of an open era is published again once it has grown.
            .dropDuplicates(["ledger_sequence"]))
