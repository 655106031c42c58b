"""Ready-to-run jobs over a folder of the service's input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables (``ledger_files.parquet``, ``era_configs.parquet`` ...) and returns a
DataFrame. Fixed run parameters (reference times, the requested era) are the
module constants below, so every run over the same input gives the same rows.
Jobs that publish write below the session's shared folder
(``spark.checkpoint.dir``) in a fresh run folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audit, catalog, decode, eras, monitor, network, quality, ranges, reports
from ledgerlake.plans import backfill as publish
from ledgerlake.plans import repair, writers
from ledgerlake.session import new_run_dir, ship_package
from ledgerlake.sources import archive, documents, snapshots
from ledgerlake.staging import staged
from ledgerlake.streaming import archive_stream, publisher
from ledgerlake.tables import Tables

# The fixed clock of a run: ingestion time, manifest and audit timestamps and
# the reference time of health and retention reports.
RUN_TIME = "2024-07-01T00:00:00Z"
# The era whose interval is each network's requested range in range jobs.
REQUESTED_ERA = "p22"
# The network read by the single-network range jobs.
FOCUS_NETWORK = "mainnet"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    ship_package(spark)
    return Tables(spark, base_dir)


def _snapshot(spark: SparkSession, df: DataFrame, run_dir: str, table: str) -> DataFrame:
    """Write ``df`` as a new snapshot of ``table`` in ``run_dir`` (replacing
    the current one atomically) and return it as read back."""
    root = os.path.join(run_dir, table)
    snapshots.write_snapshot(df, root)
    return snapshots.read_snapshot(spark, root)


# ---- scans -----------------------------------------------------------------

def archive_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.archive_index(_t(spark, base_dir).ledger_files)


def archive_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return archive.archive_prune(t.ledger_files, t.era_configs, REQUESTED_ERA)


def archive_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return archive.archive_scan(t.ledger_files, t.era_configs, REQUESTED_ERA)


def archive_scan_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return archive.archive_scan_dense(t.ledger_files, archive.archive_index(t.ledger_files))


def range_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index entries of the focus network from its lowest sequence + 10, 2,000 long.

    The bound is joined in as a one-row table, so no value passes through the
    Spark driver.
    """
    index = archive.archive_index(_t(spark, base_dir).ledger_files)
    focus = index.filter(F.col("network") == FOCUS_NETWORK)
    lo = focus.groupBy("network").agg((F.min("seq") + 10).alias("_s"))
    return (focus.join(F.broadcast(lo), "network")
            .filter((F.col("seq") >= F.col("_s")) & (F.col("seq") <= F.col("_s") + 1999))
            .select("path", "seq"))


def archive_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return archive.archive_bounds(archive.archive_index(t.ledger_files), t.era_configs)


# ---- decode ----------------------------------------------------------------

def decompress_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decompress_payloads(_t(spark, base_dir).ledger_files)


def decode_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decode_ledgers(_t(spark, base_dir).ledger_files)


def sequence_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.sequence_mismatches(_t(spark, base_dir).ledger_files)


def ledger_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.ledger_summary(_t(spark, base_dir).ledger_files)


def payload_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.payload_fingerprint(_t(spark, base_dir).ledger_files)


def bronze_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bronze table (partitioned by network, era and range) with the
    quarantine table beside it; return the bronze rows as stored.

    One decode pass writes every listed object, the rejected ones below a folder of their own."""
    t = _t(spark, base_dir)
    run = new_run_dir(spark, "bronze_rows")
    rows = decode.judged_rows(t.ledger_files, t.era_configs, RUN_TIME)
    path = os.path.join(run, "objects")
    decode.write_bronze_table(rows, path, "accepted")
    stored = spark.read.schema(rows.schema).parquet(path)
    _snapshot(spark, decode.quarantine_of(stored), run, "quarantine")
    return stored.filter("accepted").select(*decode.BRONZE_COLUMNS)


def archive_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table beside the bronze table and return it."""
    run = new_run_dir(spark, "archive_quarantine")
    return _snapshot(spark, decode.archive_quarantine(_t(spark, base_dir).ledger_files), run, "quarantine")


# ---- the network's own record format ----------------------------------------

def real_archive_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bronze table of an archive in the network's own format; return it."""
    t = _t(spark, base_dir)
    rows = decode.bronze_of(network.bronze_ledgers(t.network_files), t.era_configs, RUN_TIME, with_range=True)
    path = os.path.join(new_run_dir(spark, "real_archive_decode"), "bronze")
    decode.write_bronze_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*decode.BRONZE_COLUMNS)


def network_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the transaction table and return it."""
    return staged(network.network_transactions(_t(spark, base_dir).network_files), "network-transactions")


def network_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.network_payments(_t(spark, base_dir).network_files)


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.account_balances(_t(spark, base_dir).network_files)


def account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.account_statements(_t(spark, base_dir).network_files)


def account_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.account_origins(network_payments(spark, base_dir))


# ---- eras ------------------------------------------------------------------

def era_route(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return eras.era_route(archive.archive_index(t.ledger_files), t.era_configs)


def era_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return eras.era_conflicts(_t(spark, base_dir).era_configs)


def era_split(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    index = archive.archive_index(t.ledger_files)
    req = index.groupBy("network").agg(F.min("seq").alias("range_start"), F.max("seq").alias("range_end"))
    return eras.era_split(req, t.era_configs)


def era_for_range(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    rng = (t.lineage_writes.join(t.datasets.select("dataset_id", "network"), "dataset_id")
           .select("network", "ledger_start", "ledger_end").distinct())
    return eras.era_for_range(rng, t.era_configs)


def era_coverage_holes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return eras.era_coverage_holes(archive.archive_index(t.ledger_files), t.era_configs)


# ---- ranges and row checks -------------------------------------------------

def _spans(t: Tables) -> DataFrame:
    return ranges.active_spans(t.era_configs, archive.named_sequences(t.ledger_files))


def range_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.range_buckets(_spans(_t(spark, base_dir)))


def count_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    good = decode.good_ledgers(t.ledger_files).select("network", F.col("ledger_sequence").alias("seq"))
    sizes = t.era_configs.filter(F.col("era_id") == REQUESTED_ERA).select(
        "network", F.col("partition_size").alias("size"))
    return ranges.count_batches(good, sizes).select("network", "batch_index", "first_seq", "last_seq",
                                                    "ledger_count")


def validate_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    spans = _spans(t)
    return quality.validate_partitions(ranges.range_buckets(spans), decode.good_ledgers(t.ledger_files),
                                       spans, t.era_configs)


def sequence_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.sequence_breaks(archive.archive_index(t.ledger_files), _spans(t), t.era_configs)


def first_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.first_missing(archive.archive_index(t.ledger_files),
                                 archive.requested_ranges(t.era_configs, REQUESTED_ERA), t.era_configs)


def ledger_chain_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ledger_chain_breaks(decode.good_ledgers(_t(spark, base_dir).ledger_files))


def ledger_chain_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ledger_chain_segments(decode.good_ledgers(_t(spark, base_dir).ledger_files))


# ---- catalog ---------------------------------------------------------------

def _lineage(t: Tables) -> DataFrame:
    return catalog.upsert_lineage(t.lineage_writes)


def upsert_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the write log into a new snapshot of the lineage table."""
    return _snapshot(spark, _lineage(_t(spark, base_dir)), new_run_dir(spark, "upsert_lineage"), "lineage")


def register_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.register_datasets(t.datasets, t.era_configs, RUN_TIME)


def upsert_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation verdicts recorded twice, the second run replacing the
    first, as a new snapshot of the quality table; failed ranges are also
    written to their own lookup table."""
    verdicts = validate_partitions(spark, base_dir)
    run = new_run_dir(spark, "upsert_quality")
    state = _snapshot(spark, catalog.upsert_quality([(verdicts, RUN_TIME), (verdicts, RUN_TIME)]), run, "quality")
    _snapshot(spark, state.filter(~F.col("passed")), run, "quality_failures")
    return state


def lineage_records(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = documents.manifest_table(documents.parse_manifests(_t(spark, base_dir).manifests))
    return catalog.lineage_records(parsed)


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.coverage_summary(_lineage(t), t.datasets)


def last_committed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.last_committed(t.datasets, _lineage(t))


def coverage_gaps_interior(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.coverage_gaps_interior(_lineage(t), t.datasets, t.era_configs)


def coverage_gaps_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.coverage_gaps_complete(_lineage(t), t.datasets, t.era_configs)


def overlapping_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.overlapping_commits(_t(spark, base_dir).lineage_writes)


def source_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    good = decode.judged_objects(t.ledger_files).filter(F.col("reason").isNull())
    return catalog.source_reconcile(_lineage(t), t.datasets, good.select("network", F.col("name_seq").alias("seq")))


def lineage_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.lineage_chain(_t(spark, base_dir).lineage_writes)


def latest_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.latest_lineage(_lineage(_t(spark, base_dir)))


def lineage_chain_walk(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.lineage_chain_walk(_lineage(_t(spark, base_dir)))


def checkpoint_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.checkpoint_drift(t.checkpoints, _lineage(t), t.datasets)


def dataset_registry_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.dataset_registry_gaps(t.era_configs, t.datasets, t.lineage_writes)


def pending_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.pending_partitions(ranges.range_buckets(_spans(t)), t.lineage_writes, t.store_objects)


def resume_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.resume_filter(archive.archive_index(t.ledger_files), t.checkpoints, t.era_configs)


# ---- documents and audit ---------------------------------------------------

def manifest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.manifest_load(_t(spark, base_dir).manifests)


def audit_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed audit table, original body kept, and return its columns."""
    table = documents.audit_table(documents.parse_audit(_t(spark, base_dir).audit_files), "body")
    stored = _snapshot(spark, table, new_run_dir(spark, "audit_log_load"), "audit_log")
    return stored.drop("body")


def audit_hash_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_hash_json(_t(spark, base_dir).audit_files)


def audit_hash_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_hash_compact(_t(spark, base_dir).audit_files)


def audit_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_chain(_t(spark, base_dir).audit_files)


def chain_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.chain_heads(_t(spark, base_dir).audit_files)


def audit_verify(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_verify(_t(spark, base_dir).audit_files)


def audit_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.audit_retention(_t(spark, base_dir).audit_files, RUN_TIME)


# ---- monitoring ------------------------------------------------------------

def ingest_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.ingest_counters(_t(spark, base_dir).run_log)


def partition_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.partition_histograms(_t(spark, base_dir).run_log)


def ingest_health(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return monitor.ingest_health(t.checkpoints, t.run_log, t.era_configs, RUN_TIME)


def retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.retry_summary(_t(spark, base_dir).run_log)


def progress_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite the progress table with one new snapshot and return it."""
    progress = monitor.progress_table(_t(spark, base_dir).run_log)
    return _snapshot(spark, progress, new_run_dir(spark, "progress_table"), "progress")


def throughput_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.throughput_daily(_t(spark, base_dir).run_log)


def build_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.build_time_quantiles(_t(spark, base_dir).run_log)


# ---- ledger and store reports ----------------------------------------------

def largest_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.largest_ledgers(decode.good_ledgers(_t(spark, base_dir).ledger_files))


def daily_ledger_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_ledger_activity(decode.good_ledgers(_t(spark, base_dir).ledger_files))


def protocol_version_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.protocol_version_profile(decode.good_ledgers(_t(spark, base_dir).ledger_files))


def close_interval_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.close_interval_quantiles(decode.good_ledgers(_t(spark, base_dir).ledger_files))


def approx_distinct_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    lf = _t(spark, base_dir).ledger_files
    return reports.approx_distinct_ledgers(decode.good_ledgers(lf), archive.archive_index(lf))


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_files(_t(spark, base_dir).ledger_files)


def store_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_inventory(_t(spark, base_dir).store_objects)


def verify_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return reports.verify_checksums(documents.manifest_load(t.manifests),
                                    reports.store_inventory(t.store_objects, keep_checksum=True))


def store_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    lin = t.lineage_writes.join(t.datasets.select("dataset_id", "network", "era_id", "version"), "dataset_id")
    ev = documents.audit_log_load(t.audit_files).filter(F.col("valid")).withColumnRenamed("version_label", "version")
    return reports.store_reconcile(reports.store_inventory(t.store_objects), t.manifests, lin, ev)


def archive_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lf = _t(spark, base_dir).ledger_files
    entries = staged(decode.judged_objects(lf, ("ledger_hash", "previous_ledger_hash")), "judged-objects")
    return reports.archive_integrity_report(lf, entries)


# ---- publishing ------------------------------------------------------------
# Each of these runs the publish job into a fresh folder below the session's
# shared folder and reports on what it wrote.

BRONZE_CODEC = "snappy"


def _publish(spark: SparkSession, base_dir: str, job: str) -> publish.BackfillResult:
    return publish.run_backfill(spark, _t(spark, base_dir), new_run_dir(spark, job), RUN_TIME, BRONZE_CODEC)


def backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every range that is ready; one status row per range."""
    res = _publish(spark, base_dir, "backfill")
    return res.statuses.select("network", "era_id", "version_label", "ledger_start", "ledger_end", "status",
                               "row_count")


def write_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    res = _publish(spark, base_dir, "write_bronze")
    if res.files is None:
        return spark.createDataFrame([], "network string, era_id string, version_label string, ledger_start bigint, "
                                         "ledger_end bigint, row_count bigint, first_seq bigint, last_seq bigint, "
                                         "sorted boolean, byte_size bigint")
    return res.files.select("network", "era_id", "version_label", "ledger_start", "ledger_end", "row_count",
                            "first_seq", "last_seq", "sorted", "byte_size")


def file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    res = _publish(spark, base_dir, "file_checksums")
    if res.files is None:
        return spark.createDataFrame([], "file_path string, checksum string, byte_size bigint, row_count bigint")
    return res.files.select("file_path", "checksum", "byte_size", "row_count")


def build_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    res = _publish(spark, base_dir, "build_manifests")
    if res.manifests is None:
        return spark.createDataFrame([], "network string, era_id string, version_label string, ledger_start bigint, "
                                         "ledger_end bigint, dir string, manifest_path string, document string")
    return res.manifests


def audit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    res = _publish(spark, base_dir, "audit_events")
    if res.events is None:
        return spark.createDataFrame([], "event_id string, network string, era_id string, version_label string, "
                                         "ledger_start bigint, ledger_end bigint, timestamp string, row_count bigint, "
                                         "storage_path string")
    return res.events.select("event_id", "network", "era_id", "version_label", "ledger_start", "ledger_end",
                             "timestamp", "row_count", "storage_path")


def write_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    res = _publish(spark, base_dir, "write_audit_log")
    if res.appended_events is None:
        return spark.createDataFrame([], "event_id string, file_name string, body string")
    return res.appended_events.select("event_id", "file_name", "body")


def bronze_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows of the focus network between its lowest indexed
    sequence + 10 and + 5,000, read back through the manifests."""
    t = _t(spark, base_dir)
    root = new_run_dir(spark, "bronze_scan")
    publish.run_backfill(spark, t, root, RUN_TIME, BRONZE_CODEC)
    lowest = (archive.archive_index(t.ledger_files).filter(F.col("network") == FOCUS_NETWORK)
              .agg(F.min("seq")).first()[0])
    if lowest is None:
        return spark.createDataFrame([], "ledger_sequence bigint, ledger_hash string, era_id string, "
                                         "bronze_version string, tx_count int")
    return publish.bronze_scan(spark, root, FOCUS_NETWORK, lowest + 10, lowest + 5000)


def concurrent_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Let all writers of the copy requests publish into one root at once; return
    what each request got."""
    return writers.publish_together(spark, _t(spark, base_dir), new_run_dir(spark, "concurrent_publish"), RUN_TIME)


def publish_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the missing records of half-published ranges; return what each range
    lacked and whether it could be completed."""
    return repair.repair(spark, _t(spark, base_dir), new_run_dir(spark, "publish_repair"), RUN_TIME)


# ---- streaming -------------------------------------------------------------
# The listing table is read as a file stream (all of it available now); the
# followers keep their state below a fresh run folder, with the stream's
# checkpoint beside it, so a restart continues where it stopped.

def _listing_stream(spark: SparkSession, base_dir: str):
    return archive_stream.listing_stream(spark, os.path.join(base_dir, "ledger_files.parquet"))


def _follow_archive(spark: SparkSession, base_dir: str, job: str) -> str:
    t = _t(spark, base_dir)
    root = new_run_dir(spark, job)
    starts_path = os.path.join(root, "_starts")
    (archive.archive_index(t.ledger_files).groupBy("network").agg(F.min("seq").alias("start_seq"))
     .write.parquet(starts_path))
    sizes = t.era_configs.filter(F.col("era_id") == REQUESTED_ERA).select(
        "network", F.col("partition_size").alias("size"))
    follower = archive_stream.ArchiveFollower(root, spark.read.parquet(starts_path), sizes)
    query = archive_stream.follow(_listing_stream(spark, base_dir), follower, os.path.join(root, "_checkpoint"))
    query.awaitTermination()
    return root


def stream_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail the listing: each new ledger file above everything seen before, once."""
    return archive_stream.emitted_files(spark, _follow_archive(spark, base_dir, "stream_archive"))


def stream_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-based batches of the tailed files, the remainder flushed at the end."""
    return archive_stream.count_batches_so_far(spark, _follow_archive(spark, base_dir, "stream_batches"))


def stream_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each complete range once as the listing streams in."""
    root = new_run_dir(spark, "stream_publish")
    handler = publisher.StreamPublisher(_t(spark, base_dir), root, RUN_TIME, BRONZE_CODEC)
    query = archive_stream.follow(_listing_stream(spark, base_dir), handler, os.path.join(root, "_checkpoint"))
    query.awaitTermination()
    return publisher.stream_statuses(spark, root)
