"""Several writers that publish into one output root at the same time.

Each writer works through its own copy requests. Who may write a ledger is settled
in a shared log of claims before anything is read: whichever writer comes first
enters the claims of all requests not yet in the log, its own and the others', by a
rule that depends on the requests alone (see ``claims.divide``). So the outcome is the
same whichever writer is faster.

A writer puts its files into folders of its own and then enters them in a log of
commits. A file counts once it is entered there, and a range is entered once, even if
a stopped writer and its replacement both finish it. A writer that starts again goes on
with its claims that have no commit yet. Manifests, lineage and audit events follow
from the commits.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.operators import claims
from ledgerlake.operators.decode import decoded_entries, good_filter, good_ledgers
from ledgerlake.plans import backfill, repair
from ledgerlake.session import new_run_dir
from ledgerlake.sources import archive, shared_log
from ledgerlake.sources.filesystem import remove_own
from ledgerlake.staging import staged
from ledgerlake.tables import Tables

PIECE = ["dataset_id", "ledger_start", "ledger_end"]
CLAIMS = """request_id string, writer_id string, network string, era_id string, version_label string, dataset_id string,
            ledger_start long, ledger_end long, status string"""
COMMITS = """network string, era_id string, version_label string, dataset_id string, ledger_start long, ledger_end long, file_path string,
             data_key string, file string, row_count long, byte_size long, checksum string"""
# Pieces meet ledgers in blocks of so many sequences.
BLOCK = 1 << 14


def claim(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """The log of claims, with those of all ``t.copy_requests`` in it.

    A request that gets no ledger has one row without bounds: ``rejected`` if it asks
    for none that the archive could hold, else ``covered`` by others. Ledgers that the
    catalog holds already are nobody's. An open end, or one above the network's highest
    archived ledger, means that ledger.
    """
    def missing(known: DataFrame) -> DataFrame:
        c = F.col
        requests = staged(t.copy_requests.join(known.select("request_id").distinct(), "request_id", "left_anti"), "new-requests")
        if requests.isEmpty():  # so the listing is only read when there is something to claim
            return spark.createDataFrame([], CLAIMS)
        top = archive.named_sequences(t.ledger_files).groupBy(c("network").alias("net")).agg(F.max("seq").alias("top"))
        new = (requests.join(top, c("network") == c("net"), "left")
               .withColumn("dataset_id", P.dataset_id(c("version_label"), c("era_id"), c("network")))
               .withColumn("ledger_end", F.when(c("ledger_end") == 0, c("top")).otherwise(F.least("ledger_end", "top"))))
        new = staged(new.select("request_id", "writer_id", "network", "era_id", "version_label", "dataset_id", "submitted_at", "ledger_start",
                                F.when(c("top").isNotNull(), c("ledger_end")).alias("ledger_end"), "partition_size"), "bounded-requests")
        taken = t.lineage_writes.select(*PIECE).unionByName(known.where("status = 'claimed'").select(*PIECE))
        status = (F.when(c("ledger_start").isNotNull(), "claimed").when(c("valid"), "covered").otherwise("rejected"))
        return (new.withColumn("valid", F.coalesce(c("ledger_start") <= c("ledger_end"), F.lit(False))).drop("ledger_start", "ledger_end")
                .join(claims.divide(new, taken), "request_id", "left").withColumn("status", status)
                .select("request_id", "writer_id", "network", "era_id", "version_label", *PIECE, "status"))

    return shared_log.append(spark, os.path.join(root, "claims"), CLAIMS, missing)


def open_claims(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """All claims that have no commit yet, after claiming what nobody has."""
    done = shared_log.read(spark, os.path.join(root, "commits"), COMMITS)
    return claim(spark, t, root).where(F.col("status") == "claimed").join(done.select(*PIECE), PIECE, "left_anti")


def _of_pieces(rows: DataFrame, seq: str, pieces: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (network and a sequence) with each piece of their network that holds them."""
    block = lambda c: F.floor(F.col(c) / BLOCK)
    cut = pieces.withColumnRenamed("network", "of_network").withColumn("block", F.explode(F.sequence(block("ledger_start"), block("ledger_end"))))
    held = (F.col("network") == F.col("of_network")) & (block(seq) == F.col("block")) & F.col(seq).between(F.col("ledger_start"), F.col("ledger_end"))
    return rows.join(cut, held, how)


def _files_of(ledger_files: DataFrame, pieces: DataFrame, how: str = "left_semi", *more: str) -> DataFrame:
    """The listing's rows whose names lie in ``pieces``, with the columns ``more`` of each piece."""
    path = F.col("path")
    named = ledger_files.withColumns({"network": P.archive_network(path), "name_seq": P.ledger_name_seq(path)})
    return _of_pieces(named, "name_seq", pieces, how).select(*ledger_files.columns, *more)


def claimed_files(t: Tables, claimed: DataFrame) -> DataFrame:
    """The listing's rows in ``claimed``, each with ``owner``, the digest of its writer's id.

    They are stored by owner, so however many writers there are, the listing is read once
    for all of them. A row that a writer claimed for two datasets is there twice, like a
    path that was listed twice.
    """
    path = new_run_dir(t.spark, "claimed-files")
    rows = _files_of(t.ledger_files, claimed.withColumn("owner", owner(F.col("writer_id"))), "inner", "owner")
    rows.write.option("compression", "zstd").partitionBy("owner").parquet(path)
    return t.spark.read.schema(rows.schema).parquet(path)


def owner(writer: Column) -> Column:
    return F.sha2(writer, 256)


def complete_pieces(ledger_files: DataFrame, pieces: DataFrame) -> DataFrame:
    """Those ``pieces`` of which the archive holds every ledger once, and no bad file."""
    points = decoded_entries(_files_of(ledger_files, pieces), fields=["ledger_sequence"]).select(
        "network", "name_seq", F.coalesce(good_filter(), F.lit(False)).alias("good"))
    found = _of_pieces(points, "name_seq", pieces).groupBy(*PIECE).agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct(F.when(F.col("good"), F.col("name_seq"))).alias("ledgers"))
    size = F.col("ledger_end") - F.col("ledger_start") + 1
    return pieces.join(found.where((F.col("files") == size) & (F.col("ledgers") == size)).select(*PIECE), PIECE, "left_semi")


def publish_claims(spark: SparkSession, t: Tables, root: str, writer: str, run_time: str, codec: str = "snappy",
                   files: DataFrame | None = None) -> None:
    """Write and commit whatever ``writer`` has claimed below ``root`` and can be published.
    ``files`` are the ``claimed_files`` of several writers, if they have been collected."""
    own = staged(open_claims(spark, t, root).where(F.col("writer_id") == writer), "own-claims")
    if own.isEmpty():
        return
    files = claimed_files(t, own) if files is None else files
    files = files.where(F.col("owner") == owner(F.lit(writer))).drop("owner")
    ready = staged(complete_pieces(files, own), "complete-pieces")
    keys = [tuple(r) for r in ready.select("network", "era_id", "version_label").distinct().collect()]
    if keys:
        commit(spark, root, write_pieces(spark, files, root, ready, keys, run_time, codec))


def write_pieces(spark: SparkSession, ledger_files: DataFrame, root: str, pieces: DataFrame, keys: list, run_time: str, codec: str) -> DataFrame:
    """One sorted file for each of ``pieces``, in a folder of this attempt's own; returns their facts."""
    attempt, out = uuid.uuid4().hex, backfill.PublishRoot(root)
    waiting = out.path("attempts", attempt)
    good = good_ledgers(_files_of(ledger_files, pieces), keep_payload=True)
    backfill.stage(_of_pieces(good, "ledger_sequence", pieces).select(*backfill._bronze_select(run_time)), waiting)
    backfill.write_bronze_files(spark, spark.read.parquet(waiting), out, keys, codec, attempt=attempt)
    remove_own(spark, waiting)
    written = backfill.listed_files(spark, out.path("bronze", "*", "*", "*", P.PRIMARY_TABLE, "range=*", f"attempt={attempt}"))
    files = staged(backfill.file_facts(written), "written-files")
    backfill.check_written(files)
    return files


def commit(spark: SparkSession, root: str, files: DataFrame) -> None:
    """Enter ``files`` in the log of commits, but for ranges that it has already."""
    dataset = P.dataset_id(F.col("version_label"), F.col("era_id"), F.col("network"))
    shared_log.append(spark, os.path.join(root, "commits"), COMMITS, lambda known: (
        files.withColumn("dataset_id", dataset).join(known.select(*PIECE), PIECE, "left_anti").select(*known.columns)))


def settle(spark: SparkSession, t: Tables, root: str, run_time: str) -> None:
    """Write the manifests, lineage rows and audit events that committed files still lack.
    One process at a time does this, at any time; running it again adds nothing."""
    files = shared_log.read(spark, os.path.join(root, "commits"), COMMITS)
    known = repair.with_repairs(spark, t, root).manifests
    documents = backfill.manifest_documents(files, run_time).select(F.col("manifest_path").alias("path"), F.col("document").alias("body"))
    repair.record(documents.join(known.select("path"), "path", "left_anti"), root, "manifests", as_files=True)
    stored = files.select(F.col("data_key").alias("object_key"), F.col("byte_size").alias("size"), F.lit(None).cast("timestamp").alias("modified_at"),
                          F.regexp_replace("checksum", "^sha256:", "").alias("checksum_sha256"))
    names = ("manifests", "lineage_writes", "audit_files", "datasets")
    repair.repair(spark, Tables(spark, t.base_dir, {"store_objects": stored, **{n: getattr(t, n) for n in names}}), root, run_time)


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every request: a row for each piece that it got, ``published`` or
    ``incomplete`` (the archive lacks a good file of it), or one row if it got none."""
    files = shared_log.read(spark, os.path.join(root, "commits"), COMMITS).select(*PIECE, "row_count", "data_key")
    status = F.when(F.col("status") != "claimed", F.col("status")).when(F.col("data_key").isNotNull(), "published").otherwise("incomplete")
    return (shared_log.read(spark, os.path.join(root, "claims"), CLAIMS).join(files, PIECE, "left")
            .select("request_id", "writer_id", "network", "era_id", "version_label", "ledger_start", "ledger_end", status.alias("status"), "row_count", "data_key"))


def publish_together(spark: SparkSession, t: Tables, root: str, run_time: str) -> DataFrame:
    """Run all writers of ``t.copy_requests`` at once, and return the ``outcomes``.

    If one fails, the others finish, and its error is raised after the records of what
    was committed are complete; another run on the same ``root`` continues."""
    writers = [r.writer_id for r in t.copy_requests.select("writer_id").distinct().collect()]
    files = claimed_files(t, open_claims(spark, t, root))
    with ThreadPoolExecutor(max_workers=max(1, len(writers))) as pool:
        running = [pool.submit(publish_claims, spark, t, root, writer, run_time, files=files) for writer in writers]
    settle(spark, t, root, run_time)
    for writer in running:
        writer.result()
    return outcomes(spark, root)
