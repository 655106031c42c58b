"""Following an archive listing as a Structured Streaming source.

The listing arrives as Parquet files in a folder; ``readStream`` delivers new
files in micro-batches. Each micro-batch is handled by a ``foreachBatch``
function that works with ordinary batch DataFrames and keeps its per-network
state in small snapshot tables keyed by the batch id:

* a replayed batch (after a failure) reads the state of the batch before it
  and overwrites its own outputs, so every output is written once;
* the query's ``checkpointLocation`` records which files were consumed, so a
  restarted query continues where the last committed batch ended.

Three followers share this frame: the tail of new ledger files (a file is
emitted when its sequence is above every sequence seen before in its
network; late uploads are never emitted), count-based batches of the emitted
files, and the publisher, which publishes each range once it is complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.ranges import positions
from ledgerlake.operators.sequences import prior_max
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.sources.archive import with_name_fields
from ledgerlake.sources.filesystem import committed
from ledgerlake.sources.snapshots import numbered

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("content", T.BinaryType()),
])

EMITTED_SCHEMA = "network string, path string, seq bigint, modified_at timestamp, emit_index bigint"
STATE_SCHEMA = ("network string, max_seq bigint, emitted bigint, open_index bigint, open_first bigint, "
                "open_last bigint, open_count bigint")
BATCH_SCHEMA = "network string, batch_index bigint, first_seq bigint, last_seq bigint, ledger_count bigint"


def listing_stream(spark: SparkSession, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The listing table at ``table``, one Parquet file or a folder of them, as a
    stream, oldest files first."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream's path must be a folder or a pattern; this pattern matches only the table itself.
    folder, name = os.path.split(table.rstrip("/"))
    stem, suffix = os.path.splitext(name)
    return reader.parquet(f"{folder}/{stem}.{{{suffix[1:]}}}" if suffix else table)


def _batch_dirs(spark: SparkSession, root: str) -> list[int]:
    return [i for i in numbered(spark, root, "batch") if committed(spark, f"{root}/batch={i}")]


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of the committed per-batch outputs below ``root`` (ids < ``before``)."""
    ids = [i for i in _batch_dirs(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, f"batch={i}") for i in ids])


def latest_batch(spark: SparkSession, root: str, schema, batch_id: int) -> DataFrame:
    """The committed per-batch snapshot below ``root`` with the highest id
    below ``batch_id`` (empty when there is none). A replayed batch thus
    starts from the same state as its first run."""
    ids = [i for i in _batch_dirs(spark, root) if i < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"batch={ids[-1]}"))


def _latest_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return latest_batch(spark, root, STATE_SCHEMA, batch_id)


class ArchiveFollower:
    """foreachBatch handler emitting new ledger files and count-based batches.

    ``starts`` (network, start_seq): the first sequence to follow per network.
    ``sizes`` (network, size): batch size per network; networks without one
    are followed but not batched.
    """

    def __init__(self, out_root: str, starts: DataFrame, sizes: DataFrame):
        self.out_root = out_root
        self.starts = starts
        self.sizes = sizes

    def path(self, *parts):
        return os.path.join(self.out_root, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _latest_state(spark, self.path("state"), batch_id)
        idx = (with_name_fields(batch.select("path", "modified_at")).filter(F.col("name_seq").isNotNull())
               .select("network", "path", F.col("name_seq").alias("seq"), "modified_at")
               .join(broadcast_if_small(self.starts), "network")
               .join(state.select("network", "max_seq", "emitted"), "network", "left"))
        # Highest sequence delivered earlier in this batch (bounded time blocks).
        idx = prior_max(idx, "network", "modified_at", "path", "seq", "_prior")
        keep = ((F.col("seq") >= F.col("start_seq")) &
                (F.col("max_seq").isNull() | (F.col("seq") > F.col("max_seq"))) &
                (F.col("_prior").isNull() | (F.col("seq") > F.col("_prior"))))
        kept = idx.filter(keep)
        # Emitted sequences strictly increase, so their rank is their position
        # among the batch's emitted sequences (ranked in bounded blocks).
        emitted = (kept.join(positions(kept, "network", "seq"), ["network", "seq"])
                   .withColumn("emit_index", F.coalesce(F.col("emitted"), F.lit(0)) + F.col("position"))
                   .select("network", "path", "seq", "modified_at", "emit_index"))
        out = self.path("emitted", f"batch={batch_id}")
        emitted.write.mode("overwrite").parquet(out)
        emitted = spark.read.parquet(out)

        # Count-based batches: fold this micro-batch into the open batch per network.
        parts = (emitted.join(broadcast_if_small(self.sizes), "network")
                 .withColumn("batch_index", F.floor(F.col("emit_index") / F.col("size")).cast("bigint"))
                 .groupBy("network", "batch_index", "size")
                 .agg(F.min("seq").alias("_f"), F.max("seq").alias("_l"), F.count("*").alias("_c")))
        merged = (parts.join(state.select("network", "open_index", "open_first", "open_last", "open_count"),
                             "network", "left")
                  .withColumn("_same", F.col("open_index") == F.col("batch_index"))
                  .select("network", "batch_index", "size",
                          F.when(F.col("_same"), F.least("_f", "open_first")).otherwise(F.col("_f")).alias("first_seq"),
                          F.when(F.col("_same"), F.greatest("_l", "open_last")).otherwise(F.col("_l")).alias("last_seq"),
                          (F.col("_c") + F.when(F.col("_same"), F.col("open_count")).otherwise(0)).alias("ledger_count")))
        merged.write.mode("overwrite").parquet(self.path("_merged", f"batch={batch_id}"))
        merged = spark.read.parquet(self.path("_merged", f"batch={batch_id}"))
        done = merged.filter(F.col("ledger_count") == F.col("size")).drop("size")
        done.write.mode("overwrite").parquet(self.path("batches", f"batch={batch_id}"))

        # New state: highest sequence and count emitted, and the open batch.
        grown = emitted.groupBy("network").agg(F.max("seq").alias("_m"), F.count("*").alias("_n"))
        still_open = (merged.filter(F.col("ledger_count") < F.col("size"))
                      .select("network", F.col("batch_index").alias("_oi"), F.col("first_seq").alias("_of"),
                              F.col("last_seq").alias("_ol"), F.col("ledger_count").alias("_oc")))
        moved = parts.select("network").distinct().withColumn("_moved", F.lit(True))
        new_state = (state.join(grown, "network", "full_outer").join(still_open, "network", "left")
                     .join(moved, "network", "left")
                     .select("network",
                             F.greatest("max_seq", "_m").alias("max_seq"),
                             (F.coalesce(F.col("emitted"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0)))
                             .alias("emitted"),
                             F.when(F.col("_moved"), F.col("_oi")).otherwise(F.col("open_index")).alias("open_index"),
                             F.when(F.col("_moved"), F.col("_of")).otherwise(F.col("open_first")).alias("open_first"),
                             F.when(F.col("_moved"), F.col("_ol")).otherwise(F.col("open_last")).alias("open_last"),
                             F.when(F.col("_moved"), F.col("_oc")).otherwise(F.col("open_count")).alias("open_count")))
        new_state.write.mode("overwrite").parquet(self.path("state", f"batch={batch_id}"))


def follow(stream: DataFrame, follower, checkpoint: str, available_now: bool = True):
    """Start the stream into ``follower`` with a checkpoint; returns the query."""
    writer = stream.writeStream.foreachBatch(follower).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def emitted_files(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_root, "emitted"), EMITTED_SCHEMA).select("network", "path", "seq")


def count_batches_so_far(spark: SparkSession, out_root: str, flush: bool = True) -> DataFrame:
    """Completed batches, plus each network's open remainder when ``flush``
    (the stream has ended)."""
    done = read_batches(spark, os.path.join(out_root, "batches"), BATCH_SCHEMA)
    if not flush:
        return done
    ids = _batch_dirs(spark, os.path.join(out_root, "state"))
    if not ids:
        return done
    state = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(out_root, "state", f"batch={ids[-1]}"))
    rest = state.filter(F.col("open_count") > 0).select(
        "network", F.col("open_index").alias("batch_index"), F.col("open_first").alias("first_seq"),
        F.col("open_last").alias("last_seq"), F.col("open_count").alias("ledger_count"))
    return done.unionByName(rest)
