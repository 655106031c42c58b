"""Publishing ranges from a streamed listing as they become complete.

Each micro-batch decodes the headers of the files it delivers, once, and adds a
small row per file (path, sequence, good or not) to the open entries: those of
ranges that are not decided yet. It then decides every range that is complete
(all of start..end has arrived, late uploads included) and not decided before:

* ``skipped`` when the catalog or store already holds it;
* ``failed`` when its files do not validate;
* ``published`` when it validates and every earlier range of its era is
  complete and published or skipped. A range behind an incomplete range
  waits; a range behind a failure is never published.

The bytes of a published range are read from the listing table when it is
published; the stream's state never holds any. Published ranges go through the
same steps as the bounded job, with the same output root, so the audit chain
continues across micro-batches and a replayed micro-batch publishes nothing
twice. The last range of an unbounded era is only decided once it is full.

Decisions are final, so entries of decided ranges (and of no range) leave the
state: a batch reads the open entries and its own delivery, never the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators import catalog
from ledgerlake.operators.decode import decoded_entries, good_filter
from ledgerlake.operators.ranges import assign_ranges
from ledgerlake.plans.backfill import RANGE_KEY, dataset_conflicts, run_backfill
from ledgerlake.sources.filesystem import committed
from ledgerlake.streaming.archive_stream import latest_batch, read_batches
from ledgerlake.tables import Tables

ENTRY_SCHEMA = "path string, network string, seq bigint, modified_at timestamp, _good boolean"
DECIDED_SCHEMA = ("network string, era_id string, version_label string, range_index bigint, ledger_start bigint, "
                  "ledger_end bigint, status string, row_count bigint")


SEEN_SCHEMA = "network string, max_seq bigint"


def stream_ranges(eras: DataFrame, index: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Ranges of active eras (of networks without era conflicts) up to the
    highest arrived sequence (in ``index`` or, earlier, in ``seen``); a
    range's end is never clipped to what has arrived, only to its era's end."""
    top = index.select("network", "seq")
    if seen is not None:
        top = top.unionByName(seen.select("network", F.col("max_seq").alias("seq")))
    top = top.groupBy("network").agg(F.max("seq").alias("_max"))
    e = (eras.filter(F.col("active")).join(dataset_conflicts(eras), "network", "left_anti").join(top, "network")
         .withColumn("_era_end", F.when(F.col("ledger_end") != 0, F.col("ledger_end")))
         .withColumn("_last", F.least(F.col("_max"), F.coalesce(F.col("_era_end"), F.col("_max"))))
         .filter(F.col("ledger_start") <= F.col("_last")))
    k = F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("_last") - F.col("ledger_start")) / F.col("partition_size")).cast("bigint")))
    r = e.withColumn("range_index", k)
    start = F.col("ledger_start") + F.col("range_index") * F.col("partition_size")
    end = start + F.col("partition_size") - 1
    end = F.when(F.col("_era_end").isNotNull(), F.least(end, F.col("_era_end"))).otherwise(end)
    return r.select("network", "era_id", "version_label", "range_index", start.alias("ledger_start"),
                    end.alias("ledger_end"))


def era_spans(eras: DataFrame) -> DataFrame:
    """Active eras of networks without conflicts as open-ended spans, for
    placing sequences in ranges by arithmetic (ranges are never clipped to
    what has arrived)."""
    unbounded = F.lit(2 ** 62).cast("bigint")
    return (eras.filter(F.col("active")).join(dataset_conflicts(eras), "network", "left_anti")
            .select("network", "era_id", "version_label", F.col("ledger_start").alias("span_start"),
                    F.when(F.col("ledger_end") != 0, F.col("ledger_end")).otherwise(unbounded).alias("span_end"),
                    F.col("partition_size").alias("size")))


def decide(eras: DataFrame, entries: DataFrame, lineage_writes: DataFrame, store_keys: DataFrame, decided: DataFrame,
           seen: DataFrame | None = None) -> DataFrame:
    """New terminal statuses for complete, undecided ranges.

    ``entries`` (network, seq, _good) are the arrived files of undecided ranges,
    one per path. Decided ranges take part only through their status: a failed
    one keeps holding later ranges back.
    """
    points = entries.select("network", "seq", "_good")
    rng = stream_ranges(eras, points, seen)
    reasons = catalog.pending_partitions(rng, lineage_writes, store_keys)
    per = (assign_ranges(points, era_spans(eras), "seq", eras).groupBy(*RANGE_KEY).agg(
        F.countDistinct("seq").alias("_arrived"), F.count_if("_good").alias("_n_good"),
        F.countDistinct(F.when(F.col("_good"), F.col("seq"))).alias("_d_good"), F.count_if(~F.col("_good")).alias("_n_bad")))
    m = F.col("ledger_end") - F.col("ledger_start") + 1
    was = decided.select(*RANGE_KEY, F.col("status").alias("_was"))
    j = (rng.join(reasons, RANGE_KEY + ["ledger_end"]).join(per, RANGE_KEY, "left").join(was, RANGE_KEY, "left")
         .withColumn("_complete", F.coalesce(F.col("_arrived") == m, F.lit(False)))
         .withColumn("_clean", F.coalesce((F.col("_n_good") == m) & (F.col("_d_good") == m) & (F.col("_n_bad") == 0), F.lit(False))))
    stored = (F.col("reason") != "pending") | F.coalesce(F.col("_was").isin("skipped", "published"), F.lit(False))
    before = (Window.partitionBy("network", "era_id", "version_label").orderBy("range_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Ranges the catalog or store already holds never hold later ones back,
    # arrived or not; any other range holds them until it is complete and valid.
    holding = ~stored & (~F.col("_complete") | ~F.col("_clean"))
    held = F.coalesce(F.max(holding.cast("int")).over(before), F.lit(0)) == 1
    status = (F.when(~F.col("_complete"), F.lit(None).cast("string")).when(F.col("reason") != "pending", F.lit("skipped"))
              .when(~F.col("_clean"), F.lit("failed")).when(~held, F.lit("published")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull() & F.col("_was").isNull())
            .select("network", "era_id", "version_label", "range_index", "ledger_start", "ledger_end", "status",
                    F.coalesce(F.col("_d_good"), F.lit(0)).cast("bigint").alias("row_count")))


class StreamPublisher:
    """foreachBatch handler that publishes complete ranges once."""

    def __init__(self, base_tables: Tables, out_root: str, run_time: str, codec: str = "snappy"):
        self.t = base_tables
        self.out_root = out_root
        self.run_time = run_time
        self.codec = codec

    def path(self, *parts):
        return os.path.join(self.out_root, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        eras = self.t.era_configs
        arrived = self.path("arrived", f"batch={batch_id}")
        decoded = decoded_entries(batch, fields=["ledger_sequence"])
        (decoded.select("path", "network", F.col("name_seq").alias("seq"), "modified_at",
                        F.coalesce(good_filter(), F.lit(False)).alias("_good"))
         .write.mode("overwrite").parquet(arrived))
        # A path delivered again counts once: its latest upload, a good one first.
        entries = (latest_batch(spark, self.path("open"), ENTRY_SCHEMA, batch_id)
                   .unionByName(spark.read.schema(ENTRY_SCHEMA).parquet(arrived))
                   .groupBy("path", "network", "seq").agg(F.max(F.struct("modified_at", "_good")).alias("_l"))
                   .select("path", "network", "seq", "_l.*"))
        seen = latest_batch(spark, self.path("seen"), SEEN_SCHEMA, batch_id)
        decided = read_batches(spark, self.path("decided"), DECIDED_SCHEMA, before=batch_id)
        new_path = self.path("decided", f"batch={batch_id}")

        def planner(tables, writes, store_keys):
            # Decisions are final: a replay of this batch keeps the ones its
            # first attempt committed (ranges it already published are then
            # completed, not published again).
            if not committed(spark, new_path):
                decide(eras, entries, writes, store_keys, decided, seen).write.mode("overwrite").parquet(new_path)
            return spark.read.parquet(new_path), entries

        run_backfill(spark, self.t, self.path("publish"), self.run_time, self.codec, planner=planner)

        # What the next batch starts from: the entries of ranges still
        # undecided, and the highest sequence seen per network.
        now_decided = read_batches(spark, self.path("decided"), DECIDED_SCHEMA, before=batch_id + 1)
        still_open = (assign_ranges(entries, era_spans(eras), "seq", eras)
                      .join(now_decided.select(*RANGE_KEY), RANGE_KEY, "left_anti").select(*entries.columns))
        still_open.write.mode("overwrite").parquet(self.path("open", f"batch={batch_id}"))
        (entries.select("network", F.col("seq").alias("max_seq")).unionByName(seen)
         .groupBy("network").agg(F.max("max_seq").alias("max_seq"))
         .write.mode("overwrite").parquet(self.path("seen", f"batch={batch_id}")))


def stream_statuses(spark, out_root: str) -> DataFrame:
    """Every decided range with its status and row count."""
    d = read_batches(spark, os.path.join(out_root, "decided"), DECIDED_SCHEMA)
    return d.select("network", "era_id", "version_label", "ledger_start", "ledger_end", "status", "row_count")


def publish_root(out_root: str) -> str:
    return os.path.join(out_root, "publish")
