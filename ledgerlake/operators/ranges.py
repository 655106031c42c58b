"""Cutting eras into range partitions and assigning ledgers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sequences import range_index
from ledgerlake.operators.sizing import broadcast_if_small

# Width of the sequence blocks used to rank sequences without a per-network
# window: each block holds at most this many distinct sequences.
RANK_BLOCK = 1 << 16


def active_spans(eras: DataFrame, index: DataFrame) -> DataFrame:
    """Active eras of networks with index entries, with their cut interval.

    ``index`` needs only (network, seq); repeated rows do not matter.

    span_end is the era end, or the network's highest indexed sequence when
    the era is unbounded or ends above it. Spans with start > end are dropped.
    """
    top = index.groupBy("network").agg(F.max("seq").alias("max_seq"))
    e = eras.filter(F.col("active")).join(top, "network")
    end = F.when((F.col("ledger_end") == 0) | (F.col("ledger_end") > F.col("max_seq")),
                 F.col("max_seq")).otherwise(F.col("ledger_end"))
    return (e.select("network", "era_id", "version_label", F.col("ledger_start").alias("span_start"),
                     end.alias("span_end"), F.col("partition_size").alias("size"))
            .filter(F.col("span_start") <= F.col("span_end")))


def range_buckets(spans: DataFrame) -> DataFrame:
    """Ranges of ``size`` anchored at each span start; the last one is clipped.
    A span with start > end has no ranges."""
    k = F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("span_end") - F.col("span_start")) / F.col("size")).cast("bigint")))
    r = spans.filter(F.col("span_start") <= F.col("span_end")).withColumn("range_index", k)
    start = F.col("span_start") + F.col("range_index") * F.col("size")
    return r.select("network", "era_id", "version_label", "range_index",
                    start.alias("ledger_start"),
                    F.least(start + F.col("size") - 1, F.col("span_end")).alias("ledger_end"))


def assign_ranges(points: DataFrame, spans: DataFrame, seq_col: str = "seq",
                  eras: DataFrame | None = None) -> DataFrame:
    """Attach (era_id, version_label, range_index, ledger_start, ledger_end) of
    every span holding each point; overlapping spans give one row each.

    ``eras``, the era list the spans were cut from, bounds their number and
    is what the broadcast size check counts."""
    s = broadcast_if_small(spans.withColumnRenamed("network", "_net"), bounded_by=eras)
    cond = ((F.col("network") == F.col("_net")) & (F.col(seq_col) >= F.col("span_start")) &
            (F.col(seq_col) <= F.col("span_end")))
    j = points.join(s, cond).drop("_net")
    k = range_index(F.col(seq_col), F.col("span_start"), F.col("size"))
    start = F.col("span_start") + k * F.col("size")
    return (j.withColumn("range_index", k)
            .withColumn("ledger_start", start)
            .withColumn("ledger_end", F.least(start + F.col("size") - 1, F.col("span_end")))
            .drop("span_start", "span_end", "size"))


def positions(df: DataFrame, key: str, seq: str, block: int = RANK_BLOCK) -> DataFrame:
    """0-based position of each distinct ``seq`` among those of its ``key``.

    Sequences are ranked inside bounded blocks (seq div ``block``); block
    offsets are a running sum over the per-block counts, a table of one row
    per block. No task ever holds more than one block.
    """
    d = df.select(key, seq).distinct().withColumn("_b", F.floor(F.col(seq) / block).cast("bigint"))
    counts = d.groupBy(key, "_b").agg(F.count("*").alias("_n"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    wr = Window.partitionBy(key, "_b").orderBy(seq)
    return (d.withColumn("_r", F.row_number().over(wr))
            .join(offsets, [key, "_b"])
            .select(key, seq, (F.col("_off") + F.col("_r") - 1).alias("position")))


def count_batches(ledgers: DataFrame, sizes: DataFrame, key: str = "network",
                  seq: str = "seq") -> DataFrame:
    """Batches of a fixed count of distinct sequences in ascending order.

    ``sizes`` gives (key, size). Returns key, batch_index, first_seq,
    last_seq and ledger_count; the last batch may be short.
    """
    pos = positions(ledgers.join(sizes.select(key), key, "left_semi"), key, seq)
    b = pos.join(broadcast_if_small(sizes), key) \
        .withColumn("batch_index", F.floor(F.col("position") / F.col("size")).cast("bigint"))
    return b.groupBy(key, "batch_index").agg(F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"),
                                             F.count("*").alias("ledger_count"))
