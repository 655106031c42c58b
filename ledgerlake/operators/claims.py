"""Dividing the ledgers that several copy requests ask for, so that each has one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequences have 32 bits; an interval's end may lie one above.
LEVELS = 33


def first_holders(intervals: DataFrame) -> DataFrame:
    """``intervals`` (dataset_id, first, last, rank) cut where any begins or ends, each
    stretch with the least rank that holds it.

    An interval is a union of few aligned blocks whose lengths are powers of two, and a
    stretch lies in one block of each length. So intervals and stretches meet in
    equality joins on blocks, and no two intervals are ever paired.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    blocks = (intervals.select("dataset_id", "rank", "first", "last", levels)
              .select("dataset_id", "rank", "level", F.expr("shiftright(first + shiftleft(1L, level) - 1, level)").alias("low"),
                      F.expr("shiftright(last + 1, level)").alias("high")).where("low < high")
              .select("dataset_id", "rank", "level", F.explode(F.expr("filter(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null)), x -> x is not null)")).alias("block"))
              .groupBy("dataset_id", "level", "block").agg(F.min("rank").alias("rank")))
    ends = intervals.select("dataset_id", F.explode(F.array("first", F.col("last") + 1)).alias("first")).distinct()
    stretches = ends.withColumn("last", F.lead("first").over(Window.partitionBy("dataset_id").orderBy("first")) - 1).where("last is not null")
    return (stretches.select("*", levels).withColumn("block", F.expr("shiftright(first, level)")).join(blocks, ["dataset_id", "level", "block"])
            .groupBy("dataset_id", "first", "last").agg(F.min("rank").alias("rank")))


def divide(requests: DataFrame, taken: DataFrame) -> DataFrame:
    """The pieces that each of ``requests`` gets: request_id, ledger_start, ledger_end.

    A ledger that several requests of a dataset ask for goes to the one submitted
    first (of equal times, the lowest request_id); one in ``taken`` (dataset_id,
    ledger_start, ledger_end) goes to none. A request's ledgers are cut in steps of its
    partition_size from its own start, and where other owners lie between.
    ``requests`` has request_id, dataset_id, submitted_at, ledger_start, ledger_end and
    partition_size; those with no ledger get no piece.
    """
    asked = requests.where("ledger_start <= ledger_end")
    rank = lambda new, at, by: F.struct(F.lit(new).alias("new"), at.cast("timestamp").alias("at"), by.cast("string").alias("by")).alias("rank")
    interval = ["dataset_id", F.col("ledger_start").alias("first"), F.col("ledger_end").alias("last")]
    own = asked.select(*interval, rank(1, F.col("submitted_at"), F.col("request_id")))
    others = taken.join(asked.select("dataset_id").distinct(), "dataset_id", "left_semi").where("ledger_start <= ledger_end")
    won = (first_holders(own.unionByName(others.select(*interval, rank(0, F.lit(None), F.lit(None))))).where("rank.new = 1")
           .select(F.col("rank.by").alias("request_id"), "first", "last")
           .join(asked.select("request_id", "ledger_start", "partition_size"), "request_id"))
    step = lambda seq: F.floor((F.col(seq) - F.col("ledger_start")) / F.col("partition_size"))
    start = F.col("ledger_start") + F.col("step") * F.col("partition_size")
    pieces = (won.withColumn("step", F.explode(F.sequence(step("first"), step("last"))))
              .select("request_id", "step", F.greatest("first", start).alias("first"), F.least("last", start + F.col("partition_size") - 1).alias("last")))
    in_order = Window.partitionBy("request_id", "step").orderBy("first")
    apart = F.coalesce(F.col("first") != F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    return (pieces.withColumn("apart", apart).withColumn("piece", F.sum("apart").over(in_order)).groupBy("request_id", "step", "piece")
            .agg(F.min("first").alias("ledger_start"), F.max("last").alias("ledger_end")).drop("step", "piece"))
