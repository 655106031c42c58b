"""Sequence-range helpers: expansion, bucketing and neighbour tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.staging import in_blocks


def expand_ranges(df: DataFrame, lo: str, hi: str, out: str, chunk: int = 10_000) -> DataFrame:
    """One row per integer in [lo, hi] for every input row (other columns kept).

    Expansion is two-level: first into chunk starts, which are repartitioned,
    then each chunk into its sequences. A range of millions therefore spreads
    over many tasks instead of exploding inside one. Rows with lo > hi or a
    NULL bound give nothing.
    """
    keep = [c for c in df.columns if c not in (lo, hi)]
    valid = df.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    starts = valid.withColumn("_c", F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk).cast("bigint"))))
    spread = starts.repartition("_c") if chunk > 0 else starts
    last = F.least(F.col("_c") + (chunk - 1), F.col(hi))
    return (spread.withColumn(out, F.explode(F.sequence(F.col("_c"), last)))
            .select(*keep, out))


def range_index(seq, start, size):
    """Index of the range of ``size`` holding ``seq``, anchored at ``start``."""
    return F.floor((seq - start) / size).cast("bigint")


def prior_max(df: DataFrame, key: str, time_col: str, tie_col: str, value: str, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the highest ``value`` among rows of the same ``key`` that
    come strictly earlier in (``time_col``, ``tie_col``) order (NULL if none).

    Works in blocks of sorted rows, so neither a large key nor one time shared
    by all rows of a key lands in one task.
    """
    d = in_blocks(df, key, time_col, tie_col)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per = (d.groupBy(key, "_block").agg(F.max(value).alias("_bmax"))
           .withColumn("_before", F.max("_bmax").over(earlier)).drop("_bmax"))
    inside = (Window.partitionBy(key, "_block").orderBy(time_col, tie_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (d.join(per, [key, "_block"])
            .withColumn(out, F.greatest(F.col("_before"), F.max(value).over(inside)))
            .drop("_block", "_before"))


def prior_last(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last ``value`` that is not NULL among rows of the same ``keys`` that
    come earlier in ``order`` (NULL if none). Rows equal in ``keys`` and ``order`` count in any order.

    Works in blocks of sorted rows, so no task holds a whole key.
    """
    d = in_blocks(df, *keys, *order)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    per = (d.groupBy(*keys, "_block").agg(last.alias("_last"))
           .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"per.{k}")) for k in [*keys, "_block"]]
    return (d.alias("d").join(per.alias("per"), same).select("d.*", "_before")
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("_before")))
            .drop("_block", "_before"))
