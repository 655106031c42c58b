"""Era lookups: routing sequences and ranges to the configured eras.

An era is a (network, ledger_start, ledger_end) interval, ledger_end 0 meaning
unbounded. The era list is configuration-sized, so it is first cut into
disjoint *segments*: maximal sequence intervals covered by one fixed set of
eras. Each segment carries every answer a lookup can need (the sole era, the
lowest-start era, the lowest-start active era, a status). A point then
matches at most one segment through a broadcast join, so routing ledger rows
never duplicates them and never needs a re-grouping shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import broadcast_if_small


def era_bounds(eras: DataFrame) -> DataFrame:
    """Eras with ``era_end`` NULL when unbounded."""
    return eras.withColumn("era_end", F.when(F.col("ledger_end") != 0, F.col("ledger_end")))


def era_segments(eras: DataFrame) -> DataFrame:
    """Disjoint covered segments per network with their lookup answers.

    Columns: network, seg_start, seg_end (NULL = unbounded), n_eras,
    sole_era_id, sole_version, sole_start, sole_end, sole_size (set only
    when exactly one era covers),
    any_era_id, any_version (lowest ledger_start, ties by era_id),
    route_status ('ok' or 'inactive'), route_era_id, route_version.
    A network with no active era treats all its eras as active.
    """
    e = era_bounds(eras)
    cuts = (e.select("network", F.col("ledger_start").alias("b"))
            .union(e.filter(F.col("era_end").isNotNull())
                   .select("network", (F.col("era_end") + 1).alias("b")))
            .distinct())
    w = Window.partitionBy("network").orderBy("b")
    segs = cuts.select("network", F.col("b").alias("seg_start"),
                       (F.lead("b").over(w) - 1).alias("seg_end"))
    any_active = e.groupBy("network").agg(F.max(F.col("active").cast("int")).alias("net_active"))
    cover = (segs.join(e, "network")
             .filter((F.col("ledger_start") <= F.col("seg_start")) &
                     (F.col("era_end").isNull() | (F.col("era_end") >= F.col("seg_start"))))
             .join(any_active, "network")
             .withColumn("eff_active", F.col("active") | (F.col("net_active") == 0)))
    order = F.struct("ledger_start", "era_id")
    pick = F.struct("era_id", "version_label", "ledger_start", "era_end", "partition_size")
    agg = cover.groupBy("network", "seg_start", "seg_end").agg(
        F.count("*").alias("n_eras"),
        F.min_by(pick, order).alias("_any"),
        F.min_by(pick, F.when(F.col("eff_active"), order)).alias("_act"),
        F.max(F.col("eff_active").cast("int")).alias("_has_active"))
    return agg.select(
        "network", "seg_start", "seg_end", "n_eras",
        F.when(F.col("n_eras") == 1, F.col("_any.era_id")).alias("sole_era_id"),
        F.when(F.col("n_eras") == 1, F.col("_any.version_label")).alias("sole_version"),
        F.when(F.col("n_eras") == 1, F.col("_any.ledger_start")).alias("sole_start"),
        F.when(F.col("n_eras") == 1, F.col("_any.era_end")).alias("sole_end"),
        F.when(F.col("n_eras") == 1, F.col("_any.partition_size")).alias("sole_size"),
        F.col("_any.era_id").alias("any_era_id"),
        F.col("_any.version_label").alias("any_version"),
        F.when(F.col("_has_active") == 1, F.lit("ok")).otherwise(F.lit("inactive")).alias("route_status"),
        F.when(F.col("_has_active") == 1, F.col("_act.era_id")).otherwise(F.col("_any.era_id")).alias("route_era_id"),
        F.when(F.col("_has_active") == 1, F.col("_act.version_label"))
        .otherwise(F.col("_any.version_label")).alias("route_version"))


def attach_segment(points: DataFrame, segments: DataFrame, seq_col: str = "seq",
                   network_col: str = "network", prefix: str = "") -> DataFrame:
    """Left-join each point to the one era segment holding it.

    Segment columns are added with ``prefix``; unmatched points get NULLs.
    """
    seg = segments.select(*[F.col(c).alias("_seg_net" if c == "network" else prefix + c)
                            for c in segments.columns])
    seg = broadcast_if_small(seg)
    cond = ((F.col(network_col) == F.col("_seg_net")) &
            (F.col(seq_col) >= F.col(prefix + "seg_start")) &
            (F.col(prefix + "seg_end").isNull() | (F.col(seq_col) <= F.col(prefix + "seg_end"))))
    return points.join(seg, cond, "left").drop("_seg_net")


def era_route(index: DataFrame, eras: DataFrame) -> DataFrame:
    """Route every index entry to the era holding its sequence.

    status is 'no_era' without a candidate era, 'inactive' when no candidate
    is active, else 'ok'; any_era_id ignores activity.
    """
    routed = attach_segment(index.select("path", "network", "seq"), era_segments(eras))
    return routed.select(
        "path", "network", "seq",
        F.coalesce(F.col("route_status"), F.lit("no_era")).alias("status"),
        F.col("route_era_id").alias("era_id"), F.col("route_version").alias("version_label"),
        "any_era_id")


def era_for_range(ranges: DataFrame, eras: DataFrame) -> DataFrame:
    """For (network, ledger_start, ledger_end) ranges: the one era holding both
    ends (lowest-start era per end, activity ignored)."""
    segs = era_segments(eras)
    a = attach_segment(ranges, segs, "ledger_start", prefix="s_")
    b = attach_segment(a, segs, "ledger_end", prefix="e_")
    status = (F.when(F.col("s_any_era_id").isNull() | F.col("e_any_era_id").isNull(), F.lit("no_era"))
              .when(F.col("s_any_era_id") != F.col("e_any_era_id"), F.lit("spans_eras"))
              .otherwise(F.lit("ok")))
    return b.select("network", "ledger_start", "ledger_end", status.alias("status"),
                    F.when(status == "ok", F.col("s_any_era_id")).alias("era_id"))


def era_split(requested: DataFrame, eras: DataFrame) -> DataFrame:
    """Split each network's requested [range_start, range_end] at era bounds.

    Pieces are the non-empty intersections with each era (activity ignored).
    covered is true on all pieces of a network when the pieces tile the range
    exactly once; a range meeting no era gives one row with NULL era and bounds.
    """
    e = era_bounds(eras)
    pieces = (requested.join(broadcast_if_small(e.select("network", "era_id", "ledger_start", "era_end")),
                             "network")
              .select("network", "era_id", "range_start", "range_end",
                      F.greatest("range_start", "ledger_start").alias("piece_start"),
                      F.least(F.col("range_end"), F.coalesce(F.col("era_end"), F.col("range_end")))
                      .alias("piece_end"))
              .filter(F.col("piece_start") <= F.col("piece_end")))
    w = Window.partitionBy("network")
    pieces = pieces.withColumn(
        "covered",
        F.sum(F.col("piece_end") - F.col("piece_start") + 1).over(w) ==
        (F.col("range_end") - F.col("range_start") + 1))
    # Double cover: some piece overlaps another one of the same network.
    wo = Window.partitionBy("network").orderBy("piece_start", "piece_end") \
        .rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_prev_max", F.max("piece_end").over(wo))
    overlap = F.max(F.coalesce(F.col("_prev_max") >= F.col("piece_start"), F.lit(False)).cast("int")).over(w)
    pieces = pieces.withColumn("covered", F.col("covered") & (overlap == 0))
    none = (requested.join(pieces.select("network").distinct(), "network", "left_anti")
            .select("network", F.lit(None).cast("string").alias("era_id"),
                    F.lit(None).cast("bigint").alias("piece_start"),
                    F.lit(None).cast("bigint").alias("piece_end"), F.lit(False).alias("covered")))
    return pieces.select("network", "era_id", "piece_start", "piece_end", "covered").unionByName(none)


def era_conflicts(eras: DataFrame) -> DataFrame:
    """Per network, eras sorted by (ledger_start, era_id): 'overlap' when an
    era's end (unbounded = infinite) reaches the next start, 'open_not_last'
    for an unbounded era that is not last."""
    e = era_bounds(eras)
    w = Window.partitionBy("network").orderBy("ledger_start", "era_id")
    nxt = e.select("network", "era_id", "era_end", F.lead("ledger_start").over(w).alias("next_start"),
                   F.lead("era_id").over(w).alias("next_era_id"))
    has_next = F.col("next_start").isNotNull()
    overlap = nxt.filter(has_next & (F.col("era_end").isNull() | (F.col("era_end") >= F.col("next_start")))) \
        .select("network", "era_id", "next_era_id", F.lit("overlap").alias("problem"))
    open_mid = nxt.filter(has_next & F.col("era_end").isNull()) \
        .select("network", "era_id", "next_era_id", F.lit("open_not_last").alias("problem"))
    return overlap.unionByName(open_mid)


def era_coverage_holes(index: DataFrame, eras: DataFrame) -> DataFrame:
    """Indexed sequences in no era of their network, grouped into runs of
    consecutive sequences."""
    from ledgerlake.operators.runs import consecutive_runs
    routed = era_route(index, eras).filter(F.col("status") == "no_era").select("network", "seq").distinct()
    return consecutive_runs(routed, "network", "seq").select(
        "network", "first_seq", "last_seq", "ledger_count")
