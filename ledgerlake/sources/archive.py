"""Scans over the archive listing: index, directory pruning, range reads.

The listing table has one row per listed object (path, length, modified_at,
content). Listings may repeat a path; every operator here reduces them to one
row per path with a partial-then-final aggregate, so a path repeated a huge
number of times collapses on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.operators.sequences import expand_ranges
from ledgerlake.operators.sizing import broadcast_if_small


def with_name_fields(listing: DataFrame, admit_plain_xdr: bool = False) -> DataFrame:
    """Add network, name_seq, range_dir, dir_start, dir_end derived from path.
    ``admit_plain_xdr`` also reads sequences from uncompressed ``.xdr`` names."""
    path = F.col("path")
    rd = P.parent_segment(path)
    return (listing
            .withColumn("network", P.archive_network(path))
            .withColumn("name_seq", P.ledger_name_seq(path, admit_plain_xdr))
            .withColumn("range_dir", rd)
            .withColumn("dir_start", P.range_dir_bound(rd, 1))
            .withColumn("dir_end", P.range_dir_bound(rd, 2)))


def _readable(listing: DataFrame) -> F.Column:
    """Whether a listing row's object could be read: its content is present,
    or, once inflated, it did not fail as unreadable."""
    if "content" in listing.columns:
        return F.col("content").isNotNull()
    if "inflate_error" in listing.columns:
        return F.coalesce(F.col("inflate_error") != "unreadable", F.lit(True))
    return F.lit(True)


def latest_per_path(listing: DataFrame, columns: list[str]) -> DataFrame:
    """One row per path carrying ``columns`` of its latest listing.

    Listings of one path with the same ``modified_at`` are ordered readable
    first, so a failed read never hides a good copy of the same upload.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]),
                      F.struct(F.col("modified_at"), _readable(listing)))
    return listing.groupBy("path").agg(picked.alias("_l")).select("path", "_l.*")


def archive_index(ledger_files: DataFrame, admit_plain_xdr: bool = False) -> DataFrame:
    """Ledger files of the listing: one row per distinct path whose name is a
    ledger file name, with network, seq, range_dir, dir_start and dir_end.

    By default only ``.xdr.zst`` names are ledger files; ``admit_plain_xdr``
    admits uncompressed ``.xdr`` files as well (they decode without inflating).
    """
    named = with_name_fields(ledger_files.select("path"), admit_plain_xdr).filter(F.col("name_seq").isNotNull())
    return (named.select("path").distinct()
            .transform(lambda d: with_name_fields(d, admit_plain_xdr))
            .select("path", "network", F.col("name_seq").alias("seq"),
                    "range_dir", "dir_start", "dir_end"))


def named_sequences(ledger_files: DataFrame) -> DataFrame:
    """(network, seq) of every listing row with a ledger file name, repeats
    kept. Enough for extremes and per-network maxima, which need no
    de-duplication and so no shuffle of paths."""
    return (with_name_fields(ledger_files.select("path")).filter(F.col("name_seq").isNotNull())
            .select("network", F.col("name_seq").alias("seq")))


def requested_ranges(era_configs: DataFrame, era_id: str = "p22") -> DataFrame:
    """The requested range of each network: its era ``era_id`` row.
    ``range_end`` is NULL when the era is unbounded (ledger_end 0)."""
    return (era_configs.filter(F.col("era_id") == era_id)
            .select("network", F.col("ledger_start").alias("range_start"),
                    F.when(F.col("ledger_end") != 0, F.col("ledger_end")).alias("range_end")))


def archive_prune(ledger_files: DataFrame, era_configs: DataFrame, era_id: str = "p22") -> DataFrame:
    """Range directories that can hold ledgers of each network's requested range."""
    dirs = (with_name_fields(ledger_files.select("path"))
            .filter(F.col("dir_start").isNotNull() & F.col("network").isNotNull())
            .select("network", "range_dir", "dir_start", "dir_end").distinct())
    req = broadcast_if_small(requested_ranges(era_configs, era_id))
    keep = (F.col("dir_end") >= F.col("range_start")) & (
        F.col("range_end").isNull() | (F.col("dir_start") <= F.col("range_end")))
    return dirs.join(req, "network").filter(keep).select("network", "range_dir", "dir_start", "dir_end")


def range_filter(index: DataFrame, network: str, start: int, end: int | None = None) -> DataFrame:
    """Index entries of ``network`` with start <= seq <= end (end None: open)."""
    cond = (F.col("network") == network) & (F.col("seq") >= start)
    if end is not None:
        cond = cond & (F.col("seq") <= end)
    return index.filter(cond).select("path", "seq")


def archive_bounds(index: DataFrame, era_configs: DataFrame) -> DataFrame:
    """Per network (configured or indexed): file count and lowest/highest seq, 0 when none."""
    stats = index.groupBy("network").agg(F.countDistinct("path").alias("file_count"),
                                         F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))
    nets = era_configs.select("network").union(index.select("network")).distinct()
    return (nets.join(stats, "network", "left")
            .select("network", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("file_count", "min_seq", "max_seq")]))


def fail_on_rows(df: DataFrame, error_col: str, message: str) -> DataFrame:
    """Stop the job at the first row whose ``error_col`` is set."""
    trip = F.when(F.col(error_col).isNotNull(),
                  F.raise_error(F.concat(F.lit(message + ": "), F.col(error_col))))
    return df.filter(F.coalesce(trip.cast("boolean"), F.lit(True)))


def archive_scan(ledger_files: DataFrame, era_configs: DataFrame, era_id: str = "p22",
                 fail_fast: bool = False) -> DataFrame:
    """Stored bytes of every indexed ledger file in each network's requested range.

    The range filter runs on name-derived columns before any bytes move, then
    the surviving listings are reduced to the latest per path. ``error`` is
    ``unreadable`` for NULL content; a requested network without entries in
    range yields one ``empty_range`` row.
    """
    req = broadcast_if_small(requested_ranges(era_configs, era_id))
    named = with_name_fields(ledger_files.select("path", "modified_at", "content"))
    in_range = (named.filter(F.col("name_seq").isNotNull())
                .join(req, "network")
                .filter((F.col("name_seq") >= F.col("range_start")) &
                        (F.col("range_end").isNull() | (F.col("name_seq") <= F.col("range_end")))))
    latest = latest_per_path(in_range, ["network", "name_seq", "content"])
    rows = latest.select("network", "path", F.col("name_seq").alias("seq"), "content",
                         F.when(F.col("content").isNull(), F.lit("unreadable")).alias("error"))
    empty = (req.select("network").distinct()
             .join(rows.select("network").distinct(), "network", "left_anti")
             .select("network", F.lit(None).cast("string").alias("path"),
                     F.lit(None).cast("bigint").alias("seq"),
                     F.lit(None).cast("binary").alias("content"),
                     F.lit("empty_range").alias("error")))
    out = rows.unionByName(empty)
    if fail_fast:
        out = fail_on_rows(out, "error", "archive scan failed")
    return out


def archive_scan_dense(ledger_files: DataFrame, index: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Fetch every sequence between each network's lowest and highest indexed
    sequence by its computed name, without listing; report missing ones.

    A network's root is the folder above its range directories, as listed.

    The expected sequences are generated in chunks, so a long range is spread
    over many tasks, and matched to the listing by an equi-join on path.
    """
    root = F.regexp_extract(F.col("path"), r"^(.*)/[^/]+/[^/]+$", 1)
    bounds = index.groupBy("network").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                          F.min(root).alias("root"))
    expected = (expand_ranges(bounds, "lo", "hi", "seq", chunk)
                .withColumn("path", P.dense_ledger_path(F.col("root"), F.col("seq"))))
    ledger_named = ledger_files.filter(P.ledger_name_seq(F.col("path")).isNotNull())
    listed = latest_per_path(ledger_named.select("path", "modified_at", "content"), ["content"]) \
        .withColumn("found", F.lit(True))
    return (expected.join(listed, "path", "left")
            .select("network", "seq", "path", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "content"))
