"""The lineage catalog: upserts, registries, coverage and chain checks.

Catalog tables are folded from append-only write logs with partial-then-final
aggregates (``max_by`` / ``min_by`` over a write order), so the fold needs no
sort of the log and a key written many times collapses on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import paths as P
from ledgerlake.operators.ranges import positions
from ledgerlake.operators.runs import consecutive_runs
from ledgerlake.operators.sequences import prior_last, prior_max
from ledgerlake.operators.sizing import broadcast_if_small
from ledgerlake.staging import in_blocks, staged

LINEAGE_KEY = ["dataset_id", "ledger_start", "ledger_end"]
# Columns a later lineage write replaces (NULLs included) ...
LINEAGE_REPLACED = ["row_count", "byte_size", "checksum", "prev_hash", "storage_uri", "created_at"]
# ... and columns that keep the value of the first write.
LINEAGE_KEPT = ["storage_path", "producer_version", "producer_git_sha", "source_type", "source_location"]
LINEAGE_COLUMNS = LINEAGE_KEY + ["row_count", "byte_size", "checksum", "prev_hash", "storage_path",
                                 "storage_uri", "producer_version", "producer_git_sha", "source_type",
                                 "source_location", "created_at"]
DATASET_KEY = ["domain", "dataset", "version", "era_id", "network"]


def upsert_lineage(writes: DataFrame) -> DataFrame:
    """Catalog state: one row per (dataset, exact range) after applying the
    writes in (created_at, checksum) order."""
    order = F.struct("created_at", "checksum")
    last = F.max_by(F.struct(*LINEAGE_REPLACED), order).alias("_last")
    first = F.min_by(F.struct(*LINEAGE_KEPT), order).alias("_first")
    return (writes.groupBy(*LINEAGE_KEY).agg(last, first)
            .select(*LINEAGE_KEY, "_last.*", "_first.*")
            .select(*LINEAGE_COLUMNS))


def register_datasets(datasets: DataFrame, eras: DataFrame, now: str) -> DataFrame:
    """Get-or-create a dataset entry for every era configuration.

    Existing keys keep id, description and created_at; configured ones get
    updated_at = ``now``. New keys get a digest id, NULL description and
    both times ``now``.
    """
    ts = F.to_timestamp(F.lit(now))
    cfg = (eras.select(F.lit("ledger").alias("domain"), F.lit(P.PRIMARY_TABLE).alias("dataset"),
                       F.col("version_label").alias("version"), "era_id", "network")
           .distinct().withColumn("_cfg", F.lit(True)))
    j = datasets.withColumn("_reg", F.lit(True)).join(cfg, DATASET_KEY, "full_outer")
    new_id = P.dataset_id(F.col("version"), F.col("era_id"), F.col("network"), F.col("dataset"))
    return j.select(
        F.when(F.col("_reg"), F.col("dataset_id")).otherwise(new_id).alias("dataset_id"),
        *DATASET_KEY,
        F.when(F.col("_reg"), F.col("description")).alias("description"),
        F.when(F.col("_reg"), F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(F.col("_cfg"), ts).otherwise(F.col("updated_at")).alias("updated_at"))


def upsert_quality(runs: list[tuple[DataFrame, str]]) -> DataFrame:
    """Latest verdict per dataset range over validation runs, oldest first.

    Each run is (validate_partitions output, its created_at). The message
    joins the errors with '; ' and is NULL on a pass.
    """
    parts = []
    for i, (verdicts, created_at) in enumerate(runs):
        parts.append(verdicts.select(
            P.dataset_id(F.col("version_label"), F.col("era_id"), F.col("network")).alias("dataset_id"),
            "ledger_start", "ledger_end", "passed",
            F.when(~F.col("passed"), F.array_join("errors", "; ")).alias("error_message"),
            F.to_timestamp(F.lit(created_at)).alias("created_at"), F.lit(i).alias("_run")))
    allruns = parts[0]
    for p in parts[1:]:
        allruns = allruns.unionByName(p)
    latest = F.max_by(F.struct("passed", "error_message", "created_at"), "_run").alias("_v")
    return allruns.groupBy(*LINEAGE_KEY).agg(latest).select(*LINEAGE_KEY, "_v.*")


def lineage_records(manifests: DataFrame) -> DataFrame:
    """One lineage record per valid manifest, from its own facts.

    ``manifests`` is the parsed manifest table (with the ``tables`` map).
    """
    m = manifests.filter(F.col("valid"))
    entries = F.array_sort(F.map_entries("tables"))
    primary = F.filter(entries, lambda e: e["key"] == P.PRIMARY_TABLE)
    chosen = F.when(F.size(primary) > 0, primary[0]).otherwise(entries[0])
    m = m.withColumn("_t", chosen).withColumn("_vals", F.map_values("tables"))
    dirpath = F.regexp_replace(F.col("path"), r"_manifest\.json$", "")
    return m.select(
        P.dataset_id(F.col("version"), F.col("era_id"), F.col("network"), F.col("_t.key")).alias("dataset_id"),
        "ledger_start", "ledger_end",
        F.aggregate("_vals", F.lit(0).cast("bigint"), lambda a, v: a + v["row_count"]).alias("row_count"),
        F.aggregate("_vals", F.lit(0).cast("bigint"), lambda a, v: a + v["byte_size"]).alias("byte_size"),
        F.col("_t.value.checksum").alias("checksum"),
        F.concat(dirpath, F.col("_t.value.file")).alias("storage_path"),
        F.concat(F.col("producer_name"), F.lit("@"), F.col("producer_version")).alias("producer_version"),
        F.col("git_sha").alias("producer_git_sha"))


def coverage_summary(lineage: DataFrame, datasets: DataFrame) -> DataFrame:
    agg = lineage.groupBy("dataset_id").agg(
        F.min("ledger_start").alias("min_ledger"), F.max("ledger_end").alias("max_ledger"),
        F.count("*").alias("partition_count"), F.sum("row_count").cast("bigint").alias("total_rows"),
        F.sum("byte_size").cast("bigint").alias("total_bytes"))
    ds = broadcast_if_small(datasets.select("dataset_id", "network", "era_id", "version"))
    return agg.join(ds, "dataset_id").select(
        "dataset_id", "network", "era_id", "version", "min_ledger", "max_ledger", "partition_count",
        "total_rows", "total_bytes")


def last_committed(datasets: DataFrame, lineage: DataFrame) -> DataFrame:
    top = lineage.groupBy("dataset_id").agg(F.max("ledger_end").alias("_m"))
    return datasets.select("dataset_id").join(top, "dataset_id", "left").select(
        "dataset_id", F.coalesce(F.col("_m"), F.lit(0)).cast("bigint").alias("last_committed_ledger"))


def dataset_bounds(lineage: DataFrame, datasets: DataFrame, eras: DataFrame) -> DataFrame:
    """[from, to] per registered dataset: its era's start and its era's end,
    or for an unbounded era the dataset's highest lineage ledger_end. An era
    row listed twice counts once."""
    e = eras.select("network", "era_id", F.col("version_label").alias("version"),
                    F.col("ledger_start").alias("from_seq"), F.col("ledger_end").alias("_era_end")).distinct()
    top = lineage.groupBy("dataset_id").agg(F.max("ledger_end").alias("_top"))
    return (datasets.select("dataset_id", "network", "era_id", "version")
            .join(e, ["network", "era_id", "version"])
            .join(top, "dataset_id", "left")
            .select("dataset_id", "from_seq",
                    F.when(F.col("_era_end") != 0, F.col("_era_end")).otherwise(F.col("_top")).alias("to_seq")))


def coverage_gaps_interior(lineage: DataFrame, datasets: DataFrame, eras: DataFrame) -> DataFrame:
    """Gaps between consecutive (start, end)-sorted ranges lying wholly inside
    the bounds, by the catalog's original rule (edges and nesting not handled)."""
    b = dataset_bounds(lineage, datasets, eras)
    r = (lineage.join(b, "dataset_id")
         .filter((F.col("ledger_start") >= F.col("from_seq")) & (F.col("ledger_end") <= F.col("to_seq"))))
    w = Window.partitionBy("dataset_id").orderBy("ledger_start", "ledger_end")
    r = r.withColumn("_pe", F.lag("ledger_end").over(w))
    return (r.select("dataset_id", (F.col("_pe") + 1).alias("gap_start"),
                     (F.col("ledger_start") - 1).alias("gap_end"))
            .filter(F.col("gap_start").isNotNull() & (F.col("gap_start") <= F.col("gap_end"))))


def coverage_gaps_complete(lineage: DataFrame, datasets: DataFrame, eras: DataFrame) -> DataFrame:
    """Every maximal uncovered interval of [from, to], edges included.

    Ranges are clipped to the bounds; a running maximum of the clipped ends
    makes nested and overlapping ranges count once.
    """
    b = dataset_bounds(lineage, datasets, eras).filter(F.col("to_seq").isNotNull())
    c = (lineage.join(b, "dataset_id")
         .select("dataset_id", "from_seq", "to_seq",
                 F.greatest("ledger_start", "from_seq").alias("s"), F.least("ledger_end", "to_seq").alias("e"))
         .filter(F.col("s") <= F.col("e")))
    w = Window.partitionBy("dataset_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_reach", F.max("e").over(w))
    inner = (c.filter(F.col("_reach").isNotNull() & (F.col("s") > F.col("_reach") + 1))
             .select("dataset_id", (F.col("_reach") + 1).alias("gap_start"), (F.col("s") - 1).alias("gap_end")))
    ext = c.groupBy("dataset_id", "from_seq", "to_seq").agg(F.min("s").alias("lo"), F.max("e").alias("hi"))
    lead = (ext.filter(F.col("lo") > F.col("from_seq"))
            .select("dataset_id", F.col("from_seq").alias("gap_start"), (F.col("lo") - 1).alias("gap_end")))
    trail = (ext.filter(F.col("hi") < F.col("to_seq"))
             .select("dataset_id", (F.col("hi") + 1).alias("gap_start"), F.col("to_seq").alias("gap_end")))
    empty = (b.filter(F.col("from_seq") <= F.col("to_seq")).join(ext.select("dataset_id"), "dataset_id", "left_anti")
             .select("dataset_id", F.col("from_seq").alias("gap_start"), F.col("to_seq").alias("gap_end")))
    return inner.unionByName(lead).unionByName(trail).unionByName(empty)


def overlapping_commits(writes: DataFrame) -> DataFrame:
    """Every maximal stretch of ledgers that a dataset holds in the same number of
    committed ranges, where that is two or more.

    Each range adds one where it starts and takes one away after its end; the running
    sum is the number of ranges there. No pairs of ranges are formed, and the sum runs
    within sorted blocks, so a dataset of any size is spread over tasks.
    """
    ranges = writes.select(*LINEAGE_KEY).where("ledger_start <= ledger_end").distinct()
    steps = (ranges.select("dataset_id", F.explode(F.array(
        F.struct(F.col("ledger_start").alias("at"), F.lit(1).alias("step")), F.struct((F.col("ledger_end") + 1).alias("at"), F.lit(-1).alias("step")))).alias("_s"))
        .groupBy("dataset_id", F.col("_s.at").alias("at")).agg(F.sum("_s.step").alias("step")).where("step != 0"))
    steps = in_blocks(steps, "dataset_id", "at")
    later = Window.partitionBy("dataset_id").orderBy("_block")
    blocks = (steps.groupBy("dataset_id", "_block").agg(F.sum("step").alias("_sum"), F.min("at").alias("_first"))
              .select("dataset_id", "_block", (F.sum("_sum").over(later) - F.col("_sum")).alias("_before"), F.lead("_first").over(later).alias("_next")))
    inside = Window.partitionBy("dataset_id", "_block").orderBy("at")
    return (steps.join(blocks, ["dataset_id", "_block"])
            .select("dataset_id", F.col("at").alias("ledger_start"), (F.coalesce(F.lead("at").over(inside), "_next") - 1).alias("ledger_end"),
                    (F.col("_before") + F.sum("step").over(inside)).alias("commits"))
            .where("commits >= 2"))


def expected_prev_hash() -> F.Column:
    """What a lineage write's prev_hash should hold: the checksum of the
    dataset's earlier write with the highest ledger_end (NULL for the first)."""
    w = (Window.partitionBy("dataset_id").orderBy("created_at", "ledger_start", "checksum")
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.max_by("checksum", F.struct("ledger_end", "created_at", "ledger_start", "checksum")).over(w)


def lineage_chain(writes: DataFrame) -> DataFrame:
    """For each lineage write: the prev_hash it should hold and whether it does."""
    r = writes.withColumn("expected_prev_hash", expected_prev_hash())
    return r.select("dataset_id", "ledger_start", "ledger_end", "created_at", "prev_hash",
                    "expected_prev_hash",
                    F.col("prev_hash").eqNullSafe(F.col("expected_prev_hash")).alias("matches"))


LATEST_TEXT = ["prev_hash", "storage_uri", "producer_git_sha", "source_type", "source_location"]


def latest_lineage(lineage: DataFrame) -> DataFrame:
    """Per dataset the row with the highest ledger_end (ties: later created_at,
    then higher ledger_start); missing text reads as ''."""
    cols = [c for c in LINEAGE_COLUMNS if c not in ("dataset_id", "created_at")]
    top = lineage.groupBy("dataset_id").agg(
        F.max_by(F.struct(*cols), F.struct("ledger_end", "created_at", "ledger_start")).alias("_r"))
    out = top.select("dataset_id", "_r.*")
    return out.select("dataset_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in LATEST_TEXT else F.col(c)
                                      for c in cols])


def lineage_chain_walk(lineage: DataFrame) -> DataFrame:
    """Walk each dataset's prev_hash chain back from its latest row.

    ``lineage`` holds one row per dataset and exact range. A row leads to the row of its
    dataset whose checksum is its prev_hash (of several, the one that ends highest).
    Returns the visited rows with their depth, and on the last one why the walk stopped:
    'root' (no prev_hash), 'dangling' (no such row) or 'cycle' (already visited).

    Every round joins the rows visited so far with links of twice the length, so a chain
    of a million ranges takes 20 rounds and is spread over tasks.
    """
    row = F.struct("ledger_start", "ledger_end")
    rows = lineage.select("dataset_id", row.alias("row"), "checksum", F.when(F.col("prev_hash") != "", F.col("prev_hash")).alias("prev_hash"),
                          F.struct("ledger_end", "created_at", "ledger_start").alias("order"))
    named = rows.groupBy("dataset_id", F.col("checksum").alias("prev_hash")).agg(F.max_by("row", "order").alias("next"))
    rows = staged(rows.join(named, ["dataset_id", "prev_hash"], "left"), "lineage-links")

    visited = rows.groupBy("dataset_id").agg(F.max_by("row", "order").alias("row")).withColumn("depth", F.lit(1).cast("bigint"))
    links, length = rows.filter(F.col("next").isNotNull()).select("dataset_id", "row", "next"), 1
    while True:
        further = visited.join(links, ["dataset_id", "row"]).select("dataset_id", F.col("next").alias("row"), F.col("depth") + length)
        visited = staged(visited.union(further).groupBy("dataset_id", "row").agg(F.min("depth").alias("depth")), "lineage-walk")
        if visited.filter(F.col("depth") > length).isEmpty():
            break
        onward = links.select("dataset_id", F.col("row").alias("next"), F.col("next").alias("onward"))
        links = staged(links.join(onward, ["dataset_id", "next"]).select("dataset_id", "row", F.col("onward").alias("next")), "lineage-links")
        length *= 2

    last = visited.groupBy("dataset_id").agg(F.max("depth").alias("depth")).withColumn("last", F.lit(True))
    reason = F.when(F.col("prev_hash").isNull(), "root").when(F.col("next").isNull(), "dangling").otherwise("cycle")
    return (visited.join(rows, ["dataset_id", "row"]).join(last, ["dataset_id", "depth"], "left")
            .select("dataset_id", "depth", "row.*", "checksum", F.when(F.col("last"), reason).alias("stop_reason")))


def source_reconcile(lineage: DataFrame, datasets: DataFrame, good: DataFrame) -> DataFrame:
    """Committed ranges against the archive, and archived ledgers that no range holds.

    ``good`` has (network, seq) of every ledger with a good file; repeated rows count once.
    Each range of ``lineage`` gives a row: 'match' when its row_count is the number of good ledgers
    inside it, else 'differs', or 'unknown_dataset' when ``datasets`` lacks its dataset. Each
    maximal run of good ledgers outside all ranges of their network gives an 'unpublished' row.

    Ledgers are counted by their positions at both ends of a range, so no range is joined
    with the ledgers inside it.
    """
    good = staged(good.select("network", "seq").distinct(), "good-ledgers")
    key = ["dataset_id", "ledger_start", "ledger_end"]
    ranges = lineage.select(*key, F.col("row_count").alias("claimed_rows")).join(
        datasets.select("dataset_id", "network", F.lit(True).alias("known")), "dataset_id", "left")
    known = ranges.filter("known")

    ends = F.array(F.struct((F.col("ledger_start") - 1).alias("seq"), F.lit(-1).alias("sign")),
                   F.struct(F.col("ledger_end").alias("seq"), F.lit(1).alias("sign")))
    marks = known.select("network", *key, F.inline(ends)).withColumn("turn", F.lit(1))
    ledgers = positions(good, "network", "seq").withColumn("turn", F.lit(0))
    placed = prior_last(marks.unionByName(ledgers, allowMissingColumns=True), ["network"], ["seq", "turn"], "position", "before")
    inside = placed.filter(F.col("turn") == 1).groupBy(*key).agg(
        F.greatest(F.sum(F.col("sign") * (F.coalesce("before", F.lit(-1)) + 1)), F.lit(0)).alias("archive_rows"))
    verdict = (F.when(F.col("known").isNull(), "unknown_dataset")
               .when(F.col("claimed_rows") == F.col("archive_rows"), "match").otherwise("differs"))
    judged = ranges.join(inside, key, "left").select("network", *key, "claimed_rows", "archive_rows", verdict.alias("verdict"))

    starts = known.select("network", F.col("ledger_start").alias("seq"), F.lit(0).alias("turn"), F.col("ledger_end").alias("reach"))
    points = good.select("network", "seq", F.lit(1).alias("turn"), F.lit(None).cast("bigint").alias("reach"))
    held = prior_max(starts.unionByName(points), "network", "seq", "turn", "reach", "reached")
    outside = held.filter((F.col("turn") == 1) & (F.coalesce("reached", F.col("seq") - 1) < F.col("seq")))
    unpublished = consecutive_runs(staged(outside.select("network", "seq"), "unpublished"), "network", "seq").select(
        "network", F.lit(None).cast("string").alias("dataset_id"), F.col("first_seq").alias("ledger_start"), F.col("last_seq").alias("ledger_end"),
        F.lit(0).cast("bigint").alias("claimed_rows"), F.col("ledger_count").alias("archive_rows"), F.lit("unpublished").alias("verdict"))
    return judged.unionByName(unpublished)


def checkpoint_drift(checkpoints: DataFrame, lineage: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compare checkpoints with the catalog: unknown keys, empty checkpoints,
    committed ledgers without a lineage row and checksum disagreements."""
    ds = (datasets.groupBy("network", "era_id", F.col("version").alias("version_label"))
          .agg(F.min("dataset_id").alias("dataset_id")))
    cp = checkpoints.join(broadcast_if_small(ds), ["network", "era_id", "version_label"], "left")
    ends = lineage.select("dataset_id", F.col("ledger_end").alias("last_committed_ledger"), "checksum")
    facts = ends.groupBy("dataset_id", "last_committed_ledger").agg(
        F.collect_set("checksum").alias("_sums"))
    j = cp.join(facts, ["dataset_id", "last_committed_ledger"], "left")
    cp_sum = F.col("last_committed_partition.checksum")
    status = (F.when(F.col("dataset_id").isNull(), F.lit("unknown_key"))
              .when(F.col("last_committed_ledger") == 0, F.lit("empty"))
              .when(F.col("_sums").isNull(), F.lit("no_lineage"))
              .when(cp_sum.isNotNull() & ~F.array_contains(F.col("_sums"), cp_sum), F.lit("checksum_differs"))
              .otherwise(F.lit("ok")))
    return j.select("copier_id", "dataset_id", "last_committed_ledger", status.alias("status"))


def dataset_registry_gaps(eras: DataFrame, datasets: DataFrame, writes: DataFrame) -> DataFrame:
    """Keys configured, registered or with lineage, with where each is present."""
    key = ["network", "era_id", "version"]
    cfg = eras.select("network", "era_id", F.col("version_label").alias("version")).distinct() \
        .withColumn("configured", F.lit(True))
    reg = datasets.select(*key, "dataset_id").withColumn("registered", F.lit(True))
    ids = writes.select("dataset_id").distinct().withColumn("has_lineage", F.lit(True))
    known = cfg.join(reg, key, "full_outer").join(ids, "dataset_id", "left")
    unknown = (ids.join(datasets.select("dataset_id"), "dataset_id", "left_anti")
               .select(F.lit(None).cast("string").alias("network"), F.lit(None).cast("string").alias("era_id"),
                       F.lit(None).cast("string").alias("version"), "dataset_id",
                       F.lit(False).alias("configured"), F.lit(False).alias("registered"), "has_lineage"))
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("configured", "registered", "has_lineage")]
    return known.select(*key, "dataset_id", *flags).unionByName(unknown)


def pending_partitions(ranges: DataFrame, writes: DataFrame, store_keys: DataFrame,
                       overwrite: bool = False) -> DataFrame:
    """Whether each range must be skipped: 'in_catalog' (exact lineage match,
    even with overwrite), 'in_storage' (its manifest object exists and
    overwrite is off) or 'pending'. ``store_keys`` has column object_key."""
    r = ranges.withColumn("dataset_id", P.dataset_id(F.col("version_label"), F.col("era_id"), F.col("network"))) \
        .withColumn("_mkey", P.manifest_key(F.col("network"), F.col("era_id"), F.col("version_label"),
                                            F.col("ledger_start"), F.col("ledger_end")))
    cat = writes.select(*LINEAGE_KEY).distinct().withColumn("_cat", F.lit(True))
    sto = store_keys.select(F.col("object_key").alias("_mkey")).distinct().withColumn("_sto", F.lit(True))
    j = r.join(cat, LINEAGE_KEY, "left").join(sto, "_mkey", "left")
    reason = F.when(F.col("_cat"), F.lit("in_catalog"))
    if not overwrite:
        reason = reason.when(F.col("_sto"), F.lit("in_storage"))
    reason = reason.otherwise(F.lit("pending"))
    return j.select("network", "era_id", "version_label", "ledger_start", "ledger_end", reason.alias("reason"))


def resume_filter(index: DataFrame, checkpoints: DataFrame, eras: DataFrame) -> DataFrame:
    """Archive files each copier still has to process after its checkpoint."""
    e = eras.select("network", "era_id", "version_label", "ledger_start",
                    F.when(F.col("ledger_end") != 0, F.col("ledger_end")).alias("_end"))
    cp = (checkpoints.filter(F.col("last_committed_ledger") > 0)
          .join(e, ["network", "era_id", "version_label"])
          .select("copier_id", F.col("network").alias("_cnet"), "era_id", "ledger_start", "_end",
                  F.greatest("ledger_start", F.col("last_committed_ledger") + 1).alias("resume_from")))
    cond = ((F.col("network") == F.col("_cnet")) & (F.col("seq") >= F.col("resume_from")) &
            (F.col("seq") >= F.col("ledger_start")) & (F.col("_end").isNull() | (F.col("seq") <= F.col("_end"))))
    return (index.select("network", "path", "seq").join(broadcast_if_small(cp), cond)
            .select("copier_id", "network", "era_id", "resume_from", "path", "seq"))
