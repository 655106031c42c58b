"""Mixing sources to target weights.

Sources get words in proportion to their weights, up to a number of repeats of
what they have; what a source cannot take is shared among the others. The words
are handed out in equal blocks by the Sainte-Laguë method (the next block goes to
whoever has the highest quotient of weight and 2 x blocks + 1), first to the
sources, then within each source to its shards.

A source's documents lie end to end, by shard and then in seeded order, and this
line is cut into blocks. A shard repeats all its blocks equally often, and as many
as its quota still asks for once more, from its start. Because the order is
seeded, that is a random choice of blocks, yet at most a few documents of a shard
are cut. No document's words pass through a window larger than a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, group: list[str], weight: str, seats: str, order: list[str], name: str) -> DataFrame:
    """Sainte-Laguë: ``parties`` with a column ``name``, the seats that each gets of
    the ``seats`` of its group. Equal quotients go by ``order``.

    With n parties, each is sure of the seats that it would get were n/2 fewer
    handed out, and gets none beyond those for n/2 more. Only quotients between
    the two are ranked, about n in all, however many seats there are.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    part = F.coalesce(F.col(weight) / F.nullif(F.sum(weight).over(whole), F.lit(0)), F.lit(0.0))
    half = F.count(F.lit(1)).over(whole) / 2
    seat = lambda n: F.greatest(F.floor(part * n + 0.5), F.lit(0)).cast("long")
    columns = parties.columns
    bounds = (parties.withColumn("sure", seat(F.col(seats) - half)).withColumn("most", seat(F.col(seats) + half))
              .withColumn("open", F.col(seats) - F.sum("sure").over(whole)))
    more = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    tried = bounds.withColumn("seat", F.explode_outer(more)).withColumn("quotient", F.col(weight) / (2 * F.col("seat") - 1))
    ranked = tried.withColumn("rank", F.row_number().over(whole.orderBy(F.desc_nulls_last("quotient"), *order)))
    won = F.count_if(F.col("seat").isNotNull() & (F.col("quotient") > 0) & (F.col("rank") <= F.col("open")))
    return ranked.groupBy(*columns, "sure").agg(won.alias("won")).select(*columns, (F.col("sure") + F.col("won")).alias(name))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with the words that each source should give.

    Sources in ascending order, null last, take the weights in turn. Sorted by how
    soon they are full, a source is full if its limit is below its part of what
    the fuller ones leave; all others share the rest by weight.
    """
    everyone = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everyone.orderBy(F.asc_nulls_last("source"))) - 1
    limits = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * float(repeats)))
    fullest = everyone.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    left = (F.sum("source_size").over(everyone) * share
            - F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    shared = F.first(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True)
    return (limits.withColumn("level", level)
            .withColumn("level", shared.over(fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "target"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
             block_words: int = 8, shards: int = 256, seed: int = 0) -> DataFrame:
    """How often the mix takes each document's words.

    Returns one row per row of ``docs`` (doc_id, text, source): doc_id, size (words of
    the text), source_size, target (of its source), taken (words taken, repeats
    counted) and runs: the text's words from the first to the last, as stretches
    with the number of times that each is taken. Empty and null texts have no
    words. The same rows and seed give the same mix, in whatever order they come.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    spot = F.xxhash64(F.lit(seed), "doc_id")
    rows = staged(docs.select("doc_id", "source", size.alias("size"), spot.alias("spot"),
                              F.pmod(spot, F.lit(shards)).cast("int").alias("shard")), "mix-sizes")
    line = Window.partitionBy("source").orderBy("shard")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    by_shard = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    by_shard = (by_shard.withColumn("shard_start", F.coalesce(F.sum("shard_size").over(before), F.lit(0)))
                .withColumn("first", _blocks(F.col("shard_start"), block_words))
                .withColumn("blocks", _blocks(F.col("shard_start") + F.col("shard_size"), block_words) - F.col("first")))

    sources = source_targets(by_shard.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, share, repeats)
    sources = sources.withColumn("all", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"))
    sources = apportion(sources, [], "target", "all", ["source"], "quota").withColumn(
        "quota", F.least("quota", repeats * _blocks(F.col("source_size"), block_words))).drop("all")
    quotas = by_shard.alias("s").join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    quotas = apportion(quotas, ["source"], "blocks", "quota", ["shard"], "shard_quota")

    every = F.when(F.col("blocks") > 0, F.floor(F.col("shard_quota") / F.nullif(F.col("blocks"), F.lit(0))).cast("long"))
    quotas = (quotas.withColumn("every", every)
              .withColumn("carried", F.coalesce(F.last("every", ignorenulls=True).over(before), F.lit(0)))
              .withColumn("every", F.coalesce("every", F.lit(0)))
              .withColumn("once_more", F.col("first") * block_words)
              .withColumn("no_more", (F.col("first") + F.col("shard_quota") - F.col("every") * F.col("blocks")) * block_words)
              .select(F.col("source").alias("of"), F.col("shard").alias("in"), "source_size", "target", "shard_start",
                      "carried", "every", "once_more", "no_more"))

    seeded = Window.partitionBy("source", "shard").orderBy("spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("start", F.coalesce(F.sum("size").over(seeded), F.lit(0)))
              .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")))
              .withColumn("start", F.col("start") + F.col("shard_start")).withColumn("end", F.col("start") + F.col("size")))
    within = lambda low, high: F.greatest(F.least("end", high) - F.greatest("start", low), F.lit(0)).alias("words")
    runs = F.array(F.struct(within(F.col("start"), F.col("once_more")), F.col("carried").alias("times")),
                   F.struct(within(F.col("once_more"), F.col("no_more")), (F.col("every") + 1).alias("times")),
                   F.struct(within(F.col("no_more"), F.col("end")), F.col("every").alias("times")))
    taken = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["words"] * run["times"])
    return (placed.withColumn("runs", F.filter(runs, lambda run: run["words"] > 0))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "runs"))


def _blocks(words: Column, block_words: int) -> Column:
    """Blocks that start before this many words."""
    return F.ceil(words / block_words).cast("long")


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the plan takes it.

    A document whose words are not all taken equally often has, in each repeat,
    the words taken at least that often, with the white space before them. Rows
    that share an id follow one and the same plan. All columns stay; n_chars, where
    there is one, follows the text.
    """
    most = F.array_max(F.transform("runs", lambda run: run["times"]))
    steps = (plan.where(F.col("taken") > 0).select("doc_id", "runs").dropDuplicates(["doc_id"])
             .select("doc_id", "runs", F.explode(F.sequence(F.lit(1).cast("long"), most)).alias("copy")))
    runs, copy = steps["runs"], steps["copy"]
    times = F.flatten(F.transform(runs, lambda run: F.array_repeat(run["times"], run["words"].cast("int"))))
    words = F.regexp_extract_all(docs["text"], F.lit(WORD_WITH_SPACE), F.lit(0))
    some = F.array_join(F.transform(F.filter(F.arrays_zip(words.alias("word"), times.alias("times")),
                                             lambda x: x["times"] >= copy), lambda x: x["word"]), "")
    text = F.when(F.forall(runs, lambda run: run["times"] >= copy), docs["text"]).otherwise(some)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return (docs.join(steps, docs["doc_id"].eqNullSafe(steps["doc_id"]))
            .select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns)))
