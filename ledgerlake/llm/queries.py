"""One function per job over a folder of text tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (decontamination, exact_dedup, language_model, licenses, mixing, ranking, simhash, token_files, toxicity,
                            url_rules)
from ledgerlake.session import new_run_dir

# Closes every document in token files.
END_OF_DOCUMENT = 2

# Which page addresses a crawl keeps: (verdict, host, start of the path).
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a network that never saw a third of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    network = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.FLAGGED).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word runs."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Writes token files for ``docs`` and reads back where each document stands in
    them, how many ids it has, and their CRC-32 as 32-bit numbers."""
    path = new_run_dir(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), END_OF_DOCUMENT)
    crc32 = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return token_files.read_token_files(docs.sparkSession, path, crc32, "long").withColumnRenamed("tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, read back."""
    return token_digests(table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the sources' weights takes."""
    return mixing.mix_plan(table(spark, folder, "documents")).drop("runs")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow or block, and by which rule."""
    return url_rules.judge_urls(table(spark, folder, "pages"), CRAWL_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model that never saw a seventh of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return language_model.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 50)
