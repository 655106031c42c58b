"""Table storage for the publish job: append-only logs and whole-table snapshots.

Logs (lineage writes, manifests, audit files, run log) are Parquet folders
appended to. Catalog states (lineage, quality, progress) are written whole
into a new numbered folder. Readers take the highest number whose write
finished, so they see the old table or the new one and never a mix.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.filesystem import children, committed


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a log folder holds any data file yet."""
    return any(name.startswith("part-") for name in children(spark, path))


def append_log(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The log at ``path``, or an empty frame with the schema of ``like``."""
    if has_rows(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def numbered(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Numbers n of the folders ``kind=n`` below ``root``, ascending."""
    found = (re.fullmatch(rf"{kind}=(\d+)", name) for name in children(spark, root))
    return sorted(int(m[1]) for m in found if m)


def write_snapshot(df: DataFrame, table_root: str) -> None:
    number = max(numbered(df.sparkSession, table_root, "snapshot"), default=0) + 1
    df.write.parquet(f"{table_root}/snapshot={number}")


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    for number in reversed(numbered(spark, table_root, "snapshot")):
        path = f"{table_root}/snapshot={number}"
        if committed(spark, path):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"{table_root} has no complete snapshot")
