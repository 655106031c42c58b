"""Intermediate tables in the shared folder.

A table that several later steps read is written once, as Parquet, below the
folder named by ``spark.checkpoint.dir``. Every executor can read it, so losing
the executor that computed a part never costs more than a task's retry. The
tables stay until the folder is emptied, because results that read them are
lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to the shared folder and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``_block``: rows sorted by ``order`` and cut into about as many
    blocks of equal size as there are shuffle partitions, numbered in that order.

    A window inside a block and a running value over one row per block do what a
    window over all rows would, without any task that holds a whole key.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(df.repartitionByRange(blocks, *order).withColumn("_block", F.spark_partition_id()), "blocks")
