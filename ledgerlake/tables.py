"""Loading the service's input tables from a folder of Parquet files.

Every table is read with its explicit schema-free Parquet reader; the files
carry their own types. Columns are selected by the operators, so Catalyst
prunes the scan to what each job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ledger_files", "era_configs", "datasets", "lineage_writes", "run_log",
    "manifests", "store_objects", "audit_files", "checkpoints", "network_files",
    "copy_requests",
)


# Configuration tables whose exact duplicate rows say the same thing once: an
# era listed twice is one era. They are small, so de-duplicating is cheap.
CONFIG_TABLES = ("era_configs",)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    return df.distinct() if name in CONFIG_TABLES else df


class Tables:
    """Lazy accessor: ``Tables(spark, base).ledger_files`` reads on first use.

    ``overrides`` replaces named tables by given DataFrames (for example the
    part of the listing a stream has delivered so far).
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
