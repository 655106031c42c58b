"""Spark session settings and the shared work folder used by publishing jobs."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, millisecond Parquet timestamps,
# adaptive execution (partition coalescing and skew-join splitting) and no UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Zips the package once per Spark context and hands it to ``addPyFile``, from
    which every executor fetches its own copy.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="ledgerlake-pkg-"), "ledgerlake"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="ledgerlake")
    sc.addPyFile(os.path.realpath(archive))
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Publishing jobs write their tables below it, and lineage is cut with
    ``DataFrame.checkpoint()`` into it, so every executor can read what
    another wrote. It must be set by whoever runs the job.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # A single-machine session: its own disk is the shared folder.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark).rstrip('/')}/ledgerlake/{job}-{uuid.uuid4().hex[:12]}"
