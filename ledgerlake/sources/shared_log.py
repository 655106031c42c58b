"""A log that several writers append to at once, each entry building on all before it.

An entry is a Parquet folder of its own and a numbered marker file that names it. A
writer reads the log, works out what it has to add, writes the folder, and then
creates the next marker. If another writer was faster, the marker exists already: the
writer reads the log again and works out its entry anew. So entries are in one order
for everybody, and none rests on an outdated view.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.filesystem import children, create_once, remove_own


def _markers(spark: SparkSession, root: str) -> list[str]:
    return [name for name in children(spark, root) if name.isdigit()]


def _entries(spark: SparkSession, root: str, markers: list[str], schema: str) -> DataFrame:
    if not markers:
        return spark.createDataFrame([], schema)
    folders = spark.read.text([f"{root}/{name}" for name in markers]).collect()
    return spark.read.schema(schema).parquet(*(f"{root}/{row.value}" for row in folders))


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the log at ``root``; none when there is no log yet."""
    return _entries(spark, root, _markers(spark, root), schema)


def append(spark: SparkSession, root: str, schema: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add what ``build`` returns for the log so far, if it is any row; return the log with it."""
    while True:
        markers = _markers(spark, root)
        known = _entries(spark, root, markers, schema)
        folder = f"entry-{uuid.uuid4().hex}"
        build(known).write.parquet(f"{root}/{folder}")
        if spark.read.schema(schema).parquet(f"{root}/{folder}").isEmpty():
            remove_own(spark, f"{root}/{folder}")
            return known
        if create_once(spark, f"{root}/{int(markers[-1]) + 1 if markers else 1:012d}", folder):
            return read(spark, root, schema)
        remove_own(spark, f"{root}/{folder}")
