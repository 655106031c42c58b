"""Folder operations on whatever filesystem a path names (local, HDFS, object storage).

They go through the Hadoop layer that Spark itself reads and writes with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Marks a folder that a Spark job has written completely.
COMMITTED = "_SUCCESS"


def _at(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def children(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path``, sorted; none when it does not exist."""
    system, target = _at(spark, path)
    if not system.exists(target):
        return []
    return sorted(status.getPath().getName() for status in system.listStatus(target))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing the folder ``path``."""
    system, target = _at(spark, f"{path}/{COMMITTED}")
    return system.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote earlier in the same run."""
    system, target = _at(spark, path)
    system.delete(target, True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, as Spark reports the files below it."""
    system, target = _at(spark, path)
    return system.makeQualified(target).toString()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text`` and return True, or False if it exists.

    Of any number of callers at the same moment, in whatever processes, one gets True,
    and no reader sees part of the text. This needs a filesystem with links (a local or
    mounted one) or one whose rename refuses an existing target, as HDFS does.
    """
    system, target = _at(spark, path)
    _, aside = _at(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    system.mkdirs(target.getParent())
    if system.getScheme() == "file":
        aside, target = aside.toUri().getPath(), target.toUri().getPath()
        with open(aside, "w") as out:
            out.write(text)
        try:
            os.link(aside, target)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(aside)
    out = system.create(aside)
    out.write(bytearray(text.encode()))
    out.close()
    created = system.rename(aside, target)
    if not created:
        system.delete(aside, False)
    return created
