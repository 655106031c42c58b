"""Size-checked broadcasting of configuration-sized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have and still be broadcast to every
# task. Era lists, checkpoints and dataset registries sit far below it.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    ``bounded_by`` names a table with at least as many rows as ``df`` can
    have (for example the era list behind per-era spans). It is counted
    instead of ``df``, so a lookup derived from a large table is checked
    without running that derivation twice.

    Beyond the limit the table is returned unmarked, and Spark plans an
    ordinary shuffled join (with adaptive skew splitting) instead.
    """
    probe = df if bounded_by is None else bounded_by
    if probe.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
