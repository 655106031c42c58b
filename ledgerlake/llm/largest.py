"""The rows of highest value, without sorting a table or sending parts of it to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are told apart to about one part in 23.
STEPS = 16


def largest(df: DataFrame, column: str, most: int) -> DataFrame:
    """All rows whose ``column``, a number above 0, reaches a certain value: the lowest
    at which they are at most ``most``. Rows of like value come together, so there may
    be fewer, or none if too many share the highest."""
    step = F.floor(F.log2(column) * STEPS)
    cut, total = None, 0
    for row in sorted(df.where(F.col(column) > 0).groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        cut = row["step"]
    return df.where((F.col(column) > 0) & (step >= cut)) if cut is not None else df.where("false")
