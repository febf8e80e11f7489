"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every executor.  A word-list
# dictionary row is well under 200 bytes, so this keeps a broadcast below ~40 MB.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs a short job that stops after ``max_rows + 1`` rows.  A larger
    side is left to the planner, which shuffles both sides (sort-merge join) and,
    with adaptive execution, splits skewed partitions at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
