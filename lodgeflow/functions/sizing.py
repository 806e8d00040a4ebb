"""Sizing by row counts: which lookups to broadcast, and how many tasks share a large grouping."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup side may have and still be sent whole to every executor.
BROADCAST_MAX_ROWS = 100_000
# Rows that one task groups, on average, when nearly every row may be a group of its own.
GROUPED_ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large
    frame.  Above the bound the join is left to the planner: a shuffled
    sort-merge join, or a broadcast that adaptive execution picks from the
    sizes it measures at run time.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def grouping_partitions(df: DataFrame) -> int:
    """Partitions that leave each task ``GROUPED_ROWS_PER_TASK`` rows of ``df``, so its memory stays level as ``df`` grows.

    Counts ``df``, which for a Parquet table reads only the files' footers.
    """
    return max(1, math.ceil(df.count() / GROUPED_ROWS_PER_TASK))
