"""Broadcast only behind a measured size bound, and spread large work over enough tasks.

A side is broadcast when its row count is at most ``max_rows``; beyond that
the join stays a shuffle join (and AQE may still pick a broadcast at run time
from the real size). Only use it for sides whose size does not grow with the
posting volume, such as rate calendars and per-currency tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
#: Postings whose legs one task sums up and sorts in memory, with room to spare.
ROWS_A_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """How many tasks should share the work on ``rows`` so that none runs out of memory and spills to disk."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, rows.count() // ROWS_A_TASK)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, otherwise ``df`` as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
