"""First-row-per-key deduplication in table order.

``dropDuplicates`` keeps an arbitrary row, so the feeds' "first row wins" rule
is a ``min_by`` over the table-order columns. It is an ordinary aggregate with
map-side partial aggregation, so a key repeated on a third of all rows is
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("_file", "_row")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The first row of each key by ``order``; the order columns are dropped."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c not in order]
    if not values:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])
