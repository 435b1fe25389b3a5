"""Batch validation: key uniqueness and rule-violation counts, before any write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fail_on_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` unchanged, or a job failure when a key occurs on more than one row."""
    keys = list(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cols = [c for c in df.columns]
    first = cols[0]
    guarded = F.when(n > 1, F.raise_error(F.concat(
        F.lit("key repeated in the batch: "), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    )).otherwise(F.col(first))
    return df.select(guarded.alias(first), *cols[1:]).select(*cols)


def key_repeat_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys occurring more than once and the rows beyond the first."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("keys_repeated"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows_dropped"))
