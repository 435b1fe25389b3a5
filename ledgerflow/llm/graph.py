"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import shared_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Hang every neighbour of a node, and the node itself, on the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node but the smallest ones.

    ``links`` has long columns ``a`` and ``b``. Each round hangs larger
    neighbours on the smallest one, then smaller ones; every round's links are
    written to the checkpoint folder, so a lost executor costs one round at most.
    """
    shared_dir(spark)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        n, digest = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, digest) == before or not n:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = (n, digest)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _to_smallest(larger)
        smaller = hung.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.unionByName(hung.select("a", F.col("least").alias("b"))).distinct().checkpoint()
