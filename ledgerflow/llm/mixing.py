"""Mix corpus sources to target weights by Poisson replication.

Each source gets the mean repetition rate that brings its expected number of
rows to its share of the output. Every document then draws its own number of
copies from a Poisson distribution with that mean, by inverting the
distribution at a uniform value hashed from the document and a seed. No
source is counted out or cut, so a source of any size needs no shuffle of its
own, and a repeated run draws the same corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import broadcast_if_small


def uniform(seed: int, *values: Column) -> Column:
    """A uniform value in (0, 1), fixed by the seed and the values."""
    top_53_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11)
    return (top_53_bits + F.lit(0.5)) / F.lit(float(1 << 53))


def poisson_cdf(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... for a Poisson ``rate``, until the rest is below any 53-bit uniform value."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("cdf"))

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate / k)
        total = so_far["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(so_far["cdf"], F.array(total)).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda x: x["cdf"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, power: float, total: int | None) -> DataFrame:
    """``mix_source`` and ``rate`` for every source of ``docs``."""
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(power))
    else:
        given = [(F.col("mix_source").eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in weights.items()]
        weight = F.coalesce(*[F.when(same, v) for same, v in given], F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    sums = sizes.agg(F.sum("weight").alias("weights"), F.sum("n").alias("rows"))
    size = F.lit(total) if total is not None else F.col("rows")
    return sizes.crossJoin(F.broadcast(sums)).select(  # the second side is one row of totals
        "mix_source", F.coalesce(F.try_divide(F.col("weight") * size, F.col("weights") * F.col("n")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.5, total: int | None = None,
                seed: int = 0) -> DataFrame:
    """``docs`` repeated or left out to meet each source's target share, in a random order over all partitions.

    ``weights`` maps sources to relative weights; sources that it doesn't name
    are left out. Without it a source weighs its row count to ``power``: 1
    keeps the shares, 0 makes all sources equal. ``total`` is the expected
    number of rows, by default that of ``docs``. The result has the columns of
    ``docs`` and ``copy``, counting a document's copies from 0.

    A null source is a source of its own. Rows are told apart by ``doc_id`` and
    ``text``; repeated rows draw the same number, each for itself. A column
    named ``copy`` is replaced. An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, power, total).select("mix_source", poisson_cdf(F.col("rate")).alias("mix_cdf"))
    draw = uniform(seed, "doc_id", "text")
    drawn = docs.select(*names, draw.alias("mix_draw")).join(
        broadcast_if_small(rates, 100_000), F.col("source").eqNullSafe(F.col("mix_source")))
    copies = F.size(F.filter("mix_cdf", lambda below: below < F.col("mix_draw")))
    repeated = drawn.withColumn("mix_copies", copies).where("mix_copies > 0").select(
        *names, F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", F.xxhash64("text"), "copy")
    return repeated.withColumn("mix_place", place).repartition("mix_place").sortWithinPartitions("mix_place").drop("mix_place")
