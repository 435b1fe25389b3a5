"""Approximate and sampled views for dashboards and audit, with stated error bounds.

They rely on Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx``), which aggregate
partially in every task and merge after the shuffle, so hot accounts cost
nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import MONEY, month_start
from ledgerflow.plans.reports import account_participation

# Relative standard deviation of the distinct-count sketches: about 1%, so
# that 99% of estimates fall within 5% of the exact count.
DISTINCT_RSD = 0.01
# Sketches of 2^13 places: also about 1%, but a sketch grows with what it has seen,
# so the many accounts with few counterparties stay small in memory and shuffles.
COUNTERPARTY_LG_K = 13
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counterparties(postings: DataFrame) -> DataFrame:
    """Estimated distinct counterpart accounts per account (a self-posting counts itself)."""
    pairs = postings.select(F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")))))
    return pairs.groupBy("account_rk").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("other", F.lit(COUNTERPARTY_LG_K))).alias("counterparties_est"))


def approx_daily_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimated distinct accounts touched per day, with the exact posting count."""
    counts = postings.groupBy("oper_date").agg(F.count(F.lit(1)).alias("postings"))
    legs = postings.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
    est = legs.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", DISTINCT_RSD).cast("bigint").alias("active_accounts_est"))
    return est.join(counts, "oper_date").select("oper_date", "active_accounts_est", "postings")


def approx_amount_quantiles(postings: DataFrame) -> DataFrame:
    """Approximate 50/90/99th percentiles of credit amounts per month (rank error <= 0.01 n)."""
    v = postings.where(F.col("credit_amount").isNotNull()).select(
        month_start(F.col("oper_date")).alias("month_start"), F.col("credit_amount").alias("v"))
    q = v.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select("month_start", "n", F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90"), F.col("q")[2].cast(MONEY).alias("p99"))


def approx_heavy_hitter_accounts(postings: DataFrame, support: float = 0.01) -> DataFrame:
    """Accounts in at least ``support`` of all posting rows.

    Counts are exact here (partial aggregation per account), which meets any
    estimate bound; the total row count comes from the Parquet footers.
    """
    n = postings.count()
    per = account_participation(postings)
    return per.where(F.col("postings") >= F.lit(support * n)).select(
        "account_rk", F.col("postings").alias("postings_est"))


def sample_postings_for_audit(postings: DataFrame, fraction: float = 0.001, seed: int = 20180101) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept independently with ``fraction``.

    ``postings`` carries its table-order columns. A row is drawn by a seeded
    hash of its file's name and its place in it, so the sample depends on the
    seed and the input alone, not on how the scan was split.
    """
    place = F.xxhash64(F.lit(seed), F.substring_index("_file", "/", -1), "_row")
    drawn = F.shiftrightunsigned(place, 11) < F.lit(int(fraction * (1 << 53)))
    return postings.where(drawn).drop("_file", "_row")
