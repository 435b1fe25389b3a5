"""Jobs that must agree with each other: incremental against set-based, stream against batch,
sketches against exact counts."""

import datetime as dt
import math
from collections import Counter
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans.marts import posting_legs
from ledgerflow.sources.feeds import Feeds


def _set(df):
    return set(tuple(r) for r in df.collect())


def test_day_by_day_equals_range(spark, small_dir):
    jan = (F.col("on_date") >= F.lit(dt.date(2018, 1, 1))) & (F.col("on_date") <= F.lit(dt.date(2018, 1, 31)))
    cols = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
    looped = jobs.account_balance_day_by_day(spark, small_dir).select(*cols)
    ranged = jobs.account_balance_range(spark, small_dir).where(jan).select(*cols)
    assert _set(looped) == _set(ranged)


def test_single_day_equals_range(spark, small_dir):
    cols = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
    day = jobs.account_balance_day(spark, small_dir).select(*cols)
    ranged = jobs.account_balance_range(spark, small_dir).where(F.col("on_date") == F.lit(dt.date(2018, 6, 15)))
    assert _set(day) == _set(ranged.select(*cols))


def test_streamed_turnover_equals_batch(spark, small_dir):
    assert _set(jobs.stream_account_turnover(spark, small_dir)) == _set(jobs.account_turnover(spark, small_dir))


def test_streamed_balances_equal_batch(spark, small_dir):
    cols = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
    assert _set(jobs.stream_account_balance(spark, small_dir).select(*cols)) == \
        _set(jobs.account_balance_range(spark, small_dir).select(*cols))


def test_streamed_ingest_equals_load(spark, small_dir):
    streamed = jobs.stream_posting_ingest(spark, small_dir)
    loaded = jobs.load_posting_feed(spark, small_dir)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, loaded.collect()))


def test_stream_totals_match_postings(spark, small_dir):
    totals = jobs.stream_daily_posting_totals(spark, small_dir)
    postings = Feeds(spark, small_dir).postings()
    assert totals.agg(F.sum("postings")).first()[0] == postings.count()
    exp = postings.agg(F.sum("credit_amount"), F.sum("debet_amount")).first()
    got = totals.agg(F.sum("credit_total"), F.sum("debet_total")).first()
    assert tuple(got) == tuple(exp)


def test_turnover_totals_equal_posting_totals(spark, small_dir):
    t = jobs.account_turnover(spark, small_dir).agg(F.sum("credit_amount"), F.sum("debet_amount")).first()
    p = jobs.posting_leg_totals(spark, small_dir).agg(F.sum("credit_total"), F.sum("debet_total")).first()
    assert tuple(t) == tuple(p)


def test_distinct_counterparties_within_bound(spark, small_dir):
    est = jobs.approx_distinct_counterparties(spark, small_dir)
    p = Feeds(spark, small_dir).postings()
    pairs = p.select(F.col("credit_account_rk").alias("a"), F.col("debet_account_rk").alias("b")).unionByName(
        p.select(F.col("debet_account_rk").alias("a"), F.col("credit_account_rk").alias("b")))
    exact = pairs.groupBy("a").agg(F.countDistinct("b").alias("n"))
    j = est.join(exact, est.account_rk == exact.a, "full").collect()
    assert all(r.account_rk is not None and r.a is not None for r in j)
    bad = [r for r in j if abs(r.counterparties_est - r.n) > 0.05 * r.n + 1]
    assert len(bad) <= 0.01 * len(j)


def test_amount_quantiles_within_rank_error(spark, small_dir):
    approx = {r.month_start: r for r in jobs.approx_amount_quantiles(spark, small_dir).collect()}
    p = Feeds(spark, small_dir).postings().where(F.col("credit_amount").isNotNull())
    by_month = {}
    for r in p.select(F.trunc("oper_date", "month").alias("m"), "credit_amount").collect():
        by_month.setdefault(r.m, []).append(r.credit_amount)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert approx[m].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(approx[m], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (m, col)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, small_dir):
    p = Feeds(spark, small_dir).postings()
    n = p.count()
    exact = {r.account_rk: r.c for r in p.select(F.explode(F.array_distinct(
        F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk")).groupBy("account_rk")
        .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.account_rk: r.postings_est for r in jobs.approx_heavy_hitter_accounts(spark, small_dir).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_sample_is_reproducible_sub_multiset(spark, small_dir):
    a = Counter(map(tuple, jobs.sample_postings_for_audit(spark, small_dir).collect()))
    b = Counter(map(tuple, jobs.sample_postings_for_audit(spark, small_dir).collect()))
    assert a == b
    everything = Counter(map(tuple, Feeds(spark, small_dir).postings().collect()))
    assert all(everything[row] >= k for row, k in a.items())
    a = list(a.elements())
    n = Feeds(spark, small_dir).postings().count()
    assert abs(len(a) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 1


def test_legs_in_roubles_cover_every_leg(spark, small_dir):
    legs = jobs.posting_legs_in_roubles(spark, small_dir)
    assert legs.count() == 2 * Feeds(spark, small_dir).postings().count()
    assert legs.where(F.col("rate").isNull()).count() == 0


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def test_overlapping_versions_fail_the_marts(spark, odd_dir):
    with pytest.raises(Exception, match="two account versions|two rates"):
        jobs.account_turnover(spark, odd_dir).count()


@pytest.mark.parametrize("name", ["overlapping_account_versions", "duplicate_postings", "orphan_postings",
                                  "feed_key_repeats", "unknown_char_type_accounts", "account_validity_gaps",
                                  "posting_leg_totals", "unbalanced_postings", "detect_date_columns"])
def test_controls_run_on_odd_tables(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() >= 0


def test_overlaps_found_on_odd_tables(spark, odd_dir):
    assert jobs.overlapping_account_versions(spark, odd_dir).count() > 0


def test_legs_keep_self_postings(spark):
    # a made-up self-posting yields one credit and one debit leg on the same account
    df = spark.createDataFrame([(dt.date(2018, 1, 1), 7, 7, None, None)],
                               "oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
                               "credit_amount decimal(23,8), debet_amount decimal(23,8)")
    assert sorted((r.side, r.account_rk) for r in posting_legs(df).collect()) == [("credit", 7), ("debet", 7)]
