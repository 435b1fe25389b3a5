"""Balances over long spans, marts stored by month, and feeds that come as folders of files.

All rows here are made up for the test.
"""

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

from ledgerflow import jobs, schemas
from ledgerflow.operators import sizing
from ledgerflow.plans import marts
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.streaming import postings as streams

DAY = dt.timedelta(days=1)


def test_spans_follow_the_daily_recurrence(spark):
    start, end, pick = dt.date(2018, 1, 1), dt.date(2018, 2, 20), random.Random(5)
    versions, turnover, seed, expected = [], [], [], {}
    for account in range(40):
        first, signs = start + DAY * pick.randint(-9, 12), {}
        while first <= end:
            last, kind = first + DAY * pick.randint(0, 25), pick.choice("АПППA")  # the last one is Latin
            versions.append((first, last, account, "3" * 20, kind, 34, "643"))
            signs |= {first + DAY * i: {"А": 1, "П": -1}.get(kind) for i in range((last - first).days + 1)}
            first = last + DAY * pick.choice([1, 1, 4])
        seed.append((start - DAY, account, D(100), D(200)))
        before, day = D(100), start
        while day <= end:
            moved = D(pick.randint(-5, 5)) if pick.random() < 0.2 else None
            if moved is not None:
                turnover.append((day, account, D(1), D(2), moved + 1, 2 * moved + 2))
            if day in signs:
                before = None if signs[day] is None else (before or D(0)) + signs[day] * (moved or 0)
                expected[account, day] = before
            else:
                before = None
            day += DAY
    inputs = [spark.createDataFrame(rows, spec.schema) for rows, spec in (
        (seed, schemas.BALANCE_MART), (turnover, schemas.TURNOVER), (versions, schemas.ACCOUNT))]
    spans = marts.account_balance_spans(*inputs, start, end).cache()
    rows = marts.account_balance_range(*inputs, start, end).collect()
    assert {(r.account_rk, r.on_date): r.balance_out for r in rows} == expected and len(rows) == len(expected)
    assert all(r.balance_out_rub == (None if r.balance_out is None else 2 * r.balance_out) for r in rows)
    assert spans.count() < len(rows) / 2


def test_days_of_a_month_share_files(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerflow-wh-"))
    days = spark.range(59).selectExpr("date_add(date'2018-01-01', cast(id as int)) as on_date", "1L as account_rk").coalesce(1)
    wh.replace_slices(schemas.BALANCE_MART, days)
    assert len(wh.table(schemas.BALANCE_MART).inputFiles()) == 2
    wh.replace_slices(schemas.BALANCE_MART, days.where("on_date = '2018-02-03'"), days=[dt.date(2018, 2, 3), dt.date(2018, 2, 4)])
    stored = [r.on_date for r in wh.table(schemas.BALANCE_MART).collect()]
    assert len(stored) == len(set(stored)) == 58 and dt.date(2018, 2, 4) not in stored


def test_a_feed_may_be_a_file_or_a_folder(spark):
    rows = spark.createDataFrame([("05-01-2018", 1, 2, "10", "10"), ("06-01-2018", 1, 2, "10", "9")], streams.RAW_POSTING_SCHEMA)
    folder = tempfile.mkdtemp(prefix="ledgerflow-feed-")
    rows.repartition(2).write.parquet(f"{folder}/ft_posting_f.parquet")
    assert sorted(r.postings for r in jobs.stream_daily_posting_totals(spark, folder).collect()) == [1, 1]
    part = rows.coalesce(1).write.parquet(f"{folder}/other") or spark.read.parquet(f"{folder}/other").inputFiles()[0]
    stream = streams.posting_stream(spark, folder + "/other", part.rsplit("/", 1)[1])
    streams.ingest_postings(stream, f"{folder}/good", f"{folder}/bad", f"{folder}/progress")
    assert spark.read.parquet(f"{folder}/good").count() == 2


def test_postings_are_dealt_out_once_to_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 20)
    start, end = dt.date(2018, 1, 1), dt.date(2018, 3, 31)
    postings = spark.range(400).selectExpr("date_add(date'2018-01-01', cast(id % 80 as int)) as oper_date", "id % 7 as credit_account_rk",
                                           "id % 5 as debet_account_rk", "cast(id as decimal(23,8)) as credit_amount", "cast(id as decimal(23,8)) as debet_amount")
    accounts = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2050, 12, 31), a, f"{a:020}", "А", 34, "810") for a in range(6)], schemas.ACCOUNT.schema)
    rates = spark.createDataFrame([], schemas.RATE_TABLE.schema)
    seed = spark.createDataFrame([(dt.date(2017, 12, 31), 1, D(5), D(5))], schemas.BALANCE_MART.schema)
    turnover = marts.account_turnover(postings, accounts, rates)
    assert turnover.rdd.getNumPartitions() == 20
    spans = marts.account_balance_spans(seed, turnover, accounts, start, end, tasks=20, dealt=True)
    assert sorted(spans.collect()) == sorted(marts.account_balance_spans(seed, turnover, accounts, start, end).collect())
    plan = spans._jdf.queryExecution().executedPlan().toString()
    above_union = plan[:plan.index("Union")]
    assert "Exchange" not in above_union and "Window" in above_union
