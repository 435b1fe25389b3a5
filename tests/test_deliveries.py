"""Damaged deliveries, posting changes, balance periods and drifting amounts, on rows made up for the test."""

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import deliveries, history, loaders, runs
from ledgerflow.plans.warehouse import Warehouse

ACTIVE = "А"
RAW_POSTING = "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, debet_amount string"
RAW_ACCOUNT = ("data_actual_date string, data_actual_end_date string, account_rk long, account_number string, char_type string, "
               "currency_rk long, currency_code string")
RAW_CHANGE = "posting_id long, change_no long, change_type string, recorded_on string, " + RAW_POSTING


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="ledgerflow-wh-"))


def ordered(df):
    return df.coalesce(1).select("*", F.lit("f").alias("_file"), F.monotonically_increasing_id().alias("_row"))


def stored(wh, spec):
    return sorted(map(tuple, Warehouse(wh.spark, wh.root).table(spec).collect()), key=str)


def test_bad_rows_are_set_aside_with_all_their_rules(spark, wh):
    good = ("05-01-2018", 1, 2, "1.5", None)
    postings = [good, good, ("31-02-2018", 1, 2, "1000000000000000", "1"), (None, None, 2, "0.123456789", "x")]
    stats = loaders.load_good_rows(wh, spark.createDataFrame(postings, RAW_POSTING), "ft_posting_f")
    assert (stats.rows_read, stats.rows_inserted) == (4, 2)
    assert {k: n for k, n in stats.broken_rules.items() if n} == {
        "oper_date:not_a_date": 1, "oper_date:missing": 1, "credit_account_rk:missing": 1, "credit_amount:out_of_range": 2, "debet_amount:out_of_range": 1}
    number = "30102810000000000001"
    accounts = [("2018-01-01", "2050-12-31", 1, number + "00", None, 34, "810"), ("2018-01-01", "2050-12-31", 1, number, ACTIVE, 34, "810"),
                ("2018-01-01", "2050-12-31", 1, number, ACTIVE, 35, "643")]
    assert loaders.logged_step(wh, "accounts", lambda: loaders.load_good_rows(wh, ordered(spark.createDataFrame(accounts, RAW_ACCOUNT)), "md_account_d"))
    assert [r[5] for r in stored(wh, schemas.ACCOUNT)] == [34]
    assert [r[-1] for r in stored(wh, schemas.AUDIT_LOG)] == ["account_number:too_long=1, char_type:missing=1"]
    assert stored(wh, schemas.REJECTED_ROWS) == [
        ("ft_posting_f", "31-02-2018;1;2;1000000000000000;1", "credit_amount:out_of_range,oper_date:not_a_date"),
        ("ft_posting_f", ";;2;0.123456789;x", "credit_account_rk:missing,credit_amount:out_of_range,debet_amount:out_of_range,oper_date:missing"),
        ("md_account_d", f"2018-01-01;2050-12-31;1;{number}00;;34;810", "account_number:too_long,char_type:missing")]


def change(posting, number, kind, amount="1", day="05-01-2018", account=1):
    values = (None,) * 5 if kind == "cancelled" else (day, account, 2, amount, amount)
    return (posting, number, kind, "2018-01-09", *values)


def test_periods_list_the_days_they_came_from(spark):
    r, day, rows = random.Random(4), dt.date(2018, 1, 1), []
    for account in range(6):
        value = None
        for i in range(60):
            if r.random() < 0.2:
                value = r.choice([None, D(0), D(1), D(2)])
            if r.random() < 0.9:
                rows.append((day + dt.timedelta(days=i), account, value, value))
    balances = spark.createDataFrame(rows, schemas.BALANCE_MART.schema)
    periods = history.balance_periods(balances).cache()
    assert sorted(map(tuple, history.daily_balances(periods).collect()), key=str) == sorted(rows, key=str)
    found = sorted(periods.collect(), key=lambda p: (p.account_rk, p.valid_from))
    for a, b in zip(found, found[1:], strict=False):
        if a.account_rk == b.account_rk:
            assert a.valid_to < b.valid_from and (b.valid_from - a.valid_to > dt.timedelta(days=1) or a.balance_out != b.balance_out)


def test_distances_are_near_the_exact_ones(spark, wh):
    r, rows = random.Random(5), []
    for month, factor in ((1, 1), (2, 1), (3, 100), (4, 1)):
        rows += [(dt.date(2018, month, 1), r.choice([100.0, r.lognormvariate(5, 1)]) * factor) for _ in range(3000)] + [(dt.date(2018, month, 1), None)]
    for month in (1, 2, 3, 4):
        deliveries.summarise_deliveries(wh, "f", spark.createDataFrame([x for x in rows if x[0].month == month], "delivered_for date, amount double"))
    found = {x.delivered_for.month: x for x in deliveries.delivery_drift(wh, "f").collect()}
    assert found[1].distance is None and found[1].drifted is None and [found[m].baseline_amounts for m in (1, 2, 3, 4)] == [0, 3000, 6000, 9000]
    assert [found[m].drifted for m in (2, 3, 4)] == [False, True, True]
    for month in (2, 3, 4):
        own, past = ([a for d, a in rows if a is not None and test(d.month)] for test in (lambda m: m == month, lambda m: m < month))
        exact = max(abs(sum(a <= x for a in own) / len(own) - sum(a <= x for a in past) / len(past)) for x in sorted(own)[::25] + sorted(past)[::50] + [100.0, 10000.0])
        assert abs(exact - found[month].distance) < 0.02


def test_merge_keeps_edits_and_names_conflicts(spark, wh):
    def report(**rows):
        return spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 1, 31), ACTIVE, a, ACTIVE, v, *[D(0)] * 11) for a, v in rows.items()], schemas.FORM_101.schema)
    wh.replace_all(schemas.FORM_101, report(a=D(1), b=D(1), c=D(1), d=D(1), e=D(1), f=D(1)))
    edits = report(b=D(2), c=D(1), d=D(3), e=None, g=D(5))
    values = runs.merge_report_edits(wh, edits, report(a=D(1), b=D(1), c=D(4), d=D(3), e=D(7)))
    found = {r.ledger_account: (r.outcome, r.merged_value) for r in values.where("measure = 'balance_in_rub'").collect()}
    assert found == {"a": ("unchanged", 1), "b": ("edited", 2), "c": ("recomputed", 4), "d": ("same", 3), "e": ("conflict", None),
                     "f": ("recomputed", None), "g": ("edited", 5)}
    assert {r[3]: r[5] for r in stored(wh, schemas.FORM_101_MERGED)} == {a: v for a, (_, v) in found.items()}
    assert [r[3:7] for r in stored(wh, schemas.FORM_101_CONFLICT)] == [("e", ACTIVE, "balance_in_rub", 1)]
    assert len(stored(wh, schemas.FORM_101)) == 6


def test_late_postings_change_only_the_periods_of_their_accounts(spark, wh):
    start, end = dt.date(2018, 1, 1), dt.date(2050, 12, 31)
    loaders.upsert(wh, schemas.ACCOUNT, spark.createDataFrame([(start, end, a, "3" * 20, ACTIVE, 34, "810") for a in range(40)], schemas.ACCOUNT.schema))
    history.refresh_history(wh)
    before = {r[0] for r in wh.table(schemas.BALANCE_PERIOD).select(F.input_file_name()).distinct().collect()}
    history.add_late_postings(wh, spark.createDataFrame([(dt.date(2018, 5, 1), 3, 4, D(10), D(10))], schemas.POSTING.schema))
    after = {r[0] for r in wh.table(schemas.BALANCE_PERIOD).select(F.input_file_name()).distinct().collect()}
    assert len(before - after) in (1, 2) and len(before & after) > 5
    rows = [r for r in stored(wh, schemas.BALANCE_PERIOD) if r[0] in (3, 4)]
    assert len(stored(wh, schemas.BALANCE_PERIOD)) == 42 and sorted((r[0], r[1].month, r[3]) for r in rows) == [(3, 1, 0), (3, 5, -10), (4, 1, 0), (4, 5, 10)]
