"""A six-account ledger small enough to check by hand, in both readings of the marts.

The accounts, postings and rates below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import marts

A, P = "А", "П"
JAN1, JAN31 = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
OPEN_END = dt.date(2050, 12, 31)


def d(day):
    return dt.date(2018, 1, day)


@pytest.fixture(scope="module")
def ledger(spark):
    def number(prefix, code, rk):
        return f"{prefix}{code}{rk:012d}"

    accounts = spark.createDataFrame([
        (dt.date(2015, 1, 1), OPEN_END, 1, number("30102", "643", 1), A, 34, "643"),
        (dt.date(2015, 1, 1), OPEN_END, 2, number("30111", "810", 2), P, 34, "810"),
        (dt.date(2015, 1, 1), OPEN_END, 3, number("30102", "840", 3), A, 35, "840"),
        (dt.date(2015, 1, 1), OPEN_END, 4, number("30233", "978", 4), A, 44, "978"),
        (dt.date(2015, 1, 1), OPEN_END, 5, number("30111", "643", 5), P, 34, "643"),
        (dt.date(2015, 1, 1), d(10), 6, number("30111", "643", 6), P, 34, "643"),
        (d(21), OPEN_END, 6, number("30111", "643", 6), P, 34, "643"),
    ], schemas.ACCOUNT.schema)
    balances = spark.createDataFrame([
        (dt.date(2017, 12, 31), rk, cur, D(v)) for rk, cur, v in
        [(1, 34, "1000"), (2, 34, "500"), (3, 35, "10"), (4, 44, "20"), (5, 34, "70"), (6, 34, "30"), (9, 34, "5")]
    ], schemas.BALANCE.schema)
    rates = spark.createDataFrame([
        (dt.date(2017, 12, 31), d(9), 35, D("57.6"), "840"),
        (d(10), None, 35, D("60"), "840"),
    ], schemas.RATE_TABLE.schema)
    postings = spark.createDataFrame([
        (d(9), 2, 1, D("100"), D("100")),
        (d(9), 2, 1, D("100"), D("100")),
        (d(9), 1, 3, D("115.2"), D("2")),
        (d(10), 3, 2, D("1"), D("60")),
        (d(10), 4, 4, D("7"), D("7")),
        (d(10), 6, 9, D("15"), D("15")),
        (dt.date(2018, 2, 1), 2, 1, D("999"), D("999")),
    ], schemas.POSTING.schema)
    ledger_rows = spark.createDataFrame([
        ("А", 30102, dt.date(2015, 1, 1), OPEN_END),
        ("А", 30111, dt.date(2015, 1, 1), OPEN_END),
        ("А", 30233, dt.date(2015, 1, 1), OPEN_END),
        ("А", 30233, dt.date(2016, 1, 1), OPEN_END),
    ], "chapter string, ledger_account int, start_date date, end_date date")
    return dict(accounts=accounts, balances=balances, rates=rates, postings=postings, ledger=ledger_rows)


def _turnover(ledger, as_coded):
    build = marts.account_turnover_as_coded if as_coded else marts.account_turnover
    return build(ledger["postings"], ledger["accounts"], ledger["rates"], JAN1, JAN31)


def _rows(df, cols):
    return {tuple(r[c] for c in cols[:2]): tuple(r[c] for c in cols[2:]) for r in df.collect()}


TURNOVER_COLS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def _q(*vals):
    return tuple(D(v).quantize(D("0.00000001")) for v in vals)


def test_documented_turnover(ledger):
    got = _rows(_turnover(ledger, False), TURNOVER_COLS)
    assert got == {
        (d(9), 1): _q("115.2", "115.2", "200", "200"),
        (d(9), 2): _q("200", "200", "0", "0"),
        (d(9), 3): _q("0", "0", "2", "115.2"),
        (d(10), 2): _q("0", "0", "60", "60"),
        (d(10), 3): _q("1", "60", "0", "0"),
        (d(10), 4): _q("7", "7", "7", "7"),
        (d(10), 6): _q("15", "15", "0", "0"),
        (d(10), 9): _q("0", "0", "15", "15"),
    }


def test_as_coded_turnover(ledger):
    got = _rows(_turnover(ledger, True), TURNOVER_COLS)
    assert got == {
        (d(9), 1): _q("315.2", "315.2", "202", "202"),
        (d(9), 2): _q("200", "200", "200", "200"),
        (d(9), 3): _q("115.2", "6635.52", "2", "115.2"),
        (d(10), 2): _q("1", "1", "60", "60"),
        (d(10), 3): _q("1", "60", "60", "3600"),
        (d(10), 4): _q("7", "7", "7", "7"),
        (d(10), 6): _q("30", "30", "30", "30"),
    }


@pytest.mark.parametrize("as_coded,expected", [
    (False, {1: ("1084.8", "1084.8", "1084.8", "1084.8"), 2: ("640", "640", "640", "640"),
             3: ("11", "631.2", "11", "631.2"), 4: ("20", "20", "20", "20"), 5: ("70", "70", "70", "70"),
             6: ("45", "45", "0", "0")}),
    (True, {1: ("886.8", "886.8", "886.8", "886.8"), 2: ("441", "441", "441", "441"),
            3: ("-44.2", "-2404.32", "-44.2", "-2404.32"), 4: ("20", "20", "20", "20"),
            5: ("70", "70", "70", "70"), 6: ("30", "30", "0", "0")}),
])
def test_balances(ledger, as_coded, expected):
    seed = marts.seed_opening_balance(ledger["balances"], ledger["rates"])
    bal = marts.account_balance_range(seed, _turnover(ledger, as_coded), ledger["accounts"], JAN1, JAN31)
    assert bal.count() + seed.count() == 183
    rows = {(r["on_date"], r["account_rk"]): (r["balance_out"], r["balance_out_rub"]) for r in bal.collect()}
    for rk, vals in expected.items():
        assert rows[(d(10), rk)] == _q(*vals[:2])
        assert rows[(d(31), rk)] == _q(*vals[2:])


FORM_COLS = ["ledger_account", "characteristic"] + list(schemas.FORM_101_MEASURES)


@pytest.mark.parametrize("as_coded,expected", [
    (False, {
        ("30102", A): ("1000", "576", "1576", "200", "115.2", "315.2", "115.2", "60", "175.2", "1084.8", "631.2", "1716"),
        ("30111", P): ("600", "0", "600", "60", "0", "60", "215", "0", "215", "710", "0", "710"),
        ("30233", A): ("0", "20", "20", "0", "7", "7", "0", "7", "7", "0", "20", "20")}),
    (True, {
        ("30102", A): ("2152", "1020", "3172", "3917.2", "264", "4181.2", "7010.72", "431.4", "7442.12",
                       "-3921.84", "798.4", "-3123.44"),
        ("30111", P): ("1060", "1060", "2120", "320", "320", "640", "261", "261", "522", "882", "882", "1764"),
        ("30233", A): ("40", "40", "80", "14", "14", "28", "14", "14", "28", "40", "40", "80")}),
])
def test_form_101(ledger, as_coded, expected):
    t = _turnover(ledger, as_coded)
    seed = marts.seed_opening_balance(ledger["balances"], ledger["rates"])
    bal = seed.unionByName(marts.account_balance_range(seed, t, ledger["accounts"], JAN1, JAN31))
    if as_coded:
        report = marts.form_101_as_coded(bal, t, ledger["accounts"], ledger["ledger"], dt.date(2018, 2, 1))
    else:
        report = marts.form_101(bal, t, ledger["accounts"], ledger["ledger"], [dt.date(2018, 2, 1)])
    got = _rows(report.where(F.col("from_date") == JAN1), FORM_COLS)
    assert got == {k: _q(*v) for k, v in expected.items()}
