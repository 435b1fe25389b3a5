"""Writes of the warehouse: slice replacement, upserts, failed loads and the export round trip.

All rows here are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import loaders
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.runtime import settings


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerflow-wh-"))
    return w


def _turnover_rows(spark, rows):
    return spark.createDataFrame(
        [(d, a, D(c), D(c), D(b), D(b)) for d, a, c, b in rows], schemas.TURNOVER.schema)


def test_replace_slices_keeps_other_days_and_clears_empty_ones(spark, wh):
    d1, d2, d3 = dt.date(2018, 3, 7), dt.date(2018, 3, 8), dt.date(2018, 3, 9)
    wh.replace_slices(schemas.TURNOVER, _turnover_rows(spark, [(d1, 1, "1", "2"), (d2, 1, "3", "4"), (d3, 2, "5", "6")]))
    wh.replace_slices(schemas.TURNOVER, _turnover_rows(spark, [(d3, 2, "7", "8")]), days=[d2, d3])
    got = {(r.on_date, r.account_rk): r.credit_amount for r in wh.table(schemas.TURNOVER).collect()}
    assert got == {(d1, 1): D("1"), (d3, 2): D("7")}
    wh.replace_slices(schemas.TURNOVER, _turnover_rows(spark, [(d3, 2, "7", "8")]), days=[d2, d3])
    assert wh.table(schemas.TURNOVER).count() == 2


def _raw_balances(spark, rows):
    # made-up opening balances, as text like the feed
    return spark.createDataFrame(rows, "on_date string, account_rk bigint, currency_rk bigint, balance_out string") \
        .select("*", F.lit("f").alias("_file"), F.monotonically_increasing_id().alias("_row")).coalesce(1)


def test_keyed_load_keeps_first_row_and_upserts(spark, wh):
    raw = _raw_balances(spark, [("31.12.2017", 1, 34, "10.5"), ("31.12.2017", 1, 35, "99"),
                                ("31.12.2017", 2, None, None), ("1.12.2017", 3, 34, "-7")])
    first = loaders.load_keyed_feed(wh, raw, "ft_balance_f")
    assert (first.rows_read, first.rows_dropped, first.rows_inserted, first.rows_updated) == (4, 1, 3, 0)
    got = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in wh.table(schemas.BALANCE).collect()}
    assert got[(dt.date(2017, 12, 31), 1)] == (34, D("10.5"))
    assert got[(dt.date(2017, 12, 31), 2)] == (None, None)
    assert got[(dt.date(2017, 12, 1), 3)] == (34, D("-7"))
    again = loaders.load_keyed_feed(wh, raw, "ft_balance_f")
    assert (again.rows_inserted, again.rows_updated) == (0, 3)
    assert {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out)
            for r in wh.table(schemas.BALANCE).collect()} == got
    update = _raw_balances(spark, [("31.12.2017", 1, None, None)])
    loaders.load_keyed_feed(wh, update, "ft_balance_f")
    after = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in wh.table(schemas.BALANCE).collect()}
    assert after[(dt.date(2017, 12, 31), 1)] == (None, None)
    assert len(after) == 3


def test_failed_load_leaves_table_intact(spark, wh):
    good = _raw_balances(spark, [("31.12.2017", 1, 34, "10")])
    loaders.load_keyed_feed(wh, good, "ft_balance_f")
    bad = _raw_balances(spark, [("31.12.2017", 1, 34, "1000000000000000")])
    ok = loaders.logged_step(wh, "ft_balance_f", lambda: loaders.load_keyed_feed(wh, bad, "ft_balance_f"))
    assert not ok
    assert [r.balance_out for r in wh.table(schemas.BALANCE).collect()] == [D("10")]
    log = wh.table(schemas.AUDIT_LOG).where(F.col("event_status") == "failed").collect()
    assert len(log) == 1 and "decimal(23,8)" in log[0].error_message


def test_posting_load_fails_on_impossible_date(spark, wh):
    # made-up postings; 31-02-2018 is not a calendar date
    raw = spark.createDataFrame([("31-02-2018", 1, 2, "1", "1")],
                                "oper_date string, credit_account_rk bigint, debet_account_rk bigint, "
                                "credit_amount string, debet_amount string")
    good = spark.createDataFrame([("01-02-2018", 1, 2, "1", "1"), ("01-02-2018", 1, 2, "1", "1")], raw.schema)
    loaders.load_posting_feed(wh, good)
    ok = loaders.logged_step(wh, "ft_posting_f", lambda: loaders.load_posting_feed(wh, raw))
    assert not ok
    assert wh.table(schemas.POSTING).count() == 2


def test_partial_ledger_update_keeps_omitted_columns(spark, wh):
    feed = spark.createDataFrame([("А", 30102, "Name ", "2018-01-01", "П")],
                                 "chapter string, ledger_account int, ledger_account_name string, start_date string, "
                                 "characteristic string")
    loaders.load_ledger_feed(wh, feed)
    batch = spark.createDataFrame([(30102, dt.date(2018, 1, 1), None), (99999, dt.date(2018, 1, 1), "NEW")],
                                  "ledger_account int, start_date date, ledger_account_name string")
    loaders.upsert_partial(wh, schemas.LEDGER, batch, ["ledger_account", "start_date", "ledger_account_name"])
    rows = {r.ledger_account: r for r in wh.table(schemas.LEDGER).collect()}
    assert rows[30102].ledger_account_name is None and rows[30102].chapter == "А"
    assert rows[30102].characteristic == "П"
    assert rows[99999].chapter is None and rows[99999].ledger_account_name == "NEW"


def test_repeated_ledger_key_fails(spark, wh):
    feed = spark.createDataFrame([("А", 30102, "2018-01-01"), ("А", 30102, "2018-01-01")],
                                 "chapter string, ledger_account int, start_date string")
    with pytest.raises(Exception, match="repeated"):
        loaders.load_ledger_feed(wh, feed)


def test_export_import_round_trip(spark, wh):
    measures = {m: D("0") for m in schemas.FORM_101_MEASURES}
    measures["turn_deb_val"] = D("-12.5")
    measures["balance_out_total"] = None
    row = dict(from_date=dt.date(2018, 1, 1), to_date=dt.date(2018, 1, 31), chapter="А", ledger_account="30102",
               characteristic="П", **measures)
    report = spark.createDataFrame([row], schemas.FORM_101.schema)
    wh.replace_slices(schemas.FORM_101, report, days=[dt.date(2018, 1, 1)])
    folder = tempfile.mkdtemp(prefix="ledgerflow-export-") + "/out"
    loaders.export_form_101(wh, folder)
    text = loaders.read_exported_form_101(spark, folder)
    assert text.columns == schemas.FORM_101.columns
    loaders.import_form_101(wh, text)
    back = wh.table(schemas.FORM_101_COPY).collect()
    assert [r.asDict() for r in back] == [row]


def test_settings_hold_within_their_block(spark):
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), settings(spark, {name: "1b"}):
        assert spark.conf.get(name) == "1b"
        raise ValueError
    assert spark.conf.get(name) == before
