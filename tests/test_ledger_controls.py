"""Reports and maintenance jobs on ledgers small enough to check by hand.

All accounts, postings and reports here are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import loaders, marts, reports, reports_diff, runs
from ledgerflow.plans.warehouse import Warehouse

A, P = "А", "П"
OPEN_END = dt.date(2050, 12, 31)


def day(d, month=1, year=2018):
    return dt.date(year, month, d)


def versions(spark, *rows):
    return spark.createDataFrame([(start, end, rk, f"30102643{rk:012d}", kind, 34, code) for start, end, rk, kind, code in rows],
                                 schemas.ACCOUNT.schema)


def postings(spark, *rows):
    return spark.createDataFrame([(d, c, b, x and D(x), y and D(y)) for d, c, b, x, y in rows], schemas.POSTING.schema)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="ledgerflow-wh-"))


def no_rates(spark):
    return spark.createDataFrame([], schemas.RATE_TABLE.schema)


def test_percentiles_by_nearest_rank(spark):
    amounts = ["0", "-3.5", "0.01", "100", "100", "99.99", "100.01", "5", "7", None]
    rows = [(day(3), 1, 2, a, "1") for a in amounts] + [(day(3, 2), 1, 2, None, "1"), (day(3, 3), 1, 2, "8", "1")]
    got = {r[0]: tuple(r)[1:] for r in reports.posting_amount_percentiles(postings(spark, *rows)).collect()}
    assert got[day(1)] == (9, D("-3.5"), D("7"), D("100.01"), D("100.01"), D("100.01"))
    assert got[day(1, 2)] == (0, None, None, None, None, None)
    assert got[day(1, 3)] == (1, D(8), D(8), D(8), D(8), D(8))


def test_amount_ranges_keep_the_order_of_amounts(spark):
    values = [D(v) for v in ("-999999999999999", "-1.00000001", "-1", "-0.00000001", "0", "0.00000001", "0.99999999", "1", "1.00000001",
                             "9.99999999", "10", "123456789012345")]
    got = spark.createDataFrame([(v,) for v in values], "v decimal(23,8)").select("v", reports.amount_range(F.col("v")).alias("r")).collect()
    numbers = [r.r for r in sorted(got)]
    assert numbers == sorted(numbers) and numbers.count(0) == 1


def test_balance_equation_dates_an_unbalanced_posting(spark):
    accounts = versions(spark, (day(1, 1, 2015), OPEN_END, 1, A, "643"), (day(1, 1, 2015), OPEN_END, 2, P, "643"))
    seed = spark.createDataFrame([(marts.SEED_DATE, 1, D(50), D(50)), (marts.SEED_DATE, 2, D(50), D(50))], schemas.BALANCE_MART.schema)
    p = postings(spark, (day(2), 2, 1, "10", "10"), (day(5), 2, 1, "10", "13"), (day(9), 7, 1, "4", "4"), (day(12), 1, 2, "1", "1"))
    t = marts.account_turnover(p, accounts, no_rates(spark))
    balances = marts.account_balance_range(seed, t, accounts, keep=["account_number"])
    got = {r.on_date: r for r in reports.daily_balance_equation(balances, t).collect()}
    assert len(got) == 730
    changed = {d: (r.change, r.from_postings, r.from_unbooked, r.from_restarts) for d, r in got.items() if r.change}
    assert changed == {day(5): (3, 3, 0, 0), day(9): (4, 0, 4, 0)}  # account 7 is unknown


def test_statements_show_counterparty_and_both_balances(spark):
    accounts = versions(spark, (day(1, 1, 2015), day(3), 1, A, "643"), (day(6), OPEN_END, 1, A, "643"), (day(1, 1, 2015), OPEN_END, 2, P, "643"))
    seed = spark.createDataFrame([(marts.SEED_DATE, 1, D(50), D(50))], schemas.BALANCE_MART.schema)
    p = postings(spark, (day(1), 2, 1, "10", "10"), (day(4), 1, 2, None, "3"), (day(6), 2, 1, "5", "5"), (day(6), 2, 1, "5", "5"))
    t = marts.account_turnover(p, accounts, no_rates(spark))
    balances = seed.unionByName(marts.account_balance_range(seed, t, accounts))
    got = sorted(((r.account_rk, r.on_date, r.side, r.amount, r.counterparty_rk, (r.counterparty_number or "")[-1:], r.day_opening, r.day_closing)
                  for r in reports.account_statements(p, accounts, balances).collect()), key=str)
    assert got == sorted([
        (1, day(1), "debet", D(10), 2, "2", D(50), D(60)), (2, day(1), "credit", D(10), 1, "1", D(0), D(10)),
        (1, day(4), "credit", None, 2, "2", None, None), (2, day(4), "debet", D(3), 1, "", D(10), D(7)),
        *[(1, day(6), "debet", D(5), 2, "2", D(0), D(10)), (2, day(6), "credit", D(5), 1, "1", D(7), D(17))] * 2], key=str)


def test_statements_from_spans_and_separate_opening_balances(spark):
    accounts = versions(spark, (day(1, 1, 2015), OPEN_END, 1, A, "643"), (day(1, 1, 2015), OPEN_END, 2, P, "643"))
    seed = spark.createDataFrame([(marts.SEED_DATE, 1, D(50), D(50))], schemas.BALANCE_MART.schema)
    p = postings(spark, (day(1), 2, 1, "10", "10"), (day(6), 2, 1, "5", "5"))
    spans = marts.account_balance_spans(seed, marts.account_turnover(p, accounts, no_rates(spark)), accounts)
    got = {(r.account_rk, r.on_date, r.day_opening, r.day_closing) for r in reports.account_statements(p, accounts, spans, seed).collect()}
    assert got == {(1, day(1), D(50), D(60)), (2, day(1), D(0), D(10)), (1, day(6), D(60), D(65)), (2, day(6), D(10), D(15))}


def test_new_versions_end_those_in_force(spark, wh):
    start = day(1, 1, 2019)
    wh.replace_all(schemas.ACCOUNT, versions(
        spark, (day(1), day(5), 1, A, "810"), (day(9), OPEN_END, 1, A, "810"), (start, OPEN_END, 2, A, "810"), (day(1), OPEN_END, 3, A, "810")))
    changes = versions(spark, (start, OPEN_END, 1, A, "643"), (start, OPEN_END, 2, A, "643"))
    expected = {(1, day(1), day(5), "810"), (1, day(9), day(31, 12), "810"), (1, start, OPEN_END, "643"), (2, start, OPEN_END, "643"),
                (3, day(1), OPEN_END, "810")}
    for _ in range(2):
        loaders.start_account_versions(wh, changes)
        rows = wh.table(schemas.ACCOUNT).collect()
        assert {(r.account_rk, r.data_actual_date, r.data_actual_end_date, r.currency_code) for r in rows} == expected and len(rows) == 5


def test_broken_write_keeps_the_stored_postings(spark, wh):
    good = postings(spark, (day(1), 1, 2, "1", "1"), (day(1), 1, 2, "1", "1"), (day(2), 1, 2, "1", None))
    wh.replace_all(schemas.POSTING, good)
    with pytest.raises(Exception, match="broken"):
        wh.replace_all(schemas.POSTING, good.withColumn("credit_account_rk", F.raise_error(F.lit("broken")).cast("long")))
    assert wh.table(schemas.POSTING).count() == 3
    assert Warehouse(spark, wh.root).table(schemas.POSTING).count() == 3


def test_one_day_of_postings_reads_one_partition(spark, wh):
    wh.replace_all(schemas.POSTING, postings(spark, *[(day(d), 1, 2, "1", "1") for d in range(1, 20)]))
    files = wh.table(schemas.POSTING).where(F.col("oper_date") == F.lit(day(7))).select(F.input_file_name()).distinct().collect()
    assert len(files) == 1 and "oper_date=2018-01-07" in files[0][0]
    plan = wh.table(schemas.POSTING).where(F.col("oper_date") == F.lit(day(7)))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(oper_date" in plan


def test_some_days_of_a_mart_open_only_their_months(spark, wh):
    days = [day(31), day(1, 2), day(2, 2), day(1, 3)]
    wh.replace_slices(schemas.BALANCE_MART, spark.createDataFrame([(d, 1, D(5), D(5)) for d in days], schemas.BALANCE_MART.schema))
    rows = wh.table(schemas.BALANCE_MART, days=(day(2, 2), day(1, 3)))
    assert {r.on_date for r in rows.collect()} == {day(2, 2), day(1, 3)}
    assert "PartitionFilters: [isnotnull(_month" in rows._jdf.queryExecution().toString()
    files = rows.select(F.input_file_name().alias("f")).collect()
    assert all(".zstd." in r.f and "_month=2018-01" not in r.f for r in files)


def test_steps_that_need_a_failed_one_do_not_run(spark, wh):
    ok = {"md_account_d": True}
    runs._step(wh, ok, "rates", [], lambda: 1 / 0)
    runs._step(wh, ok, "turnover", ["md_account_d", "rates"], lambda: pytest.fail("must not run"))
    runs._step(wh, ok, "seed", ["md_account_d"], lambda: None)
    assert ok == {"md_account_d": True, "rates": False, "turnover": False, "seed": True}
    log = {r.event_name: (r.event_status, r.error_message) for r in wh.table(schemas.AUDIT_LOG).collect()}
    assert log["rates"][0] == log["turnover"][0] == "failed" and "rates" in log["turnover"][1] and log["seed"] == ("success", None)


def test_round_trip_names_what_the_keyed_copy_cannot_hold(spark, wh):
    def line(account, kind, **values):
        return dict(from_date=day(1), to_date=day(31), chapter=A, ledger_account=account, characteristic=kind,
                    **{m: values.get(m) for m in schemas.FORM_101_MEASURES})
    report = spark.createDataFrame([line("30102", A, turn_deb_rub=D(5)), line("30102", P, turn_deb_rub=D(6)), line("30111", P, turn_cre_rub=D(7))],
                                   schemas.FORM_101.schema)
    wh.replace_slices(schemas.FORM_101, report)
    folder = tempfile.mkdtemp(prefix="ledgerflow-export-") + "/out"
    loaders.export_form_101(wh, folder)
    aside = loaders.import_unrepeated_form_101(wh, loaders.read_exported_form_101(spark, folder))
    lost = reports_diff.round_trip_losses(wh.table(schemas.FORM_101), wh.table(schemas.FORM_101_COPY), aside).collect()
    assert {(r.ledger_account, r.characteristic, r.measure, r.exported_value, r.imported_value, r.reason) for r in lost} == {
        ("30102", A, "turn_deb_rub", D(5), None, "repeated_key"), ("30102", P, "turn_deb_rub", D(6), None, "repeated_key")}
