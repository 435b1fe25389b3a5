"""Runnable jobs: each takes a SparkSession and the folder holding the feeds.

Every job reads the feed tables of ``feeds_dir`` (one Parquet file per feed),
computes its result with Spark and returns it as a DataFrame. Jobs that
maintain stored tables open a fresh warehouse in the session's shared
checkpoint folder, write there as a daily run would, and return what the
stored table holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.temporal import versions_in_force_on
from ledgerflow.plans import changes, controls, loaders, marts, reports, reports_diff, runs, sketches
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.runtime import new_run_dir
from ledgerflow.sources.feeds import FEED_TABLES, Feeds, parse_postings
from ledgerflow.streaming import postings as streams

REPORT_DATE = dt.date(2018, 2, 1)


def _turnover(f: Feeds, end: dt.date | None = None) -> DataFrame:
    return marts.account_turnover(f.postings(), f.accounts(), f, end=end, tasks=f.tasks)


def _turnover_as_coded(f: Feeds) -> DataFrame:
    return marts.account_turnover_as_coded(f.postings(), f.accounts(), f, tasks=f.tasks)


def _seed(f: Feeds) -> DataFrame:
    return marts.dealt_by_account(marts.seed_opening_balance(f.balances(), f), f.tasks)


def _spans(f: Feeds, keep: list[str] | None = None) -> DataFrame:
    return marts.account_balance_spans(_seed(f), _turnover(f), f.accounts(), keep=keep, tasks=f.tasks, dealt=True)


def _balances(f: Feeds, turnover: DataFrame | None = None, end: dt.date = marts.SPAN_END) -> DataFrame:
    t = turnover if turnover is not None else _turnover(f, end)
    return marts.account_balance_range(_seed(f), t, f.accounts(), end=end, tasks=f.tasks, dealt=True)


# --- marts ----------------------------------------------------------------------------------

def account_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily turnover per account (each leg to its own account), written to the turnover mart."""
    f = Feeds(spark, feeds_dir)
    wh = Warehouse(spark, new_run_dir(spark, "turnover"))
    wh.replace_slices(schemas.TURNOVER, _turnover(f))
    return wh.table(schemas.TURNOVER)


def account_turnover_as_coded(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily turnover as the original routine computes it, written to the turnover mart."""
    f = Feeds(spark, feeds_dir)
    wh = Warehouse(spark, new_run_dir(spark, "turnover-as-coded"))
    wh.replace_slices(schemas.TURNOVER, _turnover_as_coded(f))
    return wh.table(schemas.TURNOVER)


def seed_opening_balance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 2017-12-31 snapshot, valued in roubles, written as the balance mart's seed day."""
    f = Feeds(spark, feeds_dir)
    wh = Warehouse(spark, new_run_dir(spark, "seed"))
    wh.replace_slices(schemas.BALANCE_MART, _seed(f), days=[marts.SEED_DATE])
    return wh.table(schemas.BALANCE_MART)


def account_balance_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily closing balances 2018-01-01..2019-12-31 from the documented turnover."""
    f = Feeds(spark, feeds_dir)
    wh = Warehouse(spark, new_run_dir(spark, "balance"))
    wh.replace_slices(schemas.BALANCE_MART, _balances(f))
    return wh.table(schemas.BALANCE_MART)


def account_balance_range_as_coded(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily closing balances driven by the as-coded turnover."""
    f = Feeds(spark, feeds_dir)
    wh = Warehouse(spark, new_run_dir(spark, "balance-as-coded"))
    wh.replace_slices(schemas.BALANCE_MART, _balances(f, _turnover_as_coded(f)))
    return wh.table(schemas.BALANCE_MART)


def form_101(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Documented Form 101 for report date 2018-02-01 (January 2018)."""
    f = Feeds(spark, feeds_dir)
    last = marts.report_period(REPORT_DATE)[1]
    t = _turnover(f, last).cache()
    bal = _seed(f).unionByName(_balances(f, t, last))
    report = marts.form_101(bal, t, f.accounts(), f.ledger(), [REPORT_DATE])
    wh = Warehouse(spark, new_run_dir(spark, "form-101"))
    wh.replace_slices(schemas.FORM_101, report, days=[marts.report_period(REPORT_DATE)[0]])
    return wh.table(schemas.FORM_101)


def form_101_as_coded(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Form 101 for 2018-02-01 with the original procedure's joins and formulas."""
    f = Feeds(spark, feeds_dir)
    last = marts.report_period(REPORT_DATE)[1]
    t = _turnover_as_coded(f).cache()  # the original procedure sums turnover of any day
    bal = _seed(f).unionByName(_balances(f, t, last))
    report = marts.form_101_as_coded(bal, t, f.accounts(), f.ledger(), REPORT_DATE)
    wh = Warehouse(spark, new_run_dir(spark, "form-101-as-coded"))
    wh.replace_slices(schemas.FORM_101, report, days=[marts.report_period(REPORT_DATE)[0]])
    return wh.table(schemas.FORM_101)


def form_101_every_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Documented Form 101 for every month January 2018 .. December 2019, in one run."""
    f = Feeds(spark, feeds_dir)
    t = _turnover(f).cache()
    bal = _seed(f).unionByName(_balances(f, t))
    dates = marts.month_report_dates()
    report = marts.form_101(bal, t, f.accounts(), f.ledger(), dates)
    wh = Warehouse(spark, new_run_dir(spark, "form-101-months"))
    wh.replace_slices(schemas.FORM_101, report, days=[marts.report_period(d)[0] for d in dates])
    return wh.table(schemas.FORM_101)


# --- reports --------------------------------------------------------------------------------

def _balances_with_version(f: Feeds) -> DataFrame:
    return marts.account_balance_range(_seed(f), _turnover(f), f.accounts(),
                                       keep=["account_number", "currency_rk", "currency_code"], tasks=f.tasks, dealt=True)


def top_accounts_by_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Twenty accounts with the largest rouble turnover per month."""
    return reports.top_accounts_by_turnover(_turnover(Feeds(spark, feeds_dir)))


def busiest_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The hundred accounts taking part in the most posting rows."""
    return reports.busiest_accounts(Feeds(spark, feeds_dir).postings())


def counterparty_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly postings and amounts per debit-credit account pair."""
    return reports.counterparty_pairs(Feeds(spark, feeds_dir).postings())


def dormant_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts in force all month without a posting, per month."""
    f = Feeds(spark, feeds_dir)
    return reports.dormant_accounts(f.postings(), f.accounts())


def negative_balance_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of consecutive negative closing balances per account."""
    return reports.negative_balance_days(_spans(Feeds(spark, feeds_dir)))


def account_activity_span(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First/last posting day, active days and legs per side for every account in postings."""
    return reports.account_activity_span(Feeds(spark, feeds_dir).postings())


def posting_amount_percentiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact monthly distribution of posting credit amounts."""
    return reports.posting_amount_percentiles(Feeds(spark, feeds_dir).postings())


def turnover_by_currency_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly turnover per account currency, native and in roubles."""
    f = Feeds(spark, feeds_dir)
    return reports.turnover_by_currency_month(_turnover(f), f.accounts())


def daily_ledger_balances(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily rouble balance per ledger account and account type."""
    return reports.daily_ledger_balances(_balances_with_version(Feeds(spark, feeds_dir)))


def account_monthly_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Opening, turnover and closing per account and month."""
    f = Feeds(spark, feeds_dir)
    t = _turnover(f).cache()
    return reports.account_monthly_summary(_seed(f), _balances(f, t), t)


def balance_rollforward_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Account-months whose closing balance does not roll forward from the opening."""
    f = Feeds(spark, feeds_dir)
    t = _turnover(f).cache()
    summary = reports.account_monthly_summary(_seed(f), _balances(f, t), t)
    return reports.balance_rollforward_check(summary, f.accounts())


def ledger_monthly_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly rouble turnover per ledger account; unknown accounts under NULL."""
    f = Feeds(spark, feeds_dir)
    return reports.ledger_monthly_turnover(_turnover(f), f.accounts())


def fx_revaluation_difference(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Month-end carried against revalued rouble balances of foreign-currency accounts."""
    f = Feeds(spark, feeds_dir)
    return reports.fx_revaluation_difference(_balances_with_version(f), f)


def daily_balance_equation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per day, active against passive rouble balances, and what changed their difference."""
    f = Feeds(spark, feeds_dir)
    return reports.daily_balance_equation(_spans(f, keep=["char_type"]), _turnover(f))


def account_statements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every posting leg with its counterparty and the account's balance before and after that day."""
    f = Feeds(spark, feeds_dir)
    return reports.account_statements(f.postings(), f.accounts(), _spans(f), _seed(f))


def currency_position_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily balance totals and account counts per currency."""
    return reports.currency_position_daily(_balances_with_version(Feeds(spark, feeds_dir)))


def accounts_in_force_on(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each account's version in force on 2018-06-30."""
    v = versions_in_force_on(Feeds(spark, feeds_dir).accounts(), dt.date(2018, 6, 30))
    return v.select("account_rk", "data_actual_date", "data_actual_end_date", "account_number", "char_type",
                    "currency_rk", "currency_code")


def accounts_in_force_during(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per month, the latest overlapping version of each account and its days in force."""
    return reports.accounts_in_force_during(Feeds(spark, feeds_dir).accounts())


def posting_legs_in_roubles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every posting leg valued in roubles at the rate of the day."""
    f = Feeds(spark, feeds_dir)
    return reports.posting_legs_in_roubles(f.postings(), f.accounts(), f)


def rate_on_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The rate in force per currency and day of the span."""
    f = Feeds(spark, feeds_dir)
    return reports.rate_on_day(f.currencies(), f)


def rate_coverage_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of days without a rate for currencies used by accounts."""
    f = Feeds(spark, feeds_dir)
    return reports.rate_coverage_gaps(f.accounts(), f)


# --- controls -------------------------------------------------------------------------------

def posting_leg_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly control totals of the postings."""
    return controls.posting_leg_totals(Feeds(spark, feeds_dir).postings())


def unbalanced_postings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Postings whose legs differ or miss an amount."""
    return controls.unbalanced_postings(Feeds(spark, feeds_dir).postings())


def orphan_postings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Postings on accounts the account table has never heard of, per account."""
    f = Feeds(spark, feeds_dir)
    return controls.orphan_postings(f.postings(), f.accounts())


def postings_outside_validity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Legs on known accounts dated outside every version, per account and side."""
    f = Feeds(spark, feeds_dir)
    return controls.postings_outside_validity(f.postings(), f.accounts())


def duplicate_postings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeated raw posting rows with their occurrence counts."""
    return controls.duplicate_postings(Feeds(spark, feeds_dir).raw("ft_posting_f"))


def overlapping_account_versions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of overlapping versions of one account."""
    return controls.overlapping_account_versions(Feeds(spark, feeds_dir).accounts())


def account_validity_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gaps between consecutive versions of an account."""
    return controls.account_validity_gaps(Feeds(spark, feeds_dir).accounts())


def unknown_char_type_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Versions with an account type other than the two Cyrillic letters."""
    return controls.unknown_char_type_accounts(Feeds(spark, feeds_dir).accounts())


def opening_balance_exceptions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Opening-balance rows that cannot seed cleanly, with reasons."""
    f = Feeds(spark, feeds_dir)
    return controls.opening_balance_exceptions(f.balances(), f.accounts())


def accounts_without_opening_balance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts in force on 2018-01-01 with no seed-day balance."""
    f = Feeds(spark, feeds_dir)
    return controls.accounts_without_opening_balance(f.balances(), f.accounts())


def detect_date_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Which text columns of the feeds hold only dotted day.month.year dates."""
    f = Feeds(spark, feeds_dir)
    return controls.detect_date_columns({name: f.raw(name) for name in FEED_TABLES})


def feed_key_repeats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Key repeats per keyed feed before first-row deduplication."""
    f = Feeds(spark, feeds_dir)
    return controls.feed_key_repeats({name: f.raw(name, with_order=True) for name in controls.FEED_KEYS})


# --- sketches -------------------------------------------------------------------------------

def approx_distinct_counterparties(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct counterparties per account."""
    return sketches.approx_distinct_counterparties(Feeds(spark, feeds_dir).postings())


def approx_daily_active_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct active accounts per day."""
    return sketches.approx_daily_active_accounts(Feeds(spark, feeds_dir).postings())


def approx_amount_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate monthly credit-amount percentiles."""
    return sketches.approx_amount_quantiles(Feeds(spark, feeds_dir).postings())


def approx_heavy_hitter_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts in at least one percent of posting rows."""
    return sketches.approx_heavy_hitter_accounts(Feeds(spark, feeds_dir).postings())


def sample_postings_for_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """About one posting row in a thousand, reproducibly."""
    return sketches.sample_postings_for_audit(parse_postings(Feeds(spark, feeds_dir).raw("ft_posting_f", with_order=True)))


# --- loads, imports and exports -------------------------------------------------------------

def _fresh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def _load_keyed(spark: SparkSession, feeds_dir: str, table: str, spec) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    wh = _fresh(spark, f"load-{table}")
    ok = loaders.logged_step(wh, table, lambda: loaders.load_keyed_feed(wh, f.raw(table, with_order=True), table))
    if not ok:
        raise RuntimeError(_last_error(wh, table))
    return wh.table(spec)


def _last_error(wh: Warehouse, event: str) -> str:
    row = wh.table(schemas.AUDIT_LOG).where(F.col("event_name") == event).orderBy(
        F.col("event_datetime").desc()).select("error_message").first()
    return f"{event} failed: {row[0] if row else 'unknown error'}"


def load_balance_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Opening balances loaded into an empty typed, keyed balance table."""
    return _load_keyed(spark, feeds_dir, "ft_balance_f", schemas.BALANCE)


def load_account_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Account versions loaded into an empty typed, keyed account table."""
    return _load_keyed(spark, feeds_dir, "md_account_d", schemas.ACCOUNT)


def load_currency_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Currency versions loaded into an empty typed, keyed currency table."""
    return _load_keyed(spark, feeds_dir, "md_currency_d", schemas.CURRENCY)


def load_rate_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exchange rates loaded into an empty typed, keyed rate table."""
    return _load_keyed(spark, feeds_dir, "md_exchange_rate_d", schemas.RATE_TABLE)


def load_ledger_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 12-column ledger feed loaded by name into the 28-column chart of accounts."""
    f = Feeds(spark, feeds_dir)
    wh = _fresh(spark, "load-ledger")
    if not loaders.logged_step(wh, "md_ledger_account_s",
                               lambda: loaders.load_ledger_feed(wh, f.raw("md_ledger_account_s"))):
        raise RuntimeError(_last_error(wh, "md_ledger_account_s"))
    return wh.table(schemas.LEDGER)


def load_posting_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The posting feed replacing all stored postings, every row kept."""
    f = Feeds(spark, feeds_dir)
    wh = _fresh(spark, "load-postings")
    if not loaders.logged_step(wh, "ft_posting_f", lambda: loaders.load_posting_feed(wh, f.raw("ft_posting_f"))):
        raise RuntimeError(_last_error(wh, "ft_posting_f"))
    return wh.table(schemas.POSTING)


def load_statistics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows read, dropped, inserted and updated for a first load and an identical reload of each keyed feed."""
    f = Feeds(spark, feeds_dir)
    wh = _fresh(spark, "load-statistics")
    rows = []
    for table in ("ft_balance_f", "md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s"):
        for load_number in (1, 2):
            if table == "md_ledger_account_s":
                stats = loaders.load_ledger_feed(wh, f.raw(table))
            else:
                stats = loaders.load_keyed_feed(wh, f.raw(table, with_order=True), table)
            loaders.append_audit(wh, f"{table}#{load_number}", loaders.utc_now(), "success", None, stats)
            rows.append((table, load_number, stats.rows_read, stats.rows_dropped, stats.rows_inserted,
                         stats.rows_updated))
    return spark.createDataFrame(rows, "table_name string, load_number int, rows_read bigint, rows_dropped bigint, "
                                       "rows_inserted bigint, rows_updated bigint")


def import_form_101(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The hand-edited Form 101 imported into the keyed report copy."""
    f = Feeds(spark, feeds_dir)
    wh = _fresh(spark, "import-form-101")
    if not loaders.logged_step(wh, "dm_f101_round_f_v2", lambda: loaders.import_form_101(wh, f.raw("f101_edit_feed"))):
        raise RuntimeError(_last_error(wh, "dm_f101_round_f_v2"))
    return wh.table(schemas.FORM_101_COPY)


def _every_month_warehouse(spark: SparkSession, feeds_dir: str, label: str) -> tuple[Warehouse, str]:
    wh = _fresh(spark, label)
    export_dir = f"{wh.root}/reports/dm_f101_round_f"
    ok = runs.warehouse_run(wh, Feeds(spark, feeds_dir), marts.month_report_dates(), export_dir)
    failed = [k for k, v in ok.items() if not v]
    if failed:
        raise RuntimeError(_last_error(wh, failed[0]))
    return wh, export_dir


def export_form_101(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every stored Form 101 period exported to one ';'-separated file, read back as text."""
    wh, export_dir = _every_month_warehouse(spark, feeds_dir, "export-form-101")
    return loaders.read_exported_form_101(spark, export_dir)


def reimport_round_trip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every Form 101 value that doesn't survive export to text and import of the unchanged file."""
    wh, export_dir = _every_month_warehouse(spark, feeds_dir, "round-trip")
    set_aside = loaders.import_unrepeated_form_101(wh, loaders.read_exported_form_101(spark, export_dir))
    return reports_diff.round_trip_losses(wh.table(schemas.FORM_101), wh.table(schemas.FORM_101_COPY), set_aside)


def ledger_balance_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Form 101's closing balances against the stored balance mart, per ledger account and month."""
    wh, _ = _every_month_warehouse(spark, feeds_dir, "reconciliation")
    return reports.ledger_balance_reconciliation(wh.table(schemas.FORM_101), wh.table(schemas.BALANCE_MART), wh.table(schemas.ACCOUNT))


def warehouse_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """End-to-end run over the whole span; returns the stored Form 101 table."""
    wh, _ = _every_month_warehouse(spark, feeds_dir, "warehouse-run")
    return wh.table(schemas.FORM_101)


def audit_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The audit log one complete run leaves behind."""
    wh, _ = _every_month_warehouse(spark, feeds_dir, "audit-log")
    return wh.table(schemas.AUDIT_LOG).select("execution_datetime", "event_datetime", "event_name",
                                             "event_status", "error_message")


def posting_change_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A complete run, then numbered postings with their corrections applied to it; returns the stored Form 101 table."""
    wh, _ = _every_month_warehouse(spark, feeds_dir, "posting-changes")
    changes.apply_changes(wh, Feeds(spark, feeds_dir).raw("posting_change_feed", with_order=True), marts.month_report_dates())
    return wh.table(schemas.FORM_101)


def month_close_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The monthly close for January 2018: loads, marts for January, Form 101 for 2018-02-01, export."""
    return _month_close(spark, feeds_dir, as_coded=False)


def month_close_run_as_coded(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The monthly close with the numbers that the original routines compute from January's marts."""
    return _month_close(spark, feeds_dir, as_coded=True)


def _month_close(spark: SparkSession, feeds_dir: str, as_coded: bool) -> DataFrame:
    wh = _fresh(spark, "month-close")
    jan = (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    ok = runs.warehouse_run(wh, Feeds(spark, feeds_dir), [REPORT_DATE], f"{wh.root}/reports/dm_f101_round_f",
                            turnover_range=jan, balance_range=jan, as_coded=as_coded)
    failed = [k for k, v in ok.items() if not v]
    if failed:
        raise RuntimeError(_last_error(wh, failed[0]))
    return wh.table(schemas.FORM_101)


def report_edit_diff(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every report value a hand edit changed, against the computed report of the same months."""
    f = Feeds(spark, feeds_dir)
    edited = f.edited_form_101()
    months = {r[0] for r in edited.select("from_date").distinct().collect()}
    dates = [d for d in marts.month_report_dates() if marts.report_period(d)[0] in months]
    last = marts.report_period(dates[-1])[1] if dates else marts.SPAN_START
    t = _turnover(f, last).cache()
    bal = _seed(f).unionByName(_balances(f, t, last))
    computed = marts.form_101(bal, t, f.accounts(), f.ledger(), dates)
    return reports_diff.report_differences(computed, edited)


# --- stored-mart maintenance ----------------------------------------------------------------

def _marts_through(spark: SparkSession, feeds_dir: str, label: str, last_day: dt.date) -> Warehouse:
    wh = _fresh(spark, label)
    ok: dict[str, bool] = {}
    runs.load_feeds(wh, Feeds(spark, feeds_dir), ok)
    runs.write_seed(wh)
    runs.write_turnover(wh)
    if last_day >= marts.SPAN_START:
        runs.write_balances(wh, marts.SPAN_START, last_day)
    return wh


def account_balance_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One day's balances (2018-06-15) from the stored previous day and that day's turnover."""
    day = dt.date(2018, 6, 15)
    wh = _marts_through(spark, feeds_dir, "balance-day", day - dt.timedelta(days=1))
    runs.write_balances(wh, day, day)
    runs.write_balances(wh, day, day)
    return wh.table(schemas.BALANCE_MART).where(F.col("on_date") == F.lit(day))


def account_balance_day_by_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """January 2018 balances computed one stored day after another."""
    wh = _marts_through(spark, feeds_dir, "balance-day-by-day", marts.SEED_DATE)
    runs.balance_day_by_day(wh, dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    return wh.table(schemas.BALANCE_MART).where(F.col("on_date") > F.lit(marts.SEED_DATE))


# --- streaming ------------------------------------------------------------------------------

def stream_posting_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Postings ingested as a stream (run, then restarted), with unparseable rows quarantined."""
    root = new_run_dir(spark, "stream-ingest")
    for _ in range(2):
        streams.ingest_postings(streams.posting_stream(spark, feeds_dir), f"{root}/ft_posting_f",
                                f"{root}/ft_posting_quarantine", f"{root}/_streams")
    return spark.read.schema(schemas.POSTING.schema).parquet(f"{root}/ft_posting_f")


def stream_unknown_account_postings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streamed postings naming an unknown account, routed to a quarantine table."""
    root = new_run_dir(spark, "stream-unknown")
    accounts = Feeds(spark, feeds_dir).raw("md_account_d")
    streams.quarantine_unknown_accounts(streams.posting_stream(spark, feeds_dir), accounts,
                                        f"{root}/quarantine", f"{root}/_streams")
    return spark.read.schema(streams.UNKNOWN_ACCOUNT_SCHEMA).parquet(f"{root}/quarantine")


def stream_daily_posting_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running per-day control totals of streamed postings."""
    root = new_run_dir(spark, "stream-totals")
    for _ in range(2):
        streams.daily_posting_totals(streams.posting_stream(spark, feeds_dir), f"{root}/totals",
                                     f"{root}/_streams", spark)
    return spark.read.parquet(f"{root}/totals")


def _stream_warehouse(spark: SparkSession, feeds_dir: str, label: str) -> Warehouse:
    wh = _fresh(spark, label)
    f = Feeds(spark, feeds_dir)
    ok: dict[str, bool] = {}
    for table in ("ft_balance_f", "md_account_d", "md_exchange_rate_d"):
        ok[table] = loaders.logged_step(
            wh, table, lambda t=table: loaders.load_keyed_feed(wh, f.raw(t, with_order=True), t))
    return wh


def stream_posting_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The current state of numbered postings, kept from a stream of their changes (run, then restarted)."""
    wh = _fresh(spark, "stream-changes")
    for _ in range(2):
        streams.change_stream(streams.posting_change_stream(spark, feeds_dir), wh, f"{wh.root}/_streams/changes")
    return changes.current_postings(wh)


def stream_warehouse_run(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The whole warehouse kept current from streamed postings; returns the stored Form 101 table."""
    wh, feeds, ok = _fresh(spark, "stream-warehouse"), Feeds(spark, feeds_dir), {}
    runs.load_feeds(wh, feeds, ok, [t for t in runs.LOAD_ORDER if t != "ft_posting_f"])
    failed = [k for k, v in ok.items() if not v]
    if failed:
        raise RuntimeError(_last_error(wh, failed[0]))
    streams.warehouse_stream(streams.posting_stream(spark, feeds_dir), wh, marts.month_report_dates(), f"{wh.root}/_streams/warehouse")
    return wh.table(schemas.FORM_101)


def stream_account_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The turnover mart kept current from the posting stream."""
    wh = _stream_warehouse(spark, feeds_dir, "stream-turnover")
    for _ in range(2):
        streams.turnover_stream(streams.posting_stream(spark, feeds_dir), wh, f"{wh.root}/_streams/turnover")
    return wh.table(schemas.TURNOVER)


def stream_account_balance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily balances kept current from the posting stream, later days refreshed after late postings."""
    wh = _stream_warehouse(spark, feeds_dir, "stream-balance")
    runs.write_seed(wh)
    runs.write_balances(wh, marts.SPAN_START, marts.SPAN_END)
    for _ in range(2):
        streams.turnover_stream(streams.posting_stream(spark, feeds_dir), wh, f"{wh.root}/_streams/turnover",
                                then=streams.refresh_balances_from)
    return wh.table(schemas.BALANCE_MART).where(F.col("on_date") > F.lit(marts.SEED_DATE))
