"""The daily turnover and balance marts and the monthly trial balance (Form 101).

Two readings of each mart exist. The *documented* one is valid double-entry
accounting: each posting leg goes to its own account, each day uses the
account version and rate in force, and Form 101 splits rouble and other
accounts. The *as-coded* one reproduces what the warehouse's original stored
routines compute: both amounts of a posting go to both accounts, versions and
ledger rows multiply, and the report mixes currencies.

Every function is pure: DataFrames and dates in, a DataFrame out. Writing a
result into the warehouse is ``plans.warehouse``'s job.

Scale notes: postings are aggregated to one row per account and day before
any join; dimension lookups are equi-joins on ``account_rk`` or
``(currency_rk, day)``; the balance recurrence is one window per account over
its days with turnover, and days are listed last. Postings are dealt out by
account once, and all steps that follow find an account's rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.expressions import (
    MONEY, account_sign, default_rate, is_rouble, ledger_prefix, lit_date, money, report_period, month_start,
)
from ledgerflow.operators.sizing import broadcast_if_small, task_count
from ledgerflow.operators.temporal import attach_rate, attach_version, running_balance

SEED_DATE = dt.date(2017, 12, 31)
SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2019, 12, 31)

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def _in_range(col: str, start: dt.date | None, end: dt.date | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= lit_date(start))
    if end is not None:
        cond = cond & (F.col(col) <= lit_date(end))
    return cond


# --- turnover -----------------------------------------------------------------------------

def posting_legs(postings: DataFrame) -> DataFrame:
    """Each posting as two legs: ``oper_date, side, account_rk, amount`` (self-postings too)."""
    return postings.select("oper_date", F.inline(F.array(
        F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.lit("debet").alias("side"), F.col("debet_account_rk").alias("account_rk"),
                 F.col("debet_amount").alias("amount")))))


def dealt_by_account(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows dealt out to ``tasks`` by ``account_rk``.

    Few rows share an account and day, so summing them up before they are dealt
    out would hold nearly all of a task's rows in memory and save little. A
    busy account's task keeps one sum for each of its days. Rows dealt out to
    the same number of tasks meet without being moved again.
    """
    return rows.repartition(tasks, "account_rk")


def daily_leg_sums(postings: DataFrame, start: dt.date | None = None, end: dt.date | None = None, tasks: int | None = None) -> DataFrame:
    """Native turnover per account and day: each leg to its own account; NULL counts 0."""
    p = postings.where(_in_range("oper_date", start, end))
    legs = p.select(F.col("oper_date").alias("on_date"), F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(True).alias("credit"), F.col("credit_amount").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(False).alias("credit"), F.col("debet_amount").alias("amount")))))
    return dealt_by_account(legs, tasks or task_count(p)).groupBy("account_rk", "on_date").agg(
        money(F.coalesce(F.sum(F.when(F.col("credit"), F.col("amount"))), F.lit(0))).alias("credit_amount"),
        money(F.coalesce(F.sum(F.when(~F.col("credit"), F.col("amount"))), F.lit(0))).alias("debet_amount"))


def account_turnover(postings: DataFrame, accounts: DataFrame, rates,
                     start: dt.date | None = None, end: dt.date | None = None, tasks: int | None = None) -> DataFrame:
    """Documented daily turnover per account, native and in roubles.

    Sum first, convert afterwards: the rate is constant within an account-day,
    so rounding happens once. No version or no rate in force means rate 1.
    ``tasks`` share the work; by default their number follows from that of the postings.
    """
    sums = daily_leg_sums(postings, start, end, tasks)
    with_cur = attach_version(sums, accounts, "on_date", ["currency_rk"])
    with_rate = attach_rate(with_cur, rates, "v_currency_rk", "on_date")
    return with_rate.select(
        "on_date", "account_rk",
        "credit_amount", money(F.col("credit_amount") * default_rate(F.col("rate"))).alias("credit_amount_rub"),
        "debet_amount", money(F.col("debet_amount") * default_rate(F.col("rate"))).alias("debet_amount_rub"))


def account_turnover_as_coded(postings: DataFrame, accounts: DataFrame, rates,
                              start: dt.date | None = None, end: dt.date | None = None, tasks: int | None = None) -> DataFrame:
    """Turnover as the original routine computes it.

    A posting is matched once to each of its distinct accounts and adds both of
    its amounts there; each version row of the account (validity ignored) and
    each rate row in force for that version's currency multiplies the match.
    Since the amount sums are constant over those pairs, the postings are
    summed per account and day first and multiplied by the pairs afterwards.
    """
    p = postings.where(_in_range("oper_date", start, end))
    per_account = p.select(
        F.col("oper_date").alias("on_date"),
        F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"),
        "credit_amount", "debet_amount")
    sums = dealt_by_account(per_account, tasks or task_count(p)).groupBy("account_rk", "on_date").agg(
        money(F.coalesce(F.sum("credit_amount"), F.lit(0))).alias("s_credit"),
        money(F.coalesce(F.sum("debet_amount"), F.lit(0))).alias("s_debet"))
    v = accounts.select("account_rk", F.col("currency_rk").alias("_v_currency"))
    pairs = sums.join(v, "account_rk")
    pairs = attach_rate(pairs, rates, "_v_currency", "on_date", strict=False)
    rate = default_rate(F.col("rate"))
    return pairs.groupBy("account_rk", "on_date").agg(
        money(F.sum("s_credit")).alias("credit_amount"),
        money(F.sum(F.col("s_credit") * rate)).alias("credit_amount_rub"),
        money(F.sum("s_debet")).alias("debet_amount"),
        money(F.sum(F.col("s_debet") * rate)).alias("debet_amount_rub")).select(*TURNOVER_COLUMNS)


# --- balances -----------------------------------------------------------------------------

def seed_opening_balance(balances: DataFrame, rates, on_date: dt.date = SEED_DATE) -> DataFrame:
    """The balance mart's seed day: the snapshot's balances, valued at their own currency's rate."""
    snap = balances.where(F.col("on_date") == lit_date(on_date)).select("on_date", "account_rk", "currency_rk", "balance_out")
    with_rate = attach_rate(snap, rates, "currency_rk", "on_date")
    return with_rate.select(
        "on_date", "account_rk", "balance_out",
        money(F.col("balance_out") * default_rate(F.col("rate"))).alias("balance_out_rub"))


def account_balance_spans(seed: DataFrame, turnover: DataFrame, accounts: DataFrame,
                          start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                          keep: list[str] | None = None, tasks: int | None = None, dealt: bool = False) -> DataFrame:
    """The balances of ``account_balance_range`` as spans ``valid_from`` .. ``valid_to`` of days with the same balance.

    Every day with turnover of an account in force begins a span. ``tasks``
    share the work; ``dealt`` tells that turnover was dealt out to as many
    already, and isn't moved again.
    """
    keep = [] if keep is None else [c for c in keep if c != "char_type"] + ["char_type"]
    versions = accounts.withColumn("sign", account_sign(F.col("char_type")))

    def net(suffix: str) -> Column:
        return F.coalesce(f"debet_amount{suffix}", F.lit(0)) - F.coalesce(f"credit_amount{suffix}", F.lit(0))
    moves = turnover.where(_in_range("on_date", start, end)).select("account_rk", "on_date", net("").alias("native"), net("_rub").alias("rub"))
    before = seed.where(F.col("on_date") == lit_date(start - dt.timedelta(days=1))).select(
        "account_rk", F.col("balance_out").alias("native"), F.col("balance_out_rub").alias("rub"))
    if tasks:
        versions, before = dealt_by_account(versions, tasks), dealt_by_account(before, tasks)
        moves = moves if dealt else dealt_by_account(moves, tasks)
    return running_balance(moves, versions, before, start, end, keep).withColumns({c: money(F.col(c)) for c in ("balance_out", "balance_out_rub")})


def as_spans(balances: DataFrame) -> DataFrame:
    """Spans as they are, and daily balances as spans of one day."""
    if "on_date" not in balances.columns:
        return balances
    return balances.withColumn("valid_from", F.col("on_date")).withColumnRenamed("on_date", "valid_to")


def days_of_spans(spans: DataFrame) -> DataFrame:
    """One row for each day of each span."""
    others = [c for c in spans.columns if c not in ("account_rk", "valid_from", "valid_to")]
    return spans.select(F.explode(F.sequence("valid_from", "valid_to")).alias("on_date"), "account_rk", *others)


def account_balance_range(seed: DataFrame, turnover: DataFrame, accounts: DataFrame,
                          start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                          keep: list[str] | None = None, tasks: int | None = None, dealt: bool = False) -> DataFrame:
    """Daily closing balance of every account in force on each day of ``[start, end]``.

    ``seed`` holds the balances of ``start - 1`` (the seed day, or a stored day);
    ``turnover`` the daily turnover (documented or as-coded, with the mart's
    columns). Balances are never revalued: the rouble balance runs the same
    recurrence on the rouble turnover. ``keep`` names version columns (of the
    version in force that day) to carry into the result.
    """
    return days_of_spans(account_balance_spans(seed, turnover, accounts, start, end, keep, tasks, dealt))


# --- Form 101 -----------------------------------------------------------------------------

_MEASURE_SOURCES = {"balance_in": "bal_in", "turn_deb": "deb", "turn_cre": "cre", "balance_out": "bal_out"}


def _months(report_dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    return [report_period(d) for d in report_dates]


def form_101(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
             report_dates: list[dt.date]) -> DataFrame:
    """Documented trial balance for the month before each report date, in one job.

    ``balances`` is the balance mart including the seed day. Per month: the
    accounts with a version overlapping it (the latest overlapping version
    gives number, type and currency), the ledger version overlapping it with
    the latest start (chapter), balances on the day before and the last day,
    and the month's rouble turnover; summed into rouble accounts, other
    accounts and all accounts.
    """
    spark = accounts.sparkSession
    periods = spark.createDataFrame(
        [(f, t) for f, t in _months(report_dates)], "from_date date, to_date date")
    periods = F.broadcast(periods)
    v = accounts.join(periods, (F.col("data_actual_date") <= F.col("to_date"))
                      & (F.col("data_actual_end_date") >= F.col("from_date")))
    latest = v.groupBy("from_date", "to_date", "account_rk").agg(
        F.max_by(F.struct("account_number", "char_type", "currency_code"), "data_actual_date").alias("v"))
    acc = latest.select("from_date", "to_date", "account_rk",
                        ledger_prefix(F.col("v.account_number")).alias("ledger_account"),
                        F.col("v.char_type").alias("characteristic"),
                        is_rouble(F.col("v.currency_code")).alias("rouble"))
    led = ledger.join(periods, (F.col("start_date") <= F.col("to_date"))
                      & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("from_date"))))
    led = led.groupBy("from_date", "to_date", F.col("ledger_account").cast("string").alias("ledger_account")).agg(
        F.max_by("chapter", "start_date").alias("chapter"))
    acc = acc.join(broadcast_if_small(led), ["from_date", "to_date", "ledger_account"], "inner")

    # The balances are read once: a day may close one period and open the next.
    edges = periods.select("from_date", F.inline(F.array(
        F.struct(F.date_sub("from_date", 1).alias("on_date"), F.lit(True).alias("opens")),
        F.struct(F.col("to_date").alias("on_date"), F.lit(False).alias("opens")))))
    bal = balances.select("account_rk", "on_date", "balance_out_rub").join(F.broadcast(edges), "on_date").select(
        "account_rk", "from_date", F.when(F.col("opens"), F.col("balance_out_rub")).alias("bal_in"),
        F.when(~F.col("opens"), F.col("balance_out_rub")).alias("bal_out"))
    # Report periods are whole months, so turnover is summed by month before it meets them.
    t = turnover.select("account_rk", month_start(F.col("on_date")).alias("from_date"),
                        F.col("debet_amount_rub").alias("deb"), F.col("credit_amount_rub").alias("cre"))
    months = bal.unionByName(t, allowMissingColumns=True).groupBy("account_rk", "from_date").agg(
        F.max("bal_in").alias("bal_in"), F.max("bal_out").alias("bal_out"), F.sum("deb").alias("deb"), F.sum("cre").alias("cre"))
    per_acc = acc.join(months, ["account_rk", "from_date"], "left")
    aggs = []
    for measure, src in _MEASURE_SOURCES.items():
        x = F.coalesce(F.col(src), F.lit(0))
        aggs += [money(F.coalesce(F.sum(F.when(F.col("rouble"), x)), F.lit(0))).alias(f"{measure}_rub"),
                 money(F.coalesce(F.sum(F.when(~F.col("rouble"), x)), F.lit(0))).alias(f"{measure}_val"),
                 money(F.coalesce(F.sum(x), F.lit(0))).alias(f"{measure}_total")]
    return per_acc.groupBy("from_date", "to_date", "chapter", "ledger_account", "characteristic").agg(*aggs)


def form_101_as_coded(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
                      report_date: dt.date) -> DataFrame:
    """Form 101 with the original procedure's joins and formulas.

    Joined rows: the opening balance row of each account, times each of its
    version rows, times each ledger row whose number equals the account
    number's prefix, times each of its turnover rows (any day), with a left
    match to its closing balance row. Instead of materialising that product,
    each account's turnover is reduced to its row count and sums first, and
    every per-row value is multiplied by the number of rows it repeats on.
    """
    from_date, to_date = report_period(report_date)
    dec_count = DecimalType(10, 0)
    t = turnover.groupBy("account_rk").agg(
        F.count(F.lit(1)).cast(dec_count).alias("n_t"),
        F.sum("debet_amount_rub").alias("deb_rub"), F.sum("debet_amount").alias("deb_val"),
        F.sum(F.col("debet_amount") + F.col("debet_amount_rub")).alias("deb_total"),
        F.sum("credit_amount_rub").alias("cre_rub"), F.sum("credit_amount").alias("cre_val"),
        F.sum(F.col("credit_amount") + F.col("credit_amount_rub")).alias("cre_total"))
    opening = balances.where(F.col("on_date") == lit_date(from_date - dt.timedelta(days=1))).select(
        "account_rk", F.col("balance_out").alias("in_val"), F.col("balance_out_rub").alias("in_rub"))
    closing = balances.where(F.col("on_date") == lit_date(to_date)).select(
        "account_rk", F.col("balance_out").alias("out_val"), F.col("balance_out_rub").alias("out_rub"))
    v = accounts.select("account_rk", ledger_prefix(F.col("account_number")).alias("ledger_account"), "char_type")
    led = ledger.select(F.col("ledger_account").cast("string").alias("ledger_account"), "chapter")
    rows = (opening.join(v, "account_rk").join(led, "ledger_account").join(t, "account_rk")
            .join(closing, "account_rk", "left"))
    n = F.col("n_t")

    def repeated(c):
        return c * n

    aggs = [
        F.sum(repeated(F.col("in_rub"))).alias("balance_in_rub"),
        F.sum(repeated(F.col("in_val"))).alias("balance_in_val"),
        F.sum(repeated(F.col("in_val") + F.col("in_rub"))).alias("balance_in_total"),
        F.sum("deb_rub").alias("turn_deb_rub"), F.sum("deb_val").alias("turn_deb_val"),
        F.sum("deb_total").alias("turn_deb_total"),
        F.sum("cre_rub").alias("turn_cre_rub"), F.sum("cre_val").alias("turn_cre_val"),
        F.sum("cre_total").alias("turn_cre_total"),
        F.sum(repeated(F.col("out_rub"))).alias("balance_out_rub"),
        F.sum(repeated(F.col("out_val"))).alias("balance_out_val"),
        F.sum(repeated(F.col("out_val") + F.col("out_rub"))).alias("balance_out_total"),
    ]
    g = rows.groupBy(F.col("chapter"), F.col("ledger_account"), F.col("char_type").alias("characteristic")).agg(*aggs)
    return g.select(F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"),
                    "chapter", "ledger_account", "characteristic",
                    *[money(F.col(c)).alias(c) for c in
                      [f"{m}_{k}" for m in _MEASURE_SOURCES for k in ("rub", "val", "total")]])


def month_report_dates(first: dt.date = dt.date(2018, 2, 1), last: dt.date = dt.date(2020, 1, 1)) -> list[dt.date]:
    """First days of the months ``first..last``, as report dates."""
    out, d = [], first
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out
