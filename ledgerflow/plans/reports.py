"""Management reports over the marts: rankings, monthly summaries, ledger views, positions.

Inputs are the typed feeds and the mart DataFrames of ``plans.marts``. Top-k
rankings filter a ``row_number`` window, which Spark plans as a partial group
limit before the shuffle, so each month moves only k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import (
    ACTIVE, MONEY, PASSIVE, WIDE_MONEY, account_sign, default_rate, is_rouble, ledger_prefix, lit_date, money, month_start,
)
from ledgerflow.operators.intervals import merged_coverage
from ledgerflow.operators.temporal import attach_rate, attach_version, day_runs, month_sequence
from ledgerflow.plans.marts import SEED_DATE, SPAN_END, SPAN_START, as_spans, days_of_spans, posting_legs

FIRST_MONTH = dt.date(2018, 1, 1)
LAST_MONTH = dt.date(2019, 12, 1)


def top_accounts_by_turnover(turnover: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by rouble turnover (credit + debit) in each month."""
    per = turnover.groupBy(month_start(F.col("on_date")).alias("month_start"), "account_rk").agg(
        F.sum(F.col("credit_amount_rub") + F.col("debet_amount_rub")).cast(WIDE_MONEY).alias("turnover_rub"))
    w = Window.partitionBy("month_start").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month_start", F.col("rank").cast("int"), "account_rk", "turnover_rub")


def account_participation(postings: DataFrame) -> DataFrame:
    """Per account: rows it takes part in (a self-posting once) and legs on each side."""
    per = postings.select(F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"),
                          "credit_account_rk", "debet_account_rk")
    return per.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("credit_account_rk") == F.col("account_rk")).alias("credit_legs"),
        F.count_if(F.col("debet_account_rk") == F.col("account_rk")).alias("debet_legs"))


def busiest_accounts(postings: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by posting rows, with their share of all rows."""
    per = account_participation(postings)
    total = postings.count()
    best = per.orderBy(F.col("postings").desc(), F.col("account_rk").asc()).limit(top)
    w = Window.orderBy(F.col("postings").desc(), F.col("account_rk").asc())
    return best.withColumn("n", F.lit(total)).select(
        F.row_number().over(w).cast("int").alias("rank"), "account_rk", "postings", "credit_legs", "debet_legs",
        (F.col("postings") / F.col("n")).cast("double").alias("share"))


def counterparty_pairs(postings: DataFrame) -> DataFrame:
    """Postings and amounts per month and (debit account, credit account) pair."""
    return postings.groupBy(month_start(F.col("oper_date")).alias("month_start"),
                            "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(WIDE_MONEY).alias("credit_total"),
        F.coalesce(F.sum("debet_amount"), F.lit(0)).cast(WIDE_MONEY).alias("debet_total"))


def _months(spark, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    return F.broadcast(month_sequence(spark, first, last))


def dormant_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts in force on every day of a month with no posting in it."""
    spark = accounts.sparkSession
    cover = merged_coverage(accounts)
    months = _months(spark)
    whole = cover.join(months, (F.col("cover_start") <= F.col("month_start")) & (F.col("cover_end") >= F.col("month_end")))
    whole = whole.select("month_start", "account_rk").distinct()
    legs = postings.select("oper_date", F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk")))
                           .alias("account_rk"))
    active = legs.groupBy("account_rk", month_start(F.col("oper_date")).alias("active_month")).agg(
        F.max("oper_date").alias("last_day"))
    dormant = whole.join(active, (whole["account_rk"] == active["account_rk"])
                         & (whole["month_start"] == active["active_month"]), "left_anti")
    prior = dormant.join(active, (dormant["account_rk"] == active["account_rk"])
                         & (active["active_month"] < dormant["month_start"]), "left")
    return prior.groupBy(dormant["month_start"], dormant["account_rk"]).agg(
        F.max("last_day").alias("last_posting_date"))


def negative_balance_days(balances: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with a negative closing balance, per account.

    ``balances`` are daily ones, or spans of days with the same balance.
    """
    neg = as_spans(balances).where(F.col("balance_out") < 0)
    by_day = Window.partitionBy("account_rk").orderBy("valid_from")
    follows = F.coalesce(F.lag("valid_to").over(by_day) == F.date_sub("valid_from", 1), F.lit(False))
    marked = neg.select("account_rk", "valid_from", "valid_to", "balance_out", F.when(follows, 0).otherwise(1).alias("begins"))
    runs = marked.withColumn("run_id", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("account_rk", "run_id").agg(
        F.min("valid_from").alias("run_start"), F.max("valid_to").alias("run_end"),
        F.sum(F.datediff("valid_to", "valid_from") + 1).cast("int").alias("days"), F.min("balance_out").alias("min_balance")).drop("run_id")


def account_activity_span(postings: DataFrame) -> DataFrame:
    """First and last posting day, active days and legs per side, per account."""
    legs = posting_legs(postings)
    return legs.groupBy("account_rk").agg(
        F.min("oper_date").alias("first_date"), F.max("oper_date").alias("last_date"),
        F.countDistinct("oper_date").cast("int").alias("active_days"),
        F.count_if(F.col("side") == "credit").alias("credit_legs"),
        F.count_if(F.col("side") == "debet").alias("debet_legs"))


def amount_range(amount: Column) -> Column:
    """The number of the range an amount lies in: 250 ranges per power of ten, numbered in the order of amounts."""
    size = F.floor(F.log10(F.abs(amount).cast("double")) * 250) + 2001  # the smallest amount, 10^-8, gets number 1
    return F.when(amount == 0, 0).otherwise(F.signum(amount.cast("double")) * size).cast("int")


def posting_amount_percentiles(postings: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of credit amounts per month.

    Rows are first counted per range of amounts, which tells the range that
    holds each rank. Only those ranges are then ordered, each by its own task.
    """
    p = postings.select(month_start(F.col("oper_date")).alias("month_start"), F.col("credit_amount").alias("v"))
    months = p.groupBy("month_start").agg(F.count("v").alias("n"), F.min("v").alias("min_amount"), F.max("v").alias("max_amount"))
    p = p.where(F.col("v").isNotNull()).withColumn("range", amount_range(F.col("v")))

    def held_ranks(before: str, upto: str) -> Column:
        ranks = F.array(*[F.struct(F.lit(q).alias("p"), F.ceil(F.lit(q) * F.col("n")).alias("k")) for q in ps])
        return F.filter(ranks, lambda r: (r["k"] > F.col(before)) & (r["k"] <= F.col(upto)))

    by_range = Window.partitionBy("month_start").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = p.groupBy("month_start", "range").agg(F.count(F.lit(1)).alias("c")).join(months.select("month_start", "n"), "month_start")
    ranges = ranges.withColumn("upto", F.sum("c").over(by_range)).withColumn("before", F.col("upto") - F.col("c"))
    ranges = ranges.where(F.size(held_ranks("before", "upto")) > 0).select("month_start", "range", "n", "before")

    by_amount = Window.partitionBy("month_start", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    amounts = p.join(ranges, ["month_start", "range"]).groupBy("month_start", "range", "v").agg(
        F.count(F.lit(1)).alias("c"), F.first("n").alias("n"), F.first("before").alias("start"))
    amounts = amounts.withColumn("upto", F.col("start") + F.sum("c").over(by_amount)).withColumn("before", F.col("upto") - F.col("c"))
    found = amounts.select("month_start", "v", F.explode(held_ranks("before", "upto")["p"]).alias("p"))
    values = found.groupBy("month_start").agg(*[F.max(F.when(F.col("p") == q, F.col("v"))).alias(f"p{round(q * 100)}") for q in ps])
    return months.join(values, "month_start", "left").select(
        "month_start", "n", *[F.col(c).cast(MONEY).alias(c) for c in ["min_amount", *values.columns[1:], "max_amount"]])


def turnover_by_currency_month(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly turnover per currency code of the version in force (NULL without one)."""
    t = attach_version(turnover, accounts, "on_date", ["currency_code"])
    return t.groupBy(month_start(F.col("on_date")).alias("month_start"), F.col("v_currency_code").alias("currency_code")).agg(
        F.sum("debet_amount").cast(WIDE_MONEY).alias("debet"), F.sum("credit_amount").cast(WIDE_MONEY).alias("credit"),
        F.sum("debet_amount_rub").cast(WIDE_MONEY).alias("debet_rub"),
        F.sum("credit_amount_rub").cast(WIDE_MONEY).alias("credit_rub"),
        F.countDistinct("account_rk").alias("accounts"))


def daily_ledger_balances(balances_with_version: DataFrame) -> DataFrame:
    """Daily rouble balance per ledger account and type (balances carry their version)."""
    b = balances_with_version
    return b.groupBy("on_date", ledger_prefix(F.col("account_number")).alias("ledger_account"),
                     F.col("char_type").alias("characteristic")).agg(
        F.sum("balance_out_rub").cast(WIDE_MONEY).alias("balance_rub"), F.count(F.lit(1)).alias("accounts"))


def account_monthly_summary(seed: DataFrame, balances: DataFrame, turnover: DataFrame) -> DataFrame:
    """Opening, turnover and closing per account and month, native and in roubles.

    Balances and turnover are summed up together, once; a month opens with the
    closing balance of the account's month before.
    """
    both = ["balance_out", "balance_out_rub"]
    sums = ["debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub"]
    stacked = balances.select("account_rk", "on_date", *both, F.lit(True).alias("in_force")).unionByName(
        seed.where(F.col("on_date") == lit_date(SEED_DATE)).select("account_rk", "on_date", *both), allowMissingColumns=True).unionByName(
        turnover.where(F.col("on_date").between(lit_date(SPAN_START), lit_date(SPAN_END))).select("account_rk", "on_date", *sums),
        allowMissingColumns=True)
    months = stacked.groupBy("account_rk", month_start(F.col("on_date")).alias("month_start")).agg(
        F.max("in_force").alias("in_force"), *[F.sum(c).alias(c) for c in sums],
        *[F.max(F.when(F.col("on_date") == F.last_day("on_date"), F.col(c))).alias(c) for c in both])
    w = Window.partitionBy("account_rk").orderBy("month_start")
    follows = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    opened = months.select("*", *[F.when(follows, F.lag(c).over(w)).alias(f"opening_{c}") for c in both])

    def total(c: str, name: str) -> Column:
        return money(F.coalesce(F.col(c), F.lit(0))).alias(name)

    return opened.where("in_force").select(
        "month_start", "account_rk", F.col("opening_balance_out").alias("opening"), F.col("opening_balance_out_rub").alias("opening_rub"),
        total("debet_amount", "debet"), total("debet_amount_rub", "debet_rub"), total("credit_amount", "credit"),
        total("credit_amount_rub", "credit_rub"), F.col("balance_out").alias("closing"), F.col("balance_out_rub").alias("closing_rub"))


def balance_rollforward_check(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account-months whose closing differs from opening plus signed turnover."""
    s = summary.withColumn("_last", F.last_day("month_start"))
    s = attach_version(s, accounts, "_last", ["char_type"], how="inner")
    sign = account_sign(F.col("v_char_type"))
    s = s.where(sign.isNotNull())
    expected = (F.coalesce(F.col("opening"), F.lit(0)) + sign * (F.col("debet") - F.col("credit"))).cast(WIDE_MONEY)
    s = s.select("month_start", "account_rk", "opening", expected.alias("expected_closing"), "closing")
    s = s.where(F.col("closing").isNull() | (F.col("closing") != F.col("expected_closing")))
    return s.withColumn("difference", (F.col("closing") - F.col("expected_closing")).cast(WIDE_MONEY))


def ledger_monthly_turnover(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly rouble turnover per ledger account of the version in force (NULL: none)."""
    t = attach_version(turnover, accounts, "on_date", ["account_number"])
    return t.groupBy(month_start(F.col("on_date")).alias("month_start"),
                     ledger_prefix(F.col("v_account_number")).alias("ledger_account")).agg(
        money(F.sum("debet_amount_rub")).alias("debet_rub"), money(F.sum("credit_amount_rub")).alias("credit_rub"),
        F.count(F.lit(1)).alias("account_days"))


def fx_revaluation_difference(balances_with_version: DataFrame, rates) -> DataFrame:
    """Month-end carried rouble balance of foreign-currency accounts against revaluation."""
    b = balances_with_version.where((F.col("on_date") == F.last_day("on_date")) & F.col("balance_out").isNotNull()
                                    & ~is_rouble(F.col("currency_code")))
    b = attach_rate(b, rates, "currency_rk", "on_date").where(F.col("rate").isNotNull())
    revalued = money(F.col("balance_out") * F.col("rate"))
    return b.select("on_date", "account_rk", "currency_code", "balance_out", "rate",
                    revalued.alias("revalued_rub"), F.col("balance_out_rub").alias("carried_rub"),
                    money(revalued - F.col("balance_out_rub")).alias("difference"))


def currency_position_daily(balances_with_version: DataFrame) -> DataFrame:
    """Daily total balances per currency code, as they stand (no sign change)."""
    return balances_with_version.groupBy("on_date", "currency_code").agg(
        F.count(F.lit(1)).alias("accounts"), money(F.sum("balance_out")).alias("balance_total"),
        money(F.sum("balance_out_rub")).alias("balance_total_rub"))


def accounts_in_force_during(accounts: DataFrame, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Per month, accounts with a version overlapping it: latest such version and days in force."""
    spark = accounts.sparkSession
    months = _months(spark, first, last)
    v = accounts.join(months, (F.col("data_actual_date") <= F.col("month_end"))
                      & (F.col("data_actual_end_date") >= F.col("month_start")))
    latest = v.groupBy("month_start", "account_rk").agg(F.max_by(
        F.struct("data_actual_date", "account_number", "char_type", "currency_code"), "data_actual_date").alias("v"))
    cover = merged_coverage(accounts).join(months, (F.col("cover_start") <= F.col("month_end"))
                                           & (F.col("cover_end") >= F.col("month_start")))
    days = cover.groupBy("month_start", "account_rk").agg(F.sum(
        F.datediff(F.least("cover_end", "month_end"), F.greatest("cover_start", "month_start")) + 1
    ).cast("int").alias("days_in_force"))
    return latest.join(days, ["month_start", "account_rk"], "left").select(
        "month_start", "account_rk", "v.data_actual_date", "v.account_number", "v.char_type", "v.currency_code",
        "days_in_force")


def posting_legs_in_roubles(postings: DataFrame, accounts: DataFrame, rates) -> DataFrame:
    """Every posting leg valued in roubles at its account's currency rate of the day.

    The version and rate lookup runs once per distinct account and day; the
    legs then join it on ``(account_rk, oper_date)``, a key that spreads even a
    hot account over its days.
    """
    legs = posting_legs(postings)
    keys = legs.select("account_rk", F.col("oper_date").alias("on_date")).distinct()
    look = attach_version(keys, accounts, "on_date", ["currency_rk", "currency_code"])
    look = attach_rate(look, rates, "v_currency_rk", "on_date").select(
        F.col("account_rk").alias("_acc"), F.col("on_date").alias("_day"),
        F.col("v_currency_code").alias("currency_code"), default_rate(F.col("rate")).alias("rate"))
    out = legs.join(look, (legs["account_rk"] == look["_acc"]) & (legs["oper_date"] == look["_day"]), "left")
    return out.select("oper_date", "side", "account_rk", "amount", "currency_code", "rate",
                      money(F.col("amount") * F.col("rate")).alias("amount_rub"))


def rate_on_day(currencies: DataFrame, rates, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The rate in force for every currency on every day of the span (NULL in gaps)."""
    grid = currencies.select("currency_rk").distinct().select(
        "currency_rk", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("on_date"))
    out = attach_rate(grid, rates, "currency_rk", "on_date", start_col="rate_start")
    return out.select("currency_rk", "on_date", "rate", "rate_start")


def rate_coverage_gaps(accounts: DataFrame, rates, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Runs of days without a rate in force, for every foreign currency used by accounts."""
    cur = accounts.where(~is_rouble(F.col("currency_code"))).select("currency_rk").distinct()
    grid = cur.select("currency_rk", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("on_date"))
    missing = attach_rate(grid, rates, "currency_rk", "on_date").where(F.col("rate").isNull())
    runs = day_runs(missing.select("currency_rk", "on_date"), ["currency_rk"], "on_date")
    return runs.groupBy("currency_rk", "run_id").agg(
        F.min("on_date").alias("gap_start"), F.max("on_date").alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("run_id")


def daily_balance_equation(balances_with_version: DataFrame, turnover: DataFrame) -> DataFrame:
    """Per day, rouble balances of active against passive accounts, and what changed their difference.

    In double-entry bookkeeping the two sides agree. ``change`` is what the day
    added to their difference, in three parts:

    * ``from_postings``: debits less credits of all postings of the day;
    * ``from_unbooked``: the same of accounts that hold no balance that day
      (unknown, closed or of an unknown type), taken away;
    * ``from_restarts``: balances that began, ended or restarted at zero; on
      the first day also the opening balances' own difference.
    """
    kind, balance = F.col("char_type"), F.col("balance_out_rub")
    held = as_spans(balances_with_version).where(balance.isNotNull() & kind.isin(ACTIVE, PASSIVE)).select(
        "account_rk", "valid_from", "valid_to", F.when(kind == ACTIVE, balance).alias("active"), F.when(kind == PASSIVE, balance).alias("passive"))
    moved = turnover.where(F.col("on_date").between(lit_date(SPAN_START), lit_date(SPAN_END))).select(
        "on_date", "account_rk", (F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("net"))
    # A day with turnover begins a span, so first days are enough to tell who holds no balance.
    first_days = held.select("account_rk", F.col("valid_from").alias("on_date"), F.lit(True).alias("held"))
    booked = first_days.unionByName(moved, allowMissingColumns=True).groupBy("on_date", "account_rk").agg(
        F.max("held").alias("held"), F.max("net").alias("net"))

    def total(c: Column) -> Column:
        return money(F.coalesce(F.sum(c), F.lit(0)))

    parts = days_of_spans(held).groupBy("on_date").agg(
        F.sum("active").alias("active"), F.sum("passive").alias("passive"), F.count(F.lit(1)).alias("n")).unionByName(
        booked.groupBy("on_date").agg(F.sum("net").alias("net"), F.sum(F.when(F.col("held").isNull(), -F.col("net"))).alias("unbooked")),
        allowMissingColumns=True)
    days = parts.groupBy("on_date").agg(
        total(F.col("active")).alias("active_rub"), total(F.col("passive")).alias("passive_rub"), F.coalesce(F.sum("n"), F.lit(0)).alias("accounts"),
        total(F.col("net")).alias("from_postings"), total(F.col("unbooked")).alias("from_unbooked"))
    days = days.withColumn("difference", money(F.col("active_rub") - F.col("passive_rub")))
    before = F.coalesce(F.lag("difference").over(Window.orderBy("on_date")), F.lit(0))  # one row a day
    return days.withColumn("change", money(F.col("difference") - before)).select(
        "on_date", "active_rub", "passive_rub", "accounts", "difference", "change", "from_postings", "from_unbooked",
        money(F.col("change") - F.col("from_postings") - F.col("from_unbooked")).alias("from_restarts"))


def ledger_balance_reconciliation(report: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per ledger account and month, Form 101's closing balance against the balance mart's month end.

    They agree but for ledger accounts that the chart of accounts doesn't know
    in that month, which the report leaves out.
    """
    edges = balances.where((F.col("on_date") == F.last_day("on_date")) & F.col("on_date").between(lit_date(SPAN_START), lit_date(SPAN_END)))
    mart = attach_version(edges, accounts, "on_date", ["account_number"]).select(
        F.col("on_date").alias("to_date"), ledger_prefix(F.col("v_account_number")).alias("ledger_account"),
        F.col("balance_out_rub").alias("mart"), F.lit(1).alias("account"))
    both = mart.unionByName(report.select("to_date", "ledger_account", F.col("balance_out_total").alias("report")), allowMissingColumns=True)
    sums = both.groupBy(month_start(F.col("to_date")).alias("from_date"), "to_date", "ledger_account").agg(
        F.coalesce(F.sum("report"), F.lit(0)).cast(WIDE_MONEY).alias("report_closing"),
        F.coalesce(F.sum("mart"), F.lit(0)).cast(WIDE_MONEY).alias("mart_closing"), F.count("account").alias("accounts"))
    return sums.withColumn("difference", (F.col("report_closing") - F.col("mart_closing")).cast(WIDE_MONEY))


def account_statements(postings: DataFrame, accounts: DataFrame, balances: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Every posting leg with its counterparty and the account's balance before and after that day.

    Legs first meet their counterparty's versions, then their own balance by
    account and day, a key that spreads even a busy account. ``balances`` are
    daily ones, or spans of which every day with turnover begins one; they hold
    the seed day too unless ``seed`` does.
    """
    w = Window.partitionBy("account_rk").orderBy("valid_from")
    carried = F.when(F.lag("valid_to").over(w) == F.date_sub("valid_from", 1), F.lag("balance_out").over(w))
    booked = as_spans(balances).select("account_rk", F.col("valid_from").alias("on_date"), carried.alias("carried"), F.col("balance_out").alias("day_closing"))
    if seed is not None:
        first = seed.where(F.col("on_date") == lit_date(SEED_DATE)).select("account_rk", F.col("balance_out").alias("seeded"))
        booked = booked.join(first, "account_rk", "left").withColumn(
            "carried", F.coalesce("carried", F.when(F.col("on_date") == lit_date(SPAN_START), F.col("seeded"))))
    booked = booked.where(F.col("on_date") >= lit_date(SPAN_START)).select(
        "account_rk", "on_date", money(F.coalesce("carried", F.lit(0))).alias("day_opening"), "day_closing")

    def leg(side: str, other: str) -> Column:
        return F.struct(F.col(f"{side}_account_rk").alias("account_rk"), F.lit(side).alias("side"), F.col(f"{side}_amount").alias("amount"),
                        F.col(f"{other}_account_rk").alias("counterparty_rk"))

    legs = postings.select(F.col("oper_date").alias("on_date"), F.month("oper_date").alias("month"),
                           F.inline(F.array(leg("credit", "debet"), leg("debet", "credit"))))
    named = attach_version(legs, accounts.withColumnRenamed("account_rk", "counterparty_rk"), "on_date", ["account_number"],
                           key="counterparty_rk", month_col="month")
    return named.join(booked, ["account_rk", "on_date"], "left").select(
        "account_rk", "on_date", "side", "amount", "counterparty_rk", F.col("v_account_number").alias("counterparty_number"), "day_opening", "day_closing")
