"""Balance history as periods of unchanged balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import loaders, marts
from ledgerflow.plans.runs import StoredInputs
from ledgerflow.plans.warehouse import Warehouse

BALANCES = ("balance_out", "balance_out_rub")


def balance_periods(balances: DataFrame) -> DataFrame:
    """The longest runs of consecutive days on which an account's balances stay the same; NULL equals NULL.

    ``balances`` are daily ones, or spans of days with the same balance.
    """
    spans = marts.as_spans(balances)
    by_day = Window.partitionBy("account_rk").orderBy("valid_from")
    same = F.lag("valid_to").over(by_day) == F.date_sub("valid_from", 1)
    for c in BALANCES:
        same = same & F.lag(c).over(by_day).eqNullSafe(F.col(c))
    marked = spans.select("account_rk", "valid_from", "valid_to", *BALANCES, F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).alias("begins"))
    runs = marked.withColumn("run", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("account_rk", "run").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), *[
        F.first(c).alias(c) for c in BALANCES]).drop("run")


def daily_balances(periods: DataFrame) -> DataFrame:
    """The balance of every day in ``periods``."""
    return periods.select(F.explode(F.sequence("valid_from", "valid_to")).alias("on_date"), "account_rk", *BALANCES)


def refresh_history(wh: Warehouse, changed: DataFrame | None = None) -> None:
    """Compute the stored periods of the ``changed`` accounts (``account_rk``), or of all, from the stored postings.

    Other accounts keep their periods; parts of the table without changed accounts aren't touched.
    """
    s, spec = StoredInputs(wh), schemas.BALANCE_PERIOD

    def own(rows: DataFrame) -> DataFrame:
        return rows if changed is None else rows.join(changed, "account_rk", "left_semi")
    if changed is not None:
        changed = wh.stage(changed.select("account_rk").distinct())
    turnover = own(marts.account_turnover(s.postings(), s.accounts(), s))
    fresh = balance_periods(marts.account_balance_spans(own(marts.seed_opening_balance(s.balances(), s)), turnover, own(s.accounts())))
    if changed is None:
        wh.replace_all(spec, fresh)
        return
    shares = loaders.touched_shares(spec, changed)
    kept = wh.table(spec, shares).join(changed, "account_rk", "left_anti")
    wh.replace_shares(spec, kept.unionByName(fresh), shares)


def add_late_postings(wh: Warehouse, postings: DataFrame) -> None:
    """Store late postings and correct the history of the accounts they name, in one commit."""
    batch = wh.stage(schemas.POSTING.conform(postings))
    with wh.together():
        wh.append(schemas.POSTING, batch)
        refresh_history(wh, batch.select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")))
