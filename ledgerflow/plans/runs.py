"""Warehouse runs: the scheduled pipeline and the incremental refreshes of the marts.

All marts are computed from the stored detail tables and written slice by
slice (a day of turnover or balances, a period of Form 101), so every step is
repeatable: running it again on the same inputs leaves the same tables.
Recomputing one day never updates later balances by itself; the refresh
functions therefore recompute balances from the earliest affected day on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.expressions import in_force
from ledgerflow.operators.sizing import broadcast_if_small, task_count
from ledgerflow.plans import loaders, marts
from ledgerflow.plans.loaders import LoadStats, logged_step, utc_now
from ledgerflow.plans.reports_diff import as_report, merged_values, restated_values
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.feeds import Feeds


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


class StoredInputs:
    """The stored detail tables of a warehouse, with the rate calendar prepared once."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self._calendars: dict[bool, tuple[DataFrame, DataFrame]] = {}

    def postings(self) -> DataFrame:
        """All postings in force, numbered ones included."""
        numbered = self.wh.table(schemas.NUMBERED_POSTING).where("oper_date is not null")
        return self.wh.table(schemas.POSTING).unionByName(numbered.select(*schemas.POSTING.columns))

    def accounts(self) -> DataFrame:
        return self.wh.table(schemas.ACCOUNT)

    def rates(self) -> DataFrame:
        return self.wh.table(schemas.RATE_TABLE)

    def balances(self) -> DataFrame:
        return self.wh.table(schemas.BALANCE)

    def ledger(self) -> DataFrame:
        return self.wh.table(schemas.LEDGER)

    def rate_calendar(self, strict: bool = True):
        from ledgerflow.operators.temporal import rate_calendar
        if strict not in self._calendars:
            cal, caps = rate_calendar(self.rates(), strict)
            self._calendars[strict] = (broadcast_if_small(cal.cache()), broadcast_if_small(caps.cache()))
        return self._calendars[strict]


# --- mart writers ---------------------------------------------------------------------------

def write_seed(wh: Warehouse) -> None:
    s = StoredInputs(wh)
    wh.replace_slices(schemas.BALANCE_MART, marts.seed_opening_balance(s.balances(), s), days=[marts.SEED_DATE])


def write_turnover(wh: Warehouse, start: dt.date | None = None, end: dt.date | None = None,
                   days: Iterable[dt.date] | None = None, as_coded: bool = False) -> None:
    """Recompute turnover for ``[start, end]`` (all days when open) or for the listed ``days``."""
    s = StoredInputs(wh)
    postings = s.postings()
    clear = None
    if days is not None:
        clear = sorted(set(days))
        postings = postings.where(F.col("oper_date").isin(clear))
    elif start is not None and end is not None:
        clear = days_between(start, end)
    build = marts.account_turnover_as_coded if as_coded else marts.account_turnover
    wh.replace_slices(schemas.TURNOVER, build(postings, s.accounts(), s, start, end), days=clear)


def write_balances(wh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Recompute balances for ``[start, end]`` from the stored day before and the stored turnover."""
    s = StoredInputs(wh)
    before = start - dt.timedelta(days=1)
    turnover = wh.table(schemas.TURNOVER, days=(start, end))
    out = marts.account_balance_range(wh.table(schemas.BALANCE_MART, days=(before, before)), turnover, s.accounts(), start, end,
                                      tasks=task_count(turnover) if end > start else None)  # a single day is little work
    wh.replace_slices(schemas.BALANCE_MART, out, days=days_between(start, end))


def write_form_101(wh: Warehouse, report_dates: list[dt.date], as_coded: bool = False) -> None:
    """Compute Form 101 for ``report_dates`` from the stored marts and replace those periods."""
    s = StoredInputs(wh)
    inputs = wh.table(schemas.BALANCE_MART), wh.table(schemas.TURNOVER), s.accounts(), s.ledger()
    if as_coded:
        report = reduce(DataFrame.unionByName, [marts.form_101_as_coded(*inputs, d) for d in report_dates])
    else:
        report = marts.form_101(*inputs, report_dates)
    wh.replace_slices(schemas.FORM_101, report, days=[marts.report_period(d)[0] for d in report_dates])


# --- scheduled runs -------------------------------------------------------------------------

LOAD_ORDER = ("ft_balance_f", "md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s",
              "ft_posting_f")


def load_feeds(wh: Warehouse, feeds: Feeds, ok: dict[str, bool], tables: Iterable[str] = LOAD_ORDER) -> None:
    """The loads of ``tables``, each logged under the name of the table it loads."""
    for table in tables:
        if table == "md_ledger_account_s":
            fn = (lambda: loaders.load_ledger_feed(wh, feeds.raw("md_ledger_account_s")))
        elif table == "ft_posting_f":
            fn = (lambda: loaders.load_posting_feed(wh, feeds.raw("ft_posting_f")))
        else:
            fn = (lambda t=table: loaders.load_keyed_feed(wh, feeds.raw(t, with_order=True), t))
        ok[table] = logged_step(wh, table, fn)


def _step(wh: Warehouse, ok: dict[str, bool], name: str, needs: list[str], fn: Callable[[], LoadStats | None]) -> None:
    missing = [n for n in needs if not ok.get(n)]
    if missing:
        ok[name] = False
        loaders.append_audit(wh, name, utc_now(), "failed", "not run, inputs failed: " + ", ".join(missing))
        return
    ok[name] = logged_step(wh, name, fn)


def warehouse_run(wh: Warehouse, feeds: Feeds, report_dates: list[dt.date], export_dir: str,
                  turnover_range: tuple[dt.date, dt.date] | None = None,
                  balance_range: tuple[dt.date, dt.date] = (marts.SPAN_START, marts.SPAN_END),
                  as_coded: bool = False) -> dict[str, bool]:
    """Feeds to exported report: load, seed, turnover, balances, Form 101, export; every step logged.

    A step runs only when the steps it reads succeeded. ``as_coded`` selects the
    original routines' reading of turnover and report. Returns each step's success.
    """
    ok: dict[str, bool] = {}
    load_feeds(wh, feeds, ok)
    _step(wh, ok, "seed_opening_balance", ["ft_balance_f", "md_exchange_rate_d"], lambda: write_seed(wh))
    t_start, t_end = turnover_range or (None, None)
    _step(wh, ok, "account_turnover", ["ft_posting_f", "md_account_d", "md_exchange_rate_d"],
          lambda: write_turnover(wh, t_start, t_end, as_coded=as_coded))
    _step(wh, ok, "account_balance_range", ["seed_opening_balance", "account_turnover", "md_account_d"],
          lambda: write_balances(wh, *balance_range))
    _step(wh, ok, "form_101", ["account_balance_range", "account_turnover", "md_ledger_account_s"],
          lambda: write_form_101(wh, report_dates, as_coded))
    _step(wh, ok, "export_form_101", ["form_101"], lambda: loaders.export_form_101(wh, export_dir) and None)
    return ok


# --- incremental refreshes ------------------------------------------------------------------

def refresh_days(wh: Warehouse, days: list[dt.date], span_end: dt.date = marts.SPAN_END) -> None:
    """Recompute the turnover of ``days`` and the balances from the earliest of them on."""
    if not days:
        return
    write_turnover(wh, days=days)
    first = max(min(days), marts.SPAN_START)
    if first <= span_end:
        write_balances(wh, first, span_end)


def bring_up_to_date(wh: Warehouse, days: list[dt.date], report_dates: list[dt.date], span_end: dt.date = marts.SPAN_END,
                     step: Callable[[str, Callable[[], None]], None] = lambda _, work: work()) -> None:
    """Recompute what follows from changed postings of ``days``: their turnover, balances from the earliest on, and reports.

    Balances and reports that were never computed are built whole. ``step``
    runs each piece of work and is given its name.
    """
    missing = wh.table(schemas.BALANCE_MART).where(F.col("on_date") >= F.lit(marts.SPAN_START)).isEmpty()
    if missing:
        step("seed_opening_balance", lambda: write_seed(wh))
    elif not days:
        return
    if days:
        step("account_turnover", lambda: write_turnover(wh, days=days))
    first = marts.SPAN_START if missing else max(min(days), marts.SPAN_START)
    if first <= span_end:
        step("account_balance_range", lambda: write_balances(wh, first, span_end))
    affected = [d for d in report_dates if d > first]  # a report covers the month before its date
    if affected:
        step("form_101", lambda: write_form_101(wh, affected))


def refresh_after_new_postings(wh: Warehouse, batch: DataFrame, span_end: dt.date = marts.SPAN_END) -> None:
    """Append a batch of postings, recompute its days' turnover and the balances from its first day on."""
    refresh_days(wh, sorted(map(dt.date.fromisoformat, wh.append(schemas.POSTING, batch))), span_end)


def refresh_after_rate_correction(wh: Warehouse, corrected: DataFrame, span_end: dt.date = marts.SPAN_END) -> None:
    """Upsert corrected rates, recompute turnover on every day a corrected row is in force,
    and balances from the earliest such day on."""
    staged = wh.stage(schemas.RATE_TABLE.conform(corrected))
    loaders.upsert(wh, schemas.RATE_TABLE, staged)
    posting_days = wh.table(schemas.POSTING).select(F.col("oper_date").alias("d")).distinct()
    r = staged.select(F.col("data_actual_date").alias("s"), F.col("data_actual_end_date").alias("e"))
    affected = posting_days.join(broadcast_if_small(r), in_force(F.col("d"), F.col("s"), F.col("e")), "left_semi")
    refresh_days(wh, [x[0] for x in affected.collect()], span_end)


def _day_digests(postings: DataFrame) -> set[tuple]:
    """Each posting day with its row count and two sums of row hashes, which tell apart days with different rows."""
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *schemas.POSTING.columns).cast("decimal(38,0)"))
    return {tuple(r) for r in postings.groupBy("oper_date").agg(F.count(F.lit(1)), total(1), total(2)).collect()}


def restate(wh: Warehouse, postings_feed: DataFrame, report_dates: list[dt.date]) -> DataFrame:
    """Replace the stored postings by a corrected delivery and bring marts and reports up to date.

    Only the days whose postings differ are recomputed, and what follows from
    them. Returns every filed Form 101 value that changed.
    """
    filed = wh.stage(wh.table(schemas.FORM_101))
    before = _day_digests(wh.table(schemas.POSTING))
    loaders.load_posting_feed(wh, postings_feed)
    days = sorted({d[0] for d in before ^ _day_digests(wh.table(schemas.POSTING))})
    refresh_days(wh, days)
    affected = [d for d in report_dates if days and d > days[0]]  # a report covers the month before its date
    if affected:
        write_form_101(wh, affected)
    return restated_values(filed, wh.table(schemas.FORM_101))


def merge_report_edits(wh: Warehouse, edits: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Merge hand edits of the stored Form 101 with its recomputed values; returns every value and its outcome.

    The merged report and the conflicts are stored in tables of their own; the filed report stays.
    """
    values = wh.stage(merged_values(wh.table(schemas.FORM_101), edits, recomputed))
    with wh.together():
        wh.replace_all(schemas.FORM_101_MERGED, as_report(values))
        wh.replace_all(schemas.FORM_101_CONFLICT, values.where("outcome = 'conflict'"))
    return values


def balance_day_by_day(wh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Compute balances one day after another, each day reading the stored day before."""
    for day in days_between(start, end):
        write_balances(wh, day, day)


def _month_chunks(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    chunks, d = [], start
    while d <= end:
        nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        chunks.append((d, min(end, nxt - dt.timedelta(days=1))))
        d = nxt
    return chunks


def completed_through(wh: Warehouse, run_name: str) -> dt.date | None:
    row = wh.table(schemas.BALANCE_PROGRESS).where(F.col("run_name") == run_name).agg(
        F.max("completed_through")).first()
    return row[0] if row else None


def record_progress(wh: Warehouse, run_name: str, day: dt.date) -> None:
    wh.append(schemas.BALANCE_PROGRESS, wh.spark.createDataFrame(
        [(run_name, day, utc_now())], schemas.BALANCE_PROGRESS.schema))


def resumable_balance_run(wh: Warehouse, run_name: str, start: dt.date, end: dt.date) -> None:
    """Balances for ``[start, end]`` in monthly chunks, with a durable record of completed days.

    A restart continues after the last recorded day and replaces any slice a
    stopped chunk left half written.
    """
    done = completed_through(wh, run_name)
    first = start if done is None else max(start, done + dt.timedelta(days=1))
    for lo, hi in _month_chunks(first, end):
        write_balances(wh, lo, hi)
        record_progress(wh, run_name, hi)
