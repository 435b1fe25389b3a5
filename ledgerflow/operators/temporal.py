"""Validity intervals, point-in-time lookups, running balances and day runs.

Rates are looked up through a daily calendar instead of an interval join, so a
lookup is an equi-join on ``(currency_rk, day)``: the calendar's size depends
on the number of currencies and days, never on the posting volume, and it is
broadcast behind a size check. Open-ended intervals are exploded only up to
one day past the last date the rate table knows (the currency's *cap*); any
later day is looked up at the cap, where exactly the open intervals are in
force.

Account versions grow with the data, so they are joined by ``account_rk``
with a range condition after the facts were aggregated to one row per account
and day; a hot account then has at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.expressions import account_sign, lit_date
from ledgerflow.operators.sizing import broadcast_if_small


# --- rates --------------------------------------------------------------------------------

def rate_calendar(rates: DataFrame, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Daily rate calendar and per-currency caps.

    Returns ``(calendar, caps)``: ``calendar`` has ``currency_rk, day, rate, rate_start``
    (with ``strict`` one row per currency and day, and a day with two rates in force
    fails the job; without it every rate row in force gives a row); ``caps`` has
    ``currency_rk, cap``.
    """
    r = rates.select(
        "currency_rk",
        F.col("data_actual_date").alias("start"),
        F.col("data_actual_end_date").alias("end"),
        F.col("reduced_cource").alias("rate"),
    ).where(F.col("currency_rk").isNotNull() & F.col("start").isNotNull()
            & (F.col("end").isNull() | (F.col("end") >= F.col("start"))))
    caps = r.groupBy("currency_rk").agg(
        F.date_add(F.max(F.greatest("start", F.coalesce("end", "start"))), 1).alias("cap"))
    days = (r.join(caps, "currency_rk")
            .select("currency_rk", "rate", F.col("start").alias("rate_start"),
                    F.explode(F.sequence("start", F.least(F.coalesce("end", "cap"), "cap"))).alias("day")))
    if strict:
        days = (days.groupBy("currency_rk", "day")
                .agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("rate", "rate_start"), "rate_start").alias("r"))
                .select("currency_rk", "day",
                        F.when(F.col("n") > 1, F.raise_error(F.concat(
                            F.lit("two rates in force for currency "), F.col("currency_rk").cast("string"),
                            F.lit(" on "), F.col("day").cast("string")))).otherwise(F.col("r.rate")).alias("rate"),
                        F.col("r.rate_start").alias("rate_start")))
    return days, caps


def attach_rate(facts: DataFrame, rates, currency_col: str, day_col: str,
                strict: bool = True, rate_col: str = "rate", start_col: str | None = None) -> DataFrame:
    """Left-join the rate in force for ``facts[currency_col]`` on ``facts[day_col]``.

    ``rate_col`` is NULL where no rate is in force (gaps are not filled). With
    ``strict=False`` every rate row in force matches, multiplying rows.
    ``rates`` is the rate table, or an object with a ``rate_calendar(strict)``
    method returning a prepared ``(calendar, caps)`` pair.
    """
    if hasattr(rates, "rate_calendar"):
        calendar, caps = rates.rate_calendar(strict)
    else:
        calendar, caps = rate_calendar(rates, strict)
        calendar = broadcast_if_small(calendar)
        caps = broadcast_if_small(caps)
    c = caps.select(F.col("currency_rk").alias("_cap_cur"), "cap")
    f = facts.join(c, facts[currency_col] == c["_cap_cur"], "left")
    f = f.withColumn("_rate_day", F.least(F.col(day_col), F.col("cap"))).drop("_cap_cur", "cap")
    cal = calendar.select(F.col("currency_rk").alias("_rate_cur"), F.col("day").alias("_rate_day2"),
                          F.col("rate").alias(rate_col), F.col("rate_start").alias("_rate_start"))
    out = f.join(cal, (f[currency_col] == cal["_rate_cur"]) & (f["_rate_day"] == cal["_rate_day2"]), "left")
    out = out.drop("_rate_cur", "_rate_day2", "_rate_day")
    if start_col:
        return out.withColumnRenamed("_rate_start", start_col)
    return out.drop("_rate_start")


# --- account versions ---------------------------------------------------------------------

def attach_version(facts: DataFrame, versions: DataFrame, day_col: str, columns: list[str],
                   key: str = "account_rk", how: str = "left", strict: bool = True,
                   prefix: str = "v_", month_col: str | None = None) -> DataFrame:
    """Join the version of ``facts[key]`` in force on ``facts[day_col]``.

    Version columns come out prefixed with ``prefix``. With ``strict`` two
    versions of one key sharing a day fail the job. ``month_col`` names a
    column with the day's month (1 to 12) by which the facts are dealt out
    besides the key; the versions, which are fewer, then go to all twelve.
    """
    if strict:
        versions = guard_overlapping_versions(versions, key)
    v = versions.select(
        F.col(key).alias("_v_key"), F.col("data_actual_date").alias("_v_start"),
        F.col("data_actual_end_date").alias("_v_end"), *[F.col(c).alias(prefix + c) for c in columns])
    cond = ((facts[key] == v["_v_key"]) & (v["_v_start"] <= facts[day_col])
            & (v["_v_end"].isNull() | (v["_v_end"] >= facts[day_col])))
    if month_col:
        v = v.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_v_month"))
        cond = cond & (facts[month_col] == v["_v_month"])
    out = facts.join(v, cond, how).drop("_v_key", "_v_end", "_v_month")
    return out.withColumnRenamed("_v_start", prefix + "data_actual_date")


def guard_overlapping_versions(versions: DataFrame, key: str = "account_rk") -> DataFrame:
    """``versions`` unchanged, or a job failure if two versions of one key share a day.

    Checked on the version table itself (one window per key over its
    versions), which is far smaller than the facts that are joined to it.
    """
    w = Window.partitionBy(key).orderBy("data_actual_date").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("data_actual_end_date").over(w)
    return versions.withColumn("data_actual_date", F.when(reach >= F.col("data_actual_date"), F.raise_error(F.concat(
        F.lit("two account versions in force for account "), F.col(key).cast("string"),
        F.lit(" from "), F.col("data_actual_date").cast("string")))).otherwise(F.col("data_actual_date")))


def versions_in_force_on(versions: DataFrame, day: dt.date, strict: bool = True) -> DataFrame:
    """Point-in-time view: the version of each account in force on ``day``."""
    d = lit_date(day)
    out = versions.where((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") >= d))
    if strict:
        n = F.count(F.lit(1)).over(Window.partitionBy("account_rk"))
        out = out.withColumn("account_number", F.when(n > 1, F.raise_error(F.concat(
            F.lit("two account versions in force for account "), F.col("account_rk").cast("string"))))
            .otherwise(F.col("account_number")))
    return out


# --- running balances ---------------------------------------------------------------------

def running_balance(moves: DataFrame, versions: DataFrame, seed: DataFrame, start: dt.date, end: dt.date,
                    keep: list[str]) -> DataFrame:
    """Closing balances by the daily recurrence, as spans of days with the same balance.

    ``moves`` has each account's net movement of a day (``account_rk, on_date,
    native, rub``: debits less credits), ``seed`` its balances of the day before
    ``start`` (``account_rk, native, rub``). ``versions`` say on which days an
    account is in force, and by ``sign`` (+1, -1 or NULL) how it grows.

    balance(d) = balance(d-1) + sign * movement(d), where balance(d-1) is the
    seed on ``start``, and 0 when the account wasn't in force on d-1 or had a
    NULL balance; a NULL sign gives NULL. A balance can only change where a
    version begins or on a day with a movement, so one window per account over
    those rows computes it, and no row is made for the days between them.

    Returns ``account_rk, valid_from, valid_to, balance_out, balance_out_rub``
    and the ``keep`` columns of the version; every day with a movement of an
    account in force begins a span. Two versions that share a day fail the job.
    """
    lo, hi = lit_date(start), lit_date(end)
    acc = DecimalType(30, 8)  # intermediate sums lose no scale
    v = versions.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo)
                       & (F.col("data_actual_end_date") >= F.col("data_actual_date")))
    begins = v.select("account_rk", F.greatest("data_actual_date", lo).alias("on_date"), F.lit(1).alias("kind"), F.struct(
        F.least("data_actual_end_date", hi).alias("to"), "sign", *keep).alias("version"))
    rows = begins.unionByName(seed.select("account_rk", lo.alias("on_date"), F.lit(0).alias("kind"), "native", "rub"), allowMissingColumns=True) \
        .unionByName(moves.select("account_rk", "on_date", F.lit(2).alias("kind"), "native", "rub"), allowMissingColumns=True)

    w = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    is_begin, is_move = F.col("kind") == 1, F.col("kind") == 2
    rows = rows.select("*", F.last("version", ignorenulls=True).over(upto).alias("v"), F.last("version", ignorenulls=True).over(before).alias("prior"),
                       F.lead("on_date").over(w).alias("next"))
    sign, prior_end = F.col("v.sign"), F.col("prior.to")
    in_force = F.col("on_date") <= F.col("v.to")
    restarts = is_begin & (prior_end.isNull() | (prior_end != F.date_sub("on_date", 1)) | F.col("prior.sign").isNull())
    rows = rows.withColumns({
        **{f"s_{c}": F.sum(F.when(is_move & in_force, F.coalesce(sign * F.col(c), F.lit(0))).otherwise(F.lit(0)).cast(acc)).over(upto).cast(acc)
           for c in ("native", "rub")},
        **{f"seed_{c}": F.max(F.when((F.col("kind") == 0), F.col(c))).over(upto) for c in ("native", "rub")}})
    rows = rows.withColumns({f"o_{c}": F.last(F.when(restarts, F.col(f"s_{c}") - F.when(
        F.col("on_date") == lo, F.coalesce(f"seed_{c}", F.lit(0))).otherwise(F.lit(0)).cast(acc)), ignorenulls=True).over(upto) for c in ("native", "rub")})
    checked = F.when(is_begin & (prior_end >= F.col("on_date")), F.raise_error(F.concat(
        F.lit("two account versions in force for account "), F.col("account_rk").cast("string"),
        F.lit(" on "), F.col("on_date").cast("string")))).otherwise(F.col("on_date"))
    spans = rows.select("account_rk", "kind", in_force.alias("in_force"), checked.alias("valid_from"),
                        F.least(F.col("v.to"), F.date_sub("next", 1)).alias("valid_to"), *[
        F.when(sign.isNotNull(), F.col(f"s_{c}") - F.col(f"o_{c}")).cast(acc).alias(out)
        for c, out in (("native", "balance_out"), ("rub", "balance_out_rub"))], *[F.col(f"v.{c}").alias(c) for c in keep])
    return spans.where((F.col("kind") > 0) & F.col("in_force") & (F.col("valid_from") <= F.col("valid_to"))).drop("kind", "in_force")


def day_runs(df: DataFrame, keys: list[str], day_col: str) -> DataFrame:
    """Collapse rows of consecutive days per key into runs (gaps and islands).

    Returns ``keys``, ``run_id`` (a date constant within a run) plus the input
    columns; group by ``keys + ["run_id"]`` to aggregate each run.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    return df.withColumn("run_id", F.date_sub(F.col(day_col), F.row_number().over(w).cast("int")))


def day_sequence(spark, start: dt.date, end: dt.date) -> DataFrame:
    """All days ``start..end`` as a one-column DataFrame ``on_date``."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("on_date"))


def month_sequence(spark, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Months as ``month_start, month_end``."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(first_month), lit_date(last_month),
                                                      F.expr("interval 1 month"))).alias("month_start")) \
        .withColumn("month_end", F.last_day("month_start"))


def sign_column(char_type: str = "char_type") -> Column:
    return account_sign(F.col(char_type))
