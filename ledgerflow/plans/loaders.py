"""Feed loaders: parse, deduplicate, validate, then merge into the stored detail tables.

Every load validates its whole batch before touching the table: the batch is
materialised as a staging table first, which evaluates every ``raise_error``
check, so a bad value fails the load while the stored table is still intact.
Each load appends one audit row with its outcome and statistics.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.quality import fail_on_repeated_keys
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.schemas import TableSpec
from ledgerflow.sources import feeds as feed_parsers


@dataclass
class LoadStats:
    rows_read: int = 0
    rows_dropped: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    broken_rules: dict[str, int] | None = None  # of rows set aside: how many broke each rule


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_audit(wh: Warehouse, event_name: str, started: dt.datetime, status: str,
                 error: str | None = None, stats: LoadStats | None = None) -> None:
    """Append one step outcome to the audit log (UTC timestamps without zone)."""
    s = stats or LoadStats()
    row = [(started, utc_now(), event_name, status, error,
            s.rows_read if stats else None, s.rows_dropped if stats else None,
            s.rows_inserted if stats else None, s.rows_updated if stats else None,
            None if s.broken_rules is None else ", ".join(f"{rule}={n}" for rule, n in sorted(s.broken_rules.items()) if n))]
    wh.append(schemas.AUDIT_LOG, wh.spark.createDataFrame(row, schemas.AUDIT_LOG.schema))


def logged_step(wh: Warehouse, event_name: str, step: Callable[[], LoadStats | None]) -> bool:
    """Run ``step`` and log its outcome; returns whether it succeeded (errors are logged, not raised)."""
    started = utc_now()
    try:
        stats = step()
    except Exception as err:
        message = str(err) or traceback.format_exc()
        append_audit(wh, event_name, started, "failed", message)
        return False
    append_audit(wh, event_name, started, "success", None, stats)
    return True


def touched_shares(spec: TableSpec, batch: DataFrame) -> list[int]:
    """The parts of a keyed table that hold the keys of ``batch``; at most ``spec.shares`` numbers."""
    return [0] if spec.shares == 1 else [r[0] for r in batch.select(spec.share()).distinct().collect()]


def upsert(wh: Warehouse, spec: TableSpec, batch: DataFrame) -> LoadStats:
    """Insert new keys, overwrite every non-key column of stored keys, keep other rows.

    ``batch`` must already be unique per key and validated. Only the parts of
    the table that hold its keys are read and written again.
    """
    batch = spec.conform(batch)
    return upsert_partial(wh, spec, batch, batch.columns)


def upsert_partial(wh: Warehouse, spec: TableSpec, batch: DataFrame, supplied: list[str]) -> LoadStats:
    """Update only the ``supplied`` columns of stored keys; insert new keys with NULLs elsewhere.

    A supplied NULL wins over the stored value; omitted columns keep theirs.
    """
    keys, values = list(spec.key), [c for c in spec.columns if c not in spec.key]
    shares = touched_shares(spec, batch)
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in supplied if c not in keys], F.lit(True).alias("_in_batch"))
    j = wh.table(spec, shares).withColumn("_in_table", F.lit(True)).join(b, keys, "full")
    seen = Observation(f"upsert_{uuid.uuid4().hex[:10]}")
    j = j.observe(seen, F.count_if(F.col("_in_batch") & F.col("_in_table").isNull()).alias("new"),
                  F.count_if(F.col("_in_batch") & F.col("_in_table")).alias("known"))
    merged = j.select(*keys, *[F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) if c in supplied else F.col(c)
                               for c in values])
    wh.replace_shares(spec, merged, shares)
    return LoadStats(rows_inserted=seen.get["new"], rows_updated=seen.get["known"])


def start_account_versions(wh: Warehouse, changes: DataFrame) -> LoadStats:
    """Store new account versions and end the ones they follow.

    Each row of ``changes`` is a whole version that takes effect on its own
    ``data_actual_date``, at most one per account. Stored versions of that
    account that began earlier and are in force on that day end the day before;
    a version that began on the same day is overwritten. The same changes
    applied again alter nothing.
    """
    spec = schemas.ACCOUNT
    batch = wh.stage(spec.checked(fail_on_repeated_keys(spec.conform(changes), ["account_rk"])))
    starts = batch.select("account_rk", F.col("data_actual_date").alias("starts"))
    stored = wh.table(spec).join(starts, "account_rk", "left")
    ends = (F.col("data_actual_date") < F.col("starts")) & (F.col("data_actual_end_date") >= F.col("starts"))
    same_day = F.coalesce(F.col("data_actual_date") == F.col("starts"), F.lit(False))
    counts = stored.agg(F.count_if(ends).alias("ended"), F.count_if(same_day).alias("overwritten")).first()
    kept = stored.where(~same_day).withColumn(
        "data_actual_end_date", F.when(ends, F.date_sub("starts", 1)).otherwise(F.col("data_actual_end_date")))
    n = batch.count()
    wh.replace_all(spec, kept.select(*spec.columns).unionByName(batch))
    return LoadStats(rows_read=n, rows_inserted=n - counts["overwritten"], rows_updated=counts["overwritten"] + counts["ended"])


# --- keyed feeds ----------------------------------------------------------------------------

_KEYED = {
    "ft_balance_f": (schemas.BALANCE, feed_parsers.parse_balances),
    "md_account_d": (schemas.ACCOUNT, feed_parsers.parse_accounts),
    "md_currency_d": (schemas.CURRENCY, feed_parsers.parse_currencies),
    "md_exchange_rate_d": (schemas.RATE_TABLE, feed_parsers.parse_rates),
}


def load_keyed_feed(wh: Warehouse, raw: DataFrame, table: str) -> LoadStats:
    """Load a keyed feed: keep the first row per key in table order, parse, validate, upsert.

    ``raw`` carries the table-order columns ``_file`` and ``_row``.
    """
    spec, parse = _KEYED[table]
    batch = spec.checked(parse(feed_parsers.first_rows(raw, table)))
    staged = wh.stage(spec.conform(batch))
    rows_read = raw.count()
    n_batch = staged.count()
    stats = upsert(wh, spec, staged)
    stats.rows_read, stats.rows_dropped = rows_read, rows_read - n_batch
    return stats


def load_ledger_feed(wh: Warehouse, raw: DataFrame) -> LoadStats:
    """Load the ledger feed by column name; a repeated key fails; only supplied columns update."""
    spec = schemas.LEDGER
    supplied = feed_parsers.ledger_supplied_columns(raw)
    batch = spec.checked(fail_on_repeated_keys(feed_parsers.parse_ledger(raw), spec.key))
    staged = wh.stage(batch)
    stats = upsert_partial(wh, spec, staged, supplied)
    stats.rows_read = staged.count()
    return stats


def load_posting_feed(wh: Warehouse, raw: DataFrame) -> LoadStats:
    """Replace all stored postings with the feed, every row kept; a bad row fails the load."""
    spec = schemas.POSTING
    wh.replace_all(spec, spec.checked(feed_parsers.parse_postings(raw)))
    n = wh.table(spec).count()
    return LoadStats(rows_read=n, rows_inserted=n)


def load_good_rows(wh: Warehouse, raw: DataFrame, table: str) -> LoadStats:
    """Load a damaged delivery of ``ft_posting_f`` or a keyed feed: store its good rows and set the others aside.

    Every row that breaks a rule of its table goes to the table of rejected
    rows with all the rules it breaks, which are counted in the same pass. Bad
    rows leave before repeated keys are dropped, so the first good row of a key
    is stored. Good and rejected rows become visible together.
    """
    spec = schemas.POSTING if table == "ft_posting_f" else _KEYED[table][0]
    rules = feed_parsers.row_rules(spec, table)
    broken = F.array_sort(F.filter(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in rules.items()]), lambda r: r.isNotNull()))
    tagged = raw.withColumn("_broken", broken)
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns if c not in feed_parsers.ORDER_COLUMNS]
    seen = Observation(f"rules_{uuid.uuid4().hex[:10]}")
    counted = tagged.observe(seen, F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.array_contains("_broken", rule)).alias(rule) for rule in rules])
    with wh.together():
        wh.append(schemas.REJECTED_ROWS, counted.where(F.size("_broken") > 0).select(
            F.lit(table).alias("table_name"), F.array_join(F.array(*values), ";").alias("record"), F.array_join("_broken", ",").alias("reasons")))
        good = tagged.where(F.size("_broken") == 0).drop("_broken")
        stats = load_posting_feed(wh, good) if table == "ft_posting_f" else load_keyed_feed(wh, good, table)
    counts = dict(seen.get)
    stats.rows_read = counts.pop("rows")
    stats.broken_rules = counts
    return stats


def load_branch_currencies(wh: Warehouse, raw: DataFrame) -> LoadStats:
    """Add a branch's currency versions to the currency table, by the rules of the main feed."""
    return load_keyed_feed(wh, raw, "md_currency_d")


def stored_records(wh: Warehouse, columns: dict[str, list[str]]) -> DataFrame:
    """``table_name`` and ``record`` of every stored row: its ``columns`` joined by ';', NULL as an empty field."""
    specs = {spec.name: spec for spec in schemas.ALL_TABLES if spec.layer == "ds"}
    parts = [wh.table(specs[name]).select(F.lit(name).alias("table_name"), F.array_join(
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in own]), ";").alias("record")) for name, own in columns.items()]
    return reduce(DataFrame.unionByName, parts)


def import_form_101(wh: Warehouse, raw: DataFrame) -> LoadStats:
    """Import an edited Form 101 into the keyed report copy; a repeated key fails."""
    spec = schemas.FORM_101_COPY
    batch = spec.checked(fail_on_repeated_keys(feed_parsers.parse_form_101(raw), spec.key))
    staged = wh.stage(spec.conform(batch))
    stats = upsert(wh, spec, staged)
    stats.rows_read = staged.count()
    return stats


def import_unrepeated_form_101(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Import the lines of a report whose key occurs once; returns the others, parsed, which the keyed copy can't hold."""
    spec = schemas.FORM_101_COPY
    counted = raw.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy(*spec.key)))
    import_form_101(wh, counted.where("times = 1").drop("times"))
    return feed_parsers.parse_form_101(counted.where("times > 1"))


def export_form_101(wh: Warehouse, folder: str) -> str:
    """Write every stored Form 101 period as one ';'-separated UTF-8 file with a header.

    Dates are ISO, decimals plain digits, NULL an empty field. The report is
    small (ledger accounts x months), so it is written by a single task.
    """
    report = wh.table(schemas.FORM_101)
    text = report.select(*[F.col(c).cast("string").alias(c) for c in schemas.FORM_101.columns])
    text = text.coalesce(1).sortWithinPartitions("from_date", "ledger_account", "characteristic")
    (text.write.mode("overwrite").option("header", True).option("sep", ";").option("encoding", "UTF-8")
     .option("lineSep", "\n").option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    return folder


def read_exported_form_101(spark, folder: str) -> DataFrame:
    """The exported report's data lines as text, under the header's names."""
    return (spark.read.option("header", True).option("sep", ";").option("encoding", "UTF-8")
            .option("escape", '"').option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
