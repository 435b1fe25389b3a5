"""Typed readers of the six bank feeds and the edited report feed.

A feed arrives as text: dates in the feed's own format, amounts and rates as
exact decimal text, blanks as NULL. ``Feeds`` parses each one into the typed
detail table that its loader stores: dates parsed, decimals exact, and for the
keyed feeds only the first row of each key in table order. Bad values fail the
job through ``raise_error`` inside the projection, so no extra pass is needed.

Table order is the order of rows in the feed's files: ``_metadata.file_path``
then ``_metadata.row_index`` (Parquet's physical row position), which Spark
keeps across file splits.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import (
    DASHED_DATE, DOTTED_DATE, ISO_DATE, MONEY, RATE, DecimalType, exact_decimal, fail_if, parse_date, parse_decimal,
)
from ledgerflow.operators.dedup import first_row_per_key
from ledgerflow.operators.sizing import broadcast_if_small, task_count
from ledgerflow import schemas

ORDER_COLUMNS = ("_file", "_row")

FEED_TABLES = ("ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d",
               "md_exchange_rate_d", "md_ledger_account_s", "f101_edit_feed")


def read_feed(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """One feed table as stored in ``folder``; optionally with its table-order columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def check_length(c: Column, limit: int, what: str) -> Column:
    """Fail on a value longer than ``limit`` characters (not bytes)."""
    return fail_if(F.char_length(c) > limit, f"{what}: longer than {limit} characters", c)


def check_not_null(c: Column, what: str) -> Column:
    return fail_if(c.isNull(), f"{what}: NULL in a NOT NULL column", c)


# --- typed parsers: text feed -> typed rows (table order kept when present) -------------

def _keep_order(df: DataFrame) -> list[str]:
    return [c for c in ORDER_COLUMNS if c in df.columns]


def parse_postings(raw: DataFrame) -> DataFrame:
    """Postings: dashed dates parsed strictly, amounts exact, every row kept."""
    return raw.select(
        check_not_null(parse_date(F.col("oper_date"), DASHED_DATE, "oper_date"), "oper_date").alias("oper_date"),
        check_not_null(F.col("credit_account_rk").cast("bigint"), "credit_account_rk").alias("credit_account_rk"),
        check_not_null(F.col("debet_account_rk").cast("bigint"), "debet_account_rk").alias("debet_account_rk"),
        parse_decimal(F.col("credit_amount").cast("string"), MONEY, "credit_amount").alias("credit_amount"),
        parse_decimal(F.col("debet_amount").cast("string"), MONEY, "debet_amount").alias("debet_amount"),
        *_keep_order(raw),
    )


def parse_balances(raw: DataFrame) -> DataFrame:
    return raw.select(
        check_not_null(parse_date(F.col("on_date"), DOTTED_DATE, "on_date"), "on_date").alias("on_date"),
        check_not_null(F.col("account_rk").cast("bigint"), "account_rk").alias("account_rk"),
        F.col("currency_rk").cast("bigint").alias("currency_rk"),
        parse_decimal(F.col("balance_out").cast("string"), MONEY, "balance_out").alias("balance_out"),
        *_keep_order(raw),
    )


def parse_accounts(raw: DataFrame) -> DataFrame:
    cols = [
        parse_date(F.col("data_actual_date"), ISO_DATE, "data_actual_date").alias("data_actual_date"),
        parse_date(F.col("data_actual_end_date"), ISO_DATE, "data_actual_end_date").alias("data_actual_end_date"),
        F.col("account_rk").cast("bigint").alias("account_rk"),
        F.col("account_number").cast("string").alias("account_number"),
        F.col("char_type").cast("string").alias("char_type"),
        F.col("currency_rk").cast("bigint").alias("currency_rk"),
        F.col("currency_code").cast("string").alias("currency_code"),
    ]
    return raw.select(*cols, *_keep_order(raw))


def parse_currencies(raw: DataFrame) -> DataFrame:
    df = raw.select(
        F.col("currency_rk").cast("bigint").alias("currency_rk"),
        parse_date(F.col("data_actual_date"), DOTTED_DATE, "data_actual_date").alias("data_actual_date"),
        parse_date(F.col("data_actual_end_date"), DOTTED_DATE, "data_actual_end_date").alias("data_actual_end_date"),
        F.col("currency_code").cast("string").alias("currency_code"),
        F.col("code_iso_char").cast("string").alias("code_iso_char"),
        *_keep_order(raw),
    )
    return df


def parse_rates(raw: DataFrame) -> DataFrame:
    df = raw.select(
        parse_date(F.col("data_actual_date"), DOTTED_DATE, "data_actual_date").alias("data_actual_date"),
        parse_date(F.col("data_actual_end_date"), DOTTED_DATE, "data_actual_end_date").alias("data_actual_end_date"),
        F.col("currency_rk").cast("bigint").alias("currency_rk"),
        parse_decimal(F.col("reduced_cource").cast("string"), RATE, "reduced_cource").alias("reduced_cource"),
        F.col("code_iso_num").cast("string").alias("code_iso_num"),
        *_keep_order(raw),
    )
    return df


def parse_ledger(raw: DataFrame) -> DataFrame:
    """The ledger feed bound by name onto the 28-column chart of accounts.

    Columns the feed does not supply come out as typed NULLs; ``supplied``
    lists which ones the feed had, for partial updates.
    """
    spec = schemas.LEDGER
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in spec.schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name in ("start_date", "end_date"):
            cols.append(parse_date(F.col(present[field.name]).cast("string"), ISO_DATE, field.name).alias(field.name))
        else:
            cols.append(F.col(present[field.name]).cast(field.dataType).alias(field.name))
    return raw.select(*cols, *_keep_order(raw))


def ledger_supplied_columns(raw: DataFrame) -> list[str]:
    names = {c.lower() for c in raw.columns}
    return [f.name for f in schemas.LEDGER.schema.fields if f.name in names]


def parse_form_101(raw: DataFrame) -> DataFrame:
    """An edited Form 101 file: ISO dates, exact amounts, text kept as given."""
    spec = schemas.FORM_101_COPY
    cols = []
    for field in spec.schema.fields:
        c = F.col(field.name).cast("string")
        if field.name in ("from_date", "to_date"):
            c = parse_date(c, ISO_DATE, field.name)
        elif isinstance(field.dataType, DecimalType):
            c = parse_decimal(F.when(F.trim(c) != "", c), MONEY, field.name)
        cols.append(c.alias(field.name))
    return raw.select(*cols, *_keep_order(raw))


#: Keys of the keyed feeds: the date column's format, and None for account and currency numbers.
KEY_FORMATS = {
    "ft_balance_f": {"on_date": DOTTED_DATE, "account_rk": None},
    "md_account_d": {"data_actual_date": ISO_DATE, "account_rk": None},
    "md_currency_d": {"currency_rk": None, "data_actual_date": DOTTED_DATE},
    "md_exchange_rate_d": {"data_actual_date": DOTTED_DATE, "currency_rk": None},
}


#: Formats of the date columns of each feed.
DATE_FORMATS = {"ft_posting_f": DASHED_DATE, "ft_balance_f": DOTTED_DATE, "md_account_d": ISO_DATE, "md_currency_d": DOTTED_DATE,
                "md_exchange_rate_d": DOTTED_DATE}


def row_rules(spec: schemas.TableSpec, feed: str) -> dict[str, Column]:
    """The rules that a raw row of ``feed`` can break, as ``column:rule``, each with the test for breaking it."""
    rules = {}
    for field in spec.schema.fields:
        name, text = field.name, F.col(field.name).cast("string")
        if name in spec.key or name in spec.not_null:
            rules[f"{name}:missing"] = text.isNull()
        if name in spec.max_chars:
            rules[f"{name}:too_long"] = F.coalesce(F.char_length(text) > spec.max_chars[name], F.lit(False))
        if isinstance(field.dataType, schemas.DateType):
            rules[f"{name}:not_a_date"] = text.isNotNull() & F.try_to_date(text, DATE_FORMATS[feed]).isNull()
        if isinstance(field.dataType, DecimalType):
            rules[f"{name}:out_of_range"] = text.isNotNull() & exact_decimal(text, field.dataType).isNull()
    return rules


def first_rows(raw: DataFrame, table: str) -> DataFrame:
    """The first raw row of each key in table order.

    Only keys are parsed here, so a bad value in a later repeat is dropped with
    its row and can't fail a load.
    """
    keys = {f"_key_{c}": F.col(c).cast("bigint") if fmt is None else parse_date(F.col(c).cast("string"), fmt, c)
            for c, fmt in KEY_FORMATS[table].items()}
    return first_row_per_key(raw.withColumns(keys), list(keys)).drop(*keys)


class Feeds:
    """The typed, deduplicated feeds of one folder, as their loaders store them.

    The dimension tables (everything but the postings) are deduplicated once
    and kept cached for the life of the object, since every mart reads them
    several times; the postings are scanned where they are used so that
    filters and column pruning reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._memo: dict[str, DataFrame] = {}

    def _cached(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build().cache()
        return self._memo[name]

    def rate_calendar(self, strict: bool = True):
        """The daily rate calendar and caps of ``rates()`` (see ``operators.temporal``), cached."""
        from ledgerflow.operators.temporal import rate_calendar
        key = f"calendar-{strict}"
        if key not in self._memo:
            cal, caps = rate_calendar(self.rates(), strict)
            cal, caps = cal.cache(), caps.cache()
            self._memo[key] = (broadcast_if_small(cal), broadcast_if_small(caps))
        return self._memo[key]

    @cached_property
    def tasks(self) -> int:
        """How many tasks share work on the postings' legs."""
        return task_count(self.raw("ft_posting_f"))

    def raw(self, name: str, with_order: bool = False) -> DataFrame:
        return read_feed(self.spark, self.folder, name, with_order)

    def postings(self) -> DataFrame:
        return parse_postings(self.raw("ft_posting_f"))

    def balances(self) -> DataFrame:
        return self._cached("balances", lambda: schemas.BALANCE.checked(
            parse_balances(first_rows(self.raw("ft_balance_f", True), "ft_balance_f"))))

    def accounts(self) -> DataFrame:
        return self._cached("accounts", lambda: schemas.ACCOUNT.checked(
            parse_accounts(first_rows(self.raw("md_account_d", True), "md_account_d"))))

    def currencies(self) -> DataFrame:
        return self._cached("currencies", lambda: schemas.CURRENCY.checked(
            parse_currencies(first_rows(self.raw("md_currency_d", True), "md_currency_d"))))

    def rates(self) -> DataFrame:
        return self._cached("rates", lambda: schemas.RATE_TABLE.checked(
            parse_rates(first_rows(self.raw("md_exchange_rate_d", True), "md_exchange_rate_d"))))

    def ledger(self) -> DataFrame:
        """The ledger feed has no dedup: a repeated key fails the job."""
        from ledgerflow.operators.quality import fail_on_repeated_keys
        return self._cached("ledger", lambda: schemas.LEDGER.checked(
            fail_on_repeated_keys(parse_ledger(self.raw("md_ledger_account_s")), schemas.LEDGER.key)))

    def edited_form_101(self) -> DataFrame:
        from ledgerflow.operators.quality import fail_on_repeated_keys
        return schemas.FORM_101_COPY.checked(
            fail_on_repeated_keys(parse_form_101(self.raw("f101_edit_feed")), schemas.FORM_101_COPY.key))
