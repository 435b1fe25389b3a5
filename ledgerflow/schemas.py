"""Table specs: the typed schema, key, NOT NULL columns and character limits of every table.

Parquet tables cannot enforce keys or NOT NULL, so every write path checks the
spec first (``TableSpec.checked`` / ``operators.quality``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    #: Whether the days of a month share files, as suits marts, which are computed account by account.
    by_month: bool = False
    #: Parts that a keyed table is stored in, by hash of its key; a merge rewrites only those it touches.
    shares: int = 1
    #: Columns that decide the part, if not the whole key.
    share_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def checked(self, df: DataFrame) -> DataFrame:
        """``df`` with every NOT NULL and length rule turned into a lazy job failure."""
        out = []
        for c in df.columns:
            col = F.col(c)
            if c in self.not_null or c in self.key:
                col = F.when(col.isNull(), F.raise_error(F.lit(f"{self.name}.{c}: NULL in a NOT NULL column"))).otherwise(col)
            if c in self.max_chars:
                limit = self.max_chars[c]
                col = F.when(F.char_length(F.col(c)) > limit, F.raise_error(
                    F.lit(f"{self.name}.{c}: longer than {limit} characters"))).otherwise(col)
            out.append(col.alias(c))
        return df.select(*out)

    def conform(self, df: DataFrame) -> DataFrame:
        """Columns of ``df`` in table order and types; absent ones as typed NULLs."""
        have = set(df.columns)
        return df.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in self.schema.fields])

    def share(self) -> Column:
        """The part of the table that a row belongs to."""
        return F.pmod(F.xxhash64(*(self.share_by or self.key)), F.lit(self.shares)).cast("int")


FORM_101_MEASURES = tuple(f"{m}_{k}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                          for k in ("rub", "val", "total"))

BALANCE = TableSpec(
    "ft_balance_f", "ds",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("currency_rk", LongType()), ("balance_out", MONEY)),
    key=("on_date", "account_rk"), shares=16)

POSTING = TableSpec(
    "ft_posting_f", "ds",
    _struct(("oper_date", DateType()), ("credit_account_rk", LongType()), ("debet_account_rk", LongType()),
            ("credit_amount", MONEY), ("debet_amount", MONEY)),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"), partition_by="oper_date")

ACCOUNT = TableSpec(
    "md_account_d", "ds",
    _struct(("data_actual_date", DateType()), ("data_actual_end_date", DateType()), ("account_rk", LongType()),
            ("account_number", StringType()), ("char_type", StringType()), ("currency_rk", LongType()),
            ("currency_code", StringType())),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
              "currency_rk", "currency_code"),
    max_chars={"account_number": 20, "char_type": 1, "currency_code": 3}, shares=16)

CURRENCY = TableSpec(
    "md_currency_d", "ds",
    _struct(("currency_rk", LongType()), ("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
            ("currency_code", StringType()), ("code_iso_char", StringType())),
    key=("currency_rk", "data_actual_date"),
    max_chars={"currency_code": 25, "code_iso_char": 3})

RATE_TABLE = TableSpec(
    "md_exchange_rate_d", "ds",
    _struct(("data_actual_date", DateType()), ("data_actual_end_date", DateType()), ("currency_rk", LongType()),
            ("reduced_cource", RATE), ("code_iso_num", StringType())),
    key=("data_actual_date", "currency_rk"),
    max_chars={"code_iso_num": 3})

LEDGER = TableSpec(
    "md_ledger_account_s", "ds",
    _struct(("chapter", StringType()), ("chapter_name", StringType()), ("section_number", IntegerType()),
            ("section_name", StringType()), ("subsection_name", StringType()), ("ledger1_account", IntegerType()),
            ("ledger1_account_name", StringType()), ("ledger_account", IntegerType()),
            ("ledger_account_name", StringType()), ("characteristic", StringType()),
            ("is_resident", IntegerType()), ("is_reserve", IntegerType()), ("is_reserved", IntegerType()),
            ("is_loan", IntegerType()), ("is_reserved_assets", IntegerType()), ("is_overdue", IntegerType()),
            ("is_interest", IntegerType()), ("pair_account", StringType()), ("start_date", DateType()),
            ("end_date", DateType()), ("is_rub_only", IntegerType()), ("min_term", StringType()),
            ("min_term_measure", StringType()), ("max_term", StringType()), ("max_term_measure", StringType()),
            ("ledger_acc_full_name_translit", StringType()), ("is_revaluation", StringType()),
            ("is_correct", StringType())),
    key=("ledger_account", "start_date"),
    max_chars={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
               "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1, "pair_account": 5,
               "min_term": 1, "min_term_measure": 1, "max_term": 1, "max_term_measure": 1,
               "ledger_acc_full_name_translit": 1, "is_revaluation": 1, "is_correct": 1})

TURNOVER = TableSpec(
    "dm_account_turnover_f", "dm",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("credit_amount", MONEY),
            ("credit_amount_rub", MONEY), ("debet_amount", MONEY), ("debet_amount_rub", MONEY)),
    key=("on_date", "account_rk"), partition_by="on_date", by_month=True)

BALANCE_MART = TableSpec(
    "dm_account_balance_f", "dm",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("balance_out", MONEY), ("balance_out_rub", MONEY)),
    key=("on_date", "account_rk"), partition_by="on_date", by_month=True)

_FORM_101_COLUMNS = (("from_date", DateType()), ("to_date", DateType()), ("chapter", StringType()),
                     ("ledger_account", StringType()), ("characteristic", StringType()),
                     *((m, MONEY) for m in FORM_101_MEASURES))

FORM_101 = TableSpec(
    "dm_f101_round_f", "dm", _struct(*_FORM_101_COLUMNS),
    key=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
    max_chars={"chapter": 1, "ledger_account": 5, "characteristic": 1}, partition_by="from_date")

FORM_101_COPY = TableSpec(
    "dm_f101_round_f_v2", "dm", _struct(*_FORM_101_COLUMNS),
    key=("ledger_account", "from_date", "to_date"),
    not_null=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
    max_chars={"chapter": 1, "ledger_account": 5, "characteristic": 1})

#: The report after a merge of hand edits and recomputed values, and what the merge could not settle.
FORM_101_MERGED = TableSpec("dm_f101_round_f_merged", "dm", _struct(*_FORM_101_COLUMNS), key=FORM_101.key, max_chars=FORM_101.max_chars)
FORM_101_CONFLICT = TableSpec(
    "dm_f101_merge_conflicts", "dm",
    _struct(*_FORM_101_COLUMNS[:5], ("measure", StringType()), *[(f"{v}_value", MONEY) for v in ("filed", "edited", "recomputed", "merged")]),
    key=(*FORM_101.key, "measure"))

AUDIT_LOG = TableSpec(
    "csv_to_dag", "logs",
    _struct(("execution_datetime", TimestampNTZType()), ("event_datetime", TimestampNTZType()),
            ("event_name", StringType()), ("event_status", StringType()), ("error_message", StringType()),
            ("rows_read", LongType()), ("rows_dropped", LongType()), ("rows_inserted", LongType()),
            ("rows_updated", LongType()), ("broken_rules", StringType())),
    not_null=("execution_datetime", "event_datetime", "event_name"))

POSTING_QUARANTINE = TableSpec(
    "ft_posting_quarantine", "ds",
    _struct(("oper_date", StringType()), ("credit_account_rk", LongType()), ("debet_account_rk", LongType()),
            ("credit_amount", StringType()), ("debet_amount", StringType()), ("reason", StringType())))

REJECTED_ROWS = TableSpec(
    "rejected_rows", "ds", _struct(("table_name", StringType()), ("record", StringType()), ("reasons", StringType())))

#: Postings of a ledger system that numbers them, each in its latest version; cancelled ones stay, without values.
NUMBERED_POSTING = TableSpec(
    "ft_posting_numbered", "ds",
    _struct(("posting_id", LongType()), ("change_no", LongType()), ("change_type", StringType()), ("oper_date", DateType()),
            ("credit_account_rk", LongType()), ("debet_account_rk", LongType()), ("credit_amount", MONEY), ("debet_amount", MONEY)),
    key=("posting_id",), shares=16)

CHANGE_QUARANTINE = TableSpec(
    "ft_posting_change_quarantine", "ds",
    _struct(*[(c, LongType()) for c in ("posting_id", "change_no", "credit_account_rk", "debet_account_rk")],
            *[(c, StringType()) for c in ("change_type", "recorded_on", "oper_date", "credit_amount", "debet_amount")]))

#: Balance history: one row per longest run of days with unchanged balances.
BALANCE_PERIOD = TableSpec(
    "dm_account_balance_period", "dm",
    _struct(("account_rk", LongType()), ("valid_from", DateType()), ("valid_to", DateType()), ("balance_out", MONEY), ("balance_out_rub", MONEY)),
    key=("account_rk", "valid_from"), shares=16, share_by=("account_rk",))

#: Per delivery of a feed, the number of amounts and a mergeable sketch of their distribution.
DELIVERY_SUMMARY = TableSpec(
    "delivery_summaries", "logs",
    _struct(("feed", StringType()), ("delivered_for", DateType()), ("amounts", LongType()), ("sketch", BinaryType())))

BALANCE_PROGRESS = TableSpec(
    "dm_account_balance_progress", "dm",
    _struct(("run_name", StringType()), ("completed_through", DateType()), ("recorded_at", TimestampNTZType())),
    not_null=("run_name", "completed_through"))

DETAIL_TABLES = (BALANCE, POSTING, ACCOUNT, CURRENCY, RATE_TABLE, LEDGER)
MART_TABLES = (TURNOVER, BALANCE_MART, FORM_101, FORM_101_COPY, FORM_101_MERGED, FORM_101_CONFLICT)
ALL_TABLES = (*DETAIL_TABLES, *MART_TABLES, AUDIT_LOG, POSTING_QUARANTINE, BALANCE_PROGRESS,
              REJECTED_ROWS, NUMBERED_POSTING, CHANGE_QUARANTINE, BALANCE_PERIOD, DELIVERY_SUMMARY)
