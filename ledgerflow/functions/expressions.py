"""Column expressions: types, strict parsing, account signs and money arithmetic.

Everything here returns a ``Column`` so that it stays inside whole-stage codegen.
Validation is expressed with ``raise_error`` so that a bad value fails the job
that reads it without an extra pass over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

__all__ = [
    "ACTIVE", "PASSIVE", "ROUBLE_CODES", "MONEY", "RATE", "WIDE_MONEY",
    "DOTTED_DATE", "DASHED_DATE", "ISO_DATE",
    "fail_if", "parse_date", "exact_decimal", "parse_decimal", "money", "to_money", "to_roubles",
    "default_rate", "account_sign", "signed_movement", "in_force", "overlaps",
    "month_start", "month_end", "ledger_prefix", "report_period", "is_rouble",
    "lit_date", "code_points", "default_if_null",
]

# Account types, by code point: Cyrillic capital A (active, grows with debits)
# and Cyrillic capital Pe (passive, grows with credits).
ACTIVE = "А"
PASSIVE = "П"

# ISO numeric codes under which rouble accounts are kept.
ROUBLE_CODES = ("643", "810")

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)
WIDE_MONEY = DecimalType(38, 8)

# Date formats of the feeds.
DOTTED_DATE = "d.M.yyyy"      # 31.12.2017 or 1.2.2018
DASHED_DATE = "dd-MM-yyyy"    # 31-12-2017, posting days
ISO_DATE = "yyyy-MM-dd"       # 2017-12-31


def lit_date(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, or a job failure with ``message`` on any row where ``condition`` holds."""
    if isinstance(message, str):
        message = F.lit(message)
    return F.when(condition, F.raise_error(message)).otherwise(value)


def parse_date(text: Column, fmt: str, what: str, strict: bool = True) -> Column:
    """Parse ``text`` with ``fmt``; NULL stays NULL; a value that is not a real date fails."""
    parsed = F.try_to_date(text, fmt)
    if not strict:
        return parsed
    return fail_if(text.isNotNull() & parsed.isNull(),
                   F.concat(F.lit(f"{what}: not a {fmt} date: "), text), parsed)


def exact_decimal(text: Column, dtype: DecimalType) -> Column:
    """The decimal of a text value, or NULL when ``dtype`` can't hold it without rounding."""
    parsed = text.try_cast(dtype)
    return F.when(text.try_cast(DecimalType(38, 18)) == parsed, parsed)


def parse_decimal(text: Column, dtype: DecimalType, what: str) -> Column:
    """Exact decimal of a text value; a value that ``dtype`` can't hold without rounding fails the job."""
    parsed = exact_decimal(text, dtype)
    bad = text.isNotNull() & parsed.isNull()
    return fail_if(bad, F.concat(F.lit(f"{what}: not a {dtype.simpleString()} value: "), text), parsed)


def money(c: Column) -> Column:
    """Round to the mart's money type, half away from zero; overflow fails under ANSI."""
    return c.cast(MONEY)


to_money = money


def default_rate(rate: Column) -> Column:
    """The rate, or exactly 1 when no rate is in force (typed so that products stay exact)."""
    return F.coalesce(rate, F.lit(1).cast(RATE))


def to_roubles(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded once to 8 places; (23,8) x (14,8) is an exact (38,16) product."""
    return money(money(amount) * default_rate(rate).cast(RATE))


def default_if_null(c: Column, default) -> Column:
    """COALESCE to a typed default."""
    return F.coalesce(c, F.lit(default))


def account_sign(char_type: Column) -> Column:
    """+1 for an active account, -1 for a passive one, NULL for any other type."""
    return F.when(char_type == F.lit(ACTIVE), F.lit(1)).when(char_type == F.lit(PASSIVE), F.lit(-1))


def signed_movement(char_type: Column, debet: Column, credit: Column) -> Column:
    """Balance movement of one day: debit minus credit for active, the reverse for passive."""
    return account_sign(char_type) * (F.coalesce(debet, F.lit(0)) - F.coalesce(credit, F.lit(0)))


def in_force(day: Column, start: Column, end: Column) -> Column:
    """Validity interval test, both ends included; a NULL end is open."""
    return (start <= day) & (end.isNull() | (end >= day))


def overlaps(start: Column, end: Column, from_day: Column, to_day: Column) -> Column:
    """Whether ``[start, end]`` (NULL end open) shares a day with ``[from_day, to_day]``."""
    return (start <= to_day) & (end.isNull() | (end >= from_day))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    return F.last_day(day)


def ledger_prefix(account_number: Column) -> Column:
    """Ledger account: the first five characters of an account number."""
    return F.substring(account_number, 1, 5)


def report_period(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the month before ``report_date``, whatever day it is."""
    first_of_month = report_date.replace(day=1)
    to_date = first_of_month - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def is_rouble(currency_code: Column) -> Column:
    return currency_code.isin(*ROUBLE_CODES)


def code_points(text: Column) -> Column:
    """Unicode code points of ``text`` written ``U+XXXX`` and joined by single spaces."""
    chars = F.filter(F.split(text, "(?!^)"), lambda ch: F.length(ch) > 0)
    return F.array_join(F.transform(chars, lambda ch: F.concat(F.lit("U+"), F.hex(F.encode(ch, "utf-16be")))), " ")
