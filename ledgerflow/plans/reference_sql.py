"""Reference SQL (DuckDB dialect) that states what some jobs return, for tests.

Each query is the shared prelude of typed, deduplicated feeds followed by the
common table expressions it needs and its final SELECT. The SQL runs over
views named like the feed tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_BALANCES = ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte"]

# query name -> SQL fragments after the prelude, in order
COMPOSITION = {
    "account_turnover": ["account_turnover_cte", "select:turnover"],
    "seed_opening_balance": ["seed_opening_balance_cte", "select:seed"],
    "account_balance_range": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                              "select:balance_range"],
    "form_101": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                 "form_101_january_2018"],
    "posting_leg_totals": ["posting_controls"],
    "counterparty_pairs": ["counterparty_pairs"],
    "account_activity_span": ["account_activity_span"],
    "orphan_postings": ["orphan_postings"],
    "unbalanced_postings": ["unbalanced_postings"],
    "duplicate_postings": ["duplicate_postings"],
    "top_accounts_by_turnover": ["account_turnover_cte", "top_accounts_by_turnover"],
    "accounts_in_force_on": ["accounts_in_force_on"],
    "account_validity_gaps": ["account_validity_gaps"],
    "account_turnover_as_coded": ["account_turnover_as_coded_cte", "select:turnover"],
    "account_balance_range_as_coded": ["account_turnover_as_coded_cte", "seed_opening_balance_cte",
                                       "account_balance_range_cte", "select:balance_range"],
    "form_101_as_coded": ["account_turnover_as_coded_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                          "form_101_as_coded_january_2018"],
    "form_101_every_month": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                             "form_101_every_month"],
    "rate_on_day": ["rate_on_day"],
    "rate_coverage_gaps": ["rate_coverage_gaps"],
    "negative_balance_days": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                              "negative_balance_days"],
    "account_monthly_summary": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                                "account_monthly_summary"],
    "posting_legs_in_roubles": ["posting_legs_in_roubles"],
    "busiest_accounts": ["busiest_accounts"],
    "posting_amount_percentiles": ["posting_amount_percentiles"],
    "unknown_char_type_accounts": ["account_checks"],
    "accounts_without_opening_balance": ["accounts_without_opening_balance"],
    "postings_outside_validity": ["postings_outside_validity"],
    "overlapping_account_versions": ["overlapping_account_versions"],
    "turnover_by_currency_month": ["account_turnover_cte", "version_reports"],
    "ledger_monthly_turnover": ["account_turnover_cte", "ledger_monthly_turnover"],
    "daily_ledger_balances": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                              "balance_version_cte", "daily_ledger_balances"],
    "currency_position_daily": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                                "balance_version_cte", "currency_position_daily"],
    "fx_revaluation_difference": ["account_turnover_cte", "seed_opening_balance_cte", "account_balance_range_cte",
                                  "balance_version_cte", "fx_revaluation_difference"],
    "account_balance_day": _BALANCES + ["where:balance_range:on_date = DATE '2018-06-15'"],
    "account_balance_day_by_day": _BALANCES + ["where:balance_range:on_date <= DATE '2018-01-31'"],
    "warehouse_run": _BALANCES + ["form_101_every_month"],
    "month_close_run": _BALANCES + ["form_101_january_2018"],
    "stream_account_turnover": ["account_turnover_cte", "select:turnover"],
    "stream_account_balance": _BALANCES + ["select:balance_range"],
    "load_posting_feed": ["select:posting"],
    "stream_posting_ingest": ["select:posting"],
    "load_balance_feed": ["select:balance"],
    "load_account_feed": ["select:account"],
    "load_rate_feed": ["select:rate"],
    "load_currency_feed": ["select:currency"],
    "load_ledger_feed": ["ledger_table"],
    "import_form_101": ["imported_form_101"],
    "stream_daily_posting_totals": ["stream_daily_posting_totals"],
    "stream_unknown_account_postings": ["stream_unknown_account_postings"],
    "opening_balance_exceptions": ["opening_balance_exceptions"],
    "accounts_in_force_during": ["accounts_in_force_during"],
    "dormant_accounts": ["dormant_accounts"],
    "daily_balance_equation": _BALANCES + ["balance_version_cte", "daily_balance_equation"],
}


def _fragment(name: str) -> str:
    if name.startswith("select:"):
        return f"SELECT * FROM {name.split(':', 1)[1]}"
    if name.startswith("where:"):
        table, condition = name.split(":", 2)[1:]
        return f"SELECT * FROM {table} WHERE {condition}"
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(query: str) -> str:
    """The complete reference SQL of ``query``."""
    parts = [_fragment("typed_feeds")] + [_fragment(p) for p in COMPOSITION[query]]
    return "\n".join(parts)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in COMPOSITION}
