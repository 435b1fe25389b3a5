"""ledgerflow: a Spark-native bank ledger warehouse.

Loads the bank's delimited feeds into typed, keyed detail tables, derives the
daily account turnover and balance marts in exact decimals, rolls them up into
the monthly trial balance (Form 101) and exports / re-imports that report.
Every transformation is a pure DataFrame function; only ``plans.warehouse``
touches storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
