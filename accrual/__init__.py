"""accrual: wallet-interest analytics on Spark.

Cleans wallet change-data-capture (CDC) events, derives each user's end-of-day
balances, pays daily interest on unmoved balances above a threshold and
publishes the resulting ledger. Every step is a DataFrame transformation that
Catalyst plans; nothing is collected to the driver.

Layout:
  functions/  column expressions (parsing, predicates, money types)
  sources/    readers and writers (Parquet tables, rates, JDBC)
  operators/  DataFrame -> DataFrame transforms (ingest, balances, interest, reports)
  plans/      end-to-end jobs and the named queries over a data folder
  streaming/  Structured Streaming versions of ingest and running aggregates
"""

from accrual.config import InterestPolicy, DEFAULT_POLICY

__all__ = ["InterestPolicy", "DEFAULT_POLICY"]
