"""Example questions in SQL over the stored tables ``wallet_history`` and ``transactions``.

``LedgerStore.create_views`` makes the tables available under these names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

EXAMPLES = {
    # Movements and payouts above 100.
    "high_value_transactions": "SELECT * FROM transactions WHERE interest_amount > 100",
    # Balances above 100 that are the same a day later.
    "stable_balances": """
        SELECT today.user_id, today.balance, today.date
        FROM wallet_history AS today
        LEFT ANTI JOIN wallet_history AS tomorrow
          ON tomorrow.user_id = today.user_id
         AND tomorrow.date = date_add(today.date, 1)
         AND tomorrow.balance <> today.balance
        WHERE today.balance > 100""",
    # A look at the ledger.
    "all_transactions": "SELECT user_id, date, interest_amount FROM transactions LIMIT 10",
}


def count_examples(spark: SparkSession) -> DataFrame:
    """Each example's name as ``query`` and the number of ``rows`` that its SQL text returns."""
    counts = [spark.sql(f"SELECT '{name}' AS query, COUNT(*) AS rows FROM ({sql})") for name, sql in EXAMPLES.items()]
    return reduce(DataFrame.union, counts)
