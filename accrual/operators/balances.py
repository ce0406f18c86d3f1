"""Daily activity and end-of-day balances.

The shape every balance query shares:

    clean events --(aggregate by user_id, event_date; map-side combine)--> daily rows
                 --(window by user_id ordered by date)--> running balance, previous-row flags

The aggregate collapses a user's events to one row per active day before
anything is partitioned by user, so the window never sees more rows per user
than the user has active days. A user holding a third of all events costs the
same here as any other user with the same number of active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import OUTFLOW_TYPES
from accrual.functions.predicates import is_outflow

HISTORY_COLUMNS = ("user_id", "date", "balance")


def _by_user():
    return Window.partitionBy("user_id").orderBy("date")


def daily_activity(events: DataFrame, outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """One row per user and event_date with net change, event count and outflow count.

    Needs only user_id, event_date, amount and (for the outflow count)
    transaction_type; other columns are pruned from the scan.
    """
    has_type = "transaction_type" in events.columns
    outflow = is_outflow("transaction_type", outflow_types) if has_type else F.lit(False)
    return (
        events.groupBy("user_id", F.col("event_date").cast("date").alias("date"))
        .agg(
            F.sum("amount").alias("net_change"),
            F.count("*").alias("events"),
            F.count_if(outflow).alias("outflow_events"),
        )
        .withColumn("has_outflow", F.col("outflow_events") > 0)
    )


def running_balances(daily: DataFrame) -> DataFrame:
    """Adds balance (cumulative net change from 0), opening_balance and prev_outflow.

    All three share one window specification, so Spark evaluates them in a
    single sort and window pass per user partition.
    """
    w = _by_user()
    cumulative = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum("net_change").over(cumulative)
    return daily.select(
        "*",
        balance.alias("balance"),
        F.lag("has_outflow").over(w).alias("prev_outflow"),
    ).withColumn("opening_balance", F.col("balance") - F.col("net_change"))


def balance_days(events: DataFrame, outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """Per user and active day: net_change, events, outflow_events, has_outflow,
    balance, prev_outflow and opening_balance."""
    return running_balances(daily_activity(events, outflow_types))


def wallet_history(events: DataFrame) -> DataFrame:
    """End-of-day balance per user for each day with a clean event."""
    return balance_days(events).select(*HISTORY_COLUMNS)


def account_days(events: DataFrame) -> DataFrame:
    """Per user, account and active day: net_change, events, balance, opening_balance.

    Same shape as the user history one level down: aggregate by (user_id,
    account_id, event_date) with map-side combine, then a running sum per
    account. Events without an account form their own (NULL) account.
    """
    daily = events.groupBy("user_id", "account_id", F.col("event_date").cast("date").alias("date")).agg(
        F.sum("amount").alias("net_change"), F.count("*").alias("events")
    )
    w = Window.partitionBy("user_id", "account_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("*", F.sum("net_change").over(w).alias("balance")).withColumn(
        "opening_balance", F.col("balance") - F.col("net_change")
    )


def account_balances(events: DataFrame) -> DataFrame:
    """End-of-day balance per user, account and day the account has a clean event."""
    return account_days(events).select("user_id", "account_id", "date", "balance")


def account_statement(events: DataFrame) -> DataFrame:
    """Per account and active day: opening balance, net movement, closing balance and events."""
    return account_days(events).select(
        "user_id",
        "account_id",
        "date",
        "opening_balance",
        "net_change",
        F.col("balance").alias("closing_balance"),
        "events",
    )


def stable_balances(history: DataFrame, threshold=100) -> DataFrame:
    """History rows above ``threshold`` that the user's next calendar day leaves unchanged.

    A next-day row, when it exists, is the user's next history row, so this is
    a lead() over the same user partitioning as the history itself rather than
    a self anti-join. Rows without a next-day row pass.
    """
    w = _by_user()
    nxt_date = F.lead("date").over(w)
    nxt_balance = F.lead("balance").over(w)
    changed_next_day = (nxt_date == F.date_add("date", 1)) & ~nxt_balance.eqNullSafe(F.col("balance"))
    return (
        history.select("user_id", "balance", "date", F.coalesce(changed_next_day, F.lit(False)).alias("changed"))
        .where((F.col("balance") > F.lit(threshold)) & ~F.col("changed"))
        .drop("changed")
    )


def negative_balances(history: DataFrame) -> DataFrame:
    """History rows whose end-of-day balance is below zero."""
    return history.where(F.col("balance") < 0).select(*HISTORY_COLUMNS)
