"""The interest rule and the ledger.

A history row earns when its balance is strictly above the threshold and the
user's previous history row (not the previous calendar day) was not an outflow
day. First rows and same-day outflows never block. It earns balance x rate for
that exact date, or the default rate; interest is never rounded and never
flows back into the balance. The ledger is the bag union of the clean events
(amount as interest_amount) and the payouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import DEFAULT_POLICY, InterestPolicy
from accrual.functions.money import AMOUNT_TYPE, money_product
from accrual.functions.predicates import is_outflow
from accrual.operators.balances import running_balances
from accrual.operators.rates import attach_rates

LEDGER_COLUMNS = ("user_id", "date", "interest_amount")
PAYOUT_COLUMNS = ("user_id", "date", "balance", "rate", "rate_is_default", "interest_amount")


def flag_eligibility(days: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds above_threshold and eligible to balance days (see balances.balance_days).

    NULL and NaN balances are never above the threshold.
    """
    bal = F.col("balance")
    usable = bal.isNotNull() & ~F.isnan(bal.cast("double"))
    above = F.coalesce(usable & (bal > F.lit(policy.threshold)), F.lit(False))
    eligible = above & ~F.coalesce(F.col("prev_outflow"), F.lit(False))
    return days.withColumn("above_threshold", above).withColumn("eligible", eligible)


def payouts(
    days: DataFrame,
    rates: DataFrame | None,
    policy: InterestPolicy = DEFAULT_POLICY,
    rate_rows: int | None = None,
) -> DataFrame:
    """One row per paying history row: balance, rate, rate_is_default, interest_amount."""
    eligible = flag_eligibility(days, policy).where("eligible").select("user_id", "date", "balance")
    rated = attach_rates(eligible, rates, policy.default_rate, rate_rows)
    return rated.select(
        "user_id",
        "date",
        "balance",
        "rate",
        "rate_is_default",
        money_product(F.col("balance"), F.col("rate")).alias("interest_amount"),
    )


def with_interest(
    days: DataFrame,
    rates: DataFrame | None,
    policy: InterestPolicy = DEFAULT_POLICY,
    rate_rows: int | None = None,
) -> DataFrame:
    """Balance days with ``interest``: the day's payout, 0 when it does not pay.

    The payout is a column of the same rows rather than a join back to them,
    so the frame keeps the per-user partitioning of the balance window.
    """
    rated = attach_rates(flag_eligibility(days, policy), rates, policy.default_rate, rate_rows)
    paid = money_product(F.col("balance"), F.col("rate"))
    return rated.withColumn("interest", F.when(F.col("eligible"), paid).otherwise(F.lit(0).cast(AMOUNT_TYPE)))


def event_entries(events: DataFrame) -> DataFrame:
    """Clean events in ledger shape: event_date as date, amount as interest_amount."""
    return events.select(
        "user_id",
        F.col("event_date").alias("date"),
        F.col("amount").cast(AMOUNT_TYPE).alias("interest_amount"),
    )


def ledger(events: DataFrame, paid: DataFrame, typed: bool = False) -> DataFrame:
    """Bag union of event entries and payouts; repeated rows stay.

    typed adds entry_type ('event' or 'interest') so principal and interest can
    be told apart. The union is narrow: no shuffle beyond what the payouts need.
    """
    ev = event_entries(events)
    pay = paid.select("user_id", "date", F.col("interest_amount").cast(AMOUNT_TYPE).alias("interest_amount"))
    if typed:
        ev = ev.withColumn("entry_type", F.lit("event"))
        pay = pay.withColumn("entry_type", F.lit("interest"))
    return ev.unionByName(pay)


def history_days(history: DataFrame, events: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Balance days for a history supplied from outside (one not built from ``events``).

    ``history`` is (user_id, date, balance); identical repeated rows count once
    and two different balances for one user and date make the query fail.
    Outflow days come from ``events``. The history rows and the outflow events
    are unioned and aggregated once by (user_id, date), which deduplicates,
    checks conflicts and attaches the outflow flag in the same shuffle; the
    window that follows repartitions by user only.
    """
    hist = history.select(
        "user_id",
        F.col("date").cast("date").alias("date"),
        F.col("balance"),
        F.lit(True).alias("_is_history"),
        F.lit(False).alias("_outflow"),
    )
    outflows = events.where(is_outflow("transaction_type", policy.outflow_types)).select(
        "user_id",
        F.col("event_date").cast("date").alias("date"),
        F.lit(None).cast(hist.schema["balance"].dataType).alias("balance"),
        F.lit(False).alias("_is_history"),
        F.lit(True).alias("_outflow"),
    )
    grouped = (
        hist.unionByName(outflows)
        .groupBy("user_id", "date")
        .agg(
            F.count_if("_is_history").alias("_rows"),
            F.count("balance").alias("_filled"),
            F.min("balance").alias("_low"),
            F.max("balance").alias("_high"),
            F.bool_or("_outflow").alias("has_outflow"),
        )
        .where(F.col("_rows") > 0)
    )
    conflict = ((F.col("_filled") > 0) & (F.col("_filled") < F.col("_rows"))) | (F.col("_low") != F.col("_high"))
    message = F.format_string("history has different balances for user %s on %s", F.col("user_id"), F.col("date").cast("string"))
    checked = grouped.select(
        "user_id",
        "date",
        F.when(conflict, F.raise_error(message)).otherwise(F.col("_low")).alias("balance"),
        "has_outflow",
    )
    days = checked.withColumn("net_change", F.lit(None).cast(AMOUNT_TYPE))
    return _with_previous_outflow(days)


def _with_previous_outflow(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("date")
    return days.withColumn("prev_outflow", F.lag("has_outflow").over(w))


__all__ = [
    "LEDGER_COLUMNS",
    "PAYOUT_COLUMNS",
    "flag_eligibility",
    "payouts",
    "with_interest",
    "event_entries",
    "ledger",
    "history_days",
    "running_balances",
]
