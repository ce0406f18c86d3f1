"""One business day processed from the carried state of the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.config import DEFAULT_POLICY, InterestPolicy
from accrual.functions.money import AMOUNT_TYPE, money_product
from accrual.operators.balances import daily_activity
from accrual.operators.rates import attach_rates


def prior_state(history: DataFrame, day=None) -> DataFrame:
    """Each user's last history row dated before ``day`` (None: of all rows): last_date, balance, last_day_outflow.

    ``history`` is the stored history (user_id, date, balance, has_outflow). A
    filter on the partition column prunes later days; max_by aggregates with
    map-side combine.
    """
    last = F.max_by(F.struct("date", "balance", "has_outflow"), "date")
    earlier = history if day is None else history.where(F.col("date") < F.lit(day).cast("date"))
    return (
        earlier.groupBy("user_id")
        .agg(last.alias("_last"))
        .select(
            "user_id",
            F.col("_last.date").alias("last_date"),
            F.col("_last.balance").alias("balance"),
            F.col("_last.has_outflow").alias("last_day_outflow"),
        )
    )


def day_balances(
    day_events: DataFrame,
    prior: DataFrame,
    rates: DataFrame | None,
    policy: InterestPolicy = DEFAULT_POLICY,
    rate_rows: int | None = None,
) -> DataFrame:
    """Balances and interest for the users active on one day.

    ``day_events`` are clean events of that day only. balance is the prior
    balance (0 without one) plus the day's net change; interest_amount is
    balance x rate when the balance is above the threshold and the prior row
    was not an outflow day, else NULL. Also returns has_outflow, the state the
    next day carries.
    """
    daily = daily_activity(day_events, policy.outflow_types)
    p = prior.select(
        "user_id",
        F.col("balance").cast(AMOUNT_TYPE).alias("_prior"),
        F.col("last_day_outflow").alias("_blocked"),
    )
    joined = daily.join(p, "user_id", "left").select(
        "user_id",
        "date",
        (F.coalesce(F.col("_prior"), F.lit(0).cast(AMOUNT_TYPE)) + F.col("net_change")).cast(AMOUNT_TYPE).alias("balance"),
        F.coalesce(F.col("_blocked"), F.lit(False)).alias("_blocked"),
        "has_outflow",
    )
    rated = attach_rates(joined, rates, policy.default_rate, rate_rows)
    pays = (F.col("balance") > F.lit(policy.threshold)) & ~F.col("_blocked")
    return rated.select(
        "user_id",
        "date",
        "balance",
        F.when(pays, money_product(F.col("balance"), F.col("rate"))).alias("interest_amount"),
        "has_outflow",
    )
