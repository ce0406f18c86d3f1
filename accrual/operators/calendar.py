"""Calendar-day interest: every day from a user's first event carries a balance.

Under this rule idle days earn and "the previous day" means yesterday. A
user's active days split the calendar into spans [date, next active date - 1]
(the last span ends at end_date) over which the balance is constant. Within a
span only its first two days can be blocked: the first when yesterday was an
outflow day (which means yesterday was the previous active row), the second
when the span's own first day had an outflow. That turns the rule into
per-span arithmetic, so the totals never expand users x days; only the per-day
query expands, and only spans whose balance earns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import DEFAULT_POLICY, InterestPolicy
from accrual.functions.money import AMOUNT_TYPE, money_product
from accrual.operators.rates import BROADCAST_RATE_ROWS, attach_rates


def balance_spans(days: DataFrame, end_date) -> DataFrame:
    """Per user and active day up to end_date: the span of days that day's balance covers.

    ``days`` are balance days (accrual.operators.balances.balance_days) over
    all events; a day's balance only depends on earlier days, so rows after
    end_date are dropped after the window and the last span is clamped to
    end_date. end_date is a date Column (e.g. a scalar subquery) or text.
    Columns: user_id, date (span start), span_end, balance, blocked_first
    (yesterday was an outflow day), has_outflow (blocks the span's second day).
    """
    end = F.lit(end_date).cast("date") if isinstance(end_date, str) else end_date
    w = Window.partitionBy("user_id").orderBy("date")
    next_date = F.lead("date").over(w)
    prev_date = F.lag("date").over(w)
    spans = days.select(
        "user_id",
        "date",
        F.coalesce(F.date_sub(next_date, 1), end).alias("_until"),
        "balance",
        F.coalesce((prev_date == F.date_sub("date", 1)) & F.col("prev_outflow"), F.lit(False)).alias(
            "blocked_first"
        ),
        "has_outflow",
    )
    return spans.where(F.col("date") <= end).select(
        "user_id", "date", F.least("_until", end).alias("span_end"), "balance", "blocked_first", "has_outflow"
    )


def _earning_spans(spans: DataFrame, policy: InterestPolicy) -> DataFrame:
    return spans.where(F.col("balance") > F.lit(policy.threshold))


def calendar_payouts(
    spans: DataFrame,
    rates: DataFrame | None,
    policy: InterestPolicy = DEFAULT_POLICY,
    rate_rows: int | None = None,
) -> DataFrame:
    """One row per paying user and calendar day: user_id, date, balance, interest_amount."""
    earning = _earning_spans(spans, policy)
    day = F.explode(F.sequence("date", "span_end")).alias("day")
    per_day = earning.select("user_id", "date", "balance", "blocked_first", "has_outflow", day)
    blocked = ((F.col("day") == F.col("date")) & F.col("blocked_first")) | (
        (F.col("day") == F.date_add("date", 1)) & F.col("has_outflow")
    )
    paying = per_day.where(~blocked).select("user_id", F.col("day").alias("date"), "balance")
    rated = attach_rates(paying, rates, policy.default_rate, rate_rows)
    return rated.select(
        "user_id", "date", "balance", money_product(F.col("balance"), F.col("rate")).alias("interest_amount")
    )


def calendar_totals(
    spans: DataFrame,
    rate_days: DataFrame,
    policy: InterestPolicy = DEFAULT_POLICY,
    calendar_rows: int | None = None,
) -> DataFrame:
    """Per user with a payout: total calendar-day interest, without expanding spans into days.

    ``rate_days`` is the rate calendar (date, rate) covering every day of every
    span. Its running sum gives the rate total of any span in O(1); the blocked
    days' rates are subtracted. The calendar is broadcast when ``calendar_rows``
    (its number of days) is known to be at most BROADCAST_RATE_ROWS, and
    shuffle-joined otherwise. Its running sum is one ordered window over the
    calendar, whose size is the period's length, not the data's.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = rate_days.select("date", "rate", F.sum(F.col("rate").cast(AMOUNT_TYPE)).over(w).alias("cum"))
    small = calendar_rows is not None and calendar_rows <= BROADCAST_RATE_ROWS

    def side(df):
        return F.broadcast(df) if small else df

    at_start = side(cum.select(F.col("date").alias("_d0"), F.col("rate").alias("_r0"), F.col("cum").alias("_c0")))
    at_next = side(cum.select(F.col("date").alias("_d1"), F.col("rate").alias("_r1")))
    at_end = side(cum.select(F.col("date").alias("_de"), F.col("cum").alias("_ce")))
    earning = _earning_spans(spans, policy)
    joined = (
        earning.join(at_start, earning["date"] == at_start["_d0"])
        .join(at_end, F.col("span_end") == at_end["_de"])
        .join(at_next, F.date_add(earning["date"], 1) == at_next["_d1"], "left")
    )
    second_day_in_span = F.date_add("date", 1) <= F.col("span_end")
    rate_sum = (
        F.col("_ce")
        - F.col("_c0")
        + F.col("_r0").cast(AMOUNT_TYPE)
        - F.when(F.col("blocked_first"), F.col("_r0")).otherwise(F.lit(0)).cast(AMOUNT_TYPE)
        - F.when(F.col("has_outflow") & second_day_in_span, F.col("_r1")).otherwise(F.lit(0)).cast(AMOUNT_TYPE)
    )
    paying_days = (
        F.date_diff("span_end", "date") + 1
        - F.col("blocked_first").cast("int")
        - (F.col("has_outflow") & second_day_in_span).cast("int")
    )
    return joined.where(paying_days > 0).groupBy("user_id").agg(F.sum(money_product(F.col("balance"), rate_sum)).alias("interest"))
