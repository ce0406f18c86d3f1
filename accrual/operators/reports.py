"""Reports over clean events, balance days, payouts and the ledger.

Each is one or two aggregations. Per-user reports run on balance days, which
are already partitioned by user after the balance window, so Spark adds no
further exchange for them. Top-k reports use a scalar subquery for the total
and ORDER BY ... LIMIT, which Spark runs as a per-partition top-k merged in one
small task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import OUTFLOW_TYPES
from accrual.functions.money import AMOUNT_TYPE, money_product
from accrual.functions.parsing import parse_event_time
from accrual.functions.predicates import is_outflow



def _zero():
    return F.lit(0).cast(AMOUNT_TYPE)


def _ranked(top: DataFrame, *order) -> DataFrame:
    # ``top`` already holds at most k rows, so one unpartitioned window is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def busiest_wallets(events: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most clean rows; share of all clean rows; ties by smaller user_id."""
    counts = events.groupBy("user_id").agg(F.count("*").alias("events"))
    # The total is summed from the per-user counts, so the subquery shares
    # their exchange instead of scanning the events again.
    total = counts.select(F.sum("events")).scalar()
    order = (F.col("events").desc(), F.col("user_id").asc())
    top = counts.orderBy(*order).limit(k)
    return _ranked(top, *order).select(
        F.col("rank").cast("int"), "user_id", "events", (F.col("events") / total).alias("share")
    )


def top_interest_earners(paid: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest interest total; ties by smaller user_id."""
    per_user = paid.groupBy("user_id").agg(
        F.sum("interest_amount").alias("total_interest"), F.count("*").alias("payouts")
    )
    order = (F.col("total_interest").desc(), F.col("user_id").asc())
    top = per_user.orderBy(*order).limit(k)
    return _ranked(top, *order).select(F.col("rank").cast("int"), "user_id", "total_interest", "payouts")


def monthly_user_interest(paid: DataFrame) -> DataFrame:
    """Per user and calendar month with a payout: payouts, interest, mean paid balance."""
    return paid.groupBy("user_id", F.trunc("date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("payouts"),
        F.sum("interest_amount").alias("interest"),
        F.avg("balance").alias("avg_balance"),
    )


def _ledger_figures() -> dict:
    return {
        "event_rows": F.coalesce(F.sum("events"), F.lit(0)),
        "event_amount": F.coalesce(F.sum("net_change"), _zero()),
        "payout_rows": F.count_if("eligible"),
        "interest_paid": F.coalesce(F.sum("interest"), _zero()),
    }


def ledger_totals(rated_days: DataFrame) -> DataFrame:
    """One row: ledger rows and total, split into event (principal) and interest rows.

    ``rated_days`` is accrual.operators.interest.with_interest over balance
    days. They hold each day's event count and sum, so events are read once.
    """
    sums = rated_days.agg(*[c.alias(n) for n, c in _ledger_figures().items()])
    return sums.select(
        (F.col("event_rows") + F.col("payout_rows")).alias("ledger_rows"),
        (F.col("event_amount") + F.col("interest_paid")).alias("ledger_total"),
        "event_rows",
        F.col("event_amount").alias("principal_total"),
        "payout_rows",
        F.col("interest_paid").alias("interest_total"),
    )


def daily_ledger_totals(rated_days: DataFrame) -> DataFrame:
    """Per ledger date: event rows and amount, payout rows and interest; 0 for an empty side.

    ``rated_days`` as for ledger_totals.
    """
    return rated_days.groupBy("date").agg(*[c.alias(n) for n, c in _ledger_figures().items()])


def interest_withheld(rated_days: DataFrame) -> DataFrame:
    """Per user and month: interest not paid because the previous history row had an outflow.

    ``rated_days`` is accrual.operators.interest.with_interest over balance
    days. Counts rows above the threshold that the outflow rule blocked and the
    balance x rate they would have earned.
    """
    blocked = rated_days.where(F.col("above_threshold") & F.coalesce(F.col("prev_outflow"), F.lit(False)))
    return blocked.groupBy("user_id", F.trunc("date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("blocked_days"),
        F.sum(money_product(F.col("balance"), F.col("rate"))).alias("interest_withheld"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each named table: one count per table, unioned."""
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def eligibility_report(flagged: DataFrame) -> DataFrame:
    """Every history row with the conditions that decide whether it earns."""
    return flagged.select(
        "user_id", "date", "balance", "has_outflow", "prev_outflow", "above_threshold", "eligible"
    )


def wallet_daily_statement(rated_days: DataFrame) -> DataFrame:
    """Per user and active day: opening, net, closing balance, events, outflow flag, interest.

    ``rated_days`` is accrual.operators.interest.with_interest over balance days.
    """
    return rated_days.select(
        "user_id",
        "date",
        "opening_balance",
        "net_change",
        F.col("balance").alias("closing_balance"),
        "events",
        "has_outflow",
        "interest",
    )


def wallet_activity_summary(rated_days: DataFrame) -> DataFrame:
    """Per user: active span, counts, final balance and interest earned.

    The balance days are already partitioned by user, so this aggregation
    needs no further shuffle.
    """
    return rated_days.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("active_days"),
        F.sum("events").alias("events"),
        F.sum("outflow_events").alias("outflow_events"),
        F.sum("net_change").alias("final_balance"),
        F.sum("interest").alias("interest_total"),
    )


def unsigned_outflows_by_source(events: DataFrame, outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """Per sending system: outflows, how many arrive positive or zero, positive share."""
    outflows = events.where(is_outflow("transaction_type", outflow_types) & F.col("source_system").isNotNull())
    return (
        outflows.groupBy("source_system")
        .agg(
            F.count("*").alias("outflows"),
            F.count_if(F.col("amount") > 0).alias("positive"),
            F.count_if(F.col("amount") == 0).alias("zero"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("outflows"))
    )


def _instant(value) -> F.Column:
    if isinstance(value, datetime):
        return F.lit(value)
    return parse_event_time(F.lit(value))


def late_arrivals(events_with_landing: DataFrame, cutoff="2025-05-20 00:00:00") -> DataFrame:
    """Users with events that landed at/after ``cutoff`` but happened before it.

    ``events_with_landing`` is clean events plus ``ingested_at``. The cutoff is
    an instant: text by the event_time rule (UTC when no zone) or an aware datetime.
    """
    at = _instant(cutoff)
    late = events_with_landing.where((F.col("ingested_at") >= at) & (F.col("event_time") < at))
    return late.groupBy("user_id").agg(
        F.min("event_date").alias("first_affected_date"), F.count("*").alias("late_events")
    )


def wallet_state_as_of(events: DataFrame, as_of="2025-05-31", outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """Each user's carried state at the end of ``as_of``: last active day, balance, outflow that day.

    One hash aggregation by user with map-side combine: the balance is the sum
    of amounts up to the day, and the last day had an outflow if it is also the
    last day with one.
    """
    day = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    outflow_day = F.when(is_outflow("transaction_type", outflow_types), F.col("event_date"))
    return (
        events.where(F.col("event_date") <= day)
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_date"),
            F.sum("amount").alias("balance"),
            F.max(outflow_day).alias("_last_outflow"),
        )
        .select(
            "user_id",
            "last_date",
            "balance",
            F.col("last_date").eqNullSafe(F.col("_last_outflow")).alias("last_day_outflow"),
        )
    )
