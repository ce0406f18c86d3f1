"""What each nightly run paid on the records it had, against what it should have paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import DEFAULT_POLICY, InterestPolicy
from accrual.functions.parsing import utc_date
from accrual.functions.predicates import is_outflow
from accrual.operators.balances import running_balances
from accrual.operators.interest import payouts

#: Time of day at which the nightly run reads its input, in microseconds after midnight UTC.
RUN_AT = (23 * 60 + 59) * 60 * 1_000_000
_DAY = 24 * 60 * 60 * 1_000_000


def first_run(landed: Column | str) -> Column:
    """Date of the first nightly run that sees a record landed at this time."""
    return utc_date(F.timestamp_micros(F.unix_micros(landed) + F.lit(_DAY - 1 - RUN_AT)))


def _seen_days(moves: DataFrame) -> DataFrame:
    """Balance days as each day's own run saw them: balance and prev_outflow.

    An event counts from the later of its own day and its first run on. In that order the balance that a
    run saw is a running sum. The history row before the run's day is the greatest event day so far, and had
    an outflow if it is also the greatest day of one. So one window per user stands for all runs.
    """
    late, outflow = F.col("date") < F.col("counts_from"), F.col("outflow_events") > 0
    runs = moves.groupBy("user_id", "counts_from").agg(
        F.sum("net_change").alias("net_change"),
        F.bool_or(~late).alias("active"),
        F.max("date").alias("last_day"),
        F.max(F.when(outflow, F.col("date"))).alias("last_outflow"),
        F.max(F.when(late, F.col("date"))).alias("late_day"),
        F.max(F.when(late & outflow, F.col("date"))).alias("late_outflow"),
    )
    order = Window.partitionBy("user_id").orderBy("counts_from")
    upto, before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(Window.unboundedPreceding, -1)
    return runs.select(
        "user_id",
        F.col("counts_from").alias("date"),
        "active",
        F.sum("net_change").over(upto).alias("balance"),
        F.greatest(F.max("last_day").over(before), "late_day").alias("previous"),
        F.greatest(F.max("last_outflow").over(before), "late_outflow").alias("previous_outflow"),
    ).where("active").withColumn("prev_outflow", F.coalesce(F.col("previous") == F.col("previous_outflow"), F.lit(False)))


def nightly_accuracy(
    events: DataFrame, rates: DataFrame | None, policy: InterestPolicy = DEFAULT_POLICY, rate_rows: int | None = None
) -> DataFrame:
    """Per event date: clean events, those its run saw, interest paid and due, and users to correct.

    ``events`` are clean events with ``ingested_at``. The run of a day pays on the records landed by then;
    due is what all records give for that day. A user needs a correction if only one of both pays, or both do
    on different balances. Events are aggregated once by user, day and first run; both views follow from that.
    """
    moves = events.groupBy(
        "user_id", F.col("event_date").alias("date"), F.greatest("event_date", first_run("ingested_at")).alias("counts_from")
    ).agg(
        F.sum("amount").alias("net_change"), F.count("*").alias("events"),
        F.count_if(is_outflow("transaction_type", policy.outflow_types)).alias("outflow_events"),
    )
    final = moves.groupBy("user_id", "date").agg(
        F.sum("net_change").alias("net_change"), (F.sum("outflow_events") > 0).alias("has_outflow"),
    )

    def paid(days: DataFrame, seen: bool) -> DataFrame:
        rows = payouts(days, rates, policy, rate_rows)
        return rows.select("user_id", "date", "balance", "interest_amount", F.lit(seen).alias("seen"))

    def of(seen: bool, column: str) -> Column:
        return F.max(F.when(F.col("seen") == seen, F.col(column)))

    # A user has at most one payout of each kind on a date.
    compared = paid(_seen_days(moves), True).union(paid(running_balances(final), False)).groupBy("user_id", "date").agg(
        of(True, "balance").alias("seen_balance"), of(False, "balance").alias("final_balance"),
        of(True, "interest_amount").alias("paid"), of(False, "interest_amount").alias("due"),
    )
    interest = compared.groupBy("date").agg(
        F.sum("paid").alias("interest_paid"), F.sum("due").alias("interest_due"),
        F.count_if(~F.col("seen_balance").eqNullSafe(F.col("final_balance"))).alias("users_to_correct"),
    )
    counted = moves.groupBy("date").agg(
        F.sum("events").alias("events"), F.sum(F.when(F.col("counts_from") == F.col("date"), F.col("events")).otherwise(0)).alias("events_seen")
    )
    zero = F.lit(0)
    return counted.join(interest, "date", "left").select(
        F.col("date").alias("event_date"), "events", "events_seen", F.coalesce("interest_paid", zero).alias("interest_paid"),
        F.coalesce("interest_due", zero).alias("interest_due"), F.coalesce("users_to_correct", zero).cast("long").alias("users_to_correct"),
    )
