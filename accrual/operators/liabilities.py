"""What all wallets together are owed at the end of each calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.config import DEFAULT_POLICY


def daily_liabilities(days: DataFrame, threshold=DEFAULT_POLICY.threshold) -> DataFrame:
    """Per calendar date from the first to the last balance day: ``wallets`` known by then, the sum ``owed`` on
    balances above 0, the sum ``overdrawn`` of those below 0, and how many are above ``threshold``.

    ``days`` are balance days (see balances.balance_days). An idle wallet keeps its last balance, but is not
    repeated for each idle day: a balance day changes the four figures by what the new balance adds and the
    one before it takes away. The changes are summed by date, which leaves one row per date, and then
    along the calendar.
    """
    new, old, zero = F.col("balance"), F.col("opening_balance"), F.lit(0)
    first = F.col("previous").isNull()
    changes = days.withColumn("previous", F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))).groupBy("date").agg(
        F.count_if(first).alias("wallets"),
        F.sum(F.greatest(new, zero) - F.greatest(old, zero)).alias("owed"),
        F.sum(F.least(new, zero) - F.least(old, zero)).alias("overdrawn"),
        F.sum((new > F.lit(threshold)).cast("long") - (old > F.lit(threshold)).cast("long")).alias("above_threshold"),
    )
    # One row per date, so a single task sums them.
    calendar = changes.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "date", "left").select(
        "date", *[F.sum(F.coalesce(c, zero)).over(upto).alias(c) for c in ("wallets", "owed", "overdrawn", "above_threshold")]
    )
