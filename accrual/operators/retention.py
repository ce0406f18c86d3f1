"""How long money stays in the wallets, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def money_retention(events: DataFrame) -> DataFrame:
    """How much of the money that came in on ``in_date`` left on ``out_date``, and from how many ``wallets``.

    Positive amounts are money in, negative ones money out. Money out takes what came in first; what it
    takes beyond that comes from the next money in, which leaves on the day it comes. ``out_date`` is null
    for money that is still there.

    A user's nth unit in is thus the nth unit out. Each day with money in ends a stretch of the units in,
    each day with money out a stretch of the units out. Both kinds of ends are put on one line, where every
    gap between neighbours has one day in and one day out. That takes one row per user, day and direction,
    and no join. Events are summed by user and day before they are shuffled, so a busy wallet stays small.
    """
    amount, zero = F.col("amount"), F.lit(0)
    daily = events.groupBy("user_id", F.col("event_date").alias("date")).agg(
        F.sum(F.greatest(amount, zero)).alias("money_in"), F.sum(F.greatest(-amount, zero)).alias("money_out")
    )
    upto = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.col("date")
    no_day = F.lit(None).cast("date")
    totals = {"all_in": F.sum("money_in").over(upto), "all_out": F.sum("money_out").over(upto)}
    ends = daily.withColumns(totals).select(
        "user_id",
        F.inline(F.array(
            F.struct((F.col("money_in") > 0).alias("moved"), F.col("all_in").alias("end"),
                     day.alias("day_in"), no_day.alias("day_out")),
            F.struct((F.col("money_out") > 0).alias("moved"), F.col("all_out").alias("end"),
                     no_day.alias("day_in"), day.alias("day_out")),
        )),
    ).where("moved")
    # From the last unit to the first, so that the nearest end at or after a gap is the last one seen.
    line = Window.partitionBy("user_id").orderBy(F.desc("end"))
    seen = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    came = F.last("day_in", ignorenulls=True).over(seen)
    left = F.last("day_out", ignorenulls=True).over(seen)
    gaps = ends.select(
        "user_id", came.alias("in_date"), F.when(left.isNotNull(), F.greatest(came, left)).alias("out_date"),
        (F.col("end") - F.coalesce(F.lead("end").over(line), zero)).alias("amount"),
    ).where("in_date is not null and amount > 0")
    by_user = gaps.groupBy("user_id", "in_date", "out_date").agg(F.sum("amount").alias("amount"))
    return by_user.groupBy("in_date", "out_date").agg(F.sum("amount").alias("amount"), F.count("*").alias("wallets"))
