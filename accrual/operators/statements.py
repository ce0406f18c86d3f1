"""A wallet's movements in time order, each with the balance right after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About how many events of one wallet a task sorts and sums at once. Busier wallets are cut into time ranges.
RANGE_EVENTS = 200_000

# Most wallets that count as busy, since their list is broadcast.
BUSY_WALLETS = 100_000

STATEMENT_COLUMNS = (
    "user_id", "line", "event_time", "account_id", "transaction_type", "amount", "cdc_sequence_num", "balance",
)


def wallet_spans(events: DataFrame) -> DataFrame:
    """Per user: number of clean events, and the first and last time in microseconds."""
    at = F.unix_micros("event_time")
    return events.groupBy("user_id").agg(F.count("*").alias("events"), F.min(at).alias("first"), F.max(at).alias("last"))


def busy_wallets(spans: DataFrame, range_events: int = RANGE_EVENTS) -> DataFrame:
    """Wallets with too many events for one task, and the ``width`` in microseconds of the time ranges that
    hold ``range_events`` of them on average.

    A wallet also needs more than one in ``BUSY_WALLETS`` of all events, so there are fewer of them than that.
    """
    total = spans.agg(F.sum("events")).first()[0] or 0
    least = max(range_events, total // BUSY_WALLETS)
    width = F.ceil((F.col("last") - F.col("first") + 1) * range_events / F.col("events"))
    return spans.where(F.col("events") > least).select("user_id", "first", width.cast("long").alias("width"))


def transaction_statement(events: DataFrame, busy: DataFrame) -> DataFrame:
    """One row per clean event with its ``line`` (from 1 for each user) and the ``balance`` after it.

    Events are ordered by time, then by sequence number; rows sharing both are copies of each other. The
    balance is the exact sum of all amounts up to the line.

    Lines and sums are prefix sums in two levels. The events of a busy wallet (see busy_wallets) fall into
    time ranges. The count and sum of each range give the line and balance at which the next one starts,
    and a window adds up the events within a range. Any other wallet is one range. The window reuses the
    partitioning of the join with the ranges' starts, so each event is shuffled once.
    """
    part = F.floor((F.unix_micros("event_time") - F.col("first")) / F.col("width"))
    ranged = events.join(F.broadcast(busy), "user_id", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    totals = (
        ranged.where(F.col("width").isNotNull()).groupBy("user_id", "part")
        .agg(F.count("*").alias("events"), F.sum("amount").alias("net"))
    )
    earlier = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "user_id", "part", F.sum("events").over(earlier).alias("lines_before"), F.sum("net").over(earlier).alias("balance_before")
    )
    within = Window.partitionBy("user_id", "part").orderBy("event_time", "cdc_sequence_num")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(starts.hint("merge"), ["user_id", "part"], "left")
        .withColumn("line", F.row_number().over(within) + F.coalesce("lines_before", F.lit(0)))
        .withColumn("balance", F.sum("amount").over(upto) + F.coalesce("balance_before", F.lit(0)))
        .select(*STATEMENT_COLUMNS)
    )
