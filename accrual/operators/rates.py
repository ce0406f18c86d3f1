"""Cleaning and applying daily interest rates.

The rate table has at most one row per calendar day, so it is small however
large the wallets grow; callers still pass its row count to ``attach_rates``,
which broadcasts it only below a limit and otherwise lets Spark shuffle-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.money import AMOUNT_TYPE
from accrual.functions.parsing import amount_text, parse_amount, parse_day, typed_amount

# Largest rate table broadcast to every task (rows of one date and one decimal).
BROADCAST_RATE_ROWS = 1_000_000

RATE_REASONS = ("bad_date", "bad_rate", "conflict")


def clean_rates(raw: DataFrame) -> DataFrame:
    """(date, rate, conflicting): one row per valid date.

    Rows with an invalid or NULL date or rate are dropped. Equal values however
    written (0.00046, 4.6E-4) collapse; ``conflicting`` marks a date that has
    two different values, whose ``rate`` must not be used.
    """
    parsed = raw.select(parse_day("date").alias("_day"), parse_amount("rate", AMOUNT_TYPE).alias("_rate")).where(
        F.col("_day").isNotNull() & F.col("_rate").isNotNull()
    )
    return parsed.groupBy(F.col("_day").alias("date")).agg(
        F.min("_rate").alias("rate"),
        (F.min("_rate") != F.max("_rate")).alias("conflicting"),
    )


def rate_problems(raw: DataFrame) -> DataFrame:
    """Raw rate rows that cannot be used as they are, with the first reason that applies.

    Rates that no run could compute with, such as 1e25, are compared as doubles instead of stopping the report.
    """
    text = amount_text("rate")
    value = F.when(text.isNotNull(), F.struct(text.cast("double").alias("about"), typed_amount(text).alias("exact")))
    parsed = raw.select("*", parse_day("date").alias("_day"), value.alias("_rate"))
    valid = F.col("_day").isNotNull() & F.col("_rate").isNotNull()
    usable_rate = F.when(valid, F.col("_rate"))
    by_day = Window.partitionBy("_day")
    conflict = valid & (F.min(usable_rate).over(by_day) != F.max(usable_rate).over(by_day))
    reason = (
        F.when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(F.col("_rate").isNull(), F.lit("bad_rate"))
        .when(conflict, F.lit("conflict"))
    )
    return (
        parsed.select(*raw.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def attach_rates(
    frame: DataFrame,
    rates: DataFrame | None,
    default_rate,
    rate_rows: int | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Adds ``rate`` (that exact date's rate, else ``default_rate``) and ``rate_is_default``.

    A date without a rate takes the default, never the last known rate.
    ``rates`` is (date, rate) with unique dates; it is broadcast when
    ``rate_rows`` is known to be at most BROADCAST_RATE_ROWS.
    """
    default = F.lit(default_rate).cast(AMOUNT_TYPE)
    if rates is None:
        return frame.withColumn("rate", default).withColumn("rate_is_default", F.lit(True))
    side = rates.select(F.col("date").alias("_rate_date"), F.col("rate").cast(AMOUNT_TYPE).alias("_rate"))
    if rate_rows is not None and rate_rows <= BROADCAST_RATE_ROWS:
        side = F.broadcast(side)
    joined = frame.join(side, frame[date_col] == side["_rate_date"], "left")
    return joined.select(
        *[frame[c] for c in frame.columns],
        F.coalesce(F.col("_rate"), default).alias("rate"),
        F.col("_rate").isNull().alias("rate_is_default"),
    )


def rate_calendar(period: DataFrame, rates: DataFrame | None, default_rate, rate_rows: int | None = None) -> DataFrame:
    """(date, rate, rate_is_default) for every calendar day of ``period``.

    ``period`` is a one-row frame with ``first_day`` and ``last_day``; the days
    between are generated in one task, one row per day, so its size is the
    length of the period, not of the data.
    """
    days = period.select(F.explode(F.sequence("first_day", "last_day")).alias("date"))
    return attach_rates(days, rates, default_rate, rate_rows)
