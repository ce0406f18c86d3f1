"""Loading the rate table once per run, validated before anything is written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.config import log, materialize
from accrual.operators.rates import clean_rates
from accrual.sources.rates import read_rates_optional


@dataclass(frozen=True)
class Rates:
    """Cleaned rates (date, rate decimal), one row per date, and their row count."""

    table: DataFrame
    rows: int


def load_daily_rates(spark: SparkSession, path: str | None) -> Rates | None:
    """Cleaned rates, or None when no usable rate table exists (the flat rate applies).

    Raises ValueError naming the dates that have two different rates. The
    check, the count and the names come from one small aggregation.
    """
    raw = read_rates_optional(spark, path)
    if raw is None:
        return None
    # One row per date at most: stored once per load, so that every later use (each day of a
    # backfill, each branch of a report) skips the raw table, and a later load sees a new file.
    cleaned = materialize(spark, clean_rates(raw))
    stats = cleaned.agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_set(F.when(F.col("conflicting"), F.col("date").cast("string")))).alias("conflicts"),
    ).first()
    if stats["conflicts"]:
        raise ValueError("conflicting rates for date(s): " + ", ".join(stats["conflicts"]))
    log.info("loaded %d daily rates from %s", stats["rows"], path)
    return Rates(cleaned.select("date", "rate"), int(stats["rows"]))


def rate_args(rates: Rates | None) -> tuple[DataFrame | None, int | None]:
    return (rates.table, rates.rows) if rates is not None else (None, None)
