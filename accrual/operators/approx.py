"""Approximate monitoring aggregates for very large inputs.

HyperLogLog++ and Greenwald-Khanna sketches merge across partitions, so each
is one aggregation with map-side partial sketches; exact counts and sums ride
along in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL++ relative standard deviation; 1% keeps estimates well inside 5% of the truth.
DISTINCT_RSD = 0.01

# Percentile accuracy: rank error is at most 1/ACCURACY of the row count.
PERCENTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_users"),
        F.count("*").alias("events"),
    )


def approx_amount_quantiles(events: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        events.where(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("rows"),
            F.min("amount").alias("min_amount"),
            q.alias("_q"),
            F.max("amount").alias("max_amount"),
        )
        .select(
            "transaction_type",
            "rows",
            "min_amount",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "max_amount",
        )
    )


def approx_balance_distribution(history: DataFrame, threshold=100) -> DataFrame:
    balance = F.col("balance").cast("double")
    q = F.percentile_approx(balance, [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return history.groupBy("date").agg(
        F.count("*").alias("users"),
        F.sum("balance").alias("total_balance"),
        F.count_if(F.col("balance") > F.lit(threshold)).alias("above_threshold"),
        q.alias("_q"),
    ).select(
        "date",
        "users",
        "total_balance",
        "above_threshold",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )
