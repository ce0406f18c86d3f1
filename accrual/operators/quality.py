"""Validation counts over validated records (see accrual.operators.ingest.validate_records)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.operators.ingest import REASONS


def quality_metrics(validated: DataFrame) -> DataFrame:
    """Seven (metric, rows) rows: read, valid, rejected and one per reason, zeros included.

    A single global aggregation with per-partition partial counts; a record
    with two reasons counts under both.
    """
    rejected = F.size("reasons") > 0
    counts = [
        F.count("*").alias("rows_read"),
        F.count_if(~rejected).alias("rows_valid"),
        F.count_if(rejected).alias("rows_rejected"),
    ] + [F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS]
    names = ["rows_read", "rows_valid", "rows_rejected", *REASONS]
    totals = validated.agg(*counts)
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("rows")) for n in names])
    return totals.select(F.inline(pairs))
