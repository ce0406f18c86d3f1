"""The raw change-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns every change record carries; ingestion projects to these.
CDC_COLUMNS = (
    "event_time",
    "user_id",
    "account_id",
    "amount",
    "transaction_type",
    "cdc_operation",
    "cdc_sequence_num",
    "source_system",
)

# The stored record additionally has its landing time and a free-text memo.
RAW_COLUMNS = CDC_COLUMNS + ("ingested_at", "memo")


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise ValueError naming every column of ``columns`` that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_cdc(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files under ``path`` (a file, folder or glob; any URI scheme).

    Only the schema is read here; the scan itself is lazy, so later projections
    and filters prune columns and row groups.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, CDC_COLUMNS, f"change events at {path}")
    return raw
