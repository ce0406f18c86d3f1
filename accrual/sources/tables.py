"""Date-partitioned Parquet tables: whole-table replace, single-day replace, read back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, path: str, partition_by: str | None = "date", rebalance: bool = False) -> None:
    """Replace everything at ``path`` with ``df``.

    rebalance asks AQE to gather each partition value's rows into a few evenly
    sized tasks before writing, so a frame distributed by another key (user,
    after a window) does not write one small file per task and partition
    value; AQE splits a value with many rows across tasks.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_day(df: DataFrame, path: str, day: date) -> None:
    """Replace the partition of one ``date``, also by no rows; other partitions stay."""
    df.drop("date").write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Latest contents of a stored table, columns in ``schema`` order when given.

    A schema lets an empty partitioned table be read, and keeps the partition
    column in its declared place instead of last.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df
