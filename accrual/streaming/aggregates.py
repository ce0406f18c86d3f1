"""Running aggregates over the change-record stream.

The streaming aggregation keeps one state row per key in the state store (per
user, or per event day) and, in update mode, emits only the keys a batch
changed. Those rows are appended to a changelog partitioned by batch id; the
current value of a key is its row from the latest batch. No watermark is set,
so late records still update their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from accrual.operators.ingest import clean_events
from accrual.streaming.ingest import BATCH_COLUMN, replace_batch


def wallet_balances(records: DataFrame) -> DataFrame:
    """Per user: balance (exact sum), last_event_date and events (clean rows, replays included)."""
    return clean_events(records).groupBy("user_id").agg(
        F.sum("amount").alias("balance"),
        F.max("event_date").alias("last_event_date"),
        F.count("*").alias("events"),
    )


def daily_volume(records: DataFrame) -> DataFrame:
    """Per event_date: events and amount_total of clean rows."""
    return clean_events(records).groupBy("event_date").agg(
        F.count("*").alias("events"), F.sum("amount").alias("amount_total")
    )


def start_changelog(updates: DataFrame, changelog: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, changelog, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, changelog: str, key: str, schema: StructType | None = None) -> DataFrame:
    """The latest row of every key in a changelog: one aggregation by key.

    ``schema``, that of the rows, is needed where the changelog may be empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))
    log = reader.parquet(changelog)
    values = [c for c in log.columns if c not in (key, BATCH_COLUMN)]
    latest = F.max_by(F.struct(*values), BATCH_COLUMN)
    return log.groupBy(key).agg(latest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
