"""Cleaning, validating and reshaping raw change events.

Clean events keep the eight required columns plus ``event_date``; ``amount`` is
an exact decimal (see accrual.functions.money). Every transform here is a
narrow, per-row projection or filter except where noted, so it fuses into the
scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from accrual.config import OUTFLOW_TYPES
from accrual.functions.money import AMOUNT_TYPE
from accrual.functions.parsing import amount_text, parse_event_time, typed_amount, utc_date, valid_amount
from accrual.functions.predicates import is_known_type, is_outflow
from accrual.sources.cdc import CDC_COLUMNS, RAW_COLUMNS, require_columns

CLEAN_COLUMNS = CDC_COLUMNS + ("event_date",)

# Rejection reasons, in the order they are reported.
REASONS = ("bad_event_time", "missing_user_id", "bad_amount", "bad_transaction_type")


def clean_events(raw: DataFrame, money_type=AMOUNT_TYPE, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Typed events: rows with a usable time, user and amount, one per input row.

    Replays, UPDATE/DELETE records and unknown or NULL types all stay; text
    columns are copied unchanged. Columns beyond the required ones are dropped
    unless named in ``extra_columns`` (appended after the required columns).
    An amount that ``money_type`` can't hold is an error naming its record; a
    double holds every amount.
    """
    require_columns(raw, CDC_COLUMNS + tuple(extra_columns), "change events")
    parsed = raw.where(F.col("user_id").isNotNull()).select(
        "*",
        parse_event_time("event_time").alias("_event_time"),
        amount_text("amount").alias("_amount"),
    )
    error = F.concat(
        F.lit("amount out of range in record "), F.coalesce(F.col("cdc_sequence_num").cast("string"), F.lit("?")),
        F.lit(": "), F.col("_amount"),
    )
    amount = F.coalesce(typed_amount(F.col("_amount"), money_type), F.raise_error(error).cast(money_type))
    passthrough = ["user_id", "account_id", "transaction_type", "cdc_operation", "cdc_sequence_num", "source_system"]
    values = {"event_time": F.col("_event_time"), "amount": amount}
    kept = _keep_rows(
        parsed,
        passthrough + list(extra_columns),
        values,
        F.col("_event_time").isNotNull() & F.col("_amount").isNotNull(),
    )
    return kept.select(
        "event_time",
        "user_id",
        "account_id",
        "amount",
        "transaction_type",
        "cdc_operation",
        "cdc_sequence_num",
        "source_system",
        *extra_columns,
        utc_date("event_time").alias("event_date"),
    )


def _keep_rows(df: DataFrame, passthrough: list[str], values: dict[str, Column], keep: Column) -> DataFrame:
    """Rows where ``keep`` holds, with the computed ``values`` and the ``passthrough`` columns.

    A plain filter on computed columns would be pushed below the projection
    that computes them, and Spark would then evaluate every regular expression
    and cast twice per row (once to filter, once to project). Expanding a
    zero-or-one element array instead keeps the computation in one place; the
    pass-through columns stay outside the array, so columns a caller does not
    use are still pruned from the scan.
    """
    fields = F.struct(*[c.alias(n) for n, c in values.items()])
    element_type = df.select(fields.alias("_s")).schema["_s"].dataType.simpleString()
    rows = F.when(keep, F.array(fields)).otherwise(F.array().cast(f"array<{element_type}>"))
    return df.select(*passthrough, F.inline(rows)).select(*passthrough, *values)


def rejection_reasons() -> Column:
    """Array of every reason a raw record fails validation, in report order; empty when valid."""
    checks = [
        (parse_event_time("event_time").isNull(), "bad_event_time"),
        (F.col("user_id").isNull(), "missing_user_id"),
        (~valid_amount("amount"), "bad_amount"),
        (~is_known_type("transaction_type"), "bad_transaction_type"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])).cast(
        ArrayType(StringType(), False)
    )


def validate_records(raw: DataFrame) -> DataFrame:
    """Raw records (their ten stored columns) with a ``reasons`` array."""
    require_columns(raw, RAW_COLUMNS, "change records")
    return raw.select(*RAW_COLUMNS, rejection_reasons().alias("reasons"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Records with at least one reason: their ten stored columns unchanged, plus ``reasons``."""
    require_columns(raw, RAW_COLUMNS, "change records")
    validated = raw.select("*", rejection_reasons().alias("_reasons"))
    return _keep_rows(validated, list(RAW_COLUMNS), {"reasons": F.col("_reasons")}, F.size("_reasons") > 0)


def accepted(raw: DataFrame) -> DataFrame:
    """Records without any reason, cleaned like clean_events.

    A record has no reason exactly when it is a clean event with a known
    transaction type, so the type test is added to cleaning rather than
    building the reasons array for every row.
    """
    return clean_events(raw, DoubleType()).where(is_known_type("transaction_type"))


def signed_amounts(events: DataFrame, outflow_types=OUTFLOW_TYPES) -> DataFrame:
    """Outflows made negative (minus their absolute value); other rows unchanged.

    For feeds that send withdrawals unsigned. Applying it twice changes nothing.
    """
    amount = F.when(is_outflow("transaction_type", outflow_types), -F.abs("amount")).otherwise(F.col("amount"))
    return events.withColumn("amount", amount)


def without_replays(events: DataFrame) -> DataFrame:
    """One row per cdc_sequence_num; rows sharing one are copies of one delivery.

    Shuffles on the sequence number, which spreads evenly whatever the user skew.
    """
    return events.dropDuplicates(["cdc_sequence_num"])


# Columns an UPDATE or DELETE repeats from the event it changes; together they
# identify a wallet transaction, since the feed carries no transaction id.
TRANSACTION_KEY = ("event_time", "user_id", "account_id", "transaction_type")


def apply_changes(events: DataFrame) -> DataFrame:
    """Current state of each wallet transaction after its UPDATE and DELETE records.

    Records sharing TRANSACTION_KEY are ordered by cdc_sequence_num. Each
    INSERT opens a new transaction (a replay of the same record does not);
    UPDATE and DELETE records, and records without an operation, apply to
    the transaction opened before them (records before any INSERT form one
    transaction of their own). A transaction's last record decides: a DELETE
    removes it, anything else sets its amount and attributes. Output: the
    clean columns of that last record, plus ``records`` (change records
    received, replays included) and ``first_sequence_num`` (the record that
    opened it).

    One window over each transaction key, whose groups hold a handful of
    records however active the wallet is, then one aggregation over the same
    partitioning.
    """
    by_key = Window.partitionBy(*TRANSACTION_KEY).orderBy("cdc_sequence_num")
    opens = (F.col("cdc_operation") == "INSERT") & ~F.coalesce(
        F.lag("cdc_sequence_num").over(by_key) == F.col("cdc_sequence_num"), F.lit(False)
    )
    numbered = events.withColumn(
        "_txn",
        F.sum(F.when(opens, 1).otherwise(0)).over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    latest = F.max_by(
        F.struct("amount", "cdc_operation", "cdc_sequence_num", "source_system", "event_date"),
        "cdc_sequence_num",
    )
    state = numbered.groupBy(*TRANSACTION_KEY, "_txn").agg(
        latest.alias("last"),
        F.count("*").alias("records"),
        F.min("cdc_sequence_num").alias("first_sequence_num"),
    )
    return state.where(F.coalesce(F.col("last.cdc_operation") != F.lit("DELETE"), F.lit(True))).select(
        "event_time",
        "user_id",
        "account_id",
        F.col("last.amount").alias("amount"),
        "transaction_type",
        F.col("last.cdc_operation").alias("cdc_operation"),
        F.col("last.cdc_sequence_num").alias("cdc_sequence_num"),
        F.col("last.source_system").alias("source_system"),
        F.col("last.event_date").alias("event_date"),
        "records",
        "first_sequence_num",
    )
