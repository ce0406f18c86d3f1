"""Profiles of the raw feed, as stored.

The column profile (nulls, non-null counts, schema) is one aggregation over
all columns, unpivoted afterwards, so the table is scanned once however many
columns it has. Value counts omit NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from accrual.functions.parsing import parse_event_time, utc_date, valid_amount


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: position (from 1), column_name, data_type, non_null and nulls.

    nulls counts NaN as missing in floating-point columns; non_null is plain
    not-NULL, so non_null + nulls is the row count except for NaN cells.
    """
    fields = raw.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(raw, f.name)).alias(f"n{i}"))
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"v{i}"))
    counted = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"v{i}").alias("non_null"),
                F.col(f"n{i}").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counted.select(F.inline(rows))


def profile_nulls(raw: DataFrame) -> DataFrame:
    return column_profile(raw).select("column_name", "nulls")


def profile_schema(raw: DataFrame) -> DataFrame:
    return column_profile(raw).select("position", "column_name", "data_type", "non_null")


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count("*").alias("rows"))


def value_counts(raw: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Rows per distinct value of ``column``, compared exactly; NULL forms no group unless dropna is off."""
    source = raw.where(F.col(column).isNotNull()) if dropna else raw
    return source.groupBy(column).agg(F.count("*").alias("rows"))


def head(raw: DataFrame, n: int = 5, order_by: str = "cdc_sequence_num") -> DataFrame:
    """The first n stored rows by ``order_by``, NULLs first.

    The n-th lowest value is found from that column alone, so that whole rows are read only up to it.
    """
    key = F.col(order_by)
    highest = raw.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    return raw.where(key.isNull() | (key <= F.lit(highest))).orderBy(key).limit(n)


def _event_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_date", utc_date(parse_event_time("event_time"))).where(
        F.col("event_date").isNotNull()
    )


def daily_volume(raw: DataFrame) -> DataFrame:
    """Stored rows per UTC day of a valid event_time, in day order."""
    return _event_day(raw).groupBy("event_date").agg(F.count("*").alias("rows")).orderBy("event_date")


def source_daily_volume(raw: DataFrame) -> DataFrame:
    """Stored rows and invalid amounts per non-NULL source_system and day."""
    return (
        _event_day(raw)
        .where(F.col("source_system").isNotNull())
        .groupBy("source_system", "event_date")
        .agg(F.count("*").alias("rows"), F.count_if(~valid_amount("amount")).alias("invalid_amounts"))
    )


def duplicate_records(raw: DataFrame, key: str = "cdc_sequence_num") -> DataFrame:
    """Groups of records equal in every column (NULL matching NULL) with 2+ copies.

    Copies share ``key``, so it is counted first, on its own; whole rows are
    compared only where a value repeats.
    """
    repeated = raw.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > 1)
    candidates = raw.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return candidates.groupBy(*raw.columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
