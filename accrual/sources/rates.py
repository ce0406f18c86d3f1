"""The optional daily-rate table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from accrual.config import log

RATE_COLUMNS = ("date", "rate")

# Error conditions that mean "there is no rate table", as opposed to a failure.
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_rates_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The raw rate table, or None (with a warning) when there is none to use.

    None covers an unset or missing path, an empty folder and a table without a
    ``date`` or ``rate`` column. Any other read error propagates.
    """
    if not path:
        log.warning("no rate table configured; the flat rate applies")
        return None
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as err:
        condition = err.getCondition() or ""
        if any(condition.startswith(a) for a in _ABSENT):
            log.warning("no rate table at %s (%s); the flat rate applies", path, condition)
            return None
        raise
    missing = [c for c in RATE_COLUMNS if c not in raw.columns]
    if missing:
        log.warning("rate table at %s lacks %s; the flat rate applies", path, ", ".join(missing))
        return None
    return raw
