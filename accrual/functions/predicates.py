"""Row predicates of the interest rule and the feed validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from accrual.config import KNOWN_TRANSACTION_TYPES, OUTFLOW_TYPES


def is_outflow(type_col: Column | str = "transaction_type", types: Iterable[str] = OUTFLOW_TYPES) -> Column:
    """True for an exact outflow type; case and white space matter; NULL is no outflow."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.isin(*tuple(types)), F.lit(False))


def is_known_type(type_col: Column | str = "transaction_type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.isin(*KNOWN_TRANSACTION_TYPES), F.lit(False))
