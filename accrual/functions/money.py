"""Exact money arithmetic.

Amounts and balances are decimals so that sums do not depend on the order Spark
adds them in and the threshold comparison is exact. Results leave the engine as
doubles, rounded once from the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructType

# 20 integer and 18 fractional digits: any amount written as text with up to 18
# decimals is held exactly, and sums stay exact far beyond any wallet balance.
AMOUNT_TYPE = DecimalType(38, 18)

# Spark keeps a product exact only while integer plus fractional digits fit in 38. So the balance
# gives up two integer digits, and a rate is split into its fraction and its whole part.
_BALANCE_IN_PRODUCT = DecimalType(34, 16)
_FRACTION = DecimalType(20, 18)
_WHOLE = DecimalType(12, 0)


def money_product(balance: Column, rate: Column) -> Column:
    """balance * rate as an exact decimal, widened back to the amount type.

    Exact to 17 decimals, or 9 for the whole part of a rate of 1 or more. A value that doesn't fit is
    an error.
    """
    balance, whole = balance.cast(_BALANCE_IN_PRODUCT), F.floor(rate)
    fraction = (balance * (rate - whole).cast(_FRACTION)).cast(AMOUNT_TYPE)
    return F.when(whole == 0, fraction).otherwise(
        (fraction + (balance * whole.cast(_WHOLE)).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    )


def doubles_for_output(schema: StructType) -> list[Column]:
    """Select list that turns every decimal column of ``schema`` into a double."""
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        out.append(c.cast(DoubleType()).alias(f.name) if _is_decimal(f.dataType) else c)
    return out


def _is_decimal(t: DataType) -> bool:
    return isinstance(t, DecimalType)
