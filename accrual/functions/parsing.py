"""Parsing of the text fields the wallet feeds send.

All parsers are built from Spark's own expressions, so they run inside
whole-stage code generation. They never throw on bad input: a value that does
not follow the rule becomes NULL, and the caller decides whether to drop or
report the row. Results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from accrual.functions.money import AMOUNT_TYPE

# Event times: yyyy-MM-dd HH:mm:ss, T allowed for the space, up to six fraction
# digits, and an optional zone (Z, +HH:MM or -HH:MM). No zone means UTC.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Decimal text after trimming: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN, thousands separators and
# currency codes do not match.
DECIMAL_TEXT_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Calendar days written as yyyy-MM-dd.
DAY_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def parse_event_time(col: Column | str) -> Column:
    """The instant an event_time text names, or NULL when it breaks the rule.

    Impossible dates and times (2025-02-30, 24:00:00) are NULL as well: Spark's
    cast rejects them. A timestamp column already holds instants and passes through.
    """
    c, s = F.col(col) if isinstance(col, str) else col, _text(col)
    # Once the pattern matched, a zone is present exactly when the text ends
    # in Z or its sixth-last character is the sign of a +HH:MM offset (without
    # a zone that position holds a digit or a colon). Plain string tests keep
    # this to a single regular expression per row.
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    parsed = F.when(s.rlike(EVENT_TIME_PATTERN), zoned.try_cast(TimestampType()))
    # The type is known when the query is planned, so only one branch is left in the plan.
    return F.when(F.typeof(c) == "timestamp", c.try_cast(TimestampType())).otherwise(parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def amount_text(col: Column | str) -> Column:
    """The amount without surrounding white space when it is decimal text, else NULL. Numeric columns
    go through their text form, so a double 12.5 reads as 12.5."""
    s = F.trim(_text(col), F.lit(" \t\n\r\f\v"))
    return F.when(s.rlike(DECIMAL_TEXT_PATTERN), s)


def typed_amount(text: Column, money_type=AMOUNT_TYPE) -> Column:
    """The value of ``amount_text``, or NULL when the money type can't hold it: it has more integer
    digits, or fraction digits whose loss shows in a double."""
    value = text.try_cast(money_type)
    return F.when(value.cast("double") == text.cast("double"), value)


def parse_amount(col: Column | str, money_type=AMOUNT_TYPE) -> Column:
    """Value of an amount text, NULL when it is not decimal text. A value that the money type can't
    hold is an error that names it, never a NULL or a rounded value."""
    text = amount_text(col)
    error = F.raise_error(F.concat(F.lit("value out of range: "), text)).cast(money_type)
    return F.when(text.isNotNull(), F.coalesce(typed_amount(text, money_type), error))


def valid_amount(col: Column | str) -> Column:
    return amount_text(col).isNotNull()


def parse_day(col: Column | str) -> Column:
    """The date a yyyy-MM-dd text names, or NULL. Date columns pass through."""
    s = _text(col)
    return F.when(s.rlike(DAY_PATTERN), s.try_cast(DateType()))
