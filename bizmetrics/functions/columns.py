"""Column expressions shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 4)
SUM_QTY = T.DecimalType(38, 3)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed(value: str | Column, is_return: str | Column = "is_return") -> Column:
    """The value of a sale line, negated on a return line (quantities are stored positive)."""
    v = col(value)
    return F.when(col(is_return), -v).otherwise(v)


def sale_only(value: str | Column, is_return: str | Column = "is_return") -> Column:
    """The value on sale lines, NULL on returns (so sums and counts skip returns)."""
    return F.when(~col(is_return), col(value))


def return_only(value: str | Column, is_return: str | Column = "is_return") -> Column:
    return F.when(col(is_return), col(value))


def money_sum(value: str | Column) -> Column:
    """Exact decimal sum, 0 over no rows, widened to decimal(38,4)."""
    return F.coalesce(F.sum(col(value)), F.lit(0)).cast(SUM_MONEY)


def qty_sum(value: str | Column) -> Column:
    return F.coalesce(F.sum(col(value)), F.lit(0)).cast(SUM_QTY)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant; sessions run in UTC (see ``session.DEFAULT_CONF``)."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def normalize_code(c: str | Column) -> Column:
    """Trim and lower-case a free-text code (Unicode-aware); empty becomes NULL."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))
