"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Code columns compare trimmed and upper-cased: 'cd', 'CW ' -> 'CD', 'CW'."""
    return F.upper(F.trim(col(c)))


def norm_code_value(v: str | None) -> str | None:
    """The same normalization for a Python parameter."""
    return None if v is None else v.strip().upper()


def key_text(c: str | Column) -> Column:
    """A key as text: decimal digits for integers, the string itself otherwise."""
    return col(c).cast("string")


def ts_literal(v: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp parameter as a ``timestamp_ntz`` literal.

    A date-only value means midnight of that date. Casting the literal, never
    the column, keeps the comparison on the bare column so it reaches the
    Parquet scan.
    """
    if isinstance(v, _dt.datetime):
        return F.lit(v).cast(T.TimestampNTZType())
    if isinstance(v, _dt.date):
        return F.lit(_dt.datetime(v.year, v.month, v.day)).cast(T.TimestampNTZType())
    return F.lit(str(v)).cast(T.TimestampNTZType())


def money(v) -> Column:
    """An exact decimal literal; a float never enters money arithmetic."""
    d = Decimal(str(v))
    scale = max(0, -d.as_tuple().exponent)
    digits = len(d.as_tuple().digits)
    precision = max(digits, scale + 1)
    return F.lit(d).cast(T.DecimalType(min(38, max(precision, 1)), scale))


def dec(c: str | Column, precision: int, scale: int = 2) -> Column:
    return col(c).cast(T.DecimalType(precision, scale))


def signed_amount(type_col: str | Column = "txn_type", amount: str | Column = "txn_amount") -> Column:
    """Net cash effect of a ledger row: +CD, -CW, and 0 for cheques and other types."""
    t = col(type_col)
    a = col(amount)
    return (
        F.when(t == "CD", a)
        .when(t == "CW", -a)
        .otherwise(F.lit(0).cast(T.DecimalType(12, 2)))
    )


def ratio(sum_col: str | Column, count_col: str | Column) -> Column:
    """A mean output as double: the exact sum over the count."""
    return col(sum_col).cast("double") / col(count_col)
