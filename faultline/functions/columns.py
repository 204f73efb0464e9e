"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def q(name: str) -> str:
    """Backtick-quote a column name so names like ``iv(g)`` resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def double_columns(df: DataFrame) -> list[str]:
    """Names of the floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become null; everything else is kept (including -0.0)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def is_missing(c: Column) -> Column:
    """True for null, NaN and +/-infinity."""
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF))


def long_form(pairs: list[tuple[str, Column]], names: tuple[str, ...]) -> Column:
    """Array of structs, one per (name, value-struct) pair, for ``F.inline``."""
    return F.array(*[F.struct(F.lit(n).alias(names[0]), v) for n, v in pairs])
