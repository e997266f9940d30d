"""Strict and lenient casts with fixed semantics regardless of the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance are held as exact decimals with three places.
DECIMAL = "decimal(18,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str, name: str = "value") -> Column:
    """Cast to int; a non-NULL value that does not convert fails the job."""
    c = _col(c)
    converted = c.try_cast("int")
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {name} to int: "), c.cast("string"))).cast("int"),
    ).otherwise(converted)


def lenient_int(c: Column | str) -> Column:
    """Cast numeric text to int, rounding half up ('1.0' gives 1, '2.5' gives 3); other text gives NULL."""
    as_decimal = _col(c).try_cast("decimal(38,6)")
    return F.round(as_decimal, 0).try_cast("int")


def to_decimal(c: Column | str) -> Column:
    """Cast a number to decimal(18,3), rounding half up."""
    return _col(c).cast(DECIMAL)
