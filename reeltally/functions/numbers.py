"""Expressions for parsing numeric strings and rounding published metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from reeltally.functions.columns import ColumnOrName, as_column

# Numeric formats allowed in source data. Spark's casts alone also accept tabs, "4f" and "inf".
NUMBER_PATTERNS = {
    LongType(): r"\A *+[+-]?[0-9]++ *+\z",
    DoubleType(): r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z",
}

# Corrects ties that floating-point error leaves just below .5, in units of the last decimal place.
_ROUNDING_EPSILON = 1e-9


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid."""
    text = as_column(text)
    if data_type in NUMBER_PATTERNS:
        return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_malformed(text: ColumnOrName, data_type: DataType) -> Column:
    """Check whether a string is non-null but can't be parsed as `data_type`. Never returns null."""
    return as_column(text).isNotNull() & parse_as(text, data_type).isNull()


def ratio_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Compute a non-negative ratio rounded half up, or null if the denominator is zero.

    Scaling before dividing keeps ties exact and avoids the per-row decimal conversion
    overhead of Spark's `round`.
    """
    scale = float(10**decimals)
    scaled = F.try_divide(as_column(numerator) * scale, denominator)
    return F.floor(scaled + (0.5 + _ROUNDING_EPSILON)) / scale


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total` to six decimals, or null if `total` is zero."""
    return ratio_half_up(as_column(part) * 100.0, total, 6)
