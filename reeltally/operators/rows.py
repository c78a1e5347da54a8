"""Row-level transformations. None requires a shuffle, so batch and streaming jobs share them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reeltally.functions.calendar import (
    epoch_to_date,
    epoch_to_timestamp,
    timestamp_literal,
)
from reeltally.functions.numbers import is_malformed, parse_as


def cast_columns(
    raw_df: DataFrame,
    column_map: Mapping[str, str],
    schema: StructType,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename string columns using `column_map` and cast them to their types in `schema`.

    A malformed value becomes null without affecting the rest of the row. With `strict`, it instead
    fails the job with an error naming the column and value. Columns in `keep` pass through.
    """

    def cast(source: str, data_type: DataType) -> Column:
        value = parse_as(source, data_type)
        if not strict:
            return value
        error = F.raise_error(F.concat(F.lit(f"Malformed {source}: "), F.col(source)))
        return F.when(is_malformed(source, data_type), error).otherwise(value)

    cols = [
        cast(source, schema[name].dataType).alias(name)
        for source, name in column_map.items()
    ]
    return raw_df.select(*keep, *cols)


def filter_in_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where `column` is between `low` and `high` inclusive, dropping null and NaN."""
    return df.filter(F.col(column).between(low, high))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike `dropna`, this keeps NaN."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
    )


def with_timestamp(df: DataFrame, epoch_col: str, name: str) -> DataFrame:
    """Add a timestamp column derived from an epoch-seconds column."""
    return df.withColumn(name, epoch_to_timestamp(epoch_col))


def with_date(
    df: DataFrame, epoch_col: str, name: str, timezone: str | None = None
) -> DataFrame:
    """Add a date column derived from an epoch-seconds column, in `timezone` (UTC by default)."""
    return df.withColumn(name, epoch_to_date(epoch_col, timezone))


def with_constant_timestamp(
    df: DataFrame, value: datetime, name: str = "ingested_at"
) -> DataFrame:
    """Add a constant timestamp column so that all tables and retries of a run share one value."""
    return df.withColumn(name, timestamp_literal(value))
