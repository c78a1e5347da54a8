"""Helpers that accept a Column or a column name, like Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def zero_if_null(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def prevent_inlining(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't recompute it.

    The optimizer normally inlines a column's expression wherever a filter references it.
    It never pushes such a filter below a generator, even one that yields a single row.
    """
    return F.explode_outer(F.array(column))


def sums(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def hash_bucket(num_buckets: int | Column, *columns: ColumnOrName) -> Column:
    """Hash columns to a bucket in `[0, num_buckets)`, deterministically across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
