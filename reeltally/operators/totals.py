"""Mergeable rating aggregates: the count, sum, minimum and maximum of a group.

Partial totals can be merged exactly, but rounded means can't. Every rollup, merge and streaming
update therefore works on totals and computes the mean last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName
from reeltally.functions.ratings import rounded_mean

STATISTICS = ("ratings_count", "avg_rating", "min_rating", "max_rating")


def rating_totals(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate the `rating` column into totals per key, including null keys."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("ratings_count"),
        F.sum("rating").alias("rating_sum"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def per_row_totals(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Convert each rating to a totals row, for merging with stored totals in one aggregation."""
    values = [
        F.col("rating").alias(name)
        for name in ("rating_sum", "min_rating", "max_rating")
    ]
    return ratings.select(*keys, F.lit(1).cast("long").alias("ratings_count"), *values)


def merge_aggregates() -> dict[str, Column]:
    """Map each totals column to the aggregate expression that merges it."""
    return {
        "ratings_count": F.sum("ratings_count"),
        "rating_sum": F.sum("rating_sum"),
        "min_rating": F.min("min_rating"),
        "max_rating": F.max("max_rating"),
    }


def combine_totals(
    totals: DataFrame, *keys: ColumnOrName, **extra_aggregates: Column
) -> DataFrame:
    """Merge partial totals per key and compute any extra named aggregates."""
    aggregates = {**merge_aggregates(), **extra_aggregates}
    return totals.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the rounded `avg_rating` column to totals."""
    return totals.withColumn("avg_rating", rounded_mean())
