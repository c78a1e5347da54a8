"""Column profiling and duplicate analysis for Bronze ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reeltally.functions.columns import sums, zero_if_null
from reeltally.operators.joins import union_by_name
from reeltally.plans.layers import valid_ratings


def numeric_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Profile each numeric column: null, NaN and exact distinct counts, range and mode.

    All statistics come from one frequency table, so the input is scanned and shuffled once.
    Integers are grouped as longs, because large ids would collide when cast to double.
    """

    def to_value_struct(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        integral, real = (
            (F.col(name), F.lit(None)) if is_integral else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            integral.cast("long").alias("whole"),
            real.cast("double").alias("real"),
        )

    frequencies = (
        df.select(F.inline(F.array(*map(to_value_struct, names))))
        .groupBy("column_name", "whole", "real")
        .agg(F.count("*").alias("rows"))
    )
    # Ensure every column has an output row even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(names))).alias("column_name")
    )

    value = F.coalesce(F.col("whole").cast("double"), "real")
    non_nan_value = F.when(~F.isnan(value), value)

    def frequency_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows"))

    mode_sort_key = F.when(
        non_nan_value.isNotNull(), F.struct(-F.col("rows"), "whole", "real")
    )
    return (
        union_by_name(frequencies, placeholders)
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(frequency_if(value.isNull()))).alias("null_count"),
            zero_if_null(F.sum(frequency_if(F.isnan(value)))).alias("nan_count"),
            F.count("rows").alias("distinct_count"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
            F.min_by(non_nan_value, mode_sort_key).alias("top_value"),
            zero_if_null(F.max(frequency_if(non_nan_value.isNotNull()))).alias(
                "top_count"
            ),
        )
    )


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """Count resent rows, conflicting rows and re-ratings for each movie with duplicates."""
    timestamp_counts = (
        valid_ratings(ratings, "user_id", "movie_id")
        .groupBy("movie_id", "user_id", "rating_ts")
        .agg(F.count("*").alias("rows"), F.count_distinct("rating").alias("events"))
    )
    movie_counts = timestamp_counts.groupBy("movie_id").agg(
        *sums(["rows", "events"]),
        F.count("*").alias("moments"),
        F.count_distinct("user_id").alias("raters"),
    )
    return movie_counts.filter(F.col("rows") > F.col("raters")).select(
        "movie_id",
        F.col("rows").alias("ratings_count"),
        "raters",
        (F.col("rows") - F.col("events")).alias("resent_rows"),
        (F.col("events") - F.col("moments")).alias("conflicting_rows"),
        (F.col("moments") - F.col("raters")).alias("rerating_rows"),
    )
