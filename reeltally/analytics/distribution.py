"""Rating distribution statistics per movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.plans.layers import valid_ratings

QUARTILES = {"lower_quartile": 1, "median_rating": 2, "upper_quartile": 3}


def compute_rating_distribution(
    ratings: DataFrame, low: float = 2.0, high: float = 4.0
) -> DataFrame:
    """Compute each movie's exact quartiles, mode, and shares of ratings <= `low` and >= `high`.

    The statistics are derived from a per-movie histogram to avoid sorting individual ratings.
    """
    rating, count = F.col("rating"), F.col("count")
    cumulative_window = Window.partitionBy("movie_id").orderBy(rating)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quartile(q: int) -> Column:
        return F.min(F.when(4 * F.col("at_or_below") >= q * F.col("total"), rating))

    def share(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)) / F.sum(count)

    return (
        valid_ratings(ratings, "movie_id")
        .groupBy("movie_id", rating)
        .count()
        .withColumn("at_or_below", F.sum(count).over(cumulative_window))
        .withColumn("total", F.sum(count).over(full_window))
        .groupBy("movie_id")
        .agg(
            F.sum(count).alias("ratings_count"),
            *(quartile(q).alias(name) for name, q in QUARTILES.items()),
            F.min_by(rating, F.struct(-count, rating)).alias("mode_rating"),
            share(rating <= low).alias("low_share"),
            share(rating >= high).alias("high_share"),
        )
    )
