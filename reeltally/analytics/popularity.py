"""Movie popularity metrics based on rating volume per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import zero_if_null
from reeltally.functions.numbers import ratio_half_up
from reeltally.model import GOLD_KEY
from reeltally.operators.ranking import top_per_group
from reeltally.operators.rows import drop_null_rows
from reeltally.operators.totals import rating_totals
from reeltally.plans.layers import dated_ratings


def aggregate_movies_by_period(ratings: DataFrame, grain: str) -> DataFrame:
    """Aggregate rating totals by movie and period.

    `grain` is 'week', 'month', 'quarter' or 'year'. The period column is named `<grain>_start`.
    """
    period_start = F.trunc("rating_date", grain).alias(f"{grain}_start")
    return rating_totals(dated_ratings(ratings, "movie_id"), period_start, "movie_id")


def most_rated(gold: DataFrame, grain: str = "month", top: int = 10) -> DataFrame:
    """Rank each period's top movies by rating count, from Gold or finer-grained counts."""
    period_col = f"{grain}_start"
    period_counts = (
        drop_null_rows(gold, *GOLD_KEY)
        .groupBy(F.trunc("rating_date", grain).alias(period_col), "movie_id")
        .agg(F.sum("ratings_count").alias("ratings_count"))
    )
    return top_per_group(
        period_counts, [period_col], [F.desc("ratings_count"), "movie_id"], top
    )


def rank_movies_by_weekly_gain(ratings: DataFrame, top: int = 10) -> DataFrame:
    """Rank each week's top movies by `gain` in rating count over the previous calendar week."""
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("week_start"))
    previous_week_window = movie_window.rangeBetween(-7, -7)
    weekly_gains = (
        aggregate_movies_by_period(ratings, "week")
        .withColumn(
            "previous_count",
            zero_if_null(F.sum("ratings_count").over(previous_week_window)),
        )
        .withColumn("gain", F.col("ratings_count") - F.col("previous_count"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(
        weekly_gains, ["week_start"], [F.desc("gain"), "movie_id"], top
    )


def compute_rating_concentration(
    ratings: DataFrame, head_percent: int = 80
) -> DataFrame:
    """Compute monthly rating concentration metrics.

    These are the top movie's share of ratings, the minimum number of movies that account for
    `head_percent` percent of ratings, and the Gini coefficient.

    Movies with equal counts are interchangeable, so the window runs over a histogram of counts.
    A month with n ratings has at most sqrt(2n) distinct counts, regardless of the number of movies.
    """
    histogram = (
        aggregate_movies_by_period(ratings, "month")
        .groupBy("month_start", F.col("ratings_count").alias("level"))
        .agg(F.count("*").alias("movies"))
    )
    ratings_per_movie = F.col("level")
    movie_count = F.col("movies")
    month_window = Window.partitionBy("month_start").orderBy(F.desc("level"))
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    movies_above = zero_if_null(F.sum(movie_count).over(preceding_window))
    movies_below = F.sum(movie_count).over(full_window) - movies_above - movie_count
    ratings_above = zero_if_null(
        F.sum(ratings_per_movie * movie_count).over(preceding_window)
    )
    shortfall = (
        head_percent * F.sum(ratings_per_movie * movie_count).over(full_window)
        - 100 * ratings_above
    )
    return (
        histogram.withColumns(
            {
                "in_head": F.least(
                    movie_count,
                    F.greatest(F.ceil(shortfall / (100 * ratings_per_movie)), F.lit(0)),
                ),
                "differences": (ratings_per_movie * movie_count).cast("double")
                * (movies_below - movies_above),
            }
        )
        .groupBy("month_start")
        .agg(
            F.sum(movie_count).alias("rated_movies"),
            F.sum(ratings_per_movie * movie_count).alias("ratings_count"),
            (F.max(ratings_per_movie) / F.sum(ratings_per_movie * movie_count)).alias(
                "top_share"
            ),
            F.sum("in_head").alias("head_movies"),
            ratio_half_up(
                F.sum("differences"),
                F.sum(movie_count).cast("double")
                * F.sum(ratings_per_movie * movie_count),
                6,
            ).alias("gini"),
        )
    )
