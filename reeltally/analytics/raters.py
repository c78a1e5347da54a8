"""The people behind the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.calendar import month_start
from reeltally.operators.joins import salted_lookup_join
from reeltally.plans.layers import dated_ratings
from reeltally.storage.scratch import materialize


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Each user's activity, their mean, and everyone's mean for the movies they rated."""
    rated = dated_ratings(ratings, "user_id", "movie_id")
    # Once stored, the means have a known size, which can spare the ratings a shuffle.
    movie_means = materialize(
        rated.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    )
    taste = (
        salted_lookup_join(rated, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ratings_count"),
            F.count_distinct("movie_id").alias("movies_rated"),
            F.avg("rating").alias("avg_rating"),
            F.avg("movie_mean").alias("crowd_avg"),
        )
    )
    activity = (
        rated.groupBy("user_id", "rating_date")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.min("rating_date").alias("first_date"),
            F.max("rating_date").alias("last_date"),
            F.max("count").alias("busiest_day_count"),
        )
    )
    return taste.join(activity, "user_id").select(
        "user_id",
        "ratings_count",
        "movies_rated",
        *activity.columns[1:],
        "avg_rating",
        "crowd_avg",
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """How many of the users who first rated in a month rate again in each later month.

    Both windows hold one row per month, not per rating or user.
    """
    active = (
        dated_ratings(ratings, "user_id")
        .select("user_id", month_start("rating_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_raters"))
    )
    years_since = F.year("month") - F.year("cohort_month")
    # Everyone in a cohort is active in its first month, so no month has more.
    cohort_size = F.max("active_raters").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month",
        (12 * years_since + F.month("month") - F.month("cohort_month")).alias(
            "months_since"
        ),
        "active_raters",
        cohort_size.alias("cohort_size"),
        (F.col("active_raters") / cohort_size).alias("retention"),
    )
