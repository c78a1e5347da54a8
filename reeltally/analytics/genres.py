"""Rating metrics by catalogue attribute: genre and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import month_start
from reeltally.functions.columns import sums, zero_if_null
from reeltally.functions.numbers import ratio_half_up
from reeltally.functions.ratings import rounded_mean
from reeltally.functions.text import parse_genres, release_year
from reeltally.operators.joins import lookup_join, salted_lookup_join
from reeltally.operators.partitions import spread
from reeltally.operators.ranking import top_per_group
from reeltally.operators.rows import drop_null_rows
from reeltally.operators.totals import rating_totals, with_mean
from reeltally.plans.layers import dated_ratings, valid_ratings
from reeltally.storage.scratch import materialize


def explode_genres(catalog: DataFrame) -> DataFrame:
    """Explode a deduplicated catalogue into one row per movie and `genre`."""
    return catalog.select(
        "movie_id", "title", F.explode(parse_genres("genres")).alias("genre")
    )


def aggregate_monthly_genre_metrics(
    ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate rating count, distinct raters and mean rating by month and genre.

    A rating is counted once for each of its movie's genres.
    """
    ratings_with_month = dated_ratings(ratings, "movie_id").withColumn(
        "month_start", month_start("rating_date")
    )
    monthly_totals = ratings_with_month.groupBy("month_start").agg(
        F.count("*").alias("month_ratings")
    )
    movie_genres = catalog.select("movie_id", parse_genres("genres").alias("genres"))
    # Partition by month and user so distinct raters are counted without shuffling the exploded rows.
    genre_metrics = (
        spread(
            salted_lookup_join(ratings_with_month, movie_genres, "movie_id"),
            "month_start",
            "user_id",
        )
        .withColumn("genre", F.explode_outer("genres"))
        .groupBy("month_start", "genre")
        .agg(
            F.count("*").alias("ratings_count"),
            F.count_distinct("user_id").alias("raters"),
            rounded_mean(F.sum("rating"), F.count("*")).alias("avg_rating"),
        )
    )
    share = F.col("ratings_count") / F.col("month_ratings")
    return lookup_join(genre_metrics, monthly_totals, "month_start").select(
        *genre_metrics.columns, share.alias("month_share")
    )


def rank_top_movies_by_genre(
    ratings: DataFrame, catalog: DataFrame, top: int = 10, prior_weight: int = 25
) -> DataFrame:
    """Rank the top movies in each genre by Bayesian average rating.

    The prior is equivalent to `prior_weight` additional ratings at the global mean.
    """
    totals = materialize(rating_totals(valid_ratings(ratings, "movie_id"), "movie_id"))
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("ratings_count")).scalar()
    score = ratio_half_up(
        F.col("rating_sum") + prior_weight * global_mean,
        F.col("ratings_count") + prior_weight,
        6,
    )
    scored_movies = totals.withColumn("score", score).join(
        explode_genres(catalog), "movie_id"
    )
    return top_per_group(
        scored_movies, ["genre"], [F.desc("score"), "movie_id"], top
    ).select("genre", "rank", "movie_id", "title", "ratings_count", "score")


def aggregate_by_release_year(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate movie count, rating count and mean rating by release year.

    Movies with an unknown release year are grouped into one row.
    """
    totals = rating_totals(valid_ratings(ratings, "movie_id"), "movie_id")
    yearly_totals = (
        drop_null_rows(catalog, "movie_id")
        .join(totals, "movie_id", "left")
        .groupBy(release_year("title").alias("release_year"))
        .agg(
            F.count("*").alias("movie_count"),
            F.count("ratings_count").alias("rated_movies"),
            *sums(["ratings_count", "rating_sum"]),
        )
    )
    yearly_metrics = with_mean(yearly_totals).withColumn(
        "ratings_count", zero_if_null("ratings_count")
    )
    return yearly_metrics.drop("rating_sum")
