"""Data quality issues in the movie catalog, with the number of ratings they affect.

Ratings are aggregated per movie before joining the catalog to avoid skew from popular movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import zero_if_null
from reeltally.functions.text import title_key
from reeltally.operators.joins import lookup_join
from reeltally.operators.rows import drop_null_rows
from reeltally.plans.layers import movie_catalog, valid_ratings
from reeltally.storage.scratch import materialize


def key_conflicts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report duplicate movie ids, the version kept, and the extra rows a raw join would produce."""
    duplicates = (
        drop_null_rows(movies, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct(F.struct("title", "genres")).alias("versions"),
        )
        .filter(F.col("source_rows") > 1)
        .join(movie_catalog(movies), "movie_id")
    )
    ratings_count = zero_if_null("ratings_count")
    return duplicates.join(_ratings_per_movie(ratings), "movie_id", "left").select(
        "movie_id",
        "source_rows",
        "versions",
        F.col("title").alias("kept_title"),
        F.col("genres").alias("kept_genres"),
        ratings_count.alias("valid_ratings"),
        (ratings_count * (F.col("source_rows") - 1)).alias("surplus_rows"),
    )


def coverage_gaps(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find rated movies that are not in the catalog ('orphan') or 'untitled', and 'unrated' ones."""
    rating_counts = (
        valid_ratings(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("ratings_count"),
            F.count_distinct("user_id").alias("raters"),
        )
    )
    title_counts = (
        drop_null_rows(movies, "movie_id")
        .groupBy("movie_id")
        .agg(F.count("title").alias("titles"))
    )
    problem = (
        F.when(F.col("ratings_count").isNull(), "unrated")
        .when(F.col("titles").isNull(), "orphan")
        .when(F.col("titles") == 0, "untitled")
    )
    return (
        rating_counts.join(title_counts, "movie_id", "full")
        .select("movie_id", problem.alias("problem"), "ratings_count", "raters")
        .filter(F.col("problem").isNotNull())
        .fillna(0, ["ratings_count", "raters"])
    )


def snapshot_diff(old_movies: DataFrame, new_movies: DataFrame) -> DataFrame:
    """Return the movies added, removed or changed between two catalog snapshots.

    CSV doesn't distinguish empty strings from nulls, so they are treated as equal.
    """

    def prepare_snapshot(movies: DataFrame, label: str) -> DataFrame:
        catalog = movie_catalog(drop_null_rows(movies, "movie_id"))
        renamed = catalog.toDF("movie_id", f"{label}_title", f"{label}_genres")
        return renamed.withColumn(f"in_{label}", F.lit(True))

    def has_changed(name: str) -> Column:
        return F.coalesce(f"old_{name}", F.lit("")) != F.coalesce(
            f"new_{name}", F.lit("")
        )

    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(has_changed("title") | has_changed("genres"), "changed")
    )
    return (
        prepare_snapshot(old_movies, "old")
        .join(prepare_snapshot(new_movies, "new"), "movie_id", "full")
        .withColumn("difference", change_type)
        .filter(F.col("difference").isNotNull())
        .select(
            "movie_id",
            "difference",
            "old_title",
            "old_genres",
            "new_title",
            "new_genres",
        )
    )


def find_duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movies that share a title with another movie id, ignoring case and whitespace."""
    titles = movie_catalog(drop_null_rows(movies, "movie_id")).select(
        "movie_id", "title", title_key("title").alias("title_key")
    )
    titles_with_counts = materialize(
        titles.join(_ratings_per_movie(ratings), "movie_id", "left").fillna(
            0, ["ratings_count"]
        )
    )
    duplicate_groups = (
        titles_with_counts.groupBy("title_key")
        .agg(
            F.min("movie_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("ratings_count").alias("group_ratings"),
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup_join(
        titles_with_counts, duplicate_groups, "title_key", "inner"
    ).select(
        "movie_id", "title", "group_id", "group_size", "ratings_count", "group_ratings"
    )


def _ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return (
        valid_ratings(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(F.count("*").alias("ratings_count"))
    )
