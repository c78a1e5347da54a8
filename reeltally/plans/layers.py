"""Lazy transformations that derive each layer from the previous one. Nothing here writes data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from reeltally.functions.calendar import is_valid_epoch
from reeltally.model import (
    BRONZE_MOVIES,
    BRONZE_RATINGS,
    GOLD,
    GOLD_KEY,
    MAX_RATING,
    MIN_RATING,
    MOVIES_HEADER,
    RATINGS_HEADER,
)
from reeltally.operators.joins import lookup_join, salted_lookup_join
from reeltally.operators.ranking import first_per_key
from reeltally.operators.rows import (
    filter_in_range,
    drop_null_rows,
    with_constant_timestamp,
    cast_columns,
    with_date,
    with_timestamp,
)
from reeltally.operators.totals import rating_totals, with_mean


def cast_ratings(
    raw: DataFrame, *, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the string columns of a ratings CSV to match the Bronze schema."""
    return cast_columns(
        raw, RATINGS_HEADER, BRONZE_RATINGS.schema, strict=strict, keep=keep
    )


def cast_movies(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Rename and cast the string columns of a movies CSV to match the Bronze schema."""
    return cast_columns(raw, MOVIES_HEADER, BRONZE_MOVIES.schema, strict=strict)


def movie_catalog(movies: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate by movie id deterministically, keeping the first row by title and genres."""
    projected = movies.select("movie_id", "title", "genres")
    return first_per_key(projected, ["movie_id"], ["title", "genres"], **aggregates)


def bronze_ratings(ratings: DataFrame, run_time: datetime) -> DataFrame:
    """Add `rated_at` and the run's ingestion time to all typed ratings, including invalid ones."""
    return with_constant_timestamp(
        with_timestamp(ratings, "rating_ts", "rated_at"), run_time
    )


def bronze_movies(
    movies: DataFrame, run_time: datetime, **aggregates: Column
) -> DataFrame:
    """Deduplicate the catalog, adding the run's ingestion time and any per-movie aggregates."""
    return with_constant_timestamp(movie_catalog(movies, **aggregates), run_time)


def valid_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to in-range ratings with no nulls in `required_cols`. Duplicates are kept."""
    return drop_null_rows(
        filter_in_range(ratings, "rating", MIN_RATING, MAX_RATING), *required_cols
    )


def with_rating_date(ratings: DataFrame, zone: str | None = None) -> DataFrame:
    """Add `rating_date` in the given time zone, which defaults to UTC."""
    return with_date(ratings, "rating_ts", "rating_date", zone)


def dated_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to `valid_ratings` with a valid epoch time, and add the UTC `rating_date`."""
    return with_rating_date(
        valid_ratings(ratings, *required_cols).filter(is_valid_epoch("rating_ts"))
    )


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add title and genres from a deduplicated catalog; unmatched and null movie ids get nulls."""
    return salted_lookup_join(
        ratings, catalog.select("movie_id", "title", "genres"), "movie_id"
    )


def with_title(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the title to aggregated rows, which have no hot keys and so need no salting."""
    return lookup_join(totals, catalog.select("movie_id", "title"), "movie_id")


def silver_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return valid ratings with timestamp, UTC date, title and genres, keeping other columns."""
    enriched = enrich_ratings(valid_ratings(ratings), catalog)
    return with_rating_date(with_timestamp(enriched, "rating_ts", "rated_at"))


def daily_totals(ratings: DataFrame, zone: str | None = None) -> DataFrame:
    """Aggregate valid ratings by date and movie, including null dates and movie ids."""
    return rating_totals(with_rating_date(valid_ratings(ratings), zone), *GOLD_KEY)


def enrich_totals(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add Gold's title and average rating columns to daily totals."""
    return with_mean(with_title(totals, catalog))


def gold_metrics(
    ratings: DataFrame, catalog: DataFrame, zone: str | None = None
) -> DataFrame:
    """Compute the Gold daily metrics from Bronze or Silver ratings.

    Titles are joined after aggregating. This keeps them out of the large shuffle and avoids join
    skew, since even a popular movie has only one row per day.
    """
    return GOLD.conform(enrich_totals(daily_totals(ratings, zone), catalog))
