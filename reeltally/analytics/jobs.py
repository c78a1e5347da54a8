"""Analytics jobs that run against a directory of stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import (
    audiences,
    distribution,
    genres,
    popularity,
    published,
    raters,
    series,
    sketches,
)
from reeltally.model import GOLD, GOLD_KEY
from reeltally.operators.totals import per_row_totals, with_mean
from reeltally.plans.jobs import gold_daily_metrics
from reeltally.plans.layers import dated_ratings, movie_catalog, with_title
from reeltally.sources.tables import read_table
from reeltally.storage.folders import ParquetFolders


def scan_gold_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold table and read it back by path, as a downstream consumer would."""
    output = ParquetFolders.temporary(spark)
    gold_daily_metrics(spark, data_dir, output)
    return published.read_gold(spark, output.path(GOLD))


def latest_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent rows of the published Gold table."""
    return published.get_latest_rows(scan_gold_parquet(spark, data_dir))


def sql_top_daily_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the top 20 Gold rows by most recent date, then rating count, using Spark SQL."""
    published.register_gold_view(scan_gold_parquet(spark, data_dir))
    return published.query_top_daily_movies(spark)


def gold_consumer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly activity, rating change and stability per movie using only published Gold."""
    return published.build_monthly_report(scan_gold_parquet(spark, data_dir))


def most_active_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by rating count for each month."""
    ratings = dated_ratings(_read_ratings(spark, data_dir), "movie_id")
    top_movies = popularity.most_rated(per_row_totals(ratings, *GOLD_KEY))
    return with_title(top_movies, _read_catalog(spark, data_dir)).select(
        "month_start", "rank", "movie_id", "title", "ratings_count"
    )


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 movies by week-over-week gain in rating count."""
    top_movies = popularity.rank_movies_by_weekly_gain(_read_ratings(spark, data_dir))
    return with_title(top_movies, _read_catalog(spark, data_dir)).select(
        "week_start",
        "rank",
        "movie_id",
        "title",
        "ratings_count",
        "previous_count",
        "gain",
    )


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's ratings are among the most rated movies."""
    return popularity.compute_rating_concentration(_read_ratings(spark, data_dir))


def daily_avg_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each movie's daily mean rating since its previous rated day."""
    return series.compute_mean_changes(with_mean(_load_daily_totals(spark, data_dir)))


def rating_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies with stable ratings, based on the standard deviation of their daily means."""
    stability = series.compute_rating_stability(
        with_mean(_load_daily_totals(spark, data_dir))
    )
    return with_title(stability, _read_catalog(spark, data_dir)).select(
        "movie_id",
        "title",
        "rated_days",
        "ratings_count",
        "daily_stddev",
        "min_rating",
        "max_rating",
        "is_stable",
    )


def movie_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each movie's metrics by week, month, year and all time."""
    return series.period_rollup(_load_daily_totals(spark, data_dir))


def rolling_movie_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, 28-day and cumulative rating counts and means per movie."""
    return series.compute_rolling_metrics(_load_daily_totals(spark, data_dir))


def rating_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating volume, e.g. from a release or review bombing."""
    return series.detect_activity_spikes(_load_daily_totals(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in each movie's ratings over time."""
    return series.compute_rating_trends(_load_daily_totals(spark, data_dir))


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each movie's mean rating."""
    return series.detect_change_points(_load_daily_totals(spark, data_dir))


def movie_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly time series for each movie."""
    return series.forward_fill_weeks(
        popularity.aggregate_movies_by_period(_read_ratings(spark, data_dir), "week")
    )


def movie_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifecycle milestones from each movie's rating activity."""
    return series.compute_lifecycle_metrics(_load_daily_totals(spark, data_dir))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating quartiles, mode, and shares of low and high ratings."""
    return distribution.compute_rating_distribution(_read_ratings(spark, data_dir))


def genre_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating count, distinct raters and mean rating by genre and month."""
    return genres.aggregate_monthly_genre_metrics(
        _read_ratings(spark, data_dir), _read_catalog(spark, data_dir)
    )


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by Bayesian average, which smooths small-sample means."""
    return genres.rank_top_movies_by_genre(
        _read_ratings(spark, data_dir), _read_catalog(spark, data_dir)
    )


def release_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, rating count and mean rating by release year."""
    return genres.aggregate_by_release_year(
        _read_ratings(spark, data_dir), _read_catalog(spark, data_dir)
    )


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's activity and rating bias."""
    return raters.build_user_profiles(_read_ratings(spark, data_dir))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by monthly cohort."""
    return raters.compute_cohort_retention(_read_ratings(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the 10 most similar movies by audience overlap."""
    return audiences.most_similar(_read_ratings(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies with high audience overlap."""
    return audiences.same_audience_pairs(_read_ratings(spark, data_dir))


def movie_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies connected by high audience overlap, such as franchises."""
    return audiences.linked_groups(_read_ratings(spark, data_dir))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's centrality in the audience overlap graph."""
    return audiences.walk_centrality(_read_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie by month, year and all time from stored daily sketches."""
    daily_sketches = sketches.build_daily_rater_sketches(_read_ratings(spark, data_dir))
    stored_sketches = ParquetFolders.temporary(spark).overwrite(
        sketches.RATER_SKETCHES, daily_sketches
    )
    return sketches.estimate_distinct_raters(stored_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of ingestion delay."""
    return sketches.estimate_delay_quantiles(_read_ratings(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter movies without computing a count for every movie."""
    return sketches.find_heavy_hitters(_read_ratings(spark, data_dir))


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_movies_by_day(_read_ratings(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_catalog(read_table(spark, data_dir, "movies"))
