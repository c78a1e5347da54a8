"""Counting raters per genre does not multiply shuffled rows by the number of genres per movie."""

from reeltally.analytics.genres import aggregate_monthly_genre_metrics
from tests.support import multiset, make_df, rating, rows, count_shuffled_rows


def test_rating_is_shuffled_once_regardless_of_genre_count(spark):
    ratings = make_df(spark, "ratings", [rating(user_id) for user_id in range(2_000)])
    monthly_metrics = aggregate_monthly_genre_metrics(
        ratings, make_df(spark, "movies", [(1, "A", "|".join("abcdef"))])
    )
    assert count_shuffled_rows(monthly_metrics) < 2 * 2_000
    assert rows(monthly_metrics, "genre", "raters") == multiset(
        *((genre, 2_000) for genre in "abcdef")
    )
