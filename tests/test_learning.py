"""Evaluate the models on held-out data against independently computed baselines."""

from datetime import date

import numpy as np
import pytest

from reeltally.functions.calendar import WEEK
from reeltally.learning.forecast import forecast_activity
from reeltally.learning.suspicion import score_raters
from reeltally.plans.layers import dated_ratings
from reeltally.sources.tables import read_table
from tests.support import epoch, make_df, rating, rows

TRAIN_TEST_SPLIT_SQL = """WITH rated AS (FROM dated_ratings WHERE user_id NOT NULL),
                training AS (FROM rated WHERE rating_date < '2024-10-01'),
                later AS (FROM rated WHERE rating_date >= '2024-10-01')"""


def test_forecast_trains_on_full_history(spark, output):
    def make_rating_bursts(start, movies):
        week_starts = [epoch(start) + week * WEEK for week in range(4)]
        return [
            rating(movie=movie, at=ts) for movie in movies for ts in week_starts
        ] * 10

    def forecast(ratings):
        result = forecast_activity(
            make_df(spark, "ratings", ratings), date(2024, 12, 2), output
        )
        return {row.forecast_count for row in result.filter("movie_id = 0").collect()}

    # Three years earlier, every burst matching that of movie 0 was followed by zero ratings.
    recent = make_rating_bursts("2024-11-04", [0])
    old = make_rating_bursts("2021-11-08", range(1, 4))
    assert (forecast(recent), forecast(recent + old)) == ({10}, {0})


def test_flags_injected_bots_and_review_bombers_with_few_false_positives(
    spark, sample_dir
):
    # These accounts and their behaviour are synthetic.
    noon = epoch("2024-05-05 12:00")
    high_velocity = [
        rating(-1, movie, 1 + movie % 8 / 2, noon + movie) for movie in range(400)
    ]
    constant_value = [
        rating(-2, movie, 3.0, noon + 86_400 * movie) for movie in range(150)
    ]
    duplicates = [rating(-3, 1, 4.0, noon)] * 500
    review_bomb = [rating(user, 2, 0.5, noon) for user in range(-60, -10)]
    injected = make_df(
        spark, "ratings", high_velocity + constant_value + duplicates + review_bomb
    )
    scores = score_raters(
        read_table(spark, sample_dir, "ratings").union(injected)
    ).collect()
    assert {row.user_id: row.reason for row in scores if row.user_id < 0} == {
        -1: "speed",
        -2: "sameness",
        -3: None,
        **dict.fromkeys(range(-60, -10), "raid"),
    }
    assert (
        np.mean([row.is_suspicious for row in scores if row.ratings_count >= 10]) < 0.01
    )
