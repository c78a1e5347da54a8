"""Test sketches and iterative algorithms against exact results."""

import numpy as np
import pytest

from reeltally.analytics import jobs as analytics
from reeltally.analytics.sketches import find_heavy_hitters
from tests.support import ReferenceDatabase


def test_approx_distinct_raters_are_within_tolerance(spark, data_dir):
    database = ReferenceDatabase(
        data_dir, result=analytics.approx_distinct_raters(spark, data_dir)
    )
    exact = database.rows("""SELECT movie_id, grain,
                  CASE grain WHEN 'month' THEN month_start
                             WHEN 'year' THEN date_trunc('year', rating_date)::DATE END,
                  count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM dated_ratings)
           WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimated = database.rows("FROM result ORDER BY ALL")
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    database = ReferenceDatabase(
        data_dir, result=analytics.approx_delay_quantiles(spark, data_dir)
    )
    delays = database.rows("""SELECT date_trunc('month', ingested_at)::DATE,
                  list(floor(epoch(ingested_at)) - rating_ts)
           FROM timed_ratings WHERE rated_at IS NOT NULL GROUP BY 1 ORDER BY 1""")
    estimates = database.rows("FROM result ORDER BY 1")
    for (month, values), (month_start, count, *quantiles) in zip(
        delays, estimates, strict=True
    ):
        assert (month_start, count) == (month, len(values))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert np.mean(np.array(values) < value) <= probability + 0.002
            assert np.mean(np.array(values) <= value) >= probability - 0.002


def test_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    database = ReferenceDatabase(
        data_dir, result=analytics.approx_heavy_movies(spark, data_dir)
    )
    assert not database.rows("""SELECT * FROM result FULL JOIN (
               SELECT month_start, movie_id, count(*) AS n,
                      sum(count(*)) OVER (PARTITION BY month_start) AS total
               FROM dated_ratings GROUP BY 1, 2
           ) USING (month_start, movie_id)
           WHERE CASE WHEN count_estimate IS NULL THEN n >= 0.005 * total
                      ELSE n IS NULL OR n < 0.004 * total OR month_ratings <> total
                           OR abs(count_estimate - n) > 0.001 * total END""")


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    # Of 200,000 ratings, three movies get 1%, 0.5% and 0.3%; all others get one rating each.
    hot_keys = "WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 15 THEN -2 WHEN id % 1000 < 18 THEN -3"
    ratings = spark.range(200_000, numPartitions=4).selectExpr(
        f"CASE {hot_keys} ELSE id END AS movie_id", "4D AS rating", "id AS rating_ts"
    )
    estimates = {
        row.movie_id: row.count_estimate
        for row in find_heavy_hitters(ratings).collect()
    }
    assert estimates == pytest.approx({-1: 2_000, -2: 1_000}, abs=200)


def test_audience_overlap_has_no_false_positives_and_high_recall(spark, data_dir):
    database = ReferenceDatabase(
        data_dir, result=analytics.approx_audience_overlap(spark, data_dir)
    )
    expected = database.rows(
        """SELECT movie_id, other_movie_id, similarity FROM audience_overlaps
           WHERE movie_id < other_movie_id AND least(raters, other_raters) >= 10
             AND similarity >= 0.5"""
    )
    actual = database.rows("FROM result")
    assert len(set(actual) & set(expected)) == len(actual) >= 0.95 * len(expected)


def build_rating_matrices(data_dir):
    """Return sorted movie IDs and movie-by-user matrices of rating counts and sums."""
    cells = ReferenceDatabase(data_dir).rows(
        """SELECT movie_id, dense_rank() OVER (ORDER BY movie_id) - 1,
                  dense_rank() OVER (ORDER BY user_id) - 1, count(*), sum(rating)
           FROM valid_ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL
           GROUP BY movie_id, user_id"""
    )
    movie_ids = sorted({cell[0] for cell in cells})
    counts, sums = np.zeros((2, len(movie_ids), len({cell[2] for cell in cells})))
    for _, movie_idx, user_idx, count, total in cells:
        counts[movie_idx, user_idx], sums[movie_idx, user_idx] = count, total
    return movie_ids, counts, sums


def test_walk_rank_matches_stationary_distribution(spark, data_dir):
    movie_ids, counts, _ = build_rating_matrices(data_dir)
    rated = counts > 0
    transition_matrix = (rated / rated.sum(axis=1, keepdims=True)) @ (
        rated / rated.sum(axis=0)
    ).T
    distribution = teleport = np.ones(len(movie_ids)) / len(movie_ids)
    for _ in range(200):
        distribution = 0.85 * distribution @ transition_matrix + 0.15 * teleport
    ranks = analytics.movie_walk_rank(spark, data_dir).orderBy("movie_id").collect()
    assert [(row.movie_id, row.raters) for row in ranks] == list(
        zip(movie_ids, rated.sum(axis=1))
    )
    assert [row.centrality for row in ranks] == pytest.approx(distribution, rel=1e-7)
