"""Recommendations of unseen movies are computed within each user's partition."""

from reeltally.learning.recommendations import select_top_unseen
from tests.support import rows, count_shuffled_rows


def test_candidates_and_low_ranked_movies_are_not_shuffled(spark, settings):
    settings({"spark.sql.requireAllClusterKeysForCoPartition": "false"})
    scores = spark.range(500).selectExpr(
        "0 AS segment", "id AS movie_id", "-id AS score"
    )
    users = spark.range(300).selectExpr(
        "id AS user_id", "0 AS segment", "10L AS degree"
    )
    seen = spark.range(3_000).selectExpr(
        "id div 10 AS user_id", "id % 10 * 50 + 1 AS movie_id"
    )
    recommendations = select_top_unseen(scores, users, seen, 3)
    assert count_shuffled_rows(recommendations) <= 2 * 300
    assert rows(recommendations, "rank", "movie_id") == {
        (1, 0): 300,
        (2, 2): 300,
        (3, 3): 300,
    }
