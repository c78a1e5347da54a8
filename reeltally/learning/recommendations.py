"""Recommend movies that are popular among users with similar preferences.

Users are embedded with the top singular vectors of the user-movie matrix and clustered into
segments with k-means. All movies are ranked per segment, and each user gets the top unseen ones.
No step scores every user-movie pair, so the cost is linear in the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.learning.evaluation import report_evaluation
from reeltally.learning.segments import assign_segments
from reeltally.model import DOUBLE, INT, LONG, Table, columns
from reeltally.operators.bipartite import Bipartite
from reeltally.operators.joins import (
    bloom_prefilter,
    salted_lookup_join,
    full_outer_join_all,
)
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.operators.partitions import spread
from reeltally.operators.ranking import top_per_group
from reeltally.operators.spectral import spectral_profiles
from reeltally.settings import default_settings
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize

RECOMMENDATIONS = Table(
    "gold/recommendations", columns(user_id=LONG, rank=INT, movie_id=LONG, score=DOUBLE)
)

_USER_MOVIE_KEY = ["user_id", "movie_id"]
# Weight of ratings from other segments, used to rank the movies a segment hasn't rated.
_OUT_OF_SEGMENT_WEIGHT = 0.01
_RANKS_PER_ROW = 4096
# Allows data already partitioned by user to be joined on user and movie without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def recommend(
    train_df: DataFrame,
    test_df: DataFrame,
    output: ParquetFolders,
    *,
    count: int = 10,
    num_segments: int = 8,
    half_life_days: float = 180.0,
) -> DataFrame:
    """Write and return the top `count` unseen movies for each user in the training set.

    Both inputs must be dated ratings with user and movie ids. `test_df` is used only for
    evaluation: its hit count is reported alongside that of a most-rated-movies baseline.
    """
    pairs = train_df.groupBy(*_USER_MOVIE_KEY).agg(
        F.lit(1).alias("weight"), F.unix_date(F.max("rating_date")).alias("day")
    )
    with Bipartite(pairs, "movie_id", "user_id") as graph:
        embeddings = materialize(
            spectral_profiles(graph, "user_id", "movie_id", dimensions=num_segments)
        )
    interactions = graph.edges
    # Log-scale the weight: each additional movie adds less information about a user's preferences.
    embeddings = embeddings.withColumn("known", F.log1p("degree"))
    users = materialize(
        assign_segments(embeddings, num_segments, "known", iterations=10).drop(
            "profile"
        )
    )
    segment_scores = _compute_segment_scores(
        interactions, users, num_segments, half_life_days
    )
    popularity = interactions.groupBy("movie_id").agg(
        F.lit(0).alias("segment"), F.count("*").alias("score")
    )
    test_users = users.join(test_df.select("user_id").distinct(), "user_id")
    test_users = materialize(test_users.withColumn("segment", F.lit(0)))

    with default_settings(train_df.sparkSession, _COPARTITIONED_JOIN_CONF):
        recs = output.overwrite(
            RECOMMENDATIONS,
            select_top_unseen(segment_scores, users, interactions, count),
        )
        baseline = select_top_unseen(popularity, test_users, interactions, count)
        hits = full_outer_join_all(
            _count_hits(recs, test_df, "model"),
            _count_hits(baseline, test_df, "most_rated"),
        )
        report_evaluation(hits, "hits", output)
    return recs


def select_top_unseen(
    scores: DataFrame, users: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    """Select each user's top `count` unseen movies, ranked by their segment's `scores`.

    Rankings can be truncated at the maximum user `degree` plus `count`. Only seen movies within
    that cutoff can displace a user's recommendations.
    """
    sort_cols = ["negated", "movie_id"]
    sliced = slice_in_order(
        scores.withColumn("negated", -F.col("score")), ["segment", *sort_cols]
    )
    ranked = ordered_scan(sliced, ["segment"], sort_cols, running={"place": F.lit(1)})
    truncated = ranked.filter(
        F.col("place") <= users.agg(F.max("degree")).scalar() + count
    )
    rankings = materialize(truncated.select("segment", "place", "movie_id", "score"))
    excluded = materialize(
        salted_lookup_join(
            interactions.select(*_USER_MOVIE_KEY),
            rankings.select("movie_id"),
            "movie_id",
            "left_semi",
        )
    )
    counts = excluded.groupBy("user_id").agg(F.count("*").alias("degree"))
    users = (
        users.select("user_id", "segment")
        .join(counts, "user_id", "left")
        .fillna(0, "degree")
    )
    users, excluded = (
        spread(df, "user_id", like=interactions)
        for df in (materialize(users), excluded)
    )
    unseen = generate_candidates(rankings, users, count).join(
        excluded.hint("merge"), _USER_MOVIE_KEY, "left_anti"
    )
    return top_per_group(unseen, ["user_id"], ["place"], count)


def generate_candidates(rankings: DataFrame, users: DataFrame, count: int) -> DataFrame:
    """Return each user's top `degree + count` ranked movies, enough to include `count` unseen ones.

    All users in a segment share the top ranks, which makes them hot join keys.
    """
    max_rank = F.least(F.col("degree") + count, rankings.agg(F.max("place")).scalar())
    chunk_end = F.least(F.col("start") + _RANKS_PER_ROW - 1, "depth")
    user_ranks = (
        users.withColumn("depth", max_rank)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
        )
        .withColumn("place", F.explode(F.sequence("start", chunk_end)))
    )
    return salted_lookup_join(user_ranks, rankings, ["segment", "place"])


def _compute_segment_scores(
    interactions: DataFrame, users: DataFrame, num_segments: int, half_life_days: float
) -> DataFrame:
    """Score each movie per segment by its rater count, with exponential time decay."""
    age_days = interactions.agg(F.max("day")).scalar() - F.col("day")
    scores = [
        F.sum(
            F.col("recency")
            * F.when(F.col("segment") == i, 1.0).otherwise(_OUT_OF_SEGMENT_WEIGHT)
        )
        for i in range(num_segments)
    ]
    return (
        salted_lookup_join(interactions, users, "user_id")
        .withColumn("recency", F.pow(0.5, age_days / half_life_days))
        .groupBy("movie_id")
        .agg(F.array(*scores).alias("scores"))
        .select("movie_id", F.posexplode("scores").alias("segment", "score"))
    )


def _count_hits(recs: DataFrame, test_df: DataFrame, output_col: str) -> DataFrame:
    test_pairs = test_df.select(*_USER_MOVIE_KEY).distinct()
    recs = bloom_prefilter(recs, test_df.select("user_id"))
    return recs.join(test_pairs.hint("merge"), _USER_MOVIE_KEY).agg(
        F.count("*").alias(output_col)
    )
