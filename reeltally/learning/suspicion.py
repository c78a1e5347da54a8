"""Compute anomaly scores for accounts from their rating behavior.

Each signal is a base-10 surprisal: 6 means about one in a million normal accounts. Baselines are
estimated from quantiles and from other days, so they are robust to a few abusive accounts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.calendar import HOUR
from reeltally.functions.columns import zero_if_null
from reeltally.model import MAX_RATING, MIN_RATING
from reeltally.operators.joins import salted_lookup_join, full_outer_join_all
from reeltally.plans.layers import dated_ratings
from reeltally.storage.scratch import materialize

# Accounts with fewer ratings than this have too little data to contribute to the baseline.
_REGULAR_USER_THRESHOLD = 10
# Prior for movies with no data on other days: each extreme rating makes up 2 in 10 ratings.
_PRIOR_EXTREME, _PRIOR_RATINGS = 2, 10


def score_raters(ratings: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return three signals per user, their maximum as `suspicion_score`, and a `reason` if flagged.

    - `speed`: peak hourly rating count, compared with the tail of the regular-user distribution.
    - `sameness`: share of their most frequent rating, compared with the least varied regular users.
    - `raid`: the average extent to which their ratings coincide with a daily spike in minimum or
      maximum ratings for a movie (brigading).

    Rows are deduplicated first, so replaying a load causes no false positives.
    """
    events = materialize(
        dated_ratings(ratings, "user_id", "movie_id")
        .select("user_id", "movie_id", "rating", "rating_ts", "rating_date")
        .distinct()
    )
    users = materialize(
        full_outer_join_all(
            *_compute_behavior_features(events),
            _compute_brigading_scores(events),
            on=["user_id"],
        )
    )
    count = F.col("ratings_count")
    peak = F.col("peak_hour_count")
    share = F.col("favourite_share")
    baseline = (
        users.filter(count >= _REGULAR_USER_THRESHOLD)
        .agg(
            F.coalesce(
                F.percentile_approx(peak, 0.5), F.lit(_REGULAR_USER_THRESHOLD)
            ).alias("median_peak"),
            F.coalesce(
                F.percentile_approx(peak, 0.9), F.lit(2 * _REGULAR_USER_THRESHOLD)
            ).alias("high_peak"),
            F.least(F.percentile_approx(share, 0.99), F.lit(0.9)).alias("share"),
        )
        .first()
    )

    # Tail probability drops fivefold from p50 to p90; extrapolate that decay exponentially.
    tail_slope = math.log10(5) / max(baseline.high_peak - baseline.median_peak, 1)
    signals = {
        "speed": F.greatest((peak - baseline.median_peak) * tail_slope, F.lit(0.0)),
        "sameness": _chernoff_surprisal(count, share, F.lit(baseline.share)),
        "raid": F.col("raid"),
    }
    score = F.greatest(*signals)
    is_flagged = score >= threshold
    reason = F.coalesce(
        *(F.when(is_flagged & (F.col(name) == score), name) for name in signals)
    )
    return users.withColumns(
        {name: F.round(value, 6) for name, value in signals.items()}
    ).select(
        "user_id",
        count,
        peak,
        *signals,
        score.alias("suspicion_score"),
        is_flagged.alias("is_suspicious"),
        reason.alias("reason"),
    )


def _compute_behavior_features(events: DataFrame) -> list[DataFrame]:
    max_count, total = F.max("count"), F.sum("count")
    hourly_counts = events.groupBy(
        "user_id", F.floor(F.col("rating_ts") / HOUR)
    ).count()
    value_counts = events.groupBy("user_id", "rating").count()
    return [
        hourly_counts.groupBy("user_id").agg(
            total.alias("ratings_count"), max_count.alias("peak_hour_count")
        ),
        value_counts.groupBy("user_id").agg(
            (max_count / total).alias("favourite_share")
        ),
    ]


def _compute_brigading_scores(events: DataFrame) -> DataFrame:
    extreme_counts = [
        F.struct(
            F.lit(value).alias("rating"),
            F.count_if(F.col("rating") == value).alias("extreme"),
        )
        for value in (MIN_RATING, MAX_RATING)
    ]
    daily_counts = (
        events.groupBy("movie_id", "rating_date")
        .agg(F.count("*").alias("count"), F.array(*extreme_counts).alias("ends"))
        .select("movie_id", "rating_date", "count", F.inline("ends"))
    )

    def sum_other_days(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("movie_id", "rating")) - F.col(name)

    expected = (sum_other_days("extreme") + _PRIOR_EXTREME) / (
        sum_other_days("count") + _PRIOR_RATINGS
    )
    surprisal = _chernoff_surprisal(
        F.col("count"), F.col("extreme") / F.col("count"), expected
    )
    join_keys = ["movie_id", "rating_date", "rating"]
    daily_scores = daily_counts.withColumn("surprise", surprisal).filter(
        F.col("extreme") > 1
    )
    return (
        salted_lookup_join(
            events, materialize(daily_scores.select(*join_keys, "surprise")), join_keys
        )
        .groupBy("user_id")
        .agg(F.avg(zero_if_null("surprise")).alias("raid"))
    )


def _chernoff_surprisal(trials: Column, observed: Column, expected: Column) -> Column:
    """Return -log10 of the Chernoff upper-tail bound for an observed vs. expected proportion."""
    success_term = observed * F.log10(observed / expected)
    failure_term = zero_if_null(
        (1 - observed) * F.log10((1 - observed) / (1 - expected))
    )
    return F.when(
        observed > expected, trials * (success_term + failure_term)
    ).otherwise(0.0)
