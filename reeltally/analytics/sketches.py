"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.series import ALL_TIME, explode_by_grain
from reeltally.functions.calendar import is_valid_epoch, month_start, to_utc_date
from reeltally.functions.ratings import ingestion_delay_seconds
from reeltally.model import BINARY, DATE, LONG, Table, columns
from reeltally.plans.layers import dated_ratings

RATER_SKETCHES = Table(
    "gold/movie_daily_raters",
    columns(movie_id=LONG, rating_date=DATE, ratings_count=LONG, raters=BINARY),
)


def build_daily_rater_sketches(ratings: DataFrame, precision: int = 12) -> DataFrame:
    """Build a HyperLogLog sketch of user ids per movie and day.

    At the default precision, each sketch is at most 4 KB and has a relative error of 1.6%.
    """
    return (
        dated_ratings(ratings, "user_id", "movie_id")
        .groupBy("movie_id", "rating_date")
        .agg(
            F.count("*").alias("ratings_count"),
            F.hll_sketch_agg("user_id", precision).alias("raters"),
        )
    )


def estimate_distinct_raters(
    sketches: DataFrame, grains: Sequence[str] = ("month", "year", ALL_TIME)
) -> DataFrame:
    """Estimate distinct raters per movie and period by merging the daily sketches."""
    return (
        explode_by_grain(sketches.repartition("movie_id"), grains)
        .groupBy("movie_id", "grain", "period_start")
        .agg(
            F.sum("ratings_count").alias("ratings_count"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters_estimate"),
        )
    )


def estimate_delay_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the delay from rating to ingestion, by ingestion month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    delay_quantiles = F.percentile_approx(
        ingestion_delay_seconds(), probabilities, math.ceil(1 / rank_error)
    )
    return (
        ratings.filter(is_valid_epoch("rating_ts"))
        .groupBy(month_start(to_utc_date("ingested_at")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                delay_quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    ratings: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find all movies that account for at least `min_share` of a month's ratings.

    False positives are possible, but none has a share below `min_share - 2 * max_error`.
    A frequent-items sketch with n counters has an error of at most 3.5 / n of the month's ratings.
    """
    threshold = min_share - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    num_counters = math.ceil(3.5 / max_error)
    return (
        dated_ratings(ratings, "movie_id")
        .groupBy(month_start("rating_date").alias("month_start"))
        .agg(
            F.count("*").alias("month_ratings"),
            F.expr(f"approx_top_k(movie_id, {top_k}, {num_counters})").alias(
                "frequent"
            ),
        )
        .withColumn("movie", F.explode("frequent"))
        .filter(F.col("movie.count") >= threshold * F.col("month_ratings"))
        .select(
            "month_start",
            F.col("movie.item").alias("movie_id"),
            "month_ratings",
            F.col("movie.count").alias("count_estimate"),
        )
    )
