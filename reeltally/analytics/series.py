"""Time series analytics on each movie's ratings.

All metrics are computed from daily or weekly totals, so a movie's window partition contains at
most one row per calendar day, regardless of its rating volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.functions.columns import zero_if_null
from reeltally.functions.numbers import ratio_half_up
from reeltally.functions.ratings import round_to_mean_precision
from reeltally.model import GOLD_KEY
from reeltally.operators.partitions import spread
from reeltally.operators.ranking import top_per_group
from reeltally.operators.rows import drop_null_rows
from reeltally.operators.totals import (
    STATISTICS,
    combine_totals,
    rating_totals,
    with_mean,
)
from reeltally.plans.layers import dated_ratings

ALL_TIME = "all"


def aggregate_movies_by_day(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings by movie and day, excluding rows with no movie id or valid date."""
    return rating_totals(dated_ratings(ratings, "movie_id"), "movie_id", "rating_date")


def explode_by_grain(days: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each daily row into one row per `grain`, adding `period_start` (null for all time)."""

    def build_period_struct(grain: str) -> Column:
        period_start = (
            F.lit(None).cast("date")
            if grain == ALL_TIME
            else F.trunc("rating_date", grain)
        )
        return F.struct(F.lit(grain).alias("grain"), period_start.alias("period_start"))

    return days.select("*", F.inline(F.array(*map(build_period_struct, grains))))


def compute_mean_changes(gold: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each dated Gold row's change in mean rating since the movie's previous rated day."""
    previous_date = F.lag("rating_date").over(_movie_date_window())
    change = F.col("avg_rating") - F.lag("avg_rating").over(_movie_date_window())
    return drop_null_rows(gold, *GOLD_KEY).select(
        "movie_id",
        "rating_date",
        "avg_rating",
        previous_date.alias("previous_date"),
        F.datediff("rating_date", previous_date).alias("gap_days"),
        round_to_mean_precision(change).alias("avg_change"),
        *passthrough_cols,
    )


def daily_dispersion_aggregates() -> list[Column]:
    """Return aggregate expressions over Gold for day count, rating count and daily mean stddev."""
    return [
        F.count("*").alias("rated_days"),
        F.sum("ratings_count").alias("ratings_count"),
        F.round(F.stddev_samp("avg_rating"), 6).alias("daily_stddev"),
    ]


def compute_rating_stability(
    gold: DataFrame, min_days: int = 2, max_stddev: float = 0.5
) -> DataFrame:
    """Measure each movie's stability as the unweighted standard deviation of its daily means.

    Gold rows with a null movie id or date are excluded.
    """
    min_max_aggs = F.min("min_rating").alias("min_rating"), F.max("max_rating").alias(
        "max_rating"
    )
    return (
        drop_null_rows(gold, *GOLD_KEY)
        .groupBy("movie_id")
        .agg(*daily_dispersion_aggregates(), *min_max_aggs)
        .filter(F.col("rated_days") >= min_days)
        .withColumn("is_stable", F.col("daily_stddev") <= max_stddev)
    )


def period_rollup(
    days: DataFrame, grains: Sequence[str] = ("week", "month", "year", ALL_TIME)
) -> DataFrame:
    """Roll up daily totals by movie and period. Means are over ratings, not over daily means."""
    group_keys = ("movie_id", "grain", "period_start")
    # Partition by movie before exploding, so rows aggregate locally instead of shuffling per grain.
    period_rows = explode_by_grain(spread(days, "movie_id"), grains)
    totals = combine_totals(period_rows, *group_keys, rated_days=F.count("*"))
    return with_mean(totals).select(*group_keys, "rated_days", *STATISTICS)


def compute_rolling_metrics(
    days: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute rolling and cumulative counts and means. `window_sizes` are in calendar days."""
    start_offsets = {f"{size}d": 1 - size for size in window_sizes} | {
        "to_date": Window.unboundedPreceding
    }
    metric_cols = []
    for label, start_offset in start_offsets.items():
        count, mean = _rolling_count_and_mean(start_offset, 0)
        metric_cols += [count.alias(f"count_{label}"), mean.alias(f"avg_{label}")]
    return _with_day_number(days).select("movie_id", "rating_date", *metric_cols)


def detect_activity_spikes(
    days: DataFrame, min_count: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie's rating count is at least `factor` times its trailing daily average."""
    count = F.col("ratings_count")
    prior_count, prior_mean = _rolling_count_and_mean(-lookback_days, -1)
    days_with_baseline = _with_day_number(days).select(
        "movie_id",
        "rating_date",
        count,
        (F.col("rating_sum") / count).alias("avg_rating"),
        zero_if_null(prior_count).alias("prior_count"),
        prior_mean.alias("prior_avg"),
    )
    is_spike = count * lookback_days >= F.col("prior_count") * factor
    return days_with_baseline.filter((count >= min_count) & is_spike)


def compute_rating_trends(days: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each movie's ratings over time, per 365-day year."""
    count = F.col("ratings_count").cast("double")
    rating_sum = F.col("rating_sum")
    day_number = F.unix_date("rating_date")
    movie_window = Window.partitionBy("movie_id")
    # Centre the dates on each movie's mean day to keep the sums small enough to stay exact.
    x = day_number - F.floor(
        F.sum(count * day_number).over(movie_window) / F.sum(count).over(movie_window)
    )
    n, sum_x = F.sum(count), F.sum(count * F.col("x"))
    scaled_covariance = n * F.sum(rating_sum * F.col("x")) - sum_x * F.sum(rating_sum)
    scaled_variance = n * F.sum(count * F.col("x") * F.col("x")) - sum_x * sum_x
    return (
        days.withColumn("x", x)
        .groupBy("movie_id")
        .agg(
            F.sum("ratings_count").alias("ratings_count"),
            F.min("rating_date").alias("first_date"),
            F.max("rating_date").alias("last_date"),
            F.round(F.try_divide(365 * scaled_covariance, scaled_variance), 6).alias(
                "slope_per_year"
            ),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )


def detect_change_points(days: DataFrame, min_segment_size: int = 10) -> DataFrame:
    """Find the split date that maximises the between-segment variance of each movie's ratings."""
    preceding_window = _movie_date_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = _movie_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_cols = {}
    for name, column in (("count", "ratings_count"), ("sum", "rating_sum")):
        segment_cols[f"{name}_before"] = F.sum(column).over(preceding_window)
        segment_cols[f"{name}_after"] = F.sum(column).over(full_window) - F.sum(
            column
        ).over(preceding_window)

    # Strength is n*m / (n+m) times the squared difference of means, rearranged to divide only once.
    n = F.col("count_before").cast("double")
    m = F.col("count_after").cast("double")
    contrast = F.col("sum_before") * m - F.col("sum_after") * n
    candidate_splits = (
        days.withColumns(segment_cols)
        .filter((n >= min_segment_size) & (m >= min_segment_size))
        .select(
            "movie_id",
            F.col("rating_date").alias("change_date"),
            "count_before",
            (F.col("sum_before") / n).alias("avg_before"),
            "count_after",
            (F.col("sum_after") / m).alias("avg_after"),
            ratio_half_up(contrast * contrast, n * m * (n + m), 6).alias("strength"),
        )
    )
    return top_per_group(
        candidate_splits, ["movie_id"], [F.desc("strength"), "change_date"], 1
    ).drop("rank")


def forward_fill_weeks(weeks: DataFrame) -> DataFrame:
    """Add missing weeks between each movie's first and last rated week, forward-filling the mean."""
    next_week = F.lead("week_start").over(
        Window.partitionBy("movie_id").orderBy("week_start")
    )
    weeks_since_rated = F.col("weeks_since_rated")
    return (
        with_mean(weeks)
        .withColumn(
            "gap",
            zero_if_null((F.datediff(next_week, "week_start") / 7).cast("int") - 1),
        )
        .withColumn("weeks_since_rated", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "movie_id",
            F.date_add("week_start", 7 * weeks_since_rated).alias("week_start"),
            F.when(weeks_since_rated == 0, F.col("ratings_count"))
            .otherwise(0)
            .alias("ratings_count"),
            F.col("avg_rating").alias("last_avg_rating"),
            weeks_since_rated,
        )
    )


def compute_lifecycle_metrics(days: DataFrame) -> DataFrame:
    """Compute each movie's first, peak, median and last rating dates, and longest streak and gap."""
    rating_date = F.col("rating_date")
    count = F.col("ratings_count")
    cumulative_window = _movie_date_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = _movie_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    streak_start = F.max(F.when(~F.col("silence").eqNullSafe(0), rating_date)).over(
        cumulative_window
    )
    return (
        days.withColumns(
            {
                "silence": F.datediff(
                    rating_date, F.lag(rating_date).over(_movie_date_window())
                )
                - 1,
                "past_half": 2 * F.sum(count).over(cumulative_window)
                >= F.sum(count).over(full_window),
            }
        )
        .withColumn("streak", F.datediff(rating_date, streak_start) + 1)
        .groupBy("movie_id")
        .agg(
            F.min(rating_date).alias("first_date"),
            F.max(rating_date).alias("last_date"),
            F.min_by(rating_date, F.struct(-count, rating_date)).alias("peak_date"),
            F.max(count).alias("peak_count"),
            F.min(F.when(F.col("past_half"), rating_date)).alias("half_date"),
            F.max("streak").alias("longest_streak"),
            zero_if_null(F.max("silence")).alias("longest_silence"),
        )
    )


def _movie_date_window() -> WindowSpec:
    return Window.partitionBy("movie_id").orderBy("rating_date")


def _with_day_number(days: DataFrame) -> DataFrame:
    return days.withColumn("day_number", F.unix_date("rating_date"))


def _rolling_count_and_mean(
    start_offset: int, end_offset: int
) -> tuple[Column, Column]:
    """Return rating count and mean expressions over a range of day offsets from the current row.

    Requires the `day_number` column added by `_with_day_number`.
    """
    window = (
        Window.partitionBy("movie_id")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )
    count = F.sum("ratings_count").over(window)
    return count, F.sum("rating_sum").over(window) / count
