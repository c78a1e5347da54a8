"""Streaming monitors for daily data quality and high-activity movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.calendar import HOUR, month_start, to_utc_date
from reeltally.functions.columns import sums
from reeltally.model import BOOLEAN, DATE, DOUBLE, LONG, TIMESTAMP, Table, columns
from reeltally.operators.joins import lookup_join
from reeltally.operators.rows import with_timestamp
from reeltally.operators.totals import with_mean
from reeltally.plans.layers import dated_ratings
from reeltally.quality.gates import PERCENTAGE_GATES, first_failed_gate
from reeltally.quality.measures import (
    COMPLETENESS,
    RATING_COUNTS,
    VALIDITY,
    rating_counts,
    with_rating_percentages,
)
from reeltally.storage.warehouse import Transaction
from reeltally.streaming.runner import StreamSink


def _month_of_window() -> Column:
    return month_start(to_utc_date("window_start"))


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "movie_id").agg(
        F.max("ratings_count").alias("ratings_count"),
        F.max_by("avg_rating", "ratings_count").alias("avg_rating"),
    )


_QUALITY_COUNTS = (*RATING_COUNTS, "unmatched_rows")
DAILY_QUALITY = Table(
    "audit/daily_quality",
    columns(
        ingest_date=DATE,
        **dict.fromkeys(_QUALITY_COUNTS, LONG),
        **dict.fromkeys((COMPLETENESS, VALIDITY), DOUBLE),
        alert=BOOLEAN,
    ),
)
HIGH_ACTIVITY_WINDOWS = Table(
    "gold/busy_windows",
    columns(
        window_start=TIMESTAMP, movie_id=LONG, ratings_count=LONG, avg_rating=DOUBLE
    ),
    _month_of_window,
).keyed("window_start", "movie_id", combine=_deduplicate_windows)


def monitor_quality(
    ratings: DataFrame, movies: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Maintain counts, quality metrics and a non-blocking `alert` flag per ingestion date."""
    known_movies = movies.select("movie_id", F.lit(True).alias("listed")).distinct()
    unmatched_count = F.when(F.col("listed"), 0).otherwise(F.col("bronze_ratings_rows"))

    def compute_metrics(counts: DataFrame) -> DataFrame:
        daily_metrics = with_rating_percentages(
            counts.groupBy("ingest_date").agg(*sums(_QUALITY_COUNTS))
        )
        return daily_metrics.withColumn(
            "alert", first_failed_gate(PERCENTAGE_GATES).isNotNull()
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        ingest_date = to_utc_date("ingested_at").alias("ingest_date")
        movie_counts = batch_df.groupBy(ingest_date, "movie_id").agg(*rating_counts())
        counts = lookup_join(movie_counts, known_movies, "movie_id").withColumn(
            "unmatched_rows", unmatched_count
        )
        transaction.merge(
            DAILY_QUALITY,
            counts.select("ingest_date", *_QUALITY_COUNTS),
            compute_metrics,
        )

    return sink.start(
        ratings.select("movie_id", "rating", "ingested_at"), process_batch
    )


def watch_activity(
    ratings: DataFrame,
    sink: StreamSink,
    *,
    slide_hours: int = 6,
    slides_per_window: int = 4,
    min_ratings: int = 5,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the sliding event-time windows in which a movie has at least `min_ratings` ratings.

    Windows below the threshold exist only in Spark's state store. By default they are never
    evicted, so all late ratings are counted. Setting `lateness` adds a watermark, which bounds the
    state and drops ratings that arrive behind it.
    """
    events = with_timestamp(dated_ratings(ratings, "movie_id"), "rating_ts", "rated_at")
    if lateness is not None:
        events = events.withWatermark("rated_at", lateness)
    windows = _sliding_totals(events, slide_hours * HOUR, slides_per_window)
    high_activity = with_mean(windows.filter(F.col("ratings_count") >= min_ratings))

    def process_batch(transaction: Transaction, updates: DataFrame) -> None:
        transaction.add(HIGH_ACTIVITY_WINDOWS, updates)

    return sink.start_updates(
        HIGH_ACTIVITY_WINDOWS.conform(high_activity), process_batch
    )


def _sliding_totals(
    events: DataFrame, slide_seconds: int, slides_per_window: int
) -> DataFrame:
    """Count and sum ratings per movie and window of `slides_per_window * slide_seconds` seconds.

    State store cost is per row, so each state row holds a group of `slides_per_window` consecutive
    windows. A rating then updates at most two rows instead of one per overlapping window.
    """
    window_seconds = slide_seconds * slides_per_window
    window_group = F.window(
        "rated_at",
        f"{2 * window_seconds - slide_seconds} seconds",
        f"{window_seconds} seconds",
    )
    group_start = F.unix_seconds("run.start")

    def aggregate_window(offset: int) -> Column:
        in_window = (F.col("rating_ts") - group_start).between(
            offset, offset + window_seconds - 1
        )
        return F.struct(
            F.timestamp_seconds(group_start + offset).alias("window_start"),
            F.count_if(in_window).alias("ratings_count"),
            F.sum(F.when(in_window, F.col("rating"))).alias("rating_sum"),
        )

    return (
        events.withColumn("run", window_group)
        .groupBy("run", "movie_id")
        .agg(
            F.array(
                *map(aggregate_window, range(0, window_seconds, slide_seconds))
            ).alias("windows")
        )
        .select("movie_id", F.inline("windows"))
    )
