"""Streaming user sessionization and movie scores based on one vote per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.columns import sums, zero_if_null
from reeltally.functions.ratings import rounded_mean
from reeltally.maintenance.votes import upsert_changed_votes
from reeltally.model import DOUBLE, LONG, TIMESTAMP, Table, columns
from reeltally.operators.sessions import merge_spans
from reeltally.plans.layers import dated_ratings
from reeltally.storage.warehouse import Transaction
from reeltally.streaming.runner import StreamSink

SESSION_GAP_SECONDS = 1800


def sessions_table(gap_seconds: int) -> Table:
    """Return the table of user sessions, with at most `gap_seconds` between consecutive ratings."""
    if gap_seconds < 1:
        raise ValueError("The gap between sessions must be at least a second.")

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        spans = sessions.withColumns(
            {
                "first": F.unix_seconds("session_start"),
                "last": F.unix_seconds("session_end"),
            }
        )
        merged = merge_spans(
            spans, "user_id", gap_seconds, ["ratings_count", "rating_sum"]
        )
        return merged.withColumns(
            {
                "session_start": F.timestamp_seconds("first"),
                "session_end": F.timestamp_seconds("last"),
                "avg_rating": F.col("rating_sum") / F.col("ratings_count"),
            }
        )

    schema = columns(
        user_id=LONG,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        ratings_count=LONG,
        avg_rating=DOUBLE,
        rating_sum=DOUBLE,
    )
    return Table(f"gold/rating_sessions_{gap_seconds}s", schema).keyed(
        "user_id", combine=merge_sessions
    )


def _rescore(parts: DataFrame) -> DataFrame:
    scores = parts.groupBy("movie_id").agg(*sums(["voters", "vote_sum"]))
    return scores.withColumn(
        "avg_vote", rounded_mean(F.col("vote_sum").cast("double"), "voters")
    )


SESSIONS = sessions_table(SESSION_GAP_SECONDS)

# Add and retract votes as decimals so that replacing a vote causes no floating-point drift.
_VOTE_TYPE = DecimalType(17, 15)
SCORES = Table(
    "gold/current_scores",
    columns(movie_id=LONG, voters=LONG, avg_vote=DOUBLE, vote_sum=DecimalType(28, 15)),
).keyed("movie_id", combine=_rescore)


def track_sessions(
    ratings: DataFrame, sink: StreamSink, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Maintain `sessions_table(gap_seconds)`. A late rating can extend a session or merge two.

    Each batch writes its sessions as a delta, and only the users in that batch are re-sessionized.
    """
    table = sessions_table(gap_seconds)
    single_rating_sessions = dated_ratings(ratings, "user_id").select(
        "user_id",
        F.timestamp_seconds("rating_ts").alias("session_start"),
        F.timestamp_seconds("rating_ts").alias("session_end"),
        F.lit(1).alias("ratings_count"),
        F.col("rating").alias("rating_sum"),
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.add(table, table.combine(batch_df))

    return sink.start(single_rating_sessions, process_batch)


def track_scores(ratings: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain each movie's average of current votes, applying only each batch's changed votes."""
    previous_rating = F.col("replaced_rating")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deltas = upsert_changed_votes(transaction, batch_df).select(
            "movie_id",
            previous_rating.isNull().cast("long").alias("voters"),
            (
                F.col("rating").cast(_VOTE_TYPE)
                - zero_if_null(previous_rating).cast(_VOTE_TYPE)
            ).alias("vote_sum"),
        )
        transaction.add(SCORES, _rescore(deltas))

    return sink.start(ratings, process_batch)
