"""Maintain the current rating for each user and movie.

A load's keys are spread across the whole table, so rewriting the affected partitions would be a
full rewrite. Each upsert therefore only appends its own ratings as a delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.model import DOUBLE, LONG, TIMESTAMP, Table, columns
from reeltally.operators.ranking import last_per_key
from reeltally.plans.layers import valid_ratings
from reeltally.storage.warehouse import DELTAS_PER_COMPACTION, Snapshot, Transaction

RATING_KEY = ["user_id", "movie_id"]

# Order by event time first, so a late-arriving rating never overwrites a newer one.
PRECEDENCE_COLUMNS = ("rating_ts", "ingested_at", "rating")


def _get_latest_ratings(votes: DataFrame) -> DataFrame:
    return last_per_key(votes, RATING_KEY, PRECEDENCE_COLUMNS)


CURRENT_RATINGS = Table(
    "silver/current_ratings",
    columns(
        user_id=LONG,
        movie_id=LONG,
        rating=DOUBLE,
        rating_ts=LONG,
        ingested_at=TIMESTAMP,
    ),
).keyed(*RATING_KEY, combine=_get_latest_ratings)

_STORED_RATINGS = CURRENT_RATINGS.extended(replaced_rating=DOUBLE)


def upsert_votes(
    transaction: Transaction,
    ratings: DataFrame,
    fold_after: int = DELTAS_PER_COMPACTION,
) -> None:
    """Upsert a batch's latest valid rating per user and movie without reading existing rows."""
    incoming = _get_latest_ratings(_select_valid_ratings(ratings)).withColumn(
        "replaced_rating", F.lit(None)
    )
    transaction.add(_STORED_RATINGS, incoming, fold_after)


def upsert_changed_votes(
    transaction: Transaction,
    ratings: DataFrame,
    fold_after: int = DELTAS_PER_COMPACTION,
) -> DataFrame:
    """Upsert and return only the ratings that are new or supersede the stored rating.

    Each row includes `replaced_rating`, which is null for inserts. Looking it up scans the stored
    ratings, but only rows matching an incoming key are shuffled.
    """
    incoming = _select_valid_ratings(ratings)
    matched = transaction.read_keys(CURRENT_RATINGS, incoming)
    existing = matched.select(
        *RATING_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("standing")
    )
    upserts = (
        _get_latest_ratings(incoming)
        .join(existing, RATING_KEY, "left")
        .filter(
            F.col("standing").isNull()
            | (F.struct(*PRECEDENCE_COLUMNS) > F.col("standing"))
        )
        .withColumn("replaced_rating", F.col("standing.rating"))
    )
    return transaction.add(_STORED_RATINGS, upserts, fold_after)


def read_current_ratings(snapshot: Snapshot) -> DataFrame:
    """Return the current ratings, one row per user and movie."""
    return snapshot.read(CURRENT_RATINGS)


def compact_current_ratings(transaction: Transaction) -> None:
    """Drop superseded rows from the stored table, so that reading it is a plain scan."""
    transaction.fold(_STORED_RATINGS)


def _select_valid_ratings(ratings: DataFrame) -> DataFrame:
    return CURRENT_RATINGS.conform(valid_ratings(ratings, *RATING_KEY))
