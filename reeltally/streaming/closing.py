"""Finalized daily aggregates, for consumers that need immutable results.

Days close based on ingestion time. An event-time watermark could be advanced too far by a single
misdated rating, and would drop late rows instead of keeping them for a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.calendar import DAY, MIN_EPOCH_SECONDS, HOUR, date_to_epoch
from reeltally.model import DATE, DOUBLE, GOLD_KEY, LONG, Table, columns
from reeltally.operators.totals import combine_totals, per_row_totals, with_mean
from reeltally.plans.layers import dated_ratings
from reeltally.sources.tables import SCHEMAS
from reeltally.storage.warehouse import Transaction
from reeltally.streaming.runner import StreamSink

_DAILY_COUNT_COLUMNS = {"rating_date": DATE, "movie_id": LONG, "ratings_count": LONG}
_RANGE_COLUMNS = {"min_rating": DOUBLE, "max_rating": DOUBLE}

OPEN_DAYS = Table(
    "state/open_days",
    columns(**_DAILY_COUNT_COLUMNS, rating_sum=DOUBLE, **_RANGE_COLUMNS),
)
CLOSED_DAYS = Table(
    "gold/closed_days",
    columns(**_DAILY_COUNT_COLUMNS, avg_rating=DOUBLE, **_RANGE_COLUMNS),
)
LATE_RATINGS = Table("bronze/late_ratings", SCHEMAS["ratings"])

_CLOCK_KEY = "closing_clock"


def close_days(
    ratings: DataFrame, sink: StreamSink, grace_hours: int = 48
) -> StreamingQuery:
    """Append each day's aggregates once, `grace_hours` after it ends, and quarantine late ratings.

    State is limited to the totals of open days. The stream should be ordered by ingestion time;
    an out-of-order row whose day has already closed is also written to `LATE_RATINGS`.
    """
    closes_at = date_to_epoch("rating_date") + DAY + grace_hours * HOUR
    ingested_at = F.unix_seconds("ingested_at")

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        previous_watermark = transaction.notes.get(_CLOCK_KEY, MIN_EPOCH_SECONDS)
        (watermark,) = batch.agg(
            F.greatest(F.max(ingested_at), F.lit(previous_watermark))
        ).first()
        transaction.notes[_CLOCK_KEY] = watermark

        dated = dated_ratings(batch, "movie_id")
        is_on_time = closes_at > F.greatest(ingested_at, F.lit(previous_watermark))
        transaction.append(LATE_RATINGS, dated.filter(~is_on_time))

        new_totals = per_row_totals(dated.filter(is_on_time), *GOLD_KEY)
        totals = transaction.read(OPEN_DAYS).unionByName(new_totals)
        closed_totals = combine_totals(totals.filter(closes_at <= watermark), *GOLD_KEY)
        transaction.append(CLOSED_DAYS, with_mean(closed_totals))
        transaction.overwrite(
            OPEN_DAYS, combine_totals(totals.filter(closes_at > watermark), *GOLD_KEY)
        )

    return sink.start(ratings, process_batch)
