"""Streaming Silver and Gold layers, built with the same transformations as the batch job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.maintenance.catalog import (
    MOVIE_STATES,
    enrich_as_known,
    merge_changes,
    store_catalog,
    usable_from,
)
from reeltally.maintenance.product import merge_gold
from reeltally.model import (
    DOUBLE,
    LONG,
    RATINGS_HEADER,
    SILVER,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from reeltally.operators.joins import union_by_name
from reeltally.plans.layers import silver_ratings, cast_ratings, valid_ratings
from reeltally.sources.csv import read_csv_stream
from reeltally.sources.tables import SCHEMAS
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import Batch, Transaction
from reeltally.streaming.runner import StreamSink

_EVENT_COLUMNS = {
    "user_id": LONG,
    "movie_id": LONG,
    "rating": DOUBLE,
    "rating_ts": LONG,
}

DISTINCT_RATINGS = Table("silver/distinct_ratings", columns(**_EVENT_COLUMNS))
PENDING_CHANGES = Table("state/pending_changes", SCHEMAS["movie_changes"]).extended(
    arrived_at=TIMESTAMP
)
LIVE_RATINGS = Table(
    "silver/ratings_live",
    columns(
        **_EVENT_COLUMNS,
        ingested_at=TIMESTAMP,
        title=STRING,
        genres=STRING,
        change_id=LONG,
    ),
)


def ingest_silver(
    landing_dir: str, catalog: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Append the valid ratings from each new CSV file in `landing_dir` to the Silver table.

    Each micro-batch is joined as a static DataFrame, so skewed movie keys can be found and salted.
    """
    raw = read_csv_stream(catalog.sparkSession, landing_dir, RATINGS_HEADER)
    # In a stream this is the checkpointed batch timestamp, so a retried batch gets the same value.
    bronze = cast_ratings(raw).withColumn("ingested_at", F.current_timestamp())

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(SILVER, silver_ratings(batch_df, catalog))

    return sink.start(bronze, process_batch)


def publish_gold(
    ratings: DataFrame, catalog: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Update Gold incrementally so that it matches a full batch build over all ratings so far.

    Every micro-batch reads `catalog`, so pass a materialized DataFrame.
    """
    return sink.start(ratings, merge_gold, catalog)


def drop_resent(ratings: DataFrame, output: str, sink: StreamSink) -> StreamingQuery:
    """Deduplicate valid ratings and append them to the Parquet directory `output`.

    Duplicates can arrive arbitrarily late, so Spark's state store keeps every event on disk and
    each batch costs one lookup per row. Streaming deduplication has no map-side step, so rows are
    deduplicated locally before the shuffle. Otherwise a heavily duplicated row would skew one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    events = valid_ratings(ratings).select(*_EVENT_COLUMNS)
    return sink.start_files(
        events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(), output
    )


def enrich_live(
    ratings: DataFrame, changes: DataFrame, movies: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Enrich each valid rating on arrival with the title and genres known at its ingestion time.

    The point-in-time lookup uses `movies` plus the changes that had arrived and taken effect by
    then. `changes` may supply arrival times in an optional `arrived_at` column. Ratings never wait
    for a change, and late-arriving changes do not restate them. Ratings should arrive in ingestion
    order: once their ingestion time reaches a change, it is merged into the stored movie state.
    """
    is_change = F.col("change_id").isNotNull()

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_ratings = batch_df.filter(~is_change).select(*_EVENT_COLUMNS, "ingested_at")
        pending_changes = union_by_name(
            transaction.read(PENDING_CHANGES), batch_df.filter(is_change)
        )
        movie_states = materialize(transaction.read_keys(MOVIE_STATES, new_ratings))
        enriched = enrich_as_known(
            new_ratings, movie_states, pending_changes, F.col("ingested_at")
        )
        transaction.append(LIVE_RATINGS, enriched)

        (high_watermark,) = new_ratings.agg(F.max(F.unix_micros("ingested_at"))).first()
        is_due = (F.unix_micros(usable_from()) <= F.lit(high_watermark)).eqNullSafe(
            True
        )
        merge_changes(transaction, pending_changes.filter(is_due))
        transaction.overwrite(PENDING_CHANGES, pending_changes.filter(~is_due))

    sink.warehouse.apply(Batch(f"{sink.name}/movies"), store_catalog, movies)
    return sink.start(union_by_name(valid_ratings(ratings), changes), process_batch)
