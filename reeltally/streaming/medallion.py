"""End-to-end medallion pipeline that consumes rating messages and publishes notifications.

Each batch commits its three layers, dead letters, counters and notification atomically. An
interruption at any point therefore leaves no partial writes, and the batch can be safely retried.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.calendar import timestamp_literal
from reeltally.functions.columns import zero_if_null
from reeltally.maintenance.product import LOADED_BRONZE, read_current_gold, load_ratings
from reeltally.model import BRONZE_MOVIES, BRONZE_RATINGS, SILVER, Table
from reeltally.operators.joins import full_outer_join_all, union_by_name
from reeltally.plans.layers import bronze_movies, bronze_ratings
from reeltally.quality.measures import (
    derive_metrics,
    rating_aggregates,
    row_count,
    stored_counts,
)
from reeltally.sources.queue import OUTBOUND
from reeltally.sources.tables import SCHEMAS
from reeltally.storage.warehouse import Batch, Snapshot, Transaction
from reeltally.streaming.queue import (
    QUEUE_COUNTERS,
    accept_messages,
    update_queue_counters,
    record_new_messages,
)
from reeltally.streaming.runner import StreamSink

OUTBOUND_QUEUE = Table("queue/outbound", SCHEMAS["queue_messages"])


def run_between_queues(
    messages: DataFrame,
    movies: DataFrame,
    sink: StreamSink,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Load ratings from new messages into all layers and publish one notification per batch.

    `movies` is written to Bronze on the first start. Rows are timestamped with `run_time`, which
    defaults to the batch's processing time. A notification's ID is the warehouse version it refers
    to, which is also the `run_key` of that batch's rows.
    """

    def get_run_time() -> datetime:
        return run_time or datetime.now(timezone.utc)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_messages = record_new_messages(transaction, batch_df, sink)
        ratings = accept_messages(transaction, batch_df, new_messages)
        ingested = bronze_ratings(ratings, get_run_time()).withColumn(
            "run_key", F.lit(transaction.version)
        )
        bronze = transaction.append(LOADED_BRONZE, ingested)
        load_ratings(transaction, bronze, transaction.read(BRONZE_MOVIES))
        notification = transaction.append(
            OUTBOUND_QUEUE, _build_notification(transaction, get_run_time())
        )
        update_queue_counters(
            transaction, batch_df, union_by_name(new_messages, notification)
        )

    initial_batch = Batch(f"{sink.name}/movies")
    catalog = bronze_movies(movies, get_run_time())
    sink.warehouse.apply(initial_batch, Transaction.overwrite, BRONZE_MOVIES, catalog)
    return sink.start(messages, process_batch)


def queue_metrics(snapshot: Snapshot, movies: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of cumulative row counts, quality metrics, and queue push and pop counts."""
    counts = full_outer_join_all(
        snapshot.read(BRONZE_RATINGS).agg(*rating_aggregates()),
        row_count(movies, "source_movies_rows"),
        stored_counts(
            *map(snapshot.read, (BRONZE_RATINGS, BRONZE_MOVIES, SILVER)),
            read_current_gold(snapshot),
        ),
    )
    queue_counts = snapshot.read(QUEUE_COUNTERS).agg(
        *(
            zero_if_null(F.sum(name)).alias(f"queue_{name}")
            for name in ("push_count", "pop_count")
        )
    )
    return full_outer_join_all(derive_metrics(counts, as_of), queue_counts)


def _build_notification(transaction: Transaction, enqueued_at: datetime) -> DataFrame:
    return transaction.spark.range(1, numPartitions=1).select(
        F.lit(transaction.version).alias("message_id"),
        F.lit(OUTBOUND).alias("channel"),
        F.lit(json.dumps({"layer": "gold", "version": transaction.version})).alias(
            "payload"
        ),
        timestamp_literal(enqueued_at).alias("enqueued_at"),
    )
