"""Consumers for a message queue with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.calendar import month_start, to_utc_date
from reeltally.functions.columns import sums
from reeltally.model import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, Table, columns
from reeltally.operators.joins import union_by_name
from reeltally.sources.queue import INBOUND, OUTBOUND, explode_ratings, parse_messages
from reeltally.sources.tables import SCHEMAS
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import Transaction
from reeltally.streaming.runner import StreamSink

QUEUE_RATINGS = Table(
    "bronze/queue_ratings",
    columns(
        message_id=LONG,
        item_no=INT,
        run_id=STRING,
        user_id=LONG,
        movie_id=LONG,
        rating=DOUBLE,
        rating_ts=LONG,
    ),
)
DEAD_LETTERS = Table("errors/dead_letters", SCHEMAS["queue_messages"]).extended(
    refusal=STRING
)

_COUNTERS = (
    "push_count",
    "pop_count",
    "in_messages",
    "out_messages",
    "mismatched_messages",
)
QUEUE_COUNTERS = Table(
    "audit/queue_counters", columns(queue_date=DATE, **dict.fromkeys(_COUNTERS, LONG))
)


def consume_ratings(messages: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append ratings from accepted messages to Bronze and dead-letter the rejected messages."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_messages = record_new_messages(transaction, batch_df, sink)
        transaction.append(
            QUEUE_RATINGS, accept_messages(transaction, batch_df, new_messages)
        )

    return sink.start(messages, process_batch)


def count_traffic(messages: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Count deliveries and distinct messages (in total and by channel) per enqueue date."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        update_queue_counters(
            transaction, batch_df, record_new_messages(transaction, batch_df, sink)
        )

    return sink.start(messages.drop("payload"), process_batch)


def record_new_messages(
    transaction: Transaction, batch_df: DataFrame, sink: StreamSink
) -> DataFrame:
    """Record and return the messages this consumer has not seen before, without their payloads."""
    return transaction.append_unseen(_seen_messages_table(sink), batch_df)


def accept_messages(
    transaction: Transaction, batch_df: DataFrame, new_messages: DataFrame
) -> DataFrame:
    """Return the ratings from a batch's new messages and dead-letter the rejected messages."""
    deduplicated = batch_df.distinct().join(new_messages, "message_id", "left_semi")
    parsed = materialize(parse_messages(deduplicated))
    transaction.append(DEAD_LETTERS, parsed.filter(F.col("refusal").isNotNull()))
    return explode_ratings(parsed)


def update_queue_counters(
    transaction: Transaction, deliveries: DataFrame, new_messages: DataFrame
) -> None:
    """Count every delivery as a pop and every new message as a push."""
    queue_date = to_utc_date("enqueued_at").alias("queue_date")
    inbound_count, outbound_count = (
        F.count_if(F.col("channel") == channel) for channel in (INBOUND, OUTBOUND)
    )
    push_counts = new_messages.groupBy(queue_date).agg(
        F.count("*").alias("push_count"),
        inbound_count.alias("in_messages"),
        outbound_count.alias("out_messages"),
        (F.count("*") - inbound_count - outbound_count).alias("mismatched_messages"),
    )
    pop_counts = deliveries.groupBy(queue_date).agg(F.count("*").alias("pop_count"))
    transaction.merge(
        QUEUE_COUNTERS,
        union_by_name(push_counts, pop_counts).fillna(0),
        lambda counts: counts.groupBy("queue_date").agg(*sums(_COUNTERS)),
    )


def _seen_messages_table(sink: StreamSink) -> Table:
    """Return a consumer's deduplication table. Redeliveries keep their timestamp and partition."""

    def enqueue_month() -> Column:
        return month_start(to_utc_date("enqueued_at"))

    schema = columns(message_id=LONG, channel=STRING, enqueued_at=TIMESTAMP)
    return Table(f"state/{sink.name}/seen_messages", schema, enqueue_month)
