"""Jobs that replay stored source tables through streaming queries and return the final tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.analytics.published import read_gold_parquet
from reeltally.functions.calendar import timestamp_literal
from reeltally.maintenance import product
from reeltally.maintenance.catalog import with_arrival_time
from reeltally.model import GOLD, RATINGS_HEADER, SILVER
from reeltally.operators.joins import union_by_name
from reeltally.plans.jobs import type_movies
from reeltally.plans.layers import movie_catalog
from reeltally.quality.gates import (
    RUN_GATES,
    STREAM_GATES,
    enforce,
    gate_report,
    warn_of_failure,
)
from reeltally.quality.measures import COMPLETENESS, VALIDITY
from reeltally.sources.csv import land_lines
from reeltally.sources.replay import split_into_batches, split_at, batch_boundaries
from reeltally.sources.tables import MEASURE_TIME, RUN_TIME, read_table, read_tables
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize, scratch_folder
from reeltally.storage.warehouse import Batch, Warehouse
from reeltally.streaming import closing, layers, medallion, monitors, queue, raters
from reeltally.streaming.runner import StreamSink, replay

# Ingestion-time cutoffs: Gold is rebuilt before the first and streamed from the second onward.
MERGED_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
STREAMED_FROM = datetime(2024, 7, 1, tzinfo=timezone.utc)

_ARRIVAL_COLUMNS = {"ratings": "ingested_at", "queue_messages": "enqueued_at"}


def stream_ingest_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to Silver as ratings CSV files land, and return the table."""
    sink = StreamSink(Warehouse.temporary(spark), "silver")
    catalog = materialize(movie_catalog(type_movies(spark, data_dir)))
    landing_dir = scratch_folder(spark, "landing")
    for lines in split_into_batches(
        read_table(spark, data_dir, "rating_lines"), F.col("line_id")
    ):
        land_lines(lines, RATINGS_HEADER, landing_dir)
        layers.ingest_silver(landing_dir, catalog, sink).awaitTermination()
    return sink.warehouse.read(SILVER).drop("ingested_at")


def stream_publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold per micro-batch, then enforce quality gates on input and output batch counts."""
    catalog = materialize(movie_catalog(read_table(spark, data_dir, "movies")))
    sink = _replay_feed(spark, data_dir, "ratings", layers.publish_gold, catalog)
    enforce(gate_report(sink.counters(), STREAM_GATES))
    return product.read_current_gold(sink.warehouse.snapshot())


def maintained_gold_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's Parquet export after each stage: rebuild, merge and streaming update."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    catalog = materialize(movie_catalog(movies))
    warehouse = Warehouse.temporary(spark)
    ingested_at = F.col("ingested_at")
    is_rebuilt = ingested_at < timestamp_literal(MERGED_FROM)
    is_streamed = ingested_at >= timestamp_literal(STREAMED_FROM)

    def snapshot_export(stage: str) -> DataFrame:
        gold = read_gold_parquet(spark, f"{warehouse.root}/{GOLD.folder}")
        return materialize(gold.select(F.lit(stage).alias("stage"), "*"))

    def publish(
        stage: str, process_batch: Callable[..., None], predicate: Column
    ) -> DataFrame:
        warehouse.apply(Batch(stage), process_batch, ratings.filter(predicate), catalog)
        product.export_gold(warehouse)
        return snapshot_export(stage)

    rebuilt = publish("rebuilt", product.rebuild_gold, is_rebuilt)
    merged = publish("merged", product.merge_gold, ~is_rebuilt & ~is_streamed)
    sink = StreamSink(warehouse, "streamed", after_commit=product.export_gold)
    batches = split_into_batches(
        ratings.filter(is_streamed), F.unix_micros(ingested_at)
    )
    replay(lambda stream: layers.publish_gold(stream, catalog, sink), batches)
    return union_by_name(rebuilt, merged, snapshot_export("streamed"))


def queue_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue-to-queue medallion pipeline, log any failed quality gate, and return Gold."""
    movies = read_table(spark, data_dir, "movies")
    sink = _replay_feed(
        spark,
        data_dir,
        "queue_messages",
        medallion.run_between_queues,
        movies,
        run_time=RUN_TIME,
    )
    snapshot = sink.warehouse.snapshot()
    metrics = medallion.queue_metrics(snapshot, movies, MEASURE_TIME)
    warn_of_failure(gate_report(metrics, RUN_GATES + STREAM_GATES))
    return product.read_current_gold(snapshot)


def stream_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings with redelivered duplicates removed."""
    output = ParquetFolders.temporary(spark)
    _replay_feed(
        spark,
        data_dir,
        "ratings",
        layers.drop_resent,
        output.path(layers.DISTINCT_RATINGS),
    )
    return output.read(layers.DISTINCT_RATINGS)


def stream_live_catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid ratings with the catalog as of ingestion time, replaying both feeds in sync.

    Changes are ordered by their first logged arrival time, falling back to their effective time.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    changes = with_arrival_time(
        *read_tables(spark, data_dir, "movie_changes", "change_arrivals")
    )
    sink = StreamSink(Warehouse.temporary(spark), "enrich_live")
    boundaries = batch_boundaries(ratings, F.unix_micros("ingested_at"))
    arrival = F.coalesce("arrived_at", "changed_at")
    replay(
        lambda *streams: layers.enrich_live(*streams, movies, sink),
        split_at(ratings, F.unix_micros("ingested_at"), boundaries),
        split_at(materialize(changes), F.unix_micros(arrival), boundaries),
    )
    return sink.warehouse.read(layers.LIVE_RATINGS)


def stream_queue_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings from accepted inbound queue messages, processing each message once."""
    sink = _replay_feed(spark, data_dir, "queue_messages", queue.consume_ratings)
    return sink.warehouse.read(queue.QUEUE_RATINGS)


def stream_queue_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily queue traffic counts."""
    sink = _replay_feed(spark, data_dir, "queue_messages", queue.count_traffic)
    return sink.warehouse.read(queue.QUEUE_COUNTERS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness, validity, unknown-movie row counts and alerts per ingestion date."""
    movies = read_table(spark, data_dir, "movies")
    sink = _replay_feed(spark, data_dir, "ratings", monitors.monitor_quality, movies)
    return sink.warehouse.read(monitors.DAILY_QUALITY).select(
        "ingest_date",
        F.col("bronze_ratings_rows").alias("row_count"),
        COMPLETENESS,
        VALIDITY,
        "unmatched_rows",
        "alert",
    )


def stream_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding 24-hour windows in which a movie received at least five ratings."""
    sink = _replay_feed(spark, data_dir, "ratings", monitors.watch_activity)
    return sink.warehouse.read(monitors.HIGH_ACTIVITY_WINDOWS)


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized daily aggregates."""
    sink = _replay_feed(spark, data_dir, "ratings", closing.close_days)
    return sink.warehouse.read(closing.CLOSED_DAYS)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating sessions."""
    sink = _replay_feed(spark, data_dir, "ratings", raters.track_sessions)
    return sink.warehouse.read(raters.SESSIONS).drop("rating_sum")


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's current score, counting one vote per user."""
    sink = _replay_feed(spark, data_dir, "ratings", raters.track_scores)
    return sink.warehouse.read(raters.SCORES).drop("vote_sum")


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
    *args,
    **kwargs,
) -> StreamSink:
    """Replay a table through `start_query(stream, *args, sink, **kwargs)` into a new warehouse."""
    sink = StreamSink(Warehouse.temporary(spark), start_query.__name__)
    batches = split_into_batches(
        read_table(spark, data_dir, table_name),
        F.unix_micros(_ARRIVAL_COLUMNS[table_name]),
    )
    replay(lambda stream: start_query(stream, *args, sink, **kwargs), batches)
    return sink
