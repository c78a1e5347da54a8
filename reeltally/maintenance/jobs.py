"""Table maintenance jobs that read their source feeds from a data directory.

Each job first writes the tables it maintains to its own warehouse.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.calendar import (
    epoch_to_timestamp,
    timestamp_literal,
    month_start,
)
from reeltally.maintenance import catalog, product, votes
from reeltally.maintenance.compaction import TARGET_FILE_BYTES, compact
from reeltally.maintenance.editions import GOLD_HISTORY, build_gold_history
from reeltally.model import GOLD_KEY
from reeltally.operators.totals import STATISTICS
from reeltally.plans.layers import movie_catalog, valid_ratings
from reeltally.quality.loads import failed_runs
from reeltally.sources.replay import split_into_batches
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import (
    PARTITION,
    Batch,
    Snapshot,
    Warehouse,
    partition_name,
)

# The merge and backfill jobs start from Gold as of this time.
FIRST_PUBLICATION = datetime(2024, 7, 1, tzinfo=timezone.utc)
BACKFILL_FROM = date(2024, 5, 1)
BACKFILL_TO = date(2024, 8, 31)


def gold_incremental_merge(
    spark: SparkSession, data_dir: str, since: datetime = FIRST_PUBLICATION
) -> DataFrame:
    """Merge ratings ingested at or after `since` and return Gold with each row's merge action."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movies = materialize(movie_catalog(movies))
    warehouse = _build_gold_before(since, ratings, movies)
    new_ratings = ratings.filter(F.col("ingested_at") >= timestamp_literal(since))
    warehouse.apply(Batch("ratings", 1), product.merge_gold, new_ratings, movies)
    return product.get_merge_actions(warehouse.snapshot())


def gold_backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FROM,
    last: date = BACKFILL_TO,
) -> DataFrame:
    """Backfill only the given months of a stale Gold table from all ratings, then return Gold."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movies = movie_catalog(movies)
    warehouse = _build_gold_before(FIRST_PUBLICATION, ratings, movies)
    with warehouse.transaction() as transaction:
        product.backfill_gold(transaction, ratings, movies, first, last)
    return product.read_current_gold(warehouse.snapshot())


def gold_rollback_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loads that fail their quality checks and return the Gold rows that change."""
    ratings = read_table(spark, data_dir, "ratings")
    warehouse = Warehouse.temporary(spark)
    # The output has no titles, so an empty catalog is sufficient.
    movies = catalog.read_current_catalog(warehouse.snapshot())
    warehouse.apply(Batch("ratings"), product.load_ratings, ratings, movies)
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        product.withdraw_runs(transaction, materialize(failed_runs(ratings)), movies)
    return (
        product.diff_gold(before, warehouse.snapshot())
        .filter(F.col("action") != "unchanged")
        .select(
            *GOLD_KEY,
            F.col("action").alias("rollback_action"),
            "old_count",
            *STATISTICS,
        )
    )


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every Gold row, by monthly edition."""
    history = build_gold_history(read_table(spark, data_dir, "ratings"))
    return ParquetFolders.temporary(spark).overwrite(GOLD_HISTORY, history)


def gold_title_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply catalog title changes to Silver and Gold and return the affected movies."""
    ratings, movies, changes = read_tables(
        spark, data_dir, "ratings", "movies", "movie_changes"
    )
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        catalog.store_catalog(transaction, movies)
        product.load_ratings(
            transaction, ratings, catalog.read_current_catalog(transaction)
        )
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        catalog.merge_changes(transaction, changes)
        product.restate_titles(transaction, catalog.read_current_catalog(transaction))
    return product.diff_titles(before, warehouse.snapshot())


def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed in batches and return the current catalog."""
    movies, changes = read_tables(spark, data_dir, "movies", "movie_changes")
    warehouse = Warehouse.temporary(spark)
    warehouse.apply(Batch("movies"), catalog.store_catalog, movies)
    for batch_id, batch_df in enumerate(
        split_into_batches(changes, F.col("change_id"))
    ):
        warehouse.apply(
            Batch("movie_changes", batch_id), catalog.merge_changes, batch_df
        )
    return catalog.read_current_catalog(warehouse.snapshot())


def movies_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each movie's title and genres."""
    history = catalog.build_catalog_history(
        *read_tables(spark, data_dir, "movies", "movie_changes")
    )
    return ParquetFolders.temporary(spark).overwrite(catalog.MOVIE_HISTORY, history)


def silver_asof_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid ratings with their movie's title and genres as of the rating time."""
    ratings, movies, changes = read_tables(
        spark, data_dir, "ratings", "movies", "movie_changes"
    )
    valid_df = valid_ratings(ratings).select(
        "movie_id", "user_id", "rating", "rating_ts"
    )
    return catalog.enrich_as_of(
        valid_df, movie_catalog(movies), changes, epoch_to_timestamp("rating_ts")
    )


def current_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ratings in batches and return the current rating per user and movie."""
    warehouse = Warehouse.temporary(spark)
    batches = split_into_batches(
        read_table(spark, data_dir, "ratings"), F.col("run_key")
    )
    for batch_id, batch_df in enumerate(batches):
        warehouse.apply(Batch("ratings", batch_id), votes.upsert_votes, batch_df)
    with warehouse.transaction() as transaction:
        votes.compact_current_ratings(transaction)
    return votes.read_current_ratings(warehouse.snapshot())


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    appends: int = 8,
) -> DataFrame:
    """Compact Silver and return each month's totals, with file counts before and after.

    Loads are first split round-robin across `appends` writes, each adding files to every month.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movies = materialize(movie_catalog(movies))
    silver = product.MONTHLY_SILVER
    warehouse = Warehouse.temporary(spark)
    for batch_id in range(appends):
        batch_df = ratings.filter(F.pmod("run_key", F.lit(appends)) == batch_id)
        warehouse.apply(
            Batch("ratings", batch_id), product.append_silver, batch_df, movies
        )
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        compact(transaction, silver, target_bytes)
    after = warehouse.snapshot()

    def get_file_counts(snapshot: Snapshot, alias: str) -> DataFrame:
        return snapshot.file_sizes(silver).select(
            PARTITION, F.col("files").alias(alias)
        )

    return (
        after.read(silver)
        .groupBy(month_start("rating_date").alias("rating_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("title").alias("titled_rows"),
        )
        .withColumn(PARTITION, partition_name(silver))
        .join(get_file_counts(before, "files_before"), PARTITION)
        .join(get_file_counts(after, "files_after"), PARTITION)
        .withColumnRenamed("rating_date", "month_start")
        .drop(PARTITION)
    )


def _build_gold_before(
    cutoff: datetime, ratings: DataFrame, movies: DataFrame
) -> Warehouse:
    warehouse = Warehouse.temporary(ratings.sparkSession)
    initial_ratings = ratings.filter(F.col("ingested_at") < timestamp_literal(cutoff))
    warehouse.apply(Batch("ratings", 0), product.merge_gold, initial_ratings, movies)
    return warehouse
