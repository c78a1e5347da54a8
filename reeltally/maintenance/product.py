"""Incremental updates to the Silver and Gold tables.

Both are partitioned by rating month. Loads are append-only: rows go to Silver and aggregates to
Gold, which stores each row's sum to keep averages exact. Corrections rewrite the affected months.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import DAY, calendar_day, date_to_epoch, month_start
from reeltally.functions.columns import ColumnOrName, zero_if_null
from reeltally.model import BRONZE_RATINGS, DOUBLE, GOLD, GOLD_KEY, LONG, SILVER
from reeltally.operators.joins import lookup_join, bloom_prefilter, salted_lookup_join
from reeltally.operators.totals import combine_totals, with_mean
from reeltally.plans.layers import (
    daily_totals,
    silver_ratings,
    enrich_totals,
    with_title,
)
from reeltally.storage.exports import export_table
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import Snapshot, Transaction, Warehouse, partitions_of


def _month_of_rating() -> Column:
    return month_start("rating_date")


def _merge_gold_totals(rows: DataFrame) -> DataFrame:
    totals = combine_totals(
        rows,
        *GOLD_KEY,
        title=F.max_by("title", "last_version"),
        first_version=F.min("first_version"),
        last_version=F.max("last_version"),
    )
    return with_mean(totals)


LOADED_BRONZE = BRONZE_RATINGS.extended(run_key=LONG)
MONTHLY_SILVER = SILVER.extended(run_key=LONG).partitioned(_month_of_rating)
MONTHLY_GOLD = (
    GOLD.extended(rating_sum=DOUBLE, first_version=LONG, last_version=LONG)
    .partitioned(_month_of_rating)
    .keyed(*GOLD_KEY, combine=_merge_gold_totals)
)


def read_current_gold(
    snapshot: Snapshot, months: Iterable[str] | None = None
) -> DataFrame:
    """Read Gold's declared columns, optionally limited to `months` (see `list_gold_months`)."""
    return snapshot.read(MONTHLY_GOLD, months).select(GOLD.schema.names)


def list_gold_months(snapshot: Snapshot, first: date, last: date) -> list[str]:
    """List Gold's partitions from the month of `first` through the month of `last`."""
    start = first.replace(day=1).isoformat()
    end = last.isoformat()
    return [month for month in snapshot.folders(MONTHLY_GOLD) if start <= month <= end]


def export_gold(warehouse: Warehouse) -> str:
    """Export the last committed Gold as plain Parquet at its standard path and return that path."""
    return export_table(warehouse, MONTHLY_GOLD, GOLD)


def with_versions(gold: DataFrame, transaction: Transaction) -> DataFrame:
    """Set `first_version` and `last_version` on Gold rows to the transaction's commit version."""
    version = F.lit(transaction.version)
    return gold.withColumns({"first_version": version, "last_version": version})


def append_silver(
    transaction: Transaction, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append a load's valid ratings to Silver and return them, keeping `run_key` for rollbacks."""
    return transaction.append(MONTHLY_SILVER, silver_ratings(ratings, catalog))


def merge_gold(
    transaction: Transaction, ratings: DataFrame, catalog: DataFrame
) -> None:
    """Merge ratings into Gold by rating date, however late they arrive, without reading Gold."""
    filtered_catalog = bloom_prefilter(catalog, ratings.select("movie_id"))
    transaction.add(
        MONTHLY_GOLD, _build_gold_rows(transaction, ratings, filtered_catalog)
    )


def rebuild_gold(
    transaction: Transaction, ratings: DataFrame, catalog: DataFrame
) -> None:
    """Overwrite all of Gold with aggregates computed from `ratings`."""
    transaction.overwrite(MONTHLY_GOLD, _build_gold_rows(transaction, ratings, catalog))


def load_ratings(
    transaction: Transaction, ratings: DataFrame, catalog: DataFrame
) -> None:
    """Append Bronze ratings to Silver, then merge the appended rows into Gold."""
    merge_gold(transaction, append_silver(transaction, ratings, catalog), catalog)


def backfill_gold(
    transaction: Transaction,
    ratings: DataFrame,
    catalog: DataFrame,
    first: date,
    last: date,
) -> None:
    """Fully recompute Gold's partitions from the month of `first` through the month of `last`.

    Any month in the range that no longer has ratings is emptied.
    """
    start = date_to_epoch(month_start(calendar_day(first)))
    end = date_to_epoch(F.last_day(calendar_day(last))) + DAY
    ratings_in_range = ratings.filter(
        (F.col("rating_ts") >= start) & (F.col("rating_ts") < end)
    )
    months = list_gold_months(transaction, first, last)
    transaction.replace(
        MONTHLY_GOLD, _build_gold_rows(transaction, ratings_in_range, catalog), months
    )


def withdraw_runs(
    transaction: Transaction, runs: DataFrame, catalog: DataFrame
) -> None:
    """Roll back `runs` by deleting their Silver rows and recomputing Gold from the remainder.

    Min and max can't be reversed incrementally, so the affected months are re-aggregated.
    """
    runs = runs.select("run_key")
    runs_by_month = _distinct_values_by_month(
        transaction.read(MONTHLY_SILVER), "run_key"
    )
    if months := partitions_of(
        MONTHLY_SILVER, lookup_join(runs_by_month, runs, "run_key", "left_semi")
    ):
        affected_rows = transaction.read(MONTHLY_SILVER, months)
        remaining_rows = salted_lookup_join(affected_rows, runs, "run_key", "left_anti")
        silver = transaction.replace(
            MONTHLY_SILVER, remaining_rows, months, rebalance=False
        )
        transaction.replace(
            MONTHLY_GOLD, _build_gold_rows(transaction, silver, catalog), months
        )


def restate_titles(transaction: Transaction, catalog: DataFrame) -> None:
    """Update Silver and Gold titles to match `catalog`, using null for movies missing from it.

    Rows are joined only to the changed titles, a much smaller set than the full catalog.
    """
    for table in (MONTHLY_SILVER, MONTHLY_GOLD):
        existing = transaction.read(table)
        titles = existing.select("movie_id", F.col("title").alias("old")).distinct()
        stale_titles = with_title(titles, catalog).filter(~F.equal_null("old", "title"))
        changes = materialize(
            stale_titles.select("movie_id", F.struct("title").alias("new")).distinct()
        )
        affected_movies = lookup_join(
            _distinct_values_by_month(existing, "movie_id"),
            changes,
            "movie_id",
            "left_semi",
        )
        if months := partitions_of(table, affected_movies):
            title = F.coalesce("new", F.struct("title"))["title"]
            joined = salted_lookup_join(
                transaction.read(table, months), changes, "movie_id"
            )
            transaction.replace(
                table, joined.withColumn("title", title), months, rebalance=False
            )


def get_merge_actions(snapshot: Snapshot) -> DataFrame:
    """Return Gold with the `merge_action` that the snapshot's commit applied to each row.

    The action is 'inserted', 'updated' or 'unchanged'.
    """
    action = (
        F.when(F.col("first_version") == snapshot.version, "inserted")
        .when(F.col("last_version") == snapshot.version, "updated")
        .otherwise("unchanged")
    )
    return snapshot.read(MONTHLY_GOLD).select(
        *GOLD.schema.names, action.alias("merge_action")
    )


def diff_gold(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every Gold row in either snapshot with its `after` values, `old_count` and `action`.

    The action is derived from the rating count: 'inserted', 'deleted', 'updated' or 'unchanged'.
    Only rewritten partitions are compared.
    """
    old_folders = before.folders(GOLD)
    new_folders = after.folders(GOLD)
    unchanged_months = {
        month for month in new_folders if old_folders.get(month) == new_folders[month]
    }
    unchanged_df = read_current_gold(after, unchanged_months).withColumns(
        {"old_count": F.col("ratings_count"), "action": F.lit("unchanged")}
    )

    join_key = F.struct(*GOLD_KEY).alias("key")
    old_count = F.col("ratings_count").alias("old_count")
    old_df = read_current_gold(before, old_folders.keys() - unchanged_months).select(
        join_key, old_count
    )
    new_df = (
        read_current_gold(after, new_folders.keys() - unchanged_months)
        .select(join_key, "*")
        .drop(*GOLD_KEY)
    )
    action = (
        F.when(F.col("old_count").isNull(), "inserted")
        .when(F.col("ratings_count").isNull(), "deleted")
        .when(F.col("ratings_count") != F.col("old_count"), "updated")
        .otherwise("unchanged")
    )
    # A struct key makes the join null-safe on both rating_date and movie_id.
    return (
        new_df.join(old_df, "key", "full")
        .select("key.*", "*", action.alias("action"))
        .withColumn("ratings_count", zero_if_null("ratings_count"))
        .drop("key")
        .unionByName(unchanged_df)
    )


def diff_titles(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return Gold's title changes per movie and old title, with counts of the affected rows."""
    old_titles = (
        read_current_gold(before)
        .groupBy("movie_id", F.col("title").alias("old_title"))
        .agg(
            F.sum("ratings_count").alias("silver_rows"), F.count("*").alias("gold_rows")
        )
    )
    new_titles = (
        read_current_gold(after)
        .select("movie_id", F.col("title").alias("new_title"))
        .distinct()
    )
    return (
        old_titles.join(new_titles, "movie_id")
        .filter(~F.col("old_title").eqNullSafe(F.col("new_title")))
        .select("movie_id", "old_title", "new_title", "silver_rows", "gold_rows")
    )


def _build_gold_rows(
    transaction: Transaction, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    return with_versions(enrich_totals(daily_totals(ratings), catalog), transaction)


def _distinct_values_by_month(rows: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Return the distinct values of `cols` per month, with `rating_date` truncated to the month."""
    return rows.select(_month_of_rating().alias("rating_date"), *cols).distinct()
