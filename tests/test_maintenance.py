"""Maintenance operations modify only the affected data and are idempotent."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reeltally.functions.calendar import DAY
from reeltally.maintenance import catalog, product, votes
from reeltally.maintenance.compaction import compact
from reeltally.maintenance.editions import build_gold_history, read_edition
from reeltally.maintenance.product import LOADED_BRONZE, MONTHLY_GOLD, MONTHLY_SILVER
from reeltally.model import GOLD, SILVER
from reeltally.plans.layers import bronze_ratings, gold_metrics, silver_ratings
from reeltally.storage.warehouse import Batch, Transaction
from tests.support import (
    multiset,
    epoch,
    make_df,
    rating,
    rows,
    parse_utc,
    count_written_rows,
)


@pytest.fixture
def movies(spark):
    return make_df(spark, "movies", [(1, "One", "x"), (2, "Two", "y")])


@pytest.fixture
def ratings(spark):
    return make_df(
        spark,
        "ratings",
        [
            rating(1, 1, 1.0, "2024-01-31 23:59:59", "2024-02-01", run=1),
            rating(2, 1, 5.0, "2024-01-31", "2024-04-01", run=2),
            rating(3, 2, 2.0, "2024-02-01", "2024-04-01", run=2),
            rating(4, 2, 3.0, "2024-03-01", "2024-03-02", run=1),
            rating(5, None, 4.0, None, "2024-02-01", run=1),
            rating(6, None, 4.5, None, "2024-04-01", run=2),
        ],
    )


@pytest.fixture
def loaded(warehouse, ratings, movies):
    warehouse.apply(Batch("ratings"), product.load_ratings, ratings, movies)
    return warehouse


def commit_step(warehouse, step, *args):
    """Run a step in a transaction and return the monthly Gold partitions it changed."""
    before = warehouse.snapshot().folders(MONTHLY_GOLD)
    with warehouse.transaction() as transaction:
        step(transaction, *args)
    after = warehouse.snapshot().folders(MONTHLY_GOLD)
    return {month for month in before | after if before.get(month) != after.get(month)}


def assert_built_from(warehouse, ratings, movies):
    assert rows(product.read_current_gold(warehouse.snapshot())) == rows(
        gold_metrics(ratings, movies)
    )
    assert rows(warehouse.read(SILVER)) == rows(
        SILVER.conform(silver_ratings(ratings, movies))
    )


@pytest.mark.parametrize("runs", [(1, 2, 2, 1), (2, 1, 1, 2)])
def test_incremental_loads_are_idempotent_and_match_full_rebuild(
    warehouse, ratings, movies, runs
):
    for run in runs:
        batch_df = ratings.filter(F.col("run_key") == run)
        warehouse.apply(Batch("ratings", run), product.load_ratings, batch_df, movies)
    assert_built_from(warehouse, ratings, movies)


def test_late_ratings_do_not_rewrite_monthly_partition(spark, warehouse, movies):
    base_rows = [
        rating(movie=i // 30, at=epoch("2024-01-01") + i % 30 * DAY)
        for i in range(90_000)
    ]
    late_rows = [
        rating(movie=i % 3, value=0.5, at=f"2024-01-{29 + i % 3}") for i in range(20)
    ]
    for batch_id, batch_rows in enumerate([base_rows, *([row] for row in late_rows)]):
        batch_df = make_df(spark, "ratings", batch_rows)
        warehouse.apply(
            Batch("ratings", batch_id), product.merge_gold, batch_df, movies
        )
    assert sum(count_written_rows(warehouse)) <= len(base_rows) + 2 * len(late_rows)
    expected_df = gold_metrics(make_df(spark, "ratings", base_rows + late_rows), movies)
    assert rows(product.read_current_gold(warehouse.snapshot())) == rows(expected_df)


def test_backfill_overwrites_only_target_months_even_when_empty(
    loaded, ratings, movies
):
    corrected_df = ratings.filter("user_id != 3")
    for expected_months in ({"2024-02-01"}, set()):
        date_range = (date(2024, 2, 10), date(2024, 2, 11))
        assert (
            commit_step(
                loaded, product.backfill_gold, corrected_df, movies, *date_range
            )
            == expected_months
        )
        assert rows(loaded.read(GOLD)) == rows(gold_metrics(corrected_df, movies))


def test_rollback_matches_rebuild_without_failed_run(spark, loaded, ratings, movies):
    failed_runs_df = make_df(spark, "run_key long", [(2,)])
    for expected_months in ({"2024-01-01", "2024-02-01", "none"}, set()):
        assert (
            commit_step(loaded, product.withdraw_runs, failed_runs_df, movies)
            == expected_months
        )
        assert_built_from(loaded, ratings.filter("run_key = 1"), movies)


def test_restatement_matches_rebuild_with_new_titles(spark, loaded, ratings):
    renamed_df = make_df(spark, "movies", [(1, "Uno", "x"), (2, "Two", "y")])
    for expected_months in ({"2024-01-01"}, set()):
        assert (
            commit_step(loaded, product.restate_titles, renamed_df) == expected_months
        )
        assert_built_from(loaded, ratings, renamed_df)


@pytest.mark.parametrize("month", [1, 2, 3, 4, 5])
def test_edition_matches_gold_as_of_month_end(ratings, movies, month):
    ingested_df = ratings.filter(
        F.col("ingested_at") < parse_utc(f"2024-{month + 1:02d}-01")
    )
    edition_df = read_edition(build_gold_history(ratings), date(2024, month, 15))
    assert rows(edition_df) == rows(gold_metrics(ingested_df, movies).drop("title"))


def test_out_of_order_update_does_not_restore_deleted_movie(spark, warehouse, movies):
    delete = (1, 1, None, None, True, parse_utc("2024-03-01"))
    stale_update = (2, 1, "Back", "x", False, parse_utc("2024-02-01"))
    commit_step(warehouse, catalog.store_catalog, movies)
    for change in (delete, stale_update, stale_update):
        commit_step(
            warehouse, catalog.merge_changes, make_df(spark, "movie_changes", [change])
        )
        assert rows(catalog.read_current_catalog(warehouse.snapshot())) == multiset(
            (2, "Two", "y", None)
        )


def test_single_change_to_large_catalog_writes_one_row(spark, warehouse):
    movies_df = make_df(
        spark, "movies", [(movie_id, "Old", "x") for movie_id in range(5_000)]
    )
    changes_df = make_df(
        spark, "movie_changes", [(1, 7, "New", "x", False, parse_utc("2024-01-01"))]
    )
    commit_step(warehouse, catalog.store_catalog, movies_df)
    commit_step(warehouse, catalog.merge_changes, changes_df)
    assert sum(count_written_rows(warehouse)) == 5_001
    title_counts = rows(catalog.read_current_catalog(warehouse.snapshot()), "title")
    assert title_counts == {("Old",): 4_999, ("New",): 1}


@pytest.mark.parametrize("upsert", [votes.upsert_votes, votes.upsert_changed_votes])
def test_vote_upsert_is_independent_of_arrival_order(spark, warehouse, upsert):
    vote_versions = [
        (5.0, None, "2024-09-01"),
        (4.0, 7, "2024-01-01"),
        (1.0, 7, "2024-01-02"),
    ]
    for batch_votes in zip(*permutations(vote_versions)):
        batch_df = make_df(
            spark,
            "ratings",
            [rating(user_id, 1, *vote) for user_id, vote in enumerate(batch_votes)],
        )
        with warehouse.transaction() as transaction:
            upsert(transaction, batch_df, fold_after=3)
            assert votes.upsert_changed_votes(
                transaction, batch_df, fold_after=3
            ).isEmpty()
    current_df = votes.read_current_ratings(warehouse.snapshot())
    assert rows(current_df, "user_id", "rating") == multiset(
        *((user_id, 1.0) for user_id in range(6))
    )


def test_compaction_meets_target_file_size_and_is_atomic(spark, warehouse, movies):
    for run in range(6):
        batch_df = make_df(
            spark, "ratings", [rating(i % 2, run=run) for i in range(200)]
        )
        warehouse.apply(Batch("ratings", run), product.append_silver, batch_df, movies)
    original_rows = rows(warehouse.read(MONTHLY_SILVER))
    file_stats = warehouse.snapshot().file_sizes(MONTHLY_SILVER).first()
    assert file_stats.files >= 6

    with pytest.raises(InterruptedError), warehouse.transaction() as transaction:
        compact(transaction, MONTHLY_SILVER)
        raise InterruptedError
    assert rows(warehouse.read(MONTHLY_SILVER)) == original_rows

    commit_step(warehouse, compact, MONTHLY_SILVER, file_stats.bytes // 3 + 1)
    assert warehouse.snapshot().file_sizes(MONTHLY_SILVER).first().files == 3
    assert rows(warehouse.read(MONTHLY_SILVER)) == original_rows


def test_compaction_preserves_rows_of_unpartitioned_table(spark, warehouse):
    for timestamp in range(3):
        batch_df = bronze_ratings(
            make_df(spark, "ratings", [rating(at=timestamp)]), parse_utc("2025-01-01")
        )
        commit_step(warehouse, Transaction.append, LOADED_BRONZE, batch_df)
    original_rows = rows(warehouse.read(LOADED_BRONZE))
    commit_step(warehouse, compact, LOADED_BRONZE)
    assert warehouse.snapshot().file_sizes(LOADED_BRONZE).first().files == 1
    assert rows(warehouse.read(LOADED_BRONZE)) == original_rows


def test_merge_rejects_gold_view_with_narrower_schema(loaded):
    with pytest.raises(ValueError, match="is stored as"):
        commit_step(loaded, Transaction.merge, GOLD, loaded.read(GOLD), lambda df: df)
