"""Audit history of all runs, including failed ones: sources, trigger, metrics and gate result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.context import context_columns
from reeltally.model import (
    DOUBLE,
    LONG,
    MOVIES_HEADER,
    RATINGS_HEADER,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from reeltally.operators.joins import lookup_join
from reeltally.operators.rows import with_constant_timestamp
from reeltally.plans.layers import cast_movies, cast_ratings
from reeltally.quality.gates import first_failed_gate
from reeltally.quality.measures import (
    LAYER_COUNTS,
    MEASURES,
    derive_metrics,
    projected_movie_counts,
    projected_rating_counts,
)
from reeltally.sources.csv import read_csv, read_run_folders
from reeltally.storage.warehouse import Warehouse

RUN_HISTORY = Table(
    "audit/runs",
    columns(
        run_key=LONG,
        started_at=TIMESTAMP,
        ratings_path=STRING,
        movies_path=STRING,
        trigger_source=STRING,
        run_id=STRING,
        scheduled_at=TIMESTAMP,
        dag_id=STRING,
        **dict.fromkeys(LAYER_COUNTS, LONG),
        **dict.fromkeys(MEASURES, DOUBLE),
        first_failed_gate=STRING,
    ),
)


def record_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Append each run's metrics and first failed gate to the history, skipping recorded runs.

    Run ids aren't unique, so the join key also includes the run key, start time and ratings path.
    """
    join_key = F.struct("run_key", "run_id", "started_at", "ratings_path")
    records = RUN_HISTORY.conform(
        runs.withColumn("first_failed_gate", first_failed_gate())
    )
    with warehouse.transaction() as transaction:
        existing = transaction.read(RUN_HISTORY).select(join_key.alias("recorded"))
        transaction.append(
            RUN_HISTORY, records.join(existing, join_key == F.col("recorded"), "anti")
        )


def measure_landed_runs(
    runs: DataFrame, ratings_root: str, movies_path: str, run_time: datetime
) -> DataFrame:
    """Compute metrics for all runs in one pass, each from the CSV files in its `run_key=N` folder.

    `runs` has the schema of the `ingest_runs` feed. All runs share the same movies source.
    """
    spark = runs.sparkSession
    ratings = cast_ratings(
        read_run_folders(spark, ratings_root, RATINGS_HEADER), keep=["run_key"]
    )
    rating_counts = projected_rating_counts(
        with_constant_timestamp(ratings, run_time), "run_key"
    )
    movies = cast_movies(read_csv(spark, movies_path, MOVIES_HEADER))
    movie_counts = projected_movie_counts(movies).first().asDict()

    run_metadata = runs.withColumns(
        {
            **context_columns(),
            "ratings_path": F.concat(F.lit(f"{ratings_root}/run_key="), "run_key"),
            "movies_path": F.lit(movies_path),
        }
    )
    counts = (
        lookup_join(run_metadata, rating_counts, "run_key")
        .withColumns({name: F.lit(count) for name, count in movie_counts.items()})
        .fillna(0, LAYER_COUNTS)
    )
    return derive_metrics(counts, run_time, *run_metadata.columns)
