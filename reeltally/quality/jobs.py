"""Jobs that build data quality reports from a directory of source tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reeltally.model import (
    BRONZE_MOVIES,
    BRONZE_RATINGS,
    GOLD,
    MOVIES_HEADER,
    RATINGS_HEADER,
    SILVER,
    Table,
)
from reeltally.operators.joins import full_outer_join_all, union_by_name
from reeltally.plans import layers
from reeltally.quality import catalog, gates, loads, measures, profile
from reeltally.quality.conformance import conformance_report
from reeltally.quality.reconciliation import reconcile_by_month
from reeltally.sources.csv import parse_lines
from reeltally.sources.tables import MEASURE_TIME, read_table, read_tables
from reeltally.storage.folders import ParquetFolders

# Evaluate the full gate report one day ahead to check that it still passes without a new load.
NEXT_CHECK_TIME = MEASURE_TIME + timedelta(days=1)


def dq_metrics_report(
    spark: SparkSession, data_dir: str, as_of: datetime = MEASURE_TIME
) -> DataFrame:
    """Return the six layer counts and the quality metrics as one row, without writing any layer."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    counts = full_outer_join_all(
        measures.projected_rating_counts(ratings),
        measures.projected_movie_counts(movies),
    )
    return measures.derive_metrics(counts, as_of)


def quality_gate_report(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_CHECK_TIME
) -> DataFrame:
    """Report every gate in order, with its observed value and pass/fail result."""
    return gates.gate_report(dq_metrics_report(spark, data_dir, as_of))


def dq_gates_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the row count, completeness and validity gates for each load."""
    return loads.gates_per_run(*read_tables(spark, data_dir, "ratings", "ingest_runs"))


def dq_freshness_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the freshness gate at noon each day to find when the data was stale."""
    return loads.freshness_timeline(read_table(spark, data_dir, "ratings"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving ratings and the number of affected Gold dates for each load."""
    return loads.arrival_profile(read_table(spark, data_dir, "ratings"))


def rating_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each load's rating distribution from that of all earlier loads."""
    return loads.distribution_drift(read_table(spark, data_dir, "ratings"))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count with the median of the previous 14 loads."""
    return loads.volume_anomalies(
        *read_tables(spark, data_dir, "ratings", "ingest_runs")
    )


def contract_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed CSV records against the declared Bronze schemas."""

    def validate_source(
        table_name: str, header: dict[str, str], layer: Table
    ) -> DataFrame:
        records = parse_lines(read_table(spark, data_dir, table_name), header.values())
        return conformance_report(records, layer.name, layer.schema)

    return union_by_name(
        validate_source("rating_lines", RATINGS_HEADER, BRONZE_RATINGS),
        validate_source("movie_lines", MOVIES_HEADER, BRONZE_MOVIES),
    )


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate movie ids and the join fan-out they would cause without deduplication."""
    return catalog.key_conflicts(*read_tables(spark, data_dir, "movies", "ratings"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rated movies with no catalog entry or title, and catalog movies with no ratings."""
    return catalog.coverage_gaps(*read_tables(spark, data_dir, "movies", "ratings"))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the landed movies file would add, remove or change in the stored catalog."""
    stored, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    return catalog.snapshot_diff(
        stored, layers.cast_movies(parse_lines(lines, MOVIES_HEADER))
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids, which splits their ratings in Gold."""
    return catalog.find_duplicate_titles(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def repeated_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent duplicates, conflicting ratings and re-ratings for each movie."""
    return profile.duplicate_rating_report(read_table(spark, data_dir, "ratings"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four rating columns: null count, distinct count, range and mode."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.numeric_profile(ratings, list(RATINGS_HEADER.values()))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check by month that every rating is either rejected or counted once in Silver and Gold."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movies = layers.movie_catalog(movies)
    output = ParquetFolders.temporary(spark)
    silver = output.overwrite(SILVER, layers.silver_ratings(ratings, movies))
    gold = output.overwrite(GOLD, layers.gold_metrics(silver, movies))
    return reconcile_by_month(ratings, silver, gold)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the two sources and the four layers."""
    return dq_metrics_report(spark, data_dir).select(*measures.LAYER_COUNTS)


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct movie ids in the catalog, counting null as a value."""
    movies = read_table(spark, data_dir, "movies")
    return measures.key_uniqueness(movies, "movie_id").select("distinct_keys")


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows with a non-null rating."""
    return _rating_measures(spark, data_dir).select(measures.COMPLETENESS)


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct movie ids as a percentage of catalog rows, after and before deduplication."""
    movies = read_table(spark, data_dir, "movies")
    metrics = measures.movie_measures(movies, layers.movie_catalog(movies))
    return metrics.select(measures.UNIQUENESS, measures.SOURCE_UNIQUENESS)


def dq_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows whose rating is in range."""
    return _rating_measures(spark, data_dir).select(measures.VALIDITY)


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours since the latest ingestion."""
    return _rating_measures(spark, data_dir).select(measures.FRESHNESS)


def gate_required_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every metric required by the gates is present."""
    return gates.presence_report(dq_metrics_report(spark, data_dir))


def gate_positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every source and layer is non-empty."""
    return gates.gate_report(dq_metrics_report(spark, data_dir), gates.POSITIVE_COUNTS)


def gate_no_row_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Silver has no more rows than Bronze after enrichment."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    silver = layers.silver_ratings(ratings, layers.movie_catalog(movies))
    return gates.row_growth_report(ratings, silver)


def gate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that completeness, uniqueness, validity and freshness meet their thresholds."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    metrics = full_outer_join_all(
        measures.rating_measures(ratings, MEASURE_TIME),
        measures.movie_measures(movies, layers.movie_catalog(movies)),
    )
    return gates.gate_report(metrics, gates.THRESHOLDS)


def _rating_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.rating_measures(
        read_table(spark, data_dir, "ratings"), MEASURE_TIME
    )
