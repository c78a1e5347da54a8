"""Publish delivered ratings files, applying quality gates to each file separately."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import is_non_blank
from reeltally.maintenance.product import LOADED_BRONZE, load_ratings, restate_titles
from reeltally.model import (
    BRONZE_MOVIES,
    DOUBLE,
    LONG,
    RATINGS_HEADER,
    SILVER,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from reeltally.operators.joins import lookup_join, salted_lookup_join
from reeltally.operators.rows import with_constant_timestamp
from reeltally.plans.layers import bronze_movies, bronze_ratings, cast_ratings
from reeltally.quality.gates import LOAD_GATES, first_failed_gate
from reeltally.quality.measures import rating_counts, with_rating_percentages
from reeltally.sources.csv import parse_lines, split_lines
from reeltally.storage.warehouse import Transaction

DELIVERY_AUDIT = Table(
    "audit/deliveries",
    columns(
        file_name=STRING,
        bronze_ratings_rows=LONG,
        silver_rows=LONG,
        dq_completeness_rating_pct=DOUBLE,
        dq_valid_rating_range_pct=DOUBLE,
        first_failed_gate=STRING,
        checked_at=TIMESTAMP,
    ),
)


def check_deliveries(lines: DataFrame) -> DataFrame:
    """Return each file's row counts, quality metrics and first failed gate (null if all pass)."""
    typed = cast_ratings(
        split_lines(lines, RATINGS_HEADER), keep=["file_name", "csv_line"]
    )
    counts = typed.groupBy("file_name").agg(
        *rating_counts(counted=is_non_blank("csv_line"))
    )
    return with_rating_percentages(counts).withColumn(
        "first_failed_gate", first_failed_gate(LOAD_GATES)
    )


def publish_deliveries(
    transaction: Transaction, lines: DataFrame, movies: DataFrame, run_time: datetime
) -> None:
    """Load files that pass the gates into Bronze, Silver and Gold, and audit each file's result.

    Already published file names are skipped, so a redelivery can't duplicate or overwrite data.
    A rejected file can be fixed and delivered again.
    """

    def select_passing_files(audit_rows: DataFrame) -> DataFrame:
        return audit_rows.filter(F.col("first_failed_gate").isNull()).select(
            "file_name"
        )

    published = select_passing_files(transaction.read(DELIVERY_AUDIT))
    checked = lookup_join(check_deliveries(lines), published, "file_name", "left_anti")
    audit_rows = transaction.append(
        DELIVERY_AUDIT, with_constant_timestamp(checked, run_time, "checked_at")
    )
    if select_passing_files(audit_rows).isEmpty():
        return

    accepted = salted_lookup_join(
        lines, select_passing_files(audit_rows), "file_name", "left_semi"
    )
    typed = cast_ratings(parse_lines(accepted, RATINGS_HEADER), keep=["run_key"])
    bronze = transaction.append(LOADED_BRONZE, bronze_ratings(typed, run_time))
    load_ratings(transaction, bronze, _publish_catalog(transaction, movies, run_time))


def _publish_catalog(
    transaction: Transaction, movies: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite Bronze movies and propagate title changes to already published data."""
    old_titles = transaction.read(BRONZE_MOVIES).select("movie_id", "title")
    catalog = transaction.overwrite(BRONZE_MOVIES, bronze_movies(movies, run_time))
    changed = (
        old_titles.union(catalog.select(old_titles.columns))
        .groupBy(old_titles.columns)
        .count()
        .filter("count = 1")
    )
    if transaction.folders(SILVER) and not changed.isEmpty():
        restate_titles(transaction, catalog)
    return catalog
