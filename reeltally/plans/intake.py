"""Ingest landed rating lines into Bronze with strict validation, a quarantine or lineage tracking.

The lines come from the stored feed, or from files through `sources.csv.read_lines`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.context import context_columns
from reeltally.functions.columns import prevent_inlining, zero_if_null
from reeltally.functions.numbers import is_malformed, parse_as
from reeltally.functions.text import is_non_blank
from reeltally.model import (
    BRONZE_RATINGS,
    DOUBLE,
    LONG,
    MAX_RATING,
    MIN_RATING,
    RATINGS_HEADER,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from reeltally.operators.joins import lookup_join, salted_lookup_join
from reeltally.plans.layers import bronze_ratings, cast_ratings
from reeltally.quality.refusals import report_rejected_sources
from reeltally.sources.csv import parse_lines, split_lines
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import Transaction

QUARANTINE = Table(
    "quarantine/rating_lines",
    columns(line_id=LONG, file_name=STRING, csv_line=STRING, reason=STRING),
)
ACCEPTED = Table(
    "bronze/accepted_ratings", BRONZE_RATINGS.extended(line_id=LONG).schema
)

_LINEAGE = {
    "run_key": LONG,
    "file_name": STRING,
    "run_id": STRING,
    "trigger_source": STRING,
    "scheduled_at": TIMESTAMP,
    "dag_id": STRING,
}
RATINGS_WITH_LINEAGE = BRONZE_RATINGS.extended(**_LINEAGE)
INGESTION_AUDIT = Table("audit/ingestions", columns(**_LINEAGE, row_count=LONG))


def load_strictly(
    lines: DataFrame, output: ParquetFolders, run_time: datetime
) -> DataFrame:
    """Write only files with no malformed numbers to Bronze, and return a report on every file.

    A cast error would abort the whole job at an arbitrary row. Validating first lets valid files
    load and identifies the first error in each invalid file.
    """
    column_errors = [
        F.when(
            is_malformed(source_name, BRONZE_RATINGS.schema[name].dataType), source_name
        )
        for source_name, name in RATINGS_HEADER.items()
    ]
    bad_line_id = F.when(F.col("bad_column").isNotNull(), F.col("line_id"))
    file_stats = materialize(
        split_lines(lines, RATINGS_HEADER)
        .withColumn("bad_column", F.coalesce(*column_errors))
        .groupBy("file_name")
        .agg(
            F.count_if(is_non_blank("csv_line")).alias("records"),
            F.count("bad_column").alias("malformed_records"),
            F.min(bad_line_id).alias("first_bad_line_id"),
            F.min_by("bad_column", bad_line_id).alias("first_bad_column"),
        )
    )
    rejected = file_stats.filter(F.col("malformed_records") > 0)
    reason = F.format_string(
        "line %d: malformed %s", "first_bad_line_id", "first_bad_column"
    )
    report_rejected_sources(rejected, "file_name", reason, output)

    accepted = salted_lookup_join(
        lines, rejected.select("file_name"), "file_name", "left_anti"
    )
    typed = cast_ratings(parse_lines(accepted, RATINGS_HEADER), keep=["file_name"])
    bronze = output.overwrite(
        BRONZE_RATINGS.extended(file_name=STRING), bronze_ratings(typed, run_time)
    )
    loaded_counts = bronze.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    return lookup_join(file_stats, loaded_counts, "file_name").withColumn(
        "loaded_rows", zero_if_null("loaded_rows")
    )


def quarantine_ratings(
    lines: DataFrame, output: ParquetFolders, run_time: datetime
) -> DataFrame:
    """Write records valid for Silver as typed rows; quarantine the rest as raw lines with a reason.

    Returns the quarantined lines.
    """
    reason = (
        F.when(F.col("rating").isNull(), "missing_rating")
        .when(F.col("value").isNull(), "malformed_rating")
        .when(~F.col("value").between(MIN_RATING, MAX_RATING), "out_of_range")
    )
    records = (
        parse_lines(lines, RATINGS_HEADER)
        .withColumn("value", prevent_inlining(parse_as("rating", DOUBLE)))
        .withColumn("reason", reason)
    )
    accepted = cast_ratings(records.filter(F.col("reason").isNull()), keep=["line_id"])
    output.overwrite(ACCEPTED, bronze_ratings(accepted, run_time))
    return output.overwrite(QUARANTINE, records.filter(F.col("reason").isNotNull()))


def record_ingestion(
    transaction: Transaction, lines: DataFrame, runs: DataFrame, run_time: datetime
) -> None:
    """Append ratings with run and file lineage to Bronze, and their row counts to the audit table.

    A (run, file) pair that is already in the audit table is skipped in both tables.
    """
    delivery_keys = ["run_key", "file_name"]
    counts = lines.groupBy(*delivery_keys).agg(
        F.count_if(is_non_blank("csv_line")).alias("row_count")
    )
    new_deliveries = counts.join(
        transaction.read(INGESTION_AUDIT), delivery_keys, "left_anti"
    )
    audit_rows = transaction.append(
        INGESTION_AUDIT,
        lookup_join(new_deliveries, runs, "run_key").withColumns(context_columns()),
    )
    typed = cast_ratings(parse_lines(lines, RATINGS_HEADER), keep=delivery_keys)
    with_lineage = salted_lookup_join(
        typed, audit_rows, delivery_keys, "inner", census=lines
    )
    transaction.append(RATINGS_WITH_LINEAGE, bronze_ratings(with_lineage, run_time))
