"""Read source tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reeltally.errors import required_source
from reeltally.model import BINARY, BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, columns

SCHEMAS = {
    "ratings": columns(
        user_id=LONG,
        movie_id=LONG,
        rating=DOUBLE,
        rating_ts=LONG,
        ingested_at=TIMESTAMP,
        run_key=LONG,
    ),
    "movies": columns(movie_id=LONG, title=STRING, genres=STRING),
    "rating_lines": columns(
        line_id=LONG, file_name=STRING, run_key=LONG, csv_line=STRING
    ),
    "movie_lines": columns(line_id=LONG, csv_line=STRING),
    "source_archives": columns(archive_id=LONG, file_name=STRING, zip_bytes=BINARY),
    "queue_messages": columns(
        message_id=LONG, channel=STRING, payload=STRING, enqueued_at=TIMESTAMP
    ),
    "movie_changes": columns(
        change_id=LONG,
        movie_id=LONG,
        title=STRING,
        genres=STRING,
        is_delete=BOOLEAN,
        changed_at=TIMESTAMP,
    ),
    "change_arrivals": columns(change_id=LONG, arrived_at=TIMESTAMP),
    "ingest_runs": columns(
        run_key=LONG,
        started_at=TIMESTAMP,
        trigger_source=STRING,
        run_id=STRING,
        scheduled_at=TIMESTAMP,
        dag_id=STRING,
    ),
}

# Jobs that read a data directory use fixed timestamps so that their results are reproducible.
RUN_TIME = datetime(2025, 1, 1, 3, tzinfo=timezone.utc)
MEASURE_TIME = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding inference from the file footers."""
    path = f"{data_dir}/{name}.parquet"
    with required_source(path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
