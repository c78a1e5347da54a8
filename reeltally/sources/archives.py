"""Zip archive sources, each expected to contain a ratings.csv and a movies.csv.

Tasks decompress archives into blocks of lines. Validation and field parsing are DataFrame
operations on those blocks, so even a single large archive is parsed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.errors import DataQualityError, required_source
from reeltally.functions.columns import prevent_inlining
from reeltally.functions.text import get_csv_field, split_csv_line
from reeltally.model import MOVIES_HEADER, RATINGS_HEADER
from reeltally.operators.joins import estimated_bytes
from reeltally.sources import zipfiles

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(zipfiles)

RATINGS_MEMBER = "ratings.csv"
MOVIES_MEMBER = "movies.csv"
MEMBER_HEADERS = {RATINGS_MEMBER: RATINGS_HEADER, MOVIES_MEMBER: MOVIES_HEADER}

# Statuses of archives in which both files can be loaded.
USABLE_STATUSES = ("empty_ratings", "empty_movies", "ok")

_BYTES_PER_TASK = 16 << 20
_ARCHIVES_PER_TASK = 1_000


def read_archives(
    spark: SparkSession, path: str, *, required: bool = True
) -> DataFrame:
    """Read all files at a path or glob as (archive, content), where `archive` is the file path."""
    with required_source(path):
        files = spark.read.format("binaryFile").load(path)
    file_paths = [unquote(uri.replace(":///", ":/", 1)) for uri in files.inputFiles()]
    if required and not file_paths:
        raise DataQualityError(f"No source file at {path}")
    # Spark lists zero-byte files but doesn't read them. Add them back so they get rejected.
    listed = spark.createDataFrame(
        pa.table({"path": pa.array(file_paths, pa.string())})
    )
    empty = listed.join(files.select("path"), "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    # Without coalescing, Spark starts a task and a Python call for every few dozen small files.
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_bytes(files) / _BYTES_PER_TASK),
        math.ceil(len(file_paths) / _ARCHIVES_PER_TASK),
    )
    return (
        files.select("path", "content")
        .union(empty)
        .toDF("archive", "content")
        .coalesce(num_tasks)
    )


def land_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write stored archives as zip files and read them back, identified by `archive_id`.

    The original file names may be duplicates or invalid paths; `archive_names` recovers them.
    """
    files = archives.select(
        F.concat("archive_id", F.lit(".zip")).alias("name"),
        F.col("zip_bytes").alias("content"),
    )
    write_files = partial(zipfiles.write_files, folder=folder)
    files.mapInArrow(write_files, "name string").write.save(
        format="noop", mode="append"
    )
    landed = read_archives(archives.sparkSession, folder, required=False)
    return landed.withColumn(
        "archive", F.regexp_extract("archive", r"([^/]+)\.zip$", 1)
    )


def archive_names(archives: DataFrame) -> DataFrame:
    """Map each landed `archive` to its original `file_name`."""
    return archives.select(
        F.col("archive_id").cast("string").alias("archive"), "file_name"
    )


def archive_id(archive_col: str = "archive") -> Column:
    """Cast a landed archive's identifier back to its numeric `archive_id`."""
    return F.col(archive_col).cast("long").alias("archive_id")


def unpack(
    archives: DataFrame,
    members: Collection[str] = tuple(MEMBER_HEADERS),
    block_characters: int = zipfiles.BLOCK_CHARACTERS,
) -> DataFrame:
    """Extract blocks of records from every member with a matching name, in any directory.

    Each archive also emits a trailer row with a null member, with `error` set if it is corrupt.
    Corruption may be detected after some blocks are emitted, so filter them by `check_archives`.
    """
    decompress = partial(
        zipfiles.inflate, names=members, block_characters=block_characters
    )
    blocks = archives.select("archive", "content").mapInArrow(
        decompress, from_arrow_schema(zipfiles.BLOCK_SCHEMA)
    )
    return blocks.withColumn("file", F.substring_index("member", "/", -1))


def check_archives(blocks: DataFrame) -> DataFrame:
    """Return each archive's `status`, any read `error`, and its record counts if it is usable."""

    def member_aggregates(member: str, label: str) -> list[Column]:
        is_member = F.col("file") == member
        is_first_block = is_member & (F.col("records_before") == 0)
        missing_cols = F.array_except(
            F.lit(list(MEMBER_HEADERS[member])), _header_names()
        )
        return [
            F.min(F.when(is_member, F.col("member_no"))).alias(f"first_{label}"),
            F.max(F.when(is_member, F.col("member_no"))).alias(f"last_{label}"),
            F.bool_or(is_first_block & (F.size(missing_cols) > 0)).alias(
                f"{label}_lacks_column"
            ),
            F.sum(F.when(is_member, F.col("record_count"))).alias(f"{label}_records"),
        ]

    def is_duplicated(label: str) -> Column:
        return F.col(f"first_{label}") != F.col(f"last_{label}")

    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("first_ratings").isNull(), "missing_ratings")
        .when(F.col("first_movies").isNull(), "missing_movies")
        .when(is_duplicated("ratings") | is_duplicated("movies"), "ambiguous")
        .when(
            F.col("ratings_lacks_column") | F.col("movies_lacks_column"),
            "missing_column",
        )
        .when(F.col("ratings_records") == 0, "empty_ratings")
        .when(F.col("movies_records") == 0, "empty_movies")
        .otherwise("ok")
    )
    counts = [
        F.when(F.col("status").isin(*USABLE_STATUSES), F.col(name)).alias(name)
        for name in ("ratings_records", "movies_records")
    ]
    return (
        blocks.groupBy("archive")
        .agg(
            F.max("error").alias("error"),
            *member_aggregates(RATINGS_MEMBER, "ratings"),
            *member_aggregates(MOVIES_MEMBER, "movies"),
        )
        .withColumn("status", status)
        .select("archive", "status", "error", *counts)
    )


def member_records(blocks: DataFrame, member: str) -> DataFrame:
    """Parse the members with this name into one row per record, with string fields.

    Field positions come from each member's own header; missing columns are null.
    """
    header = list(MEMBER_HEADERS[member])
    positions = F.transform(
        F.lit(header),
        lambda name: F.nullif(F.array_position("_names", name), F.lit(0)).cast("int"),
    )
    return (
        blocks.where(F.col("file") == member)
        .withColumn("_names", _header_names())
        .withColumn("_positions", positions)
        .select("*", F.posexplode(F.split("records", "\n")))
        .withColumn("_fields", prevent_inlining(split_csv_line("col")))
        .select(
            "archive",
            "member",
            (F.col("records_before") + F.col("pos") + 1).alias("record_no"),
            *(
                get_csv_field("_fields", F.col("_positions")[index]).alias(name)
                for index, name in enumerate(header)
            ),
        )
    )


def _header_names() -> Column:
    return F.transform(
        split_csv_line("header"), lambda raw: get_csv_field(F.array(raw), 1)
    )
