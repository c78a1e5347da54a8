"""Load zipped datasets, skipping invalid archives so they don't fail the whole load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup_join, salted_lookup_join
from reeltally.plans.layers import cast_movies, cast_ratings
from reeltally.plans.medallion import Source
from reeltally.quality.refusals import report_rejected_sources
from reeltally.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    USABLE_STATUSES,
    check_archives,
    member_records,
    unpack,
)
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize


def archive_source(
    archives: DataFrame,
    location: str,
    output: ParquetFolders,
    *,
    names: DataFrame | None = None,
    strict: bool = False,
) -> Source:
    """Combine the ratings and movies of all usable archives, and report rejected ones by name.

    `names` maps each `archive` to its `file_name`, which defaults to the `archive` value.
    """
    blocks = _stored(unpack(archives))
    rejected = check_archives(blocks).filter(~F.col("status").isin(*USABLE_STATUSES))
    blocks = _exclude_rejected_archives(blocks, rejected, names, output)
    return Source(
        location,
        cast_ratings(member_records(blocks, RATINGS_MEMBER), strict=strict),
        cast_movies(member_records(blocks, MOVIES_MEMBER), strict=strict),
    )


def scan_rating_members(
    archives: DataFrame, output: ParquetFolders, *, names: DataFrame | None = None
) -> DataFrame:
    """Read raw records from each ratings.csv, reporting archives that lack a readable one."""
    blocks = _stored(unpack(archives, [RATINGS_MEMBER]))
    rejected = check_archives(blocks).filter(
        F.col("status").isin("unreadable", "missing_ratings")
    )
    return member_records(
        _exclude_rejected_archives(blocks, rejected, names, output), RATINGS_MEMBER
    )


def _stored(blocks: DataFrame) -> DataFrame:
    """Materialize blocks to decompress once, partitioned by file so movie scans skip ratings."""
    return materialize(blocks, partition_by="file")


def _exclude_rejected_archives(
    blocks: DataFrame,
    rejected: DataFrame,
    names: DataFrame | None,
    output: ParquetFolders,
) -> DataFrame:
    if names is None:
        named = rejected.withColumn("file_name", F.col("archive"))
    else:
        named = lookup_join(rejected, names, "archive")
    report = report_rejected_sources(
        named, "archive", F.concat_ws(": ", "status", "error"), output
    )
    return salted_lookup_join(
        blocks, report.select("source_key").toDF("archive"), "archive", "anti"
    )
