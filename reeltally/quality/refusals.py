"""Error reporting for source files rejected during a load."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from reeltally.model import STRING, Table, columns
from reeltally.storage.folders import ParquetFolders

log = logging.getLogger(__name__)

REJECTED_SOURCES = Table(
    "errors/refused_sources", columns(source=STRING, error=STRING, source_key=STRING)
)

_LOGGED_EXAMPLES = 3


def report_rejected_sources(
    rejected: DataFrame, key_col: str, error: Column, output: ParquetFolders
) -> DataFrame:
    """Write and return one error row per rejected file. Log only a sample and the table path.

    Files are reported by `file_name`; `key_col` distinguishes files with the same name.
    """
    errors = rejected.select("file_name", error, key_col).toDF(
        *REJECTED_SOURCES.schema.names
    )
    stored = output.overwrite(REJECTED_SOURCES, errors)
    if examples := stored.orderBy("source").take(_LOGGED_EXAMPLES):
        log.error(
            "Source files were refused, among them %s. All are listed in %s",
            ", ".join(f"{row.source} ({row.error})" for row in examples),
            output.path(REJECTED_SOURCES),
        )
    return stored
