"""Errors that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class DataQualityError(Exception):
    """A source is missing or unusable, or the data fails a quality check."""


class CommitConflictError(Exception):
    """Another writer committed first. Nothing was published, so the step is safe to retry."""


class LostCheckpointError(Exception):
    """A streaming checkpoint is missing batches that were already committed to the warehouse."""


@contextmanager
def required_source(path: str) -> Iterator[None]:
    """Raise a `DataQualityError` that includes `path` if Spark finds no files there."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise DataQualityError(f"No source file at {path}") from error
        raise
