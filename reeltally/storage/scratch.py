"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltally.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let many tasks read a single task's output in parallel.
_ROW_GROUP_BYTES = 16 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may go without one: on a cluster, a local temporary folder
    would be a different folder on every machine.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reeltally-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the current scope or application ends."""
    return _folder(spark, prefix, _scope.get()).root


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that repeated work doesn't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and store it as Parquet, for size statistics and column pruning."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, "table"), partition_by)


class IterationCheckpointer:
    """Keeps only the latest checkpoint of an iteration, in the scratch scope where it started."""

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._latest: TemporaryFolder | None = None

    def store(self, state: DataFrame) -> DataFrame:
        """Materialize `state`, then delete the previous checkpoint."""
        previous, self._latest = self._latest, _folder(
            state.sparkSession, "step", self._scope
        )
        checkpointed = _write_and_reload(state, self._latest.root)
        if previous:
            previous.discard()
        return checkpointed


def _folder(
    spark: SparkSession, prefix: str, scope: ExitStack | None
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), prefix)
    if scope:
        scope.callback(folder.discard)
    return folder


def _write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, mode="append", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
