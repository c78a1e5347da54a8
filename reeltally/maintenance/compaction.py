"""Small-file compaction for tables fragmented by many incremental loads."""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from reeltally.functions.columns import hash_bucket
from reeltally.model import Table
from reeltally.storage.warehouse import PARTITION, Transaction, partition_name

TARGET_FILE_BYTES = 128 << 20


def compact(
    transaction: Transaction, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite every partition that has more files than needed at `target_bytes` per file.

    Each output file gets its own task, so large partitions are written in parallel. Readers see
    the old files until the transaction commits. A keyed table's deltas are merged first.
    """
    if table.key:
        transaction.fold(table)
    target_file_counts = {
        partition: target_count
        for partition, file_count, size_bytes in transaction.file_sizes(table).collect()
        if (target_count := math.ceil(size_bytes / target_bytes)) < file_count
    }
    if not target_file_counts:
        return
    *file_offsets, total_files = accumulate(target_file_counts.values(), initial=0)
    # One row per partition.
    layout = transaction.spark.createDataFrame(
        pa.table(
            {
                PARTITION: list(target_file_counts),
                "_first": file_offsets,
                "_files": list(target_file_counts.values()),
            }
        )
    )
    # Hash on file path and row index, not column values, so duplicate rows are distributed too.
    df = transaction.read(table, target_file_counts).withColumns(
        {
            PARTITION: partition_name(table),
            "_place": F.xxhash64("_metadata.file_path", "_metadata.row_index"),
        }
    )
    file_index = (F.col("_first") + hash_bucket(F.col("_files"), "_place")).cast("int")
    repartitioned = df.join(F.broadcast(layout), PARTITION).repartitionById(
        total_files, file_index
    )
    transaction.replace(table, repartitioned, target_file_counts, rebalance=False)
