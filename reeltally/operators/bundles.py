"""Shuffle narrow rows as compressed bundles.

Spark serializes each shuffled row separately, which makes a pair of ids several times larger than
in a sorted columnar format. Here each task sorts its rows and emits one binary value per target
partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import hash_bucket
from reeltally.operators import bundle_rows
from reeltally.operators.joins import find_hot_keys

# Pickle these helpers by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(bundle_rows)

ROWS_PER_TASK = 1 << 21


def bundle_frame(df: DataFrame, block: Column, output_col: str) -> DataFrame:
    """Pack a DataFrame into (`block`, bundle) rows, deduplicating within each bundle."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in bundle_rows.coalesce_batches(batches):
            yield bundle_rows.bundle_by_block(table).rename_columns(
                ["block", output_col]
            )

    keyed_df = df.select(block.cast("int").alias("block"), "*")
    return keyed_df.mapInArrow(bundle, f"block int, {output_col} binary")


def distinct_memberships(memberships: DataFrame) -> DataFrame:
    """Deduplicate a two-column DataFrame of (set, member) rows.

    Each set's rows are contiguous in the output, so they compress well and can be aggregated
    without a large shuffle. Only the few sets large enough to fill a task are salted across all
    partitions.
    """
    set_col, member_col = memberships.columns
    set_hash = F.xxhash64(set_col)
    salt = F.when(
        set_hash.isin(find_hot_keys(memberships.select(set_hash))), F.col(member_col)
    )
    num_cores = memberships.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(num_cores, math.ceil(memberships.count() / ROWS_PER_TASK))

    def unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bundles := [value for batch in batches for value in batch["bundle"]]:
            yield from bundle_rows.sorted_distinct(
                bundle_rows.decompress(*bundles)
            ).to_batches()

    return (
        bundle_frame(memberships, hash_bucket(num_blocks, set_col, salt), "bundle")
        .repartitionById(num_blocks, "block")
        .mapInArrow(unbundle, memberships.schema)
    )
