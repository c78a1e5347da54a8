"""Range-partition a corpus into shards of nearly equal byte size, using sampled splitters.

Documents are ordered by their (key, ID) position. A size-weighted sample of positions provides
quantile splitters for many more ranges than shards. Range sizes are computed exactly, and oversized
ranges are resampled and split again. Consecutive ranges are then grouped into shards. Only the
splitters and one row of statistics per range are collected to the driver.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reeltally.llm.expressions import array_literal, or_empty, packed_row, unpack_rows
from reeltally.operators.joins import shuffle_partitions
from reeltally.storage.scratch import materialize

Position = tuple[int, int]

# Sentinel for a null key or ID. A splitter with this ID sorts before all documents with its key.
_MIN_LONG = -(1 << 63)

_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 32

# A shard boundary may shift by up to this fraction of a shard to keep equal keys together.
_BOUNDARY_TOLERANCE = 0.02


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (a contiguous, zero-based index in the shard).

    `size` is the text's UTF-8 byte length plus one, so null and empty texts have size 1. `key` is
    an integer sort key that orders the shards, nulls first, and defaults to a hash of the text.
    Documents with equal keys go to the same shard unless that would cause skew, in which case they
    are split by ID. Rows with the same key and ID get consecutive slots in one shard. Some shards
    are empty if there are too few documents, or if one document is larger than several shards.

    `range_bytes` caps the target range size. The result is independent of input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.xxhash64(or_empty()) if key is None else key
    records_df = docs.select(
        packed_row(),
        F.struct(
            _to_sort_key(key).alias("key"), _to_sort_key(F.col("doc_id")).alias("id")
        ).alias("at"),
        (F.octet_length(or_empty()).cast("long") + 1).alias("size"),
    )
    positions_df = materialize(
        records_df.groupBy("at").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    splitters, range_stats = _compute_balanced_ranges(
        positions_df, num_shards * _RANGES_PER_SHARD, range_bytes
    )
    assignments = array_literal(
        _assign_ranges_to_shards(splitters, range_stats, num_shards),
        "struct<shard: int, first: bigint>",
    )

    num_partitions = min(shuffle_partitions(docs), len(splitters) + 1)
    range_window = Window.partitionBy("range", "task").orderBy("at", "size")
    assignment = F.get(assignments, "range")
    assigned_df = (
        records_df.withColumn("range", _range_number(splitters))
        .withColumn(
            "task",
            F.floor(F.col("range") / (len(splitters) + 1) * num_partitions).cast("int"),
        )
        .repartitionById(num_partitions, "task")
        .withColumn("slot", assignment["first"] + F.row_number().over(range_window) - 1)
    )
    return unpack_rows(assigned_df, size="size", shard=assignment["shard"], slot="slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _to_sort_key(value: Column) -> Column:
    return F.coalesce(value.cast("long"), F.lit(_MIN_LONG))


def _range_number(splitters: list[Position]) -> Column:
    """Count the splitters at or before a row's position, using binary search."""
    bounds = array_literal(
        [{"key": key, "id": doc_id} for key, doc_id in splitters],
        "struct<key: bigint, id: bigint>",
    )
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(bounds, index + step - 1) <= F.col("at"), step
        ).otherwise(0)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)


def _compute_balanced_ranges(
    positions_df: DataFrame, min_ranges: int, range_bytes: int
) -> tuple[list[Position], dict[int, Row]]:
    """Return splitters that leave no splittable range oversized, and stats per non-empty range."""
    total_bytes, total_rows = positions_df.agg(F.sum("bytes"), F.sum("rows")).first()
    if not total_rows:
        return [], {}
    target_weight = min(total_bytes / min_ranges, range_bytes)
    # Weight tiny documents as a quarter of the average size, or one task could get most of the rows.
    weight = F.greatest("bytes", F.col("rows") * (total_bytes // (4 * total_rows)))
    splitters: list[Position] = []
    for attempt in count():
        with_range_df = positions_df.withColumns(
            {"range": _range_number(splitters), "weight": weight}
        )
        range_stats = {
            row["range"]: row for row in _compute_range_stats(with_range_df).collect()
        }
        oversized_ranges = [
            row
            for row in range_stats.values()
            if row.weight - row.heaviest > 2 * target_weight
        ]
        if not oversized_ranges:
            return splitters, range_stats
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(
                    with_range_df, oversized_ranges, target_weight, attempt
                ),
            }
        )


def _compute_range_stats(with_range_df: DataFrame) -> DataFrame:
    return with_range_df.groupBy("range").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.sum("weight").alias("weight"),
        F.max("weight").alias("heaviest"),
    )


def _sample_splitters(
    with_range_df: DataFrame,
    oversized_ranges: list[Row],
    target_weight: float,
    seed: int,
) -> list[Position]:
    """Return quantiles, `target_weight` apart, from a weighted sample of the oversized ranges."""
    weight_per_sample = math.ceil(target_weight / _SAMPLES_PER_RANGE)
    is_sampled = F.pmod(
        F.xxhash64(F.lit(seed), "at"), F.lit(weight_per_sample)
    ) < F.col("weight")
    sample_df = with_range_df.filter(
        is_sampled & F.col("range").isin([row["range"] for row in oversized_ranges])
    )

    range_window = Window.partitionBy("range").orderBy("at")
    adjusted_weight = F.greatest("weight", F.lit(weight_per_sample))
    quantile = F.floor(
        (F.sum(adjusted_weight).over(range_window) - adjusted_weight) / target_weight
    )
    quantile_starts = sample_df.withColumn("quantile", quantile).groupBy(
        "range", "quantile"
    )
    quantile_starts = quantile_starts.agg(F.min("at").alias("at")).withColumn(
        "before", F.lag("at").over(range_window)
    )
    # Split a key by ID only if it spans a whole quantile.
    doc_id = F.when(F.col("at.key") == F.col("before.key"), F.col("at.id")).otherwise(
        _MIN_LONG
    )
    splitters_df = quantile_starts.filter(F.col("before").isNotNull()).select(
        "at.key", doc_id
    )
    return [tuple(row) for row in splitters_df.collect()]


def _assign_ranges_to_shards(
    splitters: list[Position], range_stats: dict[int, Row], num_shards: int
) -> list[dict]:
    """Return each range's shard and its first slot in that shard."""
    range_ids = range(len(splitters) + 1)
    byte_offsets, row_offsets = (
        [
            0,
            *accumulate(
                range_stats[range_id][metric] if range_id in range_stats else 0
                for range_id in range_ids
            ),
        ]
        for metric in ("bytes", "rows")
    )
    bytes_per_shard = byte_offsets[-1] / num_shards
    tolerance = _BOUNDARY_TOLERANCE * bytes_per_shard
    penalties = [
        0,
        *(0 if doc_id == _MIN_LONG else tolerance for _, doc_id in splitters),
        0,
    ]

    def find_nearest_boundary(target_offset: float) -> int:
        low = max(bisect_left(byte_offsets, target_offset - tolerance) - 1, 0)
        high = min(
            bisect_right(byte_offsets, target_offset + tolerance) + 1, len(byte_offsets)
        )
        return min(
            range(low, high),
            key=lambda i: abs(byte_offsets[i] - target_offset) + penalties[i],
        )

    shard_starts = sorted(
        [
            0,
            *(
                find_nearest_boundary(shard * bytes_per_shard)
                for shard in range(1, num_shards)
            ),
        ]
    )
    shard_by_range = [
        bisect_right(shard_starts, range_id) - 1 for range_id in range_ids
    ]
    return [
        {
            "shard": shard,
            "first": row_offsets[range_id] - row_offsets[shard_starts[shard]],
        }
        for range_id, shard in enumerate(shard_by_range)
    ]
