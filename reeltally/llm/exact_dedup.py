"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by its hash, and a directory maps key prefixes to buckets. The directory starts
with one bucket and doubles whenever a split would exceed its global depth. Each bucket covers a key
range and is written to one file by one task. That task chains distinct texts with the same key by
comparing their bytes, so a hash collision never merges documents.

Splitting cannot shrink a bucket dominated by duplicates. Such a bucket gets overflow pages instead,
each handled by its own task, and only one text per page and chain link is compared a second time.

Only built-in functions are used. The texts are shuffled once, and only the sizes of oversized
buckets are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import hash_bucket
from reeltally.llm.expressions import array_literal, or_empty, unpack_rows
from reeltally.operators.joins import lookup_join, shuffle_partitions
from reeltally.storage.scratch import materialize

# Cap the directory at 2**20 slots. Beyond that, buckets grow by adding overflow pages.
_MAX_DEPTH = 20
# A bucket still oversized this many splits after an average one fits is dominated by duplicates.
_DEPTH_HEADROOM = 2
_ENTRY_BYTES = 100
_MIN_BUCKET_BYTES = 1 << 20


class Bucket(NamedTuple):
    """The range of keys whose first `depth` bits equal `prefix`."""

    depth: int
    prefix: int


@dataclass(frozen=True)
class IndexSettings:
    """Maximum bucket size and key length (1 to 63 bits). Neither affects the results."""

    bucket_bytes: int = 128 << 20
    key_bits: int = 63


def find_exact_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return every row without its text, adding `keep_id`, `group_size` and a `kept` flag.

    Rows with byte-identical text form a group, with null treated as empty. Exactly one row per
    group is kept, even among fully identical rows: one with the largest id (null ids sort lowest).
    """
    entries = _resolve_cross_page_duplicates(
        build_index(docs, settings, store_texts=False)
    )
    flagged = unpack_rows(
        entries, keep_id="keep_id", group_size="group_size", kept="kept"
    )
    return flagged.drop("text")


def drop_exact_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged, read directly from the index."""
    deduped = _resolve_cross_page_duplicates(
        build_index(docs, settings, store_texts=True)
    ).filter("kept")
    return unpack_rows(deduped, text=F.concat("row.text", "text"))


def build_index(
    docs: DataFrame, settings: IndexSettings, store_texts: bool
) -> DataFrame:
    """Write the index to shared storage, one file per page, and return it as a DataFrame.

    Each entry holds an input `row`, its `key`, its `page`, the position of its text in the key's
    collision chain (`link`), and the page-local deduplication result. The kept entry of each link
    stores the `text` if the bucket has `overflow` pages or `store_texts` is set.
    """
    # The nested text field only records whether the original text was null.
    row = F.struct("*").withField("text", F.left("text", F.lit(0)))
    key = F.shiftrightunsigned(F.xxhash64(or_empty()), 64 - settings.key_bits)
    entries = docs.select(key.alias("key"), or_empty().alias("text"), row.alias("row"))
    directory, page_counts = _plan_directory(entries, settings)

    first_pages = dict(zip(page_counts, accumulate(page_counts.values(), initial=0)))
    slot = _key_prefix(len(directory).bit_length() - 1, settings).cast("int")
    first_page, page_count = (
        F.get(array_literal([lookup[bucket] for bucket in directory], "int"), slot)
        for lookup in (first_pages, page_counts)
    )
    # Salt with the input partition id so that identical rows are also spread across pages.
    page = first_page + hash_bucket(F.col("pages"), "lot", F.spark_partition_id())
    partitioned = (
        entries.withColumns(
            {"lot": F.xxhash64(F.col("row").cast("string")), "pages": page_count}
        )
        .withColumn("page", page.cast("int"))
        .withColumn("doc_id", F.col("row.doc_id"))
        .repartitionById(sum(page_counts.values()), "page")
    )

    chain_window = Window.partitionBy("key", "page").orderBy("text")
    group_window = Window.partitionBy("key", "page", "text")
    ranked = partitioned.withColumn(
        "kept",
        F.row_number().over(group_window.orderBy(F.desc("doc_id"), F.desc("lot"))) == 1,
    ).withColumns(
        {
            "link": F.dense_rank().over(chain_window),
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "overflow": F.col("pages") > 1,
        }
    )
    needs_text = F.col("kept") & (F.col("overflow") | F.lit(store_texts))
    index = ranked.withColumn("text", F.when(needs_text, F.col("text"))).drop(
        "doc_id", "pages"
    )
    return materialize(index)


def grow_directory(oversized: Mapping[Bucket, int], max_depth: int) -> list[Bucket]:
    """Split oversized buckets up to `max_depth` and return the bucket for each directory slot."""
    directory = [Bucket(0, 0)]
    for depth, prefix in sorted(
        bucket for bucket in oversized if bucket.depth < max_depth
    ):
        if len(directory) == 1 << depth:
            directory = [bucket for bucket in directory for _ in range(2)]
        slots = len(directory) >> (depth + 1)
        for child in (2 * prefix, 2 * prefix + 1):
            directory[child * slots : (child + 1) * slots] = [
                Bucket(depth + 1, child)
            ] * slots
    return directory


def _key_prefix(num_bits: int, settings: IndexSettings) -> Column:
    return F.shiftright("key", settings.key_bits - num_bits)


def _plan_directory(
    entries: DataFrame, settings: IndexSettings
) -> tuple[list[Bucket], dict[Bucket, int]]:
    """Return the directory and the page count for each bucket."""
    prefix_bits = min(_MAX_DEPTH, settings.key_bits)
    histogram = materialize(
        entries.groupBy(_key_prefix(prefix_bits, settings).alias("cell")).agg(
            F.sum(F.octet_length("text").cast("long") + _ENTRY_BYTES).alias("bytes")
        )
    )
    total_bytes = histogram.agg(F.sum("bytes")).first()[0] or 0
    bytes_per_partition = max(
        total_bytes / shuffle_partitions(entries), _MIN_BUCKET_BYTES
    )
    capacity = min(settings.bucket_bytes, bytes_per_partition)
    max_depth = min(
        prefix_bits, int(total_bytes / capacity).bit_length() + _DEPTH_HEADROOM
    )

    oversized_df = (
        histogram.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
        .groupBy(
            "depth",
            F.call_function("shiftright", F.col("cell"), prefix_bits - F.col("depth")),
        )
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > capacity)
    )
    oversized = {
        Bucket(depth, prefix): size for depth, prefix, size in oversized_df.collect()
    }
    directory = grow_directory(oversized, max_depth)
    page_counts = {
        bucket: math.ceil(oversized.get(bucket, capacity) / capacity)
        for bucket in directory
    }
    return directory, page_counts


def _resolve_cross_page_duplicates(index: DataFrame) -> DataFrame:
    """Return the index entries with deduplication results merged across each bucket's pages."""
    overflow = index.filter("overflow")
    groups = (
        overflow.filter("kept")
        .groupBy("key", "text")
        .agg(
            F.max(F.struct("keep_id", "lot", "page")).alias("best"),
            F.sum("group_size").alias("group_size"),
            F.collect_list(F.struct("page", "link")).alias("links"),
        )
        .select("key", F.inline("links"), "best", "best.keep_id", "group_size")
    )
    joined = lookup_join(
        overflow.drop("keep_id", "group_size"), groups, ["key", "page", "link"], "inner"
    )
    joined = joined.withColumn(
        "kept", F.col("kept") & (F.col("page") == F.col("best.page"))
    )
    return index.filter(~F.col("overflow")).unionByName(joined.drop("best"))
