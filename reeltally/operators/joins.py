"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it alone would fill a shuffle partition. For that check, the partition count is
# clamped to these bounds.
_MIN_HOT_KEYS = 50
_MAX_HOT_KEYS = 20_000

# A Bloom filter has at most 2**20 64-bit words, enough for up to ten million keys.
_FILTER_ADDRESS_BITS = 20


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension by key. Null keys never match.

    No broadcast hint is set: Spark broadcasts the dimension if its size is under the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions. AQE can only do so if both sides come straight from a shuffle, so the join keys are
    recomputed here to stop the planner from reusing an earlier aggregation's partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    recomputed_keys = {
        key: F.when(F.col(key).isNotNull(), F.col(key)) for key in join_keys
    }
    return facts.join(dimension.withColumns(recomputed_keys), join_keys, how)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` with salting, for unaggregated rows whose keys may be skewed.

    If the dimension is too large to broadcast, one pass over the key columns finds the hot keys.
    Their rows are salted across all shuffle partitions, and their dimension rows are replicated for
    each salt. AQE alone detects skew by compressed size, so it would overlook repeated rows.

    `census` is a cheaper DataFrame with the same key distribution, scanned instead of `facts`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if facts.isStreaming or _fits_broadcast(dimension):
        return lookup_join(facts, dimension, join_keys, how)
    key_hash = _key_hash(facts, join_keys)
    hot_keys = find_hot_keys((facts if census is None else census).select(key_hash))
    if not hot_keys:
        return lookup_join(facts, dimension, join_keys, how)

    num_salts = F.when(key_hash.isin(hot_keys), shuffle_partitions(facts)).otherwise(1)
    # Salt by input partition id, which separates identical rows and is stable across task retries.
    facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(facts, dimension, [*join_keys, "_salt"], how).drop("_salt")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows with no match in `keys_df` without shuffling `df`. Matches are always kept.

    Spark shuffles an entire table to join it with a batch that is too large to broadcast. A Bloom
    filter of the batch's keys can always be broadcast; too many keys only add false positives.
    """
    if _fits_broadcast(df):
        return df
    return df.join(*_bloom_filter(df, keys_df), "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in `keys_df`, joining only those that pass a Bloom filter."""
    if _fits_broadcast(keys_df):
        return lookup_join(df, keys_df, keys_df.columns, "left_anti")
    bloom, condition = _bloom_filter(df, keys_df)
    hits, misses = (
        df.join(bloom, condition, how) for how in ("left_semi", "left_anti")
    )
    return salted_lookup_join(hits, keys_df, keys_df.columns, "left_anti").unionByName(
        misses
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a plain scan, this is its file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame) -> list[int]:
    """Estimate which values of a single-column DataFrame are too frequent for one task."""
    max_keys = min(max(shuffle_partitions(df), _MIN_HOT_KEYS), _MAX_HOT_KEYS)
    sketch = F.expr(f"approx_top_k(value, {max_keys}, {2000 + 8 * max_keys})")
    num_rows, top_values = df.toDF("value").agg(F.count("*"), sketch).first()
    return [value for value, count in top_values if count * max_keys > num_rows]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(*dfs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Full outer join DataFrames that have at most one row per key, in a single shuffle.

    The join is null-safe: null keys match each other. Without keys, it combines single-row
    DataFrames into one row.
    """
    unioned = union_by_name(*dfs)
    aggregates = [F.max(name).alias(name) for name in unioned.columns if name not in on]
    return unioned.groupBy(*on).agg(*aggregates)


def _bloom_filter(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of `keys_df` and the join condition that tests `df` rows against it."""
    key_hash = _key_hash(df, keys_df.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS)
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function("shiftleft", one, offset) for offset in offsets
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    condition = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return F.broadcast(bloom), condition


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in `df`."""
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
