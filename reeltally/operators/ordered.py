"""Lag, lead and running totals over groups that are too large for one task.

A plain window sends each group to one task. Here rows are first range-partitioned by the sort order
into slices of similar size. Windows run within each slice, and one summary row per slice propagates
values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import zero_if_null
from reeltally.storage.scratch import materialize

SLICE = "_slice"


def slice_in_order(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ascending `order` and add each row's slice number.

    Range boundaries are sampled, so the result is materialized to ensure that all downstream
    readers and retries see the same slices.
    """
    return materialize(
        frame.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    )


def ordered_scan(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag, lead, running sum and running maximum columns within each group.

    `sliced_df` must come from `slice_in_order` over `keys` followed by `order`, and may have been
    filtered since. Keys must not be null, and `order` must be unique within a group.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    sort_key = F.struct(*order)
    summaries, carry_in, results = {}, {}, {}

    # Wrap lag and lead values in a struct to distinguish a null value from a missing row.
    for values, agg_fn, offset_fn in (
        (previous, F.max_by, F.lag),
        (following, F.min_by, F.lead),
    ):
        for name, value in (values or {}).items():
            wrapped = F.struct(value.alias("value"))
            summaries[name] = agg_fn(wrapped, sort_key)
            carry_in[name] = offset_fn(name).over(group_window)
            results[name] = F.coalesce(offset_fn(wrapped).over(slice_window), name)[
                "value"
            ]
    for name, value in (running or {}).items():
        summaries[name] = F.sum(value)
        carry_in[name] = F.sum(name).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative = F.sum(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        results[name] = zero_if_null(cumulative) + zero_if_null(name)
    for name, value in (highest or {}).items():
        summaries[name] = F.max(value)
        carry_in[name] = F.max(name).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative = F.max(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        results[name] = F.greatest(cumulative, name)

    boundary_values = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*(summary.alias(name) for name, summary in summaries.items()))
        .withColumns(carry_in)
    )
    return sliced_df.join(boundary_values, [*keys, SLICE]).withColumns(results)


def number_rows(frame: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number in ascending `order`, avoiding a single-partition sort."""
    return ordered_scan(
        slice_in_order(frame, order), [], order, running={name: F.lit(1)}
    ).drop(SLICE)
