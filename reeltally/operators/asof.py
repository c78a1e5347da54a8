"""As-of join: match each fact to the version of its key that was valid at the fact's event time.

Joining on the key alone would compare every fact of a hot key with all of its versions, and a
window would sort them all in one task. Instead, each validity interval is assigned to time bins at
least as wide as the interval, with bin widths growing in powers of 64. An interval then overlaps at
most two bins and a bin holds at most 65 intervals, however the changes cluster. Each fact probes
one bin per bin width used by its key, through a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import salted_lookup_join
from reeltally.operators.ordered import SLICE, ordered_scan, slice_in_order
from reeltally.storage.scratch import materialize

_BITS_PER_LEVEL = 6
_END_OF_TIME = 1 << 61


def asof_join(
    facts: DataFrame, versions: DataFrame, key: str, event_time: Column, valid_from: str
) -> DataFrame:
    """Join each fact to the latest version of its key with `valid_from` <= `event_time`.

    Both times must be integers in the same unit, with magnitude below 2**61. `versions` must have
    one row per key and time. Every fact is returned exactly once. The version columns are null if
    the event time is null or precedes the key's first version.
    """
    intervals = materialize(_binned_periods(versions, key, valid_from))
    bin_index = intervals.groupBy(key).agg(
        F.min(valid_from).alias("_first"), F.collect_set("_shift").alias("_shifts")
    )
    probes = (
        salted_lookup_join(facts.withColumn("_at", event_time), bin_index, key)
        .withColumn(
            "_shift",
            F.explode_outer(F.when(F.col("_at") >= F.col("_first"), F.col("_shifts"))),
        )
        .withColumn("_bin", _time_bin(F.col("_at")))
        .drop("_first", "_shifts")
    )
    in_interval = (F.col(valid_from) <= F.col("_at")) & (F.col("_at") < F.col("_until"))
    return (
        salted_lookup_join(probes, intervals, [key, "_shift", "_bin"])
        .filter(F.col("_shift").isNull() | in_interval)
        .drop("_at", "_shift", "_bin", "_until")
    )


def _time_bin(time: Column) -> Column:
    return F.call_function("shiftright", time, F.col("_shift"))


def _binned_periods(versions: DataFrame, key: str, valid_from: str) -> DataFrame:
    sliced_df = slice_in_order(
        versions.filter(F.col(key).isNotNull()), [key, valid_from]
    )
    intervals = (
        ordered_scan(
            sliced_df, [key], [valid_from], following={"_until": F.col(valid_from)}
        )
        .withColumn("_until", F.coalesce("_until", F.lit(_END_OF_TIME)))
        .drop(SLICE)
    )
    length_bits = F.length(F.bin(F.col("_until") - F.col(valid_from) - 1))
    shift = F.least(F.ceil(length_bits / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, F.lit(62))
    return intervals.withColumn("_shift", shift.cast("int")).withColumn(
        "_bin",
        F.explode(
            F.sequence(_time_bin(F.col(valid_from)), _time_bin(F.col("_until") - 1))
        ),
    )
