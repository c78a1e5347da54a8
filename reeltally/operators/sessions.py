"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, sums


def merge_spans(
    spans: DataFrame, key: str, max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that are at most `max_gap` apart, summing their `sum_cols`.

    A span has integer bounds `first` and `last`, and can be a single event or an existing session.
    Spans that start in the same time bucket of width `max_gap` always share a session, so they are
    pre-aggregated. The window then sees at most one row per bucket, even for a hot key.
    """

    def aggregate_spans(df: DataFrame, group_col: ColumnOrName) -> DataFrame:
        bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
        return df.groupBy(key, group_col).agg(*bounds, *sums(sum_cols))

    window = Window.partitionBy(key).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        aggregate_spans(spans, F.floor(F.col("first") / max_gap))
        .withColumn("opens", F.col("first") - max_previous_end > max_gap)
        .withColumn("session", F.count_if("opens").over(window))
    )
    return aggregate_spans(sessionized, "session").select(
        key, "first", "last", *sum_cols
    )
