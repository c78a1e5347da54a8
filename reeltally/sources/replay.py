"""Replay a stored feed in arrival order to backfill an incremental job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLAY_BATCHES = 3


def batch_boundaries(
    df: DataFrame, arrival: Column, num_batches: int = REPLAY_BATCHES
) -> list[int]:
    """Return values of the non-null integer `arrival` that split `df` into similar-size batches."""
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundaries,) = df.select(F.percentile_approx(arrival, quantiles, 100)).first()
    return sorted(set(boundaries or ()))


def split_at(df: DataFrame, arrival: Column, boundaries: list[int]) -> list[DataFrame]:
    """Split `df` into consecutive batches at inclusive upper bounds. Each row is in exactly one."""
    if not boundaries:
        return [df]
    return [
        df.filter(arrival <= boundaries[0]),
        *(
            df.filter((arrival > low) & (arrival <= high))
            for low, high in pairwise(boundaries)
        ),
        df.filter(arrival > boundaries[-1]),
    ]


def split_into_batches(
    df: DataFrame, arrival: Column, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into batches of similar size, in arrival order."""
    return split_at(df, arrival, batch_boundaries(df, arrival, num_batches))
