"""Shared column expressions that define the business rules for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.calendar import epoch_to_date, is_valid_epoch, month_start
from reeltally.functions.columns import ColumnOrName
from reeltally.functions.numbers import ratio_half_up
from reeltally.model import MAX_RATING, MIN_RATING

MEAN_DECIMAL_PLACES = 4


def is_valid_rating() -> Column:
    """Check whether `rating` is in range. Returns false for NaN and null for null input."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def rounded_mean(
    total: ColumnOrName = "rating_sum", count: ColumnOrName = "ratings_count"
) -> Column:
    """Compute the published mean rating, rounded half up to four decimal places."""
    return ratio_half_up(total, count, MEAN_DECIMAL_PLACES)


def round_to_mean_precision(value: Column) -> Column:
    """Round a sum or difference of published means to remove floating-point error."""
    scale = float(10**MEAN_DECIMAL_PLACES)
    return F.floor(value * scale + 0.5) / scale


def rating_month() -> Column:
    """Return the first day of the rating's UTC month, or null if it has no valid timestamp."""
    return month_start(epoch_to_date("rating_ts"))


def ingestion_delay_seconds() -> Column:
    """Return ingestion lag in whole seconds (may be negative); null without a valid `rating_ts`."""
    return F.unix_seconds("ingested_at") - F.when(
        is_valid_epoch("rating_ts"), F.col("rating_ts")
    )
