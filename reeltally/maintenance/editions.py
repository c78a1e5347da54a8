"""Gold version history: each row's metrics by monthly edition, which overwrites would lose."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.calendar import month_start, to_utc_date
from reeltally.model import DATE, DOUBLE, GOLD_KEY, LONG, Table, columns
from reeltally.operators.totals import (
    STATISTICS,
    merge_aggregates,
    rating_totals,
    with_mean,
)
from reeltally.plans.layers import valid_ratings, with_rating_date

GOLD_HISTORY = Table(
    "gold/movie_daily_metrics_history",
    columns(
        rating_date=DATE,
        movie_id=LONG,
        from_edition=DATE,
        to_edition=DATE,
        ratings_count=LONG,
        avg_rating=DOUBLE,
        min_rating=DOUBLE,
        max_rating=DOUBLE,
    ),
)


def build_gold_history(ratings: DataFrame) -> DataFrame:
    """Build one version of each Gold row per ingestion month in which it received ratings.

    All editions are computed in one pass. The window runs over monthly aggregates, not raw ratings.
    """
    edition = month_start(to_utc_date("ingested_at")).alias("from_edition")
    monthly_totals = rating_totals(
        with_rating_date(valid_ratings(ratings)), *GOLD_KEY, edition
    )
    window = Window.partitionBy(*GOLD_KEY).orderBy("from_edition")
    running_totals = {
        name: agg.over(window) for name, agg in merge_aggregates().items()
    }
    return with_mean(
        monthly_totals.withColumns(
            {**running_totals, "to_edition": F.lead("from_edition").over(window)}
        )
    )


def read_edition(history: DataFrame, edition: date) -> DataFrame:
    """Return Gold as published for the month containing the date `edition`."""
    has_started = F.col("from_edition") <= edition
    not_superseded = F.col("to_edition").isNull() | (F.col("to_edition") > edition)
    return history.filter(has_started & not_superseded).select(*GOLD_KEY, *STATISTICS)
