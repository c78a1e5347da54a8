"""Per-load data quality reports, which expose problems that overall metrics hide.

Every report first aggregates the ratings to a few counts per load, in a single pass.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import (
    DAY,
    HOUR,
    WEEK,
    epoch_to_date,
    date_to_epoch,
    to_utc_date,
)
from reeltally.functions.columns import sums
from reeltally.functions.ratings import ingestion_delay_seconds, is_valid_rating
from reeltally.model import MAX_RATING, MIN_RATING
from reeltally.operators.joins import lookup_join, full_outer_join_all
from reeltally.operators.ordered import number_rows, ordered_scan, slice_in_order
from reeltally.quality.gates import LOAD_GATES, THRESHOLDS, first_failed_gate
from reeltally.quality.measures import (
    COMPLETENESS,
    FRESHNESS,
    RATING_COUNTS,
    VALIDITY,
    hours_between,
    rating_counts,
    with_rating_percentages,
)


def gates_per_run(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the counts, metrics and first failed gate for each load, including empty loads."""
    counts = ratings.groupBy("run_key").agg(*rating_counts())
    all_runs = full_outer_join_all(counts, runs.select("run_key"), on=["run_key"])
    return with_rating_percentages(all_runs.fillna(0, RATING_COUNTS)).select(
        "run_key",
        "bronze_ratings_rows",
        "silver_rows",
        COMPLETENESS,
        VALIDITY,
        first_failed_gate(LOAD_GATES).alias("first_failed_gate"),
    )


def failed_runs(ratings: DataFrame) -> DataFrame:
    """Return the `run_key` of every non-empty load that fails a gate."""
    metrics = with_rating_percentages(ratings.groupBy("run_key").agg(*rating_counts()))
    return metrics.filter(first_failed_gate(LOAD_GATES).isNotNull()).select("run_key")


def freshness_timeline(ratings: DataFrame, check_hour: int = 12) -> DataFrame:
    """Evaluate the freshness gate as of `check_hour` UTC on every day of the load history."""
    check_time = F.timestamp_seconds(date_to_epoch("check_date") + check_hour * HOUR)
    ingested_at = F.col("ingested_at")
    load_days = (
        ratings.withColumn("check_date", to_utc_date(ingested_at))
        .groupBy(F.col("check_date").alias("load_date"))
        .agg(
            F.max(ingested_at).alias("last_of_day"),
            F.max(F.when(ingested_at <= check_time, ingested_at)).alias(
                "last_by_check"
            ),
        )
    )
    intervals = ordered_scan(
        slice_in_order(load_days, ["load_date"]),
        [],
        ["load_date"],
        previous={"last_before": F.col("last_of_day")},
        following={"next_load_date": F.col("load_date")},
    )
    gap_days = F.coalesce(F.datediff("next_load_date", "load_date") - 1, F.lit(0))
    latest = F.when(F.col("offset") > 0, F.col("last_of_day")).otherwise(
        F.coalesce("last_by_check", "last_before")
    )
    (gate,) = (gate for gate in THRESHOLDS if gate.metric == FRESHNESS)
    return (
        intervals.withColumn("offset", F.explode(F.sequence(F.lit(0), gap_days)))
        .select(
            F.date_add("load_date", "offset").alias("check_date"),
            latest.alias("last_ingested_at"),
        )
        .withColumn(FRESHNESS, hours_between("last_ingested_at", check_time))
        .withColumn("passed", gate.passed())
    )


def arrival_profile(ratings: DataFrame) -> DataFrame:
    """Count each load's rows by ingestion delay, along with the Gold dates it affects."""
    delay = ingestion_delay_seconds()
    buckets = {
        "row_count": F.lit(True),
        "undated_rows": delay.isNull(),
        "early_rows": delay < 0,
        "on_time_rows": delay.between(0, DAY),
        "late_rows": delay.between(DAY + 1, WEEK),
        "very_late_rows": delay > WEEK,
    }
    gold_day = F.when(is_valid_rating(), epoch_to_date("rating_ts")).alias("gold_day")
    return (
        ratings.groupBy("run_key", gold_day)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in buckets.items())
        )
        .groupBy("run_key")
        .agg(
            *sums(buckets),
            F.count("gold_day").alias("days_touched"),
            F.min("gold_day").alias("oldest_day"),
        )
    )


def distribution_drift(ratings: DataFrame) -> DataFrame:
    """Compute the total variation distance between each load's ratings and all earlier loads'.

    Ratings are bucketed in steps of 0.5, with an extra bucket for invalid values.
    """
    buckets = [0, *range(math.ceil(2 * MIN_RATING), math.ceil(2 * MAX_RATING) + 1)]
    rating_bucket = F.when(is_valid_rating(), F.ceil(2 * F.col("rating"))).otherwise(0)
    histograms = ratings.groupBy("run_key").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(rating_bucket == bucket).alias(f"own_{bucket}")
            for bucket in buckets
        ),
    )
    running_sums = {f"total_{bucket}": F.col(f"own_{bucket}") for bucket in buckets}
    cumulative = ordered_scan(
        slice_in_order(histograms, ["run_key"]),
        [],
        ["run_key"],
        running={"total_rows": F.col("row_count"), **running_sums},
    )
    baseline_rows = F.col("total_rows") - F.col("row_count")
    abs_diffs = [
        F.abs(
            count / F.col("row_count")
            - F.try_divide(F.col(total_col) - count, baseline_rows)
        )
        for total_col, count in running_sums.items()
    ]
    return cumulative.select(
        "run_key",
        "row_count",
        baseline_rows.alias("baseline_rows"),
        (reduce(add, abs_diffs) / 2).alias("distance"),
    )


def volume_anomalies(
    ratings: DataFrame, runs: DataFrame, lookback: int = 14, factor: float = 2.0
) -> DataFrame:
    """Flag loads more than `factor` times larger or smaller than the trailing median row count."""
    counts = ratings.groupBy("run_key").agg(F.count("*").alias("row_count"))
    volumes = lookup_join(
        runs.select("run_key", "started_at"), counts, "run_key"
    ).fillna(0, ["row_count"])
    numbered = number_rows(volumes, ["started_at", "run_key"], "position")

    # Replicate each load to its own position and the next `lookback` to avoid a single-task sort.
    is_current = F.col("ahead") == 0
    prior_count = F.when(~is_current, F.col("row_count"))
    with_baseline = (
        numbered.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .groupBy(F.col("position") + F.col("ahead"))
        .agg(
            F.max(F.when(is_current, F.col("run_key"))).alias("run_key"),
            F.max(F.when(is_current, F.col("row_count"))).alias("row_count"),
            F.when(F.count(prior_count) == lookback, F.median(prior_count)).alias(
                "usual_rows"
            ),
        )
        .filter(F.col("run_key").isNotNull())
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count < baseline / factor, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return with_baseline.select(
        "run_key", row_count, baseline, verdict.alias("verdict")
    )
