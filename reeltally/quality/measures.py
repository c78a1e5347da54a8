"""Layer row counts and data quality metrics, computed with one aggregation per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import HOUR, epoch_to_date, timestamp_literal
from reeltally.functions.columns import ColumnOrName, zero_if_null
from reeltally.functions.numbers import percentage
from reeltally.functions.ratings import is_valid_rating
from reeltally.operators.joins import full_outer_join_all, union_by_name

LAYER_COUNTS = (
    "source_ratings_rows",
    "source_movies_rows",
    "bronze_ratings_rows",
    "bronze_movies_rows",
    "silver_rows",
    "gold_rows",
)
COMPLETENESS = "dq_completeness_rating_pct"
UNIQUENESS = "dq_uniqueness_movie_id_pct"
VALIDITY = "dq_valid_rating_range_pct"
FRESHNESS = "dq_freshness_hours"
MEASURES = (COMPLETENESS, UNIQUENESS, VALIDITY, FRESHNESS)

# Bronze movies are already deduplicated; this metric exposes duplicates in the source.
SOURCE_UNIQUENESS = "source_uniqueness_movie_id_pct"

RATING_COUNTS = ("bronze_ratings_rows", "present_rows", "silver_rows")


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


def rating_counts(counted: Column | None = None) -> list[Column]:
    """Return the aggregates for `RATING_COUNTS`: all rows, non-null ratings and valid ratings.

    `counted` filters the first count, for inputs in which some rows are not records.
    """
    total_rows = F.count("*") if counted is None else F.count_if(counted)
    counts = (total_rows, F.count("rating"), F.count_if(is_valid_rating()))
    return [count.alias(name) for count, name in zip(counts, RATING_COUNTS)]


def with_rating_percentages(counts: DataFrame) -> DataFrame:
    """Add completeness and validity to `rating_counts`. NaN counts as present but invalid."""
    return counts.withColumns(
        {
            COMPLETENESS: percentage("present_rows", "bronze_ratings_rows"),
            VALIDITY: percentage("silver_rows", "bronze_ratings_rows"),
        }
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours between two timestamps truncated to seconds, rounded to six decimals."""
    return F.round((F.unix_seconds(end) - F.unix_seconds(start)) / HOUR, 6)


def rating_measures(ratings: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the counts, completeness, validity and freshness of Bronze ratings."""
    freshness = hours_between(F.max("ingested_at"), timestamp_literal(as_of)).alias(
        FRESHNESS
    )
    return with_rating_percentages(ratings.agg(*rating_counts(), freshness))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row: `row_count`, exact `distinct_keys` (including null) and `uniqueness_pct`."""
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("distinct_keys"),
    ).withColumn("uniqueness_pct", percentage("distinct_keys", "row_count"))


def movie_measures(source_movies: DataFrame, bronze_movies: DataFrame) -> DataFrame:
    """Return one row with the catalog's size and uniqueness, before and after deduplication."""

    def measure_uniqueness(movies: DataFrame, *aliases: str) -> DataFrame:
        return key_uniqueness(movies, "movie_id").drop("distinct_keys").toDF(*aliases)

    return full_outer_join_all(
        measure_uniqueness(source_movies, "source_movies_rows", SOURCE_UNIQUENESS),
        measure_uniqueness(bronze_movies, "bronze_movies_rows", UNIQUENESS),
    )


def rating_aggregates() -> list[Column]:
    """Return the aggregates of ingested ratings for `derive_metrics`, observable during a write."""
    return [
        F.count("*").alias("source_ratings_rows"),
        F.count("rating").alias("present_rows"),
        F.count_if(is_valid_rating()).alias("valid_rows"),
        F.max(F.unix_seconds("ingested_at")).alias("last_ingested"),
    ]


def stored_counts(
    bronze_ratings: DataFrame,
    bronze_movies: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Return one row with the four layers' row counts and the catalog's distinct `movie_ids`."""
    layers = {
        "bronze_ratings_rows": bronze_ratings.select(),
        "bronze_movies_rows": bronze_movies.select("movie_id"),
        "silver_rows": silver.select(),
        "gold_rows": gold.select(),
    }
    tagged = union_by_name(
        *(df.withColumn("layer", F.lit(name)) for name, df in layers.items())
    )
    counts = tagged.groupBy("layer", "movie_id").count()
    layer = F.col("layer")
    return counts.agg(
        *(_total(F.when(layer == name, F.col("count")), name) for name in layers),
        F.count_if(layer == "bronze_movies_rows").alias("movie_ids"),
    )


def projected_rating_counts(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `rating_aggregates` and each layer's expected row count per key, in one pass."""
    gold_key = {"day": epoch_to_date("rating_ts"), "movie": F.col("movie_id")}
    valid_keys = (
        F.when(is_valid_rating(), expr).alias(name) for name, expr in gold_key.items()
    )
    daily_counts = ratings.groupBy(*keys, *valid_keys).agg(*rating_aggregates())
    return daily_counts.groupBy(*keys).agg(
        *(
            _total(name, name)
            for name in ("source_ratings_rows", "present_rows", "valid_rows")
        ),
        _total("source_ratings_rows", "bronze_ratings_rows"),
        _total("valid_rows", "silver_rows"),
        F.count_if(F.col("valid_rows") > 0).alias("gold_rows"),
        F.max("last_ingested").alias("last_ingested"),
    )


def projected_movie_counts(movies: DataFrame) -> DataFrame:
    """Compute one row of catalog row counts before and after deduplication, in one pass."""
    return key_uniqueness(movies, "movie_id").select(
        F.col("row_count").alias("source_movies_rows"),
        F.col("distinct_keys").alias("bronze_movies_rows"),
        F.col("distinct_keys").alias("movie_ids"),
    )


def derive_metrics(
    counts: DataFrame, as_of: datetime, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols`, layer counts and quality metrics. Metrics over no rows are null.

    `counts` must contain the `rating_aggregates`, the `stored_counts` and `source_movies_rows`.
    """
    return counts.select(
        *passthrough_cols,
        *LAYER_COUNTS,
        percentage("present_rows", "source_ratings_rows").alias(COMPLETENESS),
        percentage("movie_ids", "bronze_movies_rows").alias(UNIQUENESS),
        percentage("valid_rows", "source_ratings_rows").alias(VALIDITY),
        hours_between(
            F.timestamp_seconds("last_ingested"), timestamp_literal(as_of)
        ).alias(FRESHNESS),
        percentage("movie_ids", "source_movies_rows").alias(SOURCE_UNIQUENESS),
    )


def _total(counts: ColumnOrName, name: str) -> Column:
    return zero_if_null(F.sum(counts)).alias(name)
