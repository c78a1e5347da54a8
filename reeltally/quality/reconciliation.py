"""Reconcile the stored tables to verify that no rating is lost or double-counted between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import month_start
from reeltally.functions.columns import zero_if_null
from reeltally.functions.ratings import is_valid_rating, rating_month
from reeltally.model import BRONZE_MOVIES, GOLD, LAYERS, Table
from reeltally.operators.joins import full_outer_join_all, union_by_name
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.warehouse import Snapshot


def reconcile_by_month(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count accepted and rejected rows per rating month and check that the three layers agree."""
    month = month_start("rating_date").alias("month_start")
    counts = full_outer_join_all(
        bronze.groupBy(rating_month().alias("month_start")).agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.col("rating").isNull()).alias("null_rows"),
            F.count_if(~is_valid_rating()).alias("out_of_range_rows"),
        ),
        silver.groupBy(month).agg(
            F.count("*").alias("silver_rows"),
            F.count_if(F.col("title").isNull()).alias("untitled_rows"),
        ),
        gold.groupBy(month).agg(
            F.count("*").alias("gold_rows"),
            F.sum("ratings_count").alias("gold_ratings"),
        ),
        on=["month_start"],
    )
    accepted = F.col("silver_rows")
    rejected = F.col("null_rows") + F.col("out_of_range_rows")
    balanced = (F.col("bronze_rows") == rejected + accepted) & (
        F.col("gold_ratings") == accepted
    )
    return counts.fillna(0).withColumn("balanced", balanced)


def layer_inventory(store: ParquetFolders | Snapshot) -> DataFrame:
    """Count the rows, distinct movie ids and underlying ratings in each stored layer."""
    ratings_per_row = {BRONZE_MOVIES.name: F.lit(0), GOLD.name: F.col("ratings_count")}

    def summarize_layer(layer: Table) -> DataFrame:
        return store.read(layer).agg(
            F.lit(layer.name).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("movie_id")).alias("movie_ids"),
            zero_if_null(F.sum(ratings_per_row.get(layer.name, F.lit(1)))).alias(
                "ratings_held"
            ),
        )

    return union_by_name(*map(summarize_layer, LAYERS))
