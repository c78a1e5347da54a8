"""Read and query the published Gold table from Python or SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.series import compute_mean_changes, daily_dispersion_aggregates
from reeltally.errors import DataQualityError
from reeltally.functions.calendar import calendar_day, month_start
from reeltally.functions.ratings import round_to_mean_precision
from reeltally.maintenance.product import read_current_gold, list_gold_months
from reeltally.model import GOLD
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.operators.partitions import spread
from reeltally.storage.files import FileSystem
from reeltally.storage.warehouse import Warehouse

TOP_DAILY_MOVIES_SQL = f"""
    SELECT rating_date, title, avg_rating, ratings_count
    FROM {GOLD.name}
    ORDER BY rating_date DESC NULLS LAST, ratings_count DESC, movie_id NULLS LAST
    LIMIT :rows
"""


def read_gold(
    spark: SparkSession, path: str, between: tuple[date, date] | None = None
) -> DataFrame:
    """Read the Gold table at `path`, optionally filtered to the inclusive date range `between`.

    A table maintained by merges or streaming is read at its latest commit, whether or not that
    commit has been exported, and month partitions outside the range are pruned.
    """
    snapshot = Warehouse(
        spark, path.rstrip("/").removesuffix(GOLD.folder) or "."
    ).snapshot()
    # Only a full overwrite leaves a _SUCCESS marker, so it means the folder is newer than the snapshot.
    if snapshot.folders(GOLD) and not FileSystem(spark, path).exists("_SUCCESS"):
        gold = read_current_gold(
            snapshot, between and list_gold_months(snapshot, *between)
        )
    else:
        gold = read_gold_parquet(spark, path)
    if between:
        gold = gold.filter(F.col("rating_date").between(*map(calendar_day, between)))
    return gold


def read_gold_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` as plain Parquet and validate column names, order and types against Gold."""
    gold = spark.read.parquet(path)
    if gold.schema != GOLD.schema:
        raise DataQualityError(
            f"{path} is not Gold: it holds {gold.schema.simpleString()}"
        )
    return gold


def build_monthly_report(gold: DataFrame, max_stddev: float = 0.5) -> DataFrame:
    """Summarise activity, mean rating change and stability by movie and month using only Gold."""
    monthly_metrics = (
        compute_mean_changes(spread(gold, "movie_id"), "title", "ratings_count")
        .groupBy("movie_id", month_start("rating_date").alias("month_start"))
        .agg(
            F.max_by("title", "rating_date").alias("title"),
            *daily_dispersion_aggregates(),
            round_to_mean_precision(F.sum("avg_change")).alias("net_change"),
            F.max(F.abs("avg_change")).alias("largest_change"),
        )
        .withColumn("fewer", -F.col("ratings_count"))
    )
    # A month can contain the whole catalogue, which is too large for a single window partition.
    sort_cols = ["fewer", "movie_id"]
    sliced_metrics = slice_in_order(monthly_metrics, ["month_start", *sort_cols])
    return ordered_scan(
        sliced_metrics, ["month_start"], sort_cols, running={"activity_rank": F.lit(1)}
    ).select(
        "month_start",
        "movie_id",
        "title",
        "rated_days",
        "ratings_count",
        F.col("activity_rank").cast("int"),
        "net_change",
        "largest_change",
        "daily_stddev",
        (F.col("daily_stddev") <= max_stddev).alias("is_stable"),
    )


def get_latest_rows(gold: DataFrame, rows: int = 20) -> DataFrame:
    """Return the most recent rows. Spark takes the top N per partition, avoiding a global sort."""
    return gold.orderBy(
        F.desc_nulls_last("rating_date"), F.asc_nulls_last("movie_id")
    ).limit(rows)


def register_gold_view(gold: DataFrame) -> None:
    """Register Gold as the session's temporary view `gold_movie_daily_metrics`."""
    gold.createOrReplaceTempView(GOLD.name)


def query_top_daily_movies(spark: SparkSession, rows: int = 20) -> DataFrame:
    """Query the registered view for the top rows by most recent date, then rating count."""
    return spark.sql(TOP_DAILY_MOVIES_SQL, args={"rows": rows})
