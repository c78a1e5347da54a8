"""Test physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltally.analytics import jobs as analytics
from reeltally.learning.recommendations import generate_candidates
from reeltally.operators.joins import find_hot_keys, lookup_join
from reeltally.operators.ranking import last_per_key
from reeltally.plans.layers import gold_metrics, movie_catalog, silver_ratings
from reeltally.quality.jobs import dq_metrics_report
from reeltally.sources.csv import parse_lines
from reeltally.sources.tables import read_table, read_tables
from tests.support import get_final_plan, rows


def test_silver_pushes_down_filter_and_does_not_shuffle_ratings(spark, sample_dir):
    ratings_df, movies_df = read_tables(spark, sample_dir, "ratings", "movies")
    plan = get_final_plan(silver_ratings(ratings_df, movie_catalog(movies_df)))
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_gold_prunes_columns_and_joins_titles_after_shuffle(spark, sample_dir):
    ratings_df, movies_df = read_tables(spark, sample_dir, "ratings", "movies")
    plan = get_final_plan(gold_metrics(ratings_df, movie_catalog(movies_df)))
    assert "ReadSchema: struct<movie_id:bigint,rating:double,rating_ts:bigint>" in plan
    assert re.search(r"hashpartitioning\(rating_date#\d+, movie_id#\d+L, \d+\)", plan)


@pytest.fixture
def hot_movie(spark, settings):
    """Return skewed ratings (a third for one movie) and a catalog, with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    ratings_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 1000, 0)) AS movie_id",
        "4D AS rating",
        "id AS rating_ts",
    )
    movies_df = spark.range(1_800).selectExpr(
        "id % 900 AS movie_id", "string(id) title", "'' genres"
    )
    return ratings_df, movie_catalog(movies_df)


def test_aqe_splits_skewed_lookup_join_with_aggregated_dimension(hot_movie, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "skew=true" in get_final_plan(lookup_join(*hot_movie, "movie_id"))


def test_silver_distributes_identical_hot_key_rows_across_partitions(
    hot_movie, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    ratings_df, catalog_df = hot_movie
    silver_df = silver_ratings(ratings_df.withColumn("rating_ts", F.lit(0)), catalog_df)
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in silver_df.select(
            F.spark_partition_id(), "title"
        ).collect()
    )
    assert max(partition_sizes.values()) < 9_000
    expected_df = ratings_df.join(catalog_df, "movie_id", "left")
    assert rows(silver_df, "movie_id", "title") == rows(
        expected_df, "movie_id", "title"
    )


def test_top_ranked_candidates_are_distributed_across_partitions(
    spark, hot_movie, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    users_df = spark.range(20_000, numPartitions=16).selectExpr(
        "id user_id", "0 segment", "1L degree"
    )
    ranking_df = spark.range(1, 100).selectExpr(
        "0 AS segment", "id AS place", "id AS movie_id"
    )
    partition_sizes = rows(
        generate_candidates(ranking_df, users_df, count=2).select(
            F.spark_partition_id()
        )
    )
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 7_000


@pytest.mark.parametrize(("partitions", "hot"), [("8", []), ("400", [0])])
def test_hot_key_threshold_depends_on_partition_size(spark, settings, partitions, hot):
    settings({"spark.sql.shuffle.partitions": partitions})
    assert (
        find_hot_keys(spark.range(4_000).selectExpr("if(id % 200 = 0, 0, id)")) == hot
    )


def test_metrics_report_scans_each_source_once(spark, sample_dir):
    assert get_final_plan(dq_metrics_report(spark, sample_dir)).count("FileScan") == 2


def test_filter_on_parsed_fields_parses_each_line_once(spark, sample_dir):
    parsed_df = parse_lines(read_table(spark, sample_dir, "rating_lines"), ["a", "b"])
    assert (
        get_final_plan(parsed_df.filter(F.col("a") > F.col("b"))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_top_n_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(analytics.most_active_movies(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_last_per_key_applies_group_limit_before_shuffle(hot_movie):
    plan = get_final_plan(last_per_key(hot_movie[0], ["movie_id"], ["rating_ts"]))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        analytics.daily_avg_change,
        analytics.movie_period_rollup,
        analytics.rolling_movie_metrics,
        analytics.rating_spike_days,
        analytics.rating_trend,
        analytics.rating_change_points,
        analytics.movie_series_filled,
        analytics.movie_lifecycle,
        analytics.movie_rating_distribution,
    ],
)
def test_time_series_job_shuffles_once_to_aggregate_and_once_by_movie(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("Exchange ") == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
