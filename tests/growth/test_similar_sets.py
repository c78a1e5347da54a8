"""Set similarity search shuffles candidate pairs rather than their shared members."""

from pyspark.sql import functions as F
from reeltally.operators.overlap import set_overlaps
from tests.support import multiset, rows, count_shuffled_rows


def test_large_tile_grid_shuffles_only_top_matches_per_tile(spark):
    memberships = spark.range(6_000).selectExpr("id % 60 AS id", "id div 20 AS member")
    matches = set_overlaps(memberships, 5, top=1, additions_per_tile=1_200)
    assert count_shuffled_rows(matches) <= 60 * 10
    min_match_ids = matches.groupBy("anchor", "shared").agg(F.min("partner"))
    assert rows(min_match_ids) == multiset(
        *((i, 100, i // 20 * 20 + (i % 20 == 0)) for i in range(60))
    )


def test_top_matches_are_retained_across_consecutive_tiles(spark):
    memberships = spark.range(1_800).selectExpr(
        "id % 200 AS id", "id div 200 AS member"
    )
    matches = set_overlaps(memberships, 5, top=2, additions_per_tile=500)
    assert count_shuffled_rows(matches) <= 200 * 2 * max(
        2, spark.sparkContext.defaultParallelism // 2
    )
    expected_ids = {i: [j for j in range(3) if j != i][:2] for i in range(200)}
    assert rows(matches) == multiset(
        *((i, j, 9, 1.0) for i in expected_ids for j in expected_ids[i])
    )


def test_similarity_uses_full_set_size_when_overlap_is_small(spark):
    large_set = spark.range(300_000).selectExpr("1L AS id", "id AS member")
    small_set = spark.range(-5, 30).selectExpr("2L AS id", "id AS member")
    matches = set_overlaps(large_set.union(small_set), 5, top=1)
    assert rows(matches) == multiset((1, 2, 30, 30 / 300_005), (2, 1, 30, 30 / 300_005))
