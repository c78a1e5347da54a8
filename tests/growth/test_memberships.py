"""Membership deduplication and anti joins keep shuffle volume low."""

import pytest

from reeltally.operators.bundles import distinct_memberships
from reeltally.operators.joins import bloom_anti_join
from tests.support import multiset, make_df, sum_plan_metric, rows, count_shuffled_rows


def test_distinct_memberships_shuffles_fewer_bytes_than_distinct(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "id % 401 AS id", "id % 211 AS member"
    )
    actual = distinct_memberships(df)
    baseline = df.distinct()
    assert rows(actual) == rows(baseline)
    actual_bytes, baseline_bytes = (
        sum_plan_metric(result, "Exchange", "shuffleBytesWritten")
        for result in (actual, baseline)
    )
    assert actual_bytes < baseline_bytes / 2


def test_distinct_memberships_preserves_boundary_ids(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    records = [(set_id, member) for set_id in ids for member in ids]
    df = make_df(spark, "id long, member long", records * 3)
    assert rows(distinct_memberships(df)) == multiset(*records)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_bloom_anti_join_avoids_shuffling_most_unmatched_rows(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS id")
    unmatched = bloom_anti_join(df, spark.range(0, 20_000, 100))
    assert count_shuffled_rows(unmatched) < 1_000
    assert rows(unmatched) == multiset(
        (None,), *((key,) for key in range(2, 20_000) if key % 100)
    )
