"""Linking sets shuffles only the spanning edges, however many tiles a member's sets cover."""

from reeltally.operators.overlap import set_overlaps
from tests.support import rows, count_shuffled_rows


def test_large_tile_grid_shuffles_only_spanning_edges(spark):
    memberships = spark.range(6_000).selectExpr("id % 60 AS id", "id div 20 AS member")
    edges = set_overlaps(
        memberships, 5, min_similarity=0.3, spanning=True, additions_per_tile=1_200
    )
    assert count_shuffled_rows(edges) <= 60 * 19
    actual = {(src, dst // 20, overlap) for src, dst, overlap, _ in rows(edges)}
    assert actual == {(set_id, set_id // 20, 100) for set_id in range(60)}
