"""Each set's MinHash signature is shuffled once, regardless of how its members are partitioned."""

from reeltally.operators.minhash import BANDS, HASHES_PER_BAND, _signatures
from tests.support import sum_plan_metric


def test_shuffles_one_signature_per_set_when_members_span_partitions(spark):
    memberships = spark.range(4_000, numPartitions=8).selectExpr(
        "id % 500 AS id", "id AS member"
    )
    signature_bytes = 8 * BANDS * HASHES_PER_BAND
    assert (
        sum_plan_metric(_signatures(memberships), "Exchange", "dataSize")
        < 2 * 500 * signature_bytes
    )
