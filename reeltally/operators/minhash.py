"""Find near-duplicate sets with MinHash LSH, which compares only likely pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import hash_bucket
from reeltally.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from reeltally.operators.partitions import spread
from reeltally.storage.scratch import materialize

# Two sets with similarity 0.5 collide in at least one band with a probability of about 0.998.
BANDS = 48
HASHES_PER_BAND = 3

SETS_PER_PART = 1_000

# More than three standard errors of the similarity estimated from signatures.
_SIGNATURE_TOLERANCE = 0.15

# The low bits of a MinHash value identify the member that produced it.
_TAG_MASK = 0xFFFF


def near_duplicate_sets(
    memberships: DataFrame,
    min_similarity: float = 0.5,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Return pairs of similar sets, in both directions, as (anchor, partner, shared, similarity).

    `memberships` must be materialized (id, member) rows without nulls or duplicates. Candidates are
    verified exactly, so the only errors are false negatives, which are rare at a similarity of 0.5
    or above.
    """
    signatures = materialize(_signatures(memberships))
    pairs = _candidates(signatures, sets_per_part)
    for side in ("low", "high"):
        pairs = lookup_join(
            pairs, signatures.toDF(side, f"{side}_size", f"{side}_signature"), side
        )
    num_matches = F.size(F.array_intersect("low_signature", "high_signature"))
    min_matches = (min_similarity - _SIGNATURE_TOLERANCE) * BANDS * HASHES_PER_BAND
    total_size = (F.col("low_size") + F.col("high_size")).alias("sizes")
    pairs = materialize(
        pairs.filter(num_matches >= min_matches).select("low", "high", total_size)
    )

    low_df = salted_lookup_join(
        memberships.toDF("low", "member"), pairs, "low", "inner"
    )
    high_df = salted_lookup_join(
        memberships.toDF("high", "member"), pairs, "high", "left_semi"
    )
    shared = F.count("*")
    directions = [
        F.struct(F.col(anchor).alias("anchor"), F.col(partner).alias("partner"))
        for anchor, partner in (("low", "high"), ("high", "low"))
    ]
    return (
        low_df.join(high_df, ["high", "member"])
        .groupBy("low", "high")
        .agg(
            shared.alias("shared"),
            (shared / (F.max("sizes") - shared)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
        .select(F.inline(F.array(*directions)), "shared", "similarity")
    )


def _signatures(memberships: DataFrame) -> DataFrame:
    """Compute each set's size and MinHash signature.

    Every task shuffles a full signature for each set it sees, so rows are repartitioned by set
    first. Only the few sets large enough to fill a task are salted across all partitions.
    """
    salt = F.when(
        F.col("id").isin(find_hot_keys(memberships.select("id"))), F.col("member")
    )
    minhash_sql = ", ".join(
        f"min(xxhash64(hash ^ {seed}) & {~_TAG_MASK} | hash & {_TAG_MASK})"
        for seed in range(BANDS * HASHES_PER_BAND)
    )
    return (
        spread(memberships, "id", salt)
        .withColumn("hash", F.xxhash64("member"))
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({minhash_sql})").alias("signature"),
        )
    )


def _candidates(signatures: DataFrame, sets_per_part: int) -> DataFrame:
    """Return the distinct pairs of sets whose signatures match on an entire band.

    A band is used only if its hashes come from at least two members, so a member that belongs to
    every set can't put them all in one bucket. Buckets that are still large are split into parts
    for the join.
    """
    band = F.slice("signature", F.col("band") * HASHES_PER_BAND + 1, HASHES_PER_BAND)
    tags = [F.col("hashes")[i].bitwiseAND(_TAG_MASK) for i in range(HASHES_PER_BAND)]
    bucketed = (
        signatures.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
        .withColumn("hashes", band)
        .filter(F.least(*tags) != F.greatest(*tags))
        .select("id", F.xxhash64("hashes").alias("bucket"))
    )
    shared_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket", F.ceil(F.col("count") / sets_per_part).alias("parts"))
    )
    collisions = materialize(lookup_join(bucketed, shared_buckets, "bucket", "inner"))
    low_df = collisions.select(
        "bucket",
        hash_bucket(F.col("parts"), "id").alias("part"),
        F.col("id").alias("low"),
    )
    high_df = collisions.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("id").alias("high"),
    )
    pairs = low_df.join(high_df.hint("merge"), ["bucket", "part"])
    return pairs.filter(F.col("low") < F.col("high")).select("low", "high").distinct()
