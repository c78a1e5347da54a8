"""Deduplicate identical sets so that each group of duplicates is compared only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup_join, bloom_anti_join
from reeltally.operators.ranking import top_per_group
from reeltally.storage.scratch import IterationCheckpointer, materialize


@dataclass(frozen=True)
class DistinctSets:
    """Deduplicated sets, with a mapping from each set to its canonical set.

    `sets` holds each set's `id`, `size` and `original`, the canonical (lowest) id among sets with
    the same members. `memberships` holds the (id, member) rows of the canonical sets with at least
    `min_size` members. Smaller sets are never treated as duplicates.
    """

    sets: DataFrame
    memberships: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame, min_size: int) -> DistinctSets:
        """Build from a two-column DataFrame of (set, member) rows without nulls or duplicates."""
        checkpointer = IterationCheckpointer()
        memberships = checkpointer.store(memberships.toDF("id", "member"))
        hashes = [
            F.bit_xor(F.xxhash64(F.lit(name), "member")).alias(name) for name in "ab"
        ]
        fingerprints = memberships.groupBy("id").agg(
            F.count("*").alias("size"), *hashes
        )
        key = ["size", "a", "b"]
        is_large = F.col("size") >= min_size
        canonical = fingerprints.groupBy(key).agg(
            F.min(F.when(is_large, F.col("id"))).alias("min")
        )
        sets = materialize(
            lookup_join(fingerprints, canonical, key).select(
                "id", "size", F.coalesce("min", "id").alias("original")
            )
        )
        excluded = sets.filter(~is_large | (F.col("id") != F.col("original")))
        return cls(
            sets,
            checkpointer.store(bloom_anti_join(memberships, excluded.select("id"))),
        )

    @property
    def copies(self) -> DataFrame:
        return self.sets.filter(F.col("id") != F.col("original"))

    def expand(self, pairs: DataFrame, top: int | None = None) -> DataFrame:
        """Expand canonical (anchor, partner, shared, similarity) pairs to all duplicate sets.

        With `top`, each group of duplicates contributes only as many partners as could rank among
        an anchor's `top` best matches, with ties broken by lowest id.
        """
        self_pairs = self.copies.select(
            "original", "original", "size", F.lit(1.0)
        ).distinct()
        id_mapping = partners = self.sets.select("original", "id")
        if top is not None:
            partners = top_per_group(id_mapping, ["original"], ["id"], top + 1).drop(
                "rank"
            )
        pairs = pairs.union(self_pairs).toDF(
            "anchors", "partners", "shared", "similarity"
        )
        pairs = lookup_join(pairs, id_mapping.toDF("anchors", "anchor"), "anchors")
        pairs = lookup_join(pairs, partners.toDF("partners", "partner"), "partners")
        non_self_pairs = pairs.filter(F.col("anchor") != F.col("partner"))
        return non_self_pairs.select("anchor", "partner", "shared", "similarity")
