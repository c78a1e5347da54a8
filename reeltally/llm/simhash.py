"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance `k` match
on at least one of any `k + 1` disjoint bit blocks, so they are bucketed by each block. Oversized
buckets are split again on their remaining bits, which bounds task size without losing any edges.
Within a bucket, fingerprints are compared using bit slicing (see `bit_planes`).
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName
from reeltally.llm.bit_planes import BITS, link_buckets, pack_bits, unpack_bits
from reeltally.llm.expressions import array_literal, or_empty, unpack_rows
from reeltally.llm.identity import identity, join_documents
from reeltally.operators.components import connected_components
from reeltally.operators.joins import lookup_join, salted_lookup_join, union_by_name
from reeltally.storage.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. Shorter texts form a single shingle, and texts with no words return 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every input row.

    Fingerprints within Hamming distance `max_distance` are connected. Each connected component is
    identified by its lowest `doc_id`, which is null only if all its ids are null. Texts with no
    words get no special handling, and duplicate rows are preserved. `bucket_limit` caps how many
    fingerprints are compared with each other and does not affect the result.
    """
    fingerprints = _compute_fingerprints(docs.select("doc_id", "text"), shingle_words)
    members = _find_components(fingerprints, max_distance, bucket_limit)
    representatives = _select_representatives(members).select(
        "component", F.col("identity.doc_id").alias("component_id")
    )
    labels = salted_lookup_join(members, representatives, "component").select(
        "fingerprint", "component_id"
    )
    labelled = salted_lookup_join(fingerprints, labels, "fingerprint")
    return labelled.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing the lowest `doc_id`."""
    members = _find_components(
        _compute_fingerprints(docs, shingle_words), max_distance, bucket_limit
    )
    return unpack_rows(join_documents(_select_representatives(members), docs))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return enough edges to connect similar fingerprints. `fingerprint` must be unique."""
    buckets = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_limit
    )
    sorted_buckets = buckets.repartition("agreed", "mask").sortWithinPartitions(
        "agreed", "mask"
    )
    find_edges = partial(link_buckets, radius=max_distance)
    return sorted_buckets.select("mask", "fingerprint").mapInArrow(
        find_edges, "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return pack_bits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words)
    return materialize(docs.select(identity(), fingerprint_col.alias("fingerprint")))


def _find_components(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct fingerprint with its lowest document identity and `component` key."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, bucket_limit)
    )
    members = lookup_join(
        distinct, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    component_key = F.coalesce("group_id", "fingerprint").alias("component")
    return materialize(members.select("fingerprint", "identity", component_key))


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("identity").alias("identity"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to buckets keyed by a bit `mask` and the masked value (`agreed`)."""
    bucket_key = ["agreed", "mask"]
    to_split, masks, assigned = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        extended_masks = F.map_from_arrays(
            array_literal(masks, "bigint"),
            array_literal(
                [_extend_mask(mask, max_distance + 1) for mask in masks],
                "array<bigint>",
            ),
        )
        bucketed = to_split.select(
            "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn(
            "agreed", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        can_split = BITS - F.bit_count("mask") > max_distance
        oversized = materialize(
            bucketed.groupBy(*bucket_key)
            .count()
            .filter(can_split & (F.col("count") > bucket_limit))
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            return union_by_name(*assigned, bucketed)
        assigned.append(lookup_join(bucketed, oversized, bucket_key, "left_anti"))
        to_split = materialize(
            lookup_join(bucketed, oversized, bucket_key, "left_semi")
        )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into disjoint blocks and return `mask` extended by each."""
    unset_bits = np.flatnonzero(unpack_bits(np.array([mask], np.int64)) == 0)
    return [
        mask | int(np.bitwise_or.reduce(1 << bits))
        for bits in np.array_split(unset_bits, num_blocks)
    ]
