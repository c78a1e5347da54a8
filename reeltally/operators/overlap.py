"""Exact overlap between sets, such as movie audiences.

A self-join on the member would shuffle a row for every pair of sets that a member belongs to. This
module instead computes a sparse matrix product in tiles of bounded cost. The sets are shuffled
once, into materialized blocks. Each tile reads one block as anchors and one as partners, counts in
memory and returns only the pairs that meet the thresholds. A task processes several tiles and can
keep just each anchor's top partners across them. Shuffle and storage volume therefore scale with
the memberships and the result, regardless of the number of tiles. Only block reads are repeated,
once per row or column of tiles.

With a similarity threshold, a prefix filter (Chaudhuri, Ganti and Kaushik, 2006) runs first. It
finds candidate sets without using their most frequent members, which generate most of the pairs.

Hot keys on either side are handled without approximation:
- However large a set is, it matches each partner entry in a tile at most once. Members that belong
  to no other set are dropped from the largest sets before blocks are built.
- The `min_shared - 1` most frequent members can't make a pair qualify by themselves, so they are
  excluded from the product and encoded in a bitmask on each set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import hash_bucket
from reeltally.operators import overlap_tiles
from reeltally.operators.bundles import bundle_frame
from reeltally.operators.joins import lookup_join, salted_lookup_join, union_by_name
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.operators.ranking import top_per_group
from reeltally.storage.scratch import materialize

# Pickle these helpers by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(overlap_tiles)

ADDITIONS_PER_TILE = 1 << 23
ENTRIES_PER_BLOCK = 1 << 22
_FREQUENT_MEMBER_BITS = 7
_ROUNDING_TOLERANCE = 1e-12
_LARGE_SET = ENTRIES_PER_BLOCK // 16

# Each row of tiles is split into enough partitions to give every core this many tasks.
_TASKS_PER_CORE = 4
_MIN_RUNS = 2


@dataclass(frozen=True)
class Entries:
    """Sparse matrix entries: (id, member) `rows`, their `sets` and their members' `degrees`.

    `sets` holds each set's full `size` and its frequent-member bitmask, `busy`. The three
    DataFrames are kept separate because each join would shuffle all the rows.
    """

    rows: DataFrame
    sets: DataFrame
    degrees: DataFrame

    def only(self, rows: DataFrame) -> Entries:
        """Return entries for a subset of the rows, with degrees recomputed over that subset."""
        subset = materialize(rows.select("id", "member"))
        return Entries(subset, self.sets, _degrees(subset))


def set_overlaps(
    memberships: DataFrame,
    min_shared: int,
    *,
    min_similarity: float = 0.0,
    top: int | None = None,
    spanning: bool = False,
    additions_per_tile: int = ADDITIONS_PER_TILE,
) -> DataFrame:
    """Return overlapping set pairs, in both directions, as (anchor, partner, shared, similarity).

    `memberships` must be materialized (id, member) rows without nulls or duplicates, and the ids
    must be longs. Similarity is the Jaccard index: intersection size divided by union size.

    Two options avoid emitting every pair of a dense group. With `top`, the result is only
    guaranteed to contain each anchor's most similar partners, with ties broken by lowest id. With
    `spanning`, it is only guaranteed to have the same connected components as the full result.
    """
    entries = linking_entries(memberships, min_shared)
    if min_similarity > 0:
        candidate_rows = filter_by_prefix(
            entries, min_shared, min_similarity, additions_per_tile
        )
        entries = entries.only(candidate_rows)
    return _compute_overlaps(
        entries, min_shared, min_similarity, additions_per_tile, top, spanning
    )


def linking_entries(memberships: DataFrame, min_shared: int) -> Entries:
    """Build the matrix entries, moving the most frequent members into a per-set bitmask."""
    degrees = _degrees(memberships)
    frequent = degrees.orderBy(F.desc("degree"), "member").take(
        min(min_shared - 1, _FREQUENT_MEMBER_BITS)
    )
    bits = [
        F.when(F.col("member") == row.member, 1 << i) for i, row in enumerate(frequent)
    ]
    bit = F.coalesce(*bits, F.lit(0))
    sets = memberships.groupBy("id").agg(
        F.count("*").alias("size"), F.bit_or(bit).cast("byte").alias("busy")
    )
    return Entries(
        memberships.filter(bit == 0), materialize(sets), degrees.filter(bit == 0)
    )


def filter_by_prefix(
    entries: Entries, min_shared: int, min_similarity: float, additions_per_tile: int
) -> DataFrame:
    """Return the rows of sets that may have a qualifying partner, with no false negatives.

    A set's prefix excludes its most frequent members, up to half the overlap required of any
    partner. All sets rank members in the same order, so the prefixes of a qualifying pair still
    contain half of its shared members, and a similarity of `s` implies a prefix similarity of at
    least `s / (2 + s)`. The full list of candidate pairs is never materialized.
    """
    enriched = salted_lookup_join(entries.rows, entries.degrees, "member", "inner")
    enriched = materialize(
        salted_lookup_join(enriched, entries.sets, "id", census=entries.rows)
    )
    order = ["rarity", "member"]
    sliced_df = slice_in_order(
        enriched.withColumn("rarity", -F.col("degree")), ["id", *order]
    )
    ranked = ordered_scan(sliced_df, ["id"], order, running={"rank": F.lit(1)})
    min_overlap = F.greatest(F.lit(min_shared), F.col("size") * min_similarity)
    # Members encoded in the bitmask rank ahead of all other entries.
    prefixes = entries.only(
        ranked.filter(F.bit_count("busy") + F.col("rank") > min_overlap / 2)
    )

    threshold = min_similarity / (2 + min_similarity) - _ROUNDING_TOLERANCE
    pairs = _compute_overlaps(
        prefixes, math.ceil(min_shared / 2), threshold, additions_per_tile, top=1
    )
    candidates = materialize(pairs.select(F.col("anchor").alias("id")).distinct())
    return salted_lookup_join(enriched, candidates, "id", "left_semi")


def partition_tiles(
    entries: Entries, min_similarity: float, additions_per_tile: int
) -> DataFrame:
    """Return one row per `tile`, containing its anchor block and its partner block.

    The number of partitions holding an anchor's tiles scales with core count, not data size.
    """
    num_additions = entries.degrees.agg(F.sum(F.pow("degree", 2))).first()[0] or 0
    num_cores = entries.rows.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(num_cores, math.ceil(num_additions / additions_per_tile))
    num_blocks = max(
        math.ceil(math.sqrt(num_tiles)),
        math.ceil(entries.rows.count() / ENTRIES_PER_BLOCK),
    )
    num_splits = max(_MIN_RUNS, math.ceil(_TASKS_PER_CORE * num_cores / num_blocks))

    blocks = _materialize_blocks(entries, num_blocks)
    anchors, partners = (
        blocks.toDF(*(f"{role}_{name}" for name in blocks.columns))
        for role in ("anchor", "partner")
    )
    # Jaccard similarity is at most the smaller set's size divided by the larger set's size.
    max_similarity = F.least(
        F.col("anchor_largest") / F.col("partner_smallest"),
        F.col("partner_largest") / F.col("anchor_smallest"),
    )
    # Each task buffers the right side of the join and streams the left side.
    return (
        partners.coalesce(num_splits)
        .hint("shuffle_replicate_nl")
        .crossJoin(anchors)
        .filter(max_similarity >= min_similarity)
        .withColumn("tile", F.col("anchor_block") * num_blocks + F.col("partner_block"))
    )


def _compute_overlaps(
    entries: Entries,
    min_shared: int,
    min_similarity: float,
    additions_per_tile: int,
    top: int | None = None,
    spanning: bool = False,
) -> DataFrame:
    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_batches = (
            pairs
            for batch in batches
            for tile in batch.to_struct_array()
            for pairs in overlap_tiles.count_tile(
                tile, min_shared, min_similarity, top, spanning
            )
        )
        yield from (
            pair_batches if top is None else overlap_tiles.top_pairs(pair_batches, top)
        )

    pairs = partition_tiles(entries, min_similarity, additions_per_tile).mapInArrow(
        count_overlaps, "anchor long, partner long, shared long, similarity double"
    )
    if top is None:
        return pairs
    return top_per_group(
        pairs, ["anchor"], [F.desc("similarity"), "partner"], top
    ).drop("rank")


def _degrees(memberships: DataFrame) -> DataFrame:
    """Count the sets each member belongs to, keeping only members of more than one set."""
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    return materialize(degrees.filter(F.col("degree") > 1))


def _materialize_blocks(entries: Entries, num_blocks: int) -> DataFrame:
    """Hash-partition the sets by id and materialize one row per `block`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from overlap_tiles.pack_block(pa.Table.from_batches(buffered))

    large_ids = F.broadcast(
        entries.sets.filter(F.col("size") > _LARGE_SET).select("id")
    )
    large_df, small_df = (
        entries.rows.join(large_ids, "id", how) for how in ("left_semi", "left_anti")
    )
    rows = small_df.unionByName(
        lookup_join(large_df, entries.degrees, "member", "left_semi")
    )
    block = hash_bucket(num_blocks, "id")
    bundles = union_by_name(
        bundle_frame(rows.select("id", "member"), block, "entries"),
        bundle_frame(entries.sets, block, "sets"),
    )
    schema = (
        "block int, id array<long>, smallest long, largest long, "
        "sets binary, members binary, listed binary"
    )
    return materialize(
        bundles.repartitionById(num_blocks, "block").mapInArrow(pack, schema)
    )
