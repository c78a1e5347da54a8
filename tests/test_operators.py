"""Test the operators against brute-force reference implementations on skewed inputs."""

import random
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.operators.asof import asof_join
from reeltally.operators.components import connected_components
from reeltally.operators.copies import DistinctSets
from reeltally.operators.joins import bloom_prefilter, salted_lookup_join
from reeltally.operators.minhash import near_duplicate_sets
from reeltally.operators.ordered import SLICE, ordered_scan, slice_in_order
from reeltally.operators.overlap import (
    partition_tiles,
    filter_by_prefix,
    linking_entries,
    set_overlaps,
)
from reeltally.operators.ranking import first_per_key, last_per_key, top_per_group
from reeltally.operators.sessions import merge_spans
from tests.support import multiset, get_final_plan, make_df, rows


@pytest.fixture
def many_slices(settings):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_first_per_key_sorts_nulls_last_and_last_per_key_sorts_nulls_first(spark):
    df = make_df(
        spark,
        "id long, a string, b string",
        [
            (1, None, "a"),
            (1, "x", None),
            (1, "x", "z"),
            (None, "p", "p"),
            (None, "q", "q"),
        ],
    )
    assert rows(first_per_key(df, ["id"], ["a", "b"])) == multiset(
        (1, "x", "z"), (None, "p", "p")
    )
    assert rows(last_per_key(df, ["id"], ["a", "b"])) == multiset(
        (1, "x", "z"), (None, "q", "q")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = (
        [(1, "a")] * 90
        + [(None, "a")] * 30
        + [(2, "b")] * 30
        + [(n, "a") for n in range(150)]
    )
    facts_df = make_df(spark, "id long, tag string", keys).repartition(5)
    dimension_rows = [
        (1, "a", 1),
        (1, "a", 2),
        (None, "a", 3),
        (7, "a", 4),
        (7, "b", 5),
    ]
    dimension_df = make_df(spark, "id int, tag string, value int", dimension_rows)
    joined_df = salted_lookup_join(facts_df, dimension_df, ["id", "tag"], how)
    assert "_salt" in get_final_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(dimension_df, ["id", "tag"], how))


def test_ordered_scan_propagates_values_across_partitions(spark, many_slices):
    rng = random.Random(1)
    groups = {
        key: [rng.choice([None, 1, 2, 3]) for _ in range(size)]
        for key, size in enumerate([1, 300, 2, 40])
    }
    records = [(key, i, value) for key in groups for i, value in enumerate(groups[key])]
    sliced_df = slice_in_order(
        make_df(spark, "key int, at int, x int", records), ["key", "at"]
    )
    assert sliced_df.filter("key = 1").select(SLICE).distinct().count() > 4

    x = F.col("x")
    scanned_df = ordered_scan(
        sliced_df,
        ["key"],
        ["at"],
        previous={"before": x},
        following={"after": x},
        running={"sum": x},
    )
    expected = [
        (key, i, *window_values)
        for key, values in groups.items()
        for i, window_values in enumerate(
            zip(
                [None, *values],
                [*values[1:], None],
                accumulate(value or 0 for value in values),
            )
        )
    ]
    assert rows(scanned_df, "key", "at", "before", "after", "sum") == multiset(
        *expected
    )

    running_max_df = ordered_scan(
        sliced_df, ["key"], ["at"], highest={"peak": F.col("at") % 100}
    )
    assert rows(running_max_df, "at", "peak") == multiset(
        *((i, min(i, 99)) for _, i, _ in records)
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = spark.range(0, 200_000, 10).select(F.col("id").cast("int"))
    candidate_keys = {
        key for (key,) in bloom_prefilter(spark.range(200_000), keys_df).collect()
    }
    assert candidate_keys >= set(range(0, 200_000, 10)) and len(candidate_keys) < 20_200


def test_tiling_shuffles_far_fewer_entries_than_pairs(spark):
    memberships_df = spark.range(20_000).selectExpr(
        "id % 2500 AS id", "id div 1000 AS member"
    )
    pair_count = 20 * 1_000 * 999
    tiles_df = partition_tiles(
        linking_entries(memberships_df, 1), 0.0, additions_per_tile=pair_count // 99
    )
    entry_count_expr = F.sum(F.size("anchor_id") + F.size("partner_id"))
    tile_count, entry_count = tiles_df.agg(
        F.count_distinct("tile"), entry_count_expr
    ).first()
    assert tile_count == 100 and entry_count <= 2 * 10 * 20_000 < pair_count / 40


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_asof_join_matches_effective_version(
    spark, many_slices, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(2)

    def random_timestamp():
        return rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 17))

    versions = {
        (rng.choice([1, 1, 1, 2, None]), random_timestamp()) for _ in range(400)
    }
    versions |= {(1, valid_from) for valid_from in range(1_000, 1_200)}
    timestamps = [
        None,
        *(valid_from + offset for _, valid_from in versions for offset in (-1, 0, 1)),
    ]
    facts = [(key, ts) for key in (1, 1, 2, 3, None) for ts in timestamps]

    def find_effective_version(key, ts):
        if key is None or ts is None:
            return None
        return max(
            (valid_from for k, valid_from in versions if k == key and valid_from <= ts),
            default=None,
        )

    joined_df = asof_join(
        make_df(spark, "key long, at long", facts),
        make_df(spark, "key long, since long", versions),
        "key",
        F.col("at"),
        "since",
    )
    assert rows(joined_df, "key", "at", "since") == multiset(
        *((*fact, find_effective_version(*fact)) for fact in facts)
    )


def test_merge_spans_gap_threshold_is_inclusive(spark):
    spans = [
        (1, 0, 100, 5),
        (1, 20, 20, 1),
        (1, 110, 110, 1),
        (1, 121, 121, 1),
        (2, -5, -5, 1),
    ]
    spans_df = make_df(spark, "key int, first long, last long, n long", spans)
    expected = multiset((1, 0, 110, 7), (1, 121, 121, 1), (2, -5, -5, 1))
    assert rows(merge_spans(spans_df, "key", 10, ["n"])) == expected


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(2**40, leaf) for leaf in range(1_000, 1_100)]
    edges_df = make_df(spark, "a long, b long", [*chain, *star, *star, (-7, -7)])
    expected = [(node, 0, 201) for node in range(201)] + [(-7, -7, 1)]
    expected += [(node, 1_000, 101) for node in [2**40, *range(1_000, 1_100)]]
    assert rows(
        connected_components(edges_df), "node", "group_id", "group_size"
    ) == multiset(*expected)


def test_giant_component_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    star_df = spark.range(1, 8_000).selectExpr("0L AS a", "id AS b")
    chain_df = spark.range(7_999, 8_009).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(star_df.union(chain_df), task_links=2)
    assert rows(components_df, "node", "group_id") == multiset(
        *((node, 0) for node in range(8_010))
    )
    assert (
        max(rows(components_df.select(F.spark_partition_id(), "group_size")).values())
        < 4_500
    )


@pytest.fixture(scope="module")
def sets():
    """Return random sets, near-duplicates and one superset, all sharing five common members."""
    rng = random.Random(3)
    sets_by_id = {
        set_id: set(rng.sample(range(150), rng.randrange(1, 40)))
        for set_id in range(60)
    }
    for set_id in range(60, 90):
        sets_by_id[set_id] = {
            member for member in sets_by_id[set_id % 5] if rng.random() < 0.85
        }
    sets_by_id[2**40] = set(range(150))
    return {
        set_id: members | {-1, -2, -3, -4, -5} for set_id, members in sets_by_id.items()
    }


def memberships(spark, sets):
    return make_df(
        spark,
        "id long, member long",
        [(set_id, m) for set_id in sets for m in sets[set_id]],
    )


def similarity(sets, a, b):
    return len(sets[a] & sets[b]) / len(sets[a] | sets[b])


def compute_pairwise_similarities(sets):
    pairs = permutations(sets, 2)
    return [(a, b, len(sets[a] & sets[b]), similarity(sets, a, b)) for a, b in pairs]


def best(pairs_df, k):
    return top_per_group(pairs_df, ["anchor"], [F.desc("similarity"), "partner"], k)


@pytest.mark.parametrize("additions_per_tile", [200, 1 << 24])
@pytest.mark.parametrize("min_shared", [1, 5, 12])
def test_set_overlaps_matches_brute_force(spark, sets, min_shared, additions_per_tile):
    overlaps_df = set_overlaps(
        memberships(spark, sets),
        min_shared,
        min_similarity=0.2,
        additions_per_tile=additions_per_tile,
    )
    assert rows(overlaps_df) == multiset(
        *(
            p
            for p in compute_pairwise_similarities(sets)
            if p[2] >= min_shared and p[3] >= 0.2
        )
    )


@pytest.mark.parametrize("additions_per_tile", [200, 1 << 24])
def test_set_overlaps_retains_top_k_matches(spark, sets, additions_per_tile):
    overlaps_df = set_overlaps(
        memberships(spark, sets), 5, top=3, additions_per_tile=additions_per_tile
    )
    expected = [
        (a, b)
        for a in sets
        for _, b in sorted((-similarity(sets, a, b), b) for b in sets if b != a)[:3]
    ]
    assert rows(best(overlaps_df, 3), "anchor", "partner") == multiset(*expected)


def test_prefix_filter_prunes_sets_sharing_only_frequent_members(spark):
    # Sets share at most two members, except for sets 1 and 2, which exactly meet both thresholds.
    sets = {
        i: {i % 9, 9 + i % 11, *range(100 * i, 100 * i + 8)} for i in range(10, 400)
    }
    sets |= {1: {*range(6), *range(100, 107)}, 2: {*range(6), *range(200, 207)}}
    memberships_df = memberships(spark, sets)
    filtered_df = filter_by_prefix(
        linking_entries(memberships_df, 6), 6, 0.3, additions_per_tile=1 << 24
    )
    assert set(rows(filtered_df, "id")) == {(1,), (2,)}
    assert rows(set_overlaps(memberships_df, 6, min_similarity=0.3)) == multiset(
        (1, 2, 6, 0.3), (2, 1, 6, 0.3)
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.5])
def test_spanning_overlaps_preserve_components_with_fewer_edges(
    spark, sets, min_similarity
):
    sets = sets | {set_id: {*range(500, 510), set_id} for set_id in range(1_000, 1_200)}
    all_edges = [
        pair[:2]
        for pair in compute_pairwise_similarities(sets)
        if pair[2] >= 5 and pair[3] >= min_similarity
    ]
    overlaps_df = set_overlaps(
        memberships(spark, sets), 5, min_similarity=min_similarity, spanning=True
    )
    spanning_edges = list(rows(overlaps_df, "anchor", "partner"))

    def find_components(edges):
        components = {set_id: frozenset([set_id]) for set_id in sets}
        for a, b in edges:
            if b not in components[a]:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
        return components

    assert find_components(spanning_edges) == find_components(all_edges)
    assert len(spanning_edges) < len(all_edges) / 10


@pytest.mark.parametrize("sets_per_part", [2, 1_000])
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, sets, sets_per_part
):
    expected = multiset(
        *(pair for pair in compute_pairwise_similarities(sets) if pair[3] >= 0.5)
    )
    actual = rows(
        near_duplicate_sets(memberships(spark, sets), sets_per_part=sets_per_part)
    )
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 100


def test_identical_sets_are_deduplicated_for_comparison_then_expanded(spark):
    sets = {set_id: {1, 2, 3} if set_id % 3 else {1, 2, 3, 4} for set_id in range(30)}
    sets |= {40: {3, 4}, 50: {9}, 51: {9}}
    distinct = DistinctSets.of(memberships(spark, sets), min_size=2)
    assert rows(distinct.memberships.select("id").distinct()) == multiset(
        (0,), (1,), (40,)
    )

    pairs_df = set_overlaps(distinct.memberships, 2)
    assert rows(distinct.expand(pairs_df)) == multiset(
        *(pair for pair in compute_pairwise_similarities(sets) if pair[2] >= 2)
    )
    assert rows(best(distinct.expand(pairs_df, top=3), 3)) == rows(
        best(distinct.expand(pairs_df), 3)
    )
