"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators import union_find
from reeltally.operators.joins import salted_lookup_join
from reeltally.storage.scratch import materialize

cloudpickle.register_pickle_by_value(union_find)


def connected_components(
    input_edges: DataFrame, task_links: int = 500_000
) -> DataFrame:
    """Return the `group_id` and `group_size` of every `node` in a two-column edge list.

    A component's id is its lowest node. In each iteration, every node merges into the node with the
    lowest hash among itself and its neighbours. This shrinks any graph by a constant factor, so
    even a long chain needs only O(log n) iterations. Iteration stops once the contracted graph has
    at most `task_links` edges, few enough to finish in one task. Joins are salted to handle
    high-degree nodes and very large components.
    """
    edges = materialize(input_edges.toDF("a", "b"))
    mappings = []
    while not mappings or edges.count() > task_links:
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_contract(edges, mappings[-1]))

    roots = materialize(
        edges.coalesce(1).mapInArrow(union_find.roots_of_links, mappings[-1].schema)
    )
    for mapping in reversed(mappings):
        joined = salted_lookup_join(mapping, roots.toDF("root", "later_root"), "root")
        roots = materialize(
            joined.select("node", F.coalesce("later_root", "root").alias("root"))
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_lookup_join(roots, components, "root").drop("root")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id")
                )
                for name in ("a", "b")
            )
        ).alias("lower_end"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lower_end.id", "lower_end.hash").alias("root")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    root_cols, joined = ("root_a", "root_b"), edges
    for endpoint, root in zip(("a", "b"), root_cols):
        joined = salted_lookup_join(
            joined, mapping.toDF(endpoint, root), endpoint, census=edges
        )
    return (
        joined.select(F.least(*root_cols).alias("a"), F.greatest(*root_cols).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
