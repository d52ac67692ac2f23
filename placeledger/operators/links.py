"""Graph traversal by pointer jumping, resolving any path in a logarithmic number of joins."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from placeledger.operators.skew import HotKeys, skew_join
from placeledger.scratch import materialize_and_measure


def resolve_paths(
    paths: DataFrame, extend: Callable[[DataFrame, DataFrame, HotKeys], DataFrame]
) -> DataFrame:
    """Extend paths until every `next_id` is null.

    `extend(unresolved, all_paths, hot)` appends to each unresolved path the path that starts at
    its `next_id`, so lengths double with every iteration. Paths converge on shared nodes, so the
    hot keys of `next_id` are recomputed each time. Resolved paths are not materialized again.
    """
    has_next = isnotnull("next_id")
    resolved = []
    while True:
        paths, (n_unresolved,) = materialize_and_measure(paths, count("next_id"))
        all_paths = reduce(DataFrame.unionByName, resolved, paths)
        if not n_unresolved:
            return all_paths
        resolved.append(paths.where(~has_next))
        unresolved = paths.where(has_next)
        paths = extend(
            unresolved, all_paths, HotKeys.find(unresolved, ["next_id"], n_unresolved)
        )


def filter_referenced_paths(paths: DataFrame) -> DataFrame:
    """Keep paths whose `osm_id` appears as a `next_id`, dropping leaves (most of a tree)."""
    return paths.join(
        paths.select(col("next_id").alias("osm_id")).distinct(), "osm_id", "semi"
    )


def resolve_final_targets(links: DataFrame) -> DataFrame:
    """Resolve each `source` to its final `target`. Links must be acyclic, with one per source.

    Returns `source`, `target` and the number of `hops` between them.
    """

    def extend(paths: DataFrame, all_paths: DataFrame, hot: HotKeys) -> DataFrame:
        suffixes = all_paths.select(
            col("source").alias("next_id"),
            struct("target", "hops", "next_id").alias("onward"),
        )
        return skew_join(paths, suffixes, hot.keys, hot=hot).select(
            "source",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            "onward.next_id",
        )

    initial_paths = links.select(
        "source", "target", lit(1).alias("hops"), col("target").alias("next_id")
    )
    return resolve_paths(initial_paths, extend).drop("next_id")


def label_components(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Replace each edge's endpoints with `component`, the smallest node in its connected component.

    Edges are undirected. Each iteration links every node to its smallest neighbour, if smaller than
    itself, and contracts the resulting trees. A component's node count at least halves every two
    iterations.
    """
    endpoints = (src_column, dst_column)
    is_unmerged = col(src_column) != col(dst_column)
    counts = (count("*"), count_if(is_unmerged))
    while True:
        materialized, (n_edges, n_unmerged) = materialize_and_measure(edges, *counts)
        if not n_unmerged:
            return materialized.withColumnRenamed(src_column, "component").drop(
                dst_column
            )
        roots = resolve_final_targets(
            materialized.where(is_unmerged)
            .groupBy(greatest(*endpoints).alias("source"))
            .agg(F.min(least(*endpoints)).alias("target"))
        )
        edges = materialized
        for endpoint in endpoints:
            root_lookup = roots.select(
                col("source").alias(endpoint), col("target").alias("root")
            )
            edges = skew_join(
                edges,
                root_lookup,
                [endpoint],
                hot=HotKeys.find(materialized, [endpoint], n_edges),
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
