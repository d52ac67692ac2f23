"""Hierarchy traversal over parent links, which may be dangling or cyclic.

A unit's *ancestor chain* starts with the unit and follows parents without a depth limit. It ends at
a 'root' if the parent is null, is 'broken' if the parent does not exist, and is a 'cycle' if the
parent is already in the chain. This module builds full chains; see `tree_summaries` for results
that do not list them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    isnull,
    posexplode,
    reverse,
    struct,
    when,
)

from placeledger.model import PERIOD_COLUMNS
from placeledger.operators.links import resolve_paths, filter_referenced_paths
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.operators.timeline import (
    merge_periods,
    join_periods,
    pad_periods,
    collapse_unchanged_periods,
    build_timeline,
)
from placeledger.scratch import materialize


def build_ancestor_chains(
    units: DataFrame, attributes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each unit's ancestor chain as the array `ids`, with its `ending`.

    Each entry in `attributes` adds an array holding that value for every member of the chain.
    """
    attributes = attributes or {}
    attribute_arrays = [array(value).alias(name) for name, value in attributes.items()]
    paths = materialize(units.select(*_initial_path_columns(), *attribute_arrays))
    extend = partial(_extend_paths, carried=tuple(attributes), dated=False)
    parent_paths = resolve_paths(filter_referenced_paths(paths), extend)
    return extend(paths, parent_paths, HotKeys.find(paths, ["next_id"])).drop("next_id")


def build_temporal_ancestor_chains(history: DataFrame) -> DataFrame:
    """Return each id's point-in-time ancestor chain, as `ids`, for every period it is valid in."""
    links = collapse_unchanged_periods(build_timeline(history), "par_osm_id")
    paths = materialize(links.select(*_initial_path_columns(), *PERIOD_COLUMNS))
    padded = pad_periods(filter_referenced_paths(paths), "osm_id", "step")
    extend = partial(_extend_paths, carried=(), dated=True)
    parent_paths = resolve_paths(
        padded.select("osm_id", "step.*", *PERIOD_COLUMNS), extend
    )
    full_paths = extend(paths, parent_paths, HotKeys.find(paths, ["next_id"]))
    return full_paths.select("osm_id", "ids", *PERIOD_COLUMNS)


def _initial_path_columns() -> list[Column]:
    return [
        col("osm_id"),
        array("osm_id").alias("ids"),
        col("par_osm_id").alias("next_id"),
        when(isnull("par_osm_id"), "root").alias("ending"),
    ]


def _extend_paths(
    walks: DataFrame,
    upper: DataFrame,
    hot: HotKeys,
    carried: tuple[str, ...],
    dated: bool,
) -> DataFrame:
    """Extend each path in `walks` with the path in `upper` that starts at its `next_id`.

    Once a path revisits a node, all later nodes are repeats too, so deduplicating the ids
    truncates it exactly where the cycle closes.
    """
    period_columns = PERIOD_COLUMNS if dated else ()
    suffixes = upper.select(
        col("osm_id").alias("next_id"),
        struct("ids", "next_id", "ending", *carried).alias("onward"),
        *period_columns,
    )
    joined = (
        join_periods(walks, suffixes, hot)
        if dated
        else skew_join(walks, suffixes, hot.keys, hot=hot)
    )
    path_length = array_size("longer")
    has_cycle = path_length < array_size("ids") + array_size("onward.ids")
    ending = (
        when(isnull("next_id"), col("ending"))
        .when(isnull("onward.ids"), "broken")
        .when(has_cycle, "cycle")
        .otherwise(col("onward.ending"))
    )
    extended_ids = coalesce(array_union("ids", "onward.ids"), "ids")
    attribute_arrays = {
        name: coalesce(concat(name, f"onward.{name}"), name) for name in carried
    }
    return joined.withColumn("longer", extended_ids).select(
        "osm_id",
        col("longer").alias("ids"),
        when(~has_cycle, col("onward.next_id")).alias("next_id"),
        ending.alias("ending"),
        *[
            F.slice(value, 1, path_length).alias(name)
            for name, value in attribute_arrays.items()
        ],
        *period_columns,
    )


def build_hierarchy_paths(units: DataFrame) -> DataFrame:
    """Return each unit's top ancestor, depth, and full path by id and by name."""
    return build_ancestor_chains(units, {"names": col("name")}).select(
        "osm_id",
        element_at("ids", -1).alias("top_osm_id"),
        (array_size("ids") - 1).alias("depth"),
        "ending",
        array_join(reverse("ids"), "/").alias("id_path"),
        array_join(reverse("names"), " > ", "?").alias("name_path"),
    )


def build_bridge_table(history: DataFrame) -> DataFrame:
    """Return each id's ancestors, including itself, with their distance and validity periods."""
    chains = build_temporal_ancestor_chains(history).repartition("osm_id")
    ancestors = chains.select(
        "osm_id", posexplode("ids").alias("distance", "ancestor_id"), *PERIOD_COLUMNS
    )
    merged = merge_periods(ancestors, ["distance"], keys=["osm_id", "ancestor_id"])
    return merged.select("osm_id", "ancestor_id", "distance", *PERIOD_COLUMNS)
