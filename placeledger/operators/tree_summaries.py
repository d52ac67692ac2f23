"""Per-unit ancestor and descendant aggregates for hierarchies of any depth.

Full ancestor paths are never stored in a row. Cycle members are detected first and treated as
roots, which leaves a forest. Fixed-size aggregates are then propagated by pointer jumping, so a
depth of d takes log2(d) joins. See `hierarchy` for how paths terminate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from placeledger.operators.links import resolve_paths, filter_referenced_paths
from placeledger.operators.scd2 import (
    INSERTING_ACTIONS,
    ACTION_CONFIRM,
    assign_merge_actions,
)
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.scratch import materialize, materialize_and_measure

# Long cycles are scanned in segments of this many units to avoid overloading a single task.
_STRETCH_UNITS = 10_000


def cycles(units: DataFrame) -> DataFrame:
    """Return each parent-link cycle, keyed by its minimum id, with its descendant count."""
    links = materialize(units.select("osm_id", "par_osm_id"))
    members = find_cycle_members(links)
    ordered_ids = sort_array(collect_list(struct("place", "osm_id")))["osm_id"]
    return (
        members.join(_compute_acyclic_subtree_sizes(links, members), "osm_id", "left")
        .groupBy("cycle_id")
        .agg(
            F.count("*").cast("int").alias("cycle_length"),
            array_join(ordered_ids, "/").alias("members"),
            zeroifnull(F.sum("n_descendants")).alias("n_cut_off"),
        )
    )


def compute_subtree_sizes(units: DataFrame) -> DataFrame:
    """Return each unit's child count, descendant count and subtree height."""
    links = materialize(units.select("osm_id", "par_osm_id"))
    members = find_cycle_members(links)
    acyclic_sizes = _compute_acyclic_subtree_sizes(links, members)
    # A cycle member's farthest descendant may reach it via another member's subtree and the cycle.
    member_stats = members.join(acyclic_sizes, "osm_id", "left").fillna(0)
    member_stats = _scan_cycles(
        member_stats, col("place") - col("height"), col("n_descendants") + 1
    )
    max_offset = greatest(-col("least"), col("length") - col("least_ahead"))
    member_sizes = member_stats.select(
        "osm_id",
        (col("n_children") + (col("length") > 1).cast("int")).alias("n_children"),
        (col("total") - 1).alias("n_descendants"),
        (col("place") + max_offset).cast("int").alias("height"),
    )
    sizes = acyclic_sizes.join(members, "osm_id", "anti").unionByName(member_sizes)
    return links.select("osm_id").join(sizes, "osm_id", "left").fillna(0)


def compute_change_impact(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return units whose address changes because they or an ancestor are new or updated."""
    action = col("action")
    units = assign_merge_actions(history, delivered).where(
        action.isin(*INSERTING_ACTIONS, ACTION_CONFIRM)
    )
    return find_marked_ancestors(units, action != ACTION_CONFIRM).toDF(
        "osm_id", "nearest_changed_id", "distance", "n_changed"
    )


def find_marked_ancestors(units: DataFrame, is_marked: Column) -> DataFrame:
    """Return each unit's nearest marked ancestor, its `distance` and the marked ancestor count.

    A unit counts as its own ancestor. Units with no marked ancestor are excluded.
    """
    links = materialize(
        units.select("osm_id", "par_osm_id", is_marked.alias("is_marked"))
    )
    members = find_cycle_members(links)
    n_marked = col("is_marked").cast("int")

    def path_columns(
        next_id: Column, nearest_id: Column, distance: Column, count: Column
    ) -> list[Column]:
        nearest = when(
            count > 0, struct(nearest_id.alias("id"), distance.alias("distance"))
        )
        columns = {
            "next_id": next_id,
            "length": lit(1),
            "nearest": nearest,
            "n_marked": count,
        }
        return [
            col("osm_id"),
            *[column.alias(name) for name, column in columns.items()],
        ]

    def extend_paths(
        paths: DataFrame, ancestor_paths: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        next_paths = ancestor_paths.select(
            col("osm_id").alias("next_id"), struct("*").alias("onward")
        )
        total_distance = col("onward.nearest.distance") + col("length")
        nearest = coalesce(
            "nearest", col("onward.nearest").withField("distance", total_distance)
        )
        return skew_join(paths, next_paths, hot_keys.keys, hot=hot_keys).select(
            "osm_id",
            "onward.next_id",
            (col("length") + zeroifnull("onward.length")).alias("length"),
            nearest.alias("nearest"),
            (col("n_marked") + zeroifnull("onward.n_marked")).alias("n_marked"),
        )

    marked_member = when(col("is_marked"), struct("place", "osm_id"))
    nearest_marked = coalesce(marked_member, "least_ahead", "least")
    cycle_distance = pmod(nearest_marked["place"] - col("place"), col("length")).cast(
        "int"
    )
    cycle_paths = _scan_cycles(
        members.join(links, "osm_id"), marked_member, n_marked
    ).select(
        *path_columns(
            lit(None),
            nearest_marked["osm_id"],
            cycle_distance,
            col("total").cast("int"),
        )
    )
    acyclic_paths = links.join(members, "osm_id", "anti").select(
        *path_columns(col("par_osm_id"), col("osm_id"), lit(0), n_marked)
    )
    initial_paths, (n_paths,) = materialize_and_measure(
        acyclic_paths.unionByName(cycle_paths), F.count("*")
    )
    ancestor_paths = resolve_paths(filter_referenced_paths(initial_paths), extend_paths)
    full_paths = extend_paths(
        initial_paths, ancestor_paths, HotKeys.find(initial_paths, ["next_id"], n_paths)
    )
    return full_paths.where("n_marked > 0").selectExpr(
        "osm_id", "nearest.id AS nearest_id", "nearest.distance", "n_marked"
    )


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return cycle members with the cycle's minimum id (`cycle_id`) and their position (`place`).

    Positions increase by one from child to parent. The minimum id has the lowest position, which
    is not necessarily 0.

    Each iteration keeps only the units at which some path ends and doubles their path length.
    Eventually only cycles remain, and they are fully traversed once no path finds a smaller id.
    """
    initial_min = struct(
        col("osm_id").alias("id"), lit(0).cast("bigint").alias("distance")
    )
    paths = links.select(
        "osm_id", col("par_osm_id").alias("next_id"), initial_min.alias("least")
    )
    n_paths, stride = None, 1
    while True:
        referenced = filter_referenced_paths(paths)
        next_paths = referenced.select(
            col("osm_id").alias("next_id"), struct("*").alias("onward")
        )
        next_min = col("onward.least")
        next_min = next_min.withField("distance", next_min["distance"] + stride)
        hot_keys = HotKeys.find(paths, ["next_id"], n_paths)
        doubled = skew_join(
            referenced, next_paths, hot_keys.keys, "inner", hot=hot_keys
        ).select("osm_id", "onward.next_id", least("least", next_min).alias("least"))
        improved_count = count_if(col("least.distance") >= stride)
        paths, (n_remaining, n_improved) = materialize_and_measure(
            doubled, F.count("*"), improved_count
        )
        if not n_remaining or (n_remaining == n_paths and not n_improved):
            break
        n_paths, stride = n_remaining, 2 * stride
    members = paths.selectExpr(
        "osm_id", "least.id AS cycle_id", "-least.distance AS place"
    )
    cycle_starts = members.groupBy("cycle_id").agg((-F.count("*")).alias("place"))
    return members.where("place < 0").unionByName(
        cycle_starts.withColumn("osm_id", col("cycle_id"))
    )


def _compute_acyclic_subtree_sizes(links: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each parent's `n_children`, `n_descendants` and `height` with cycle edges removed.

    After each iteration, a parent's aggregates cover descendants up to `stride` levels below it.
    The next iteration propagates them to its ancestor `stride` levels up.
    """
    forest = links.join(members, "osm_id", "left").select(
        "osm_id", when(isnull("cycle_id"), col("par_osm_id")).alias("next_id")
    )
    child_counts = forest.groupBy(col("next_id").alias("osm_id")).agg(
        F.count("*").alias("n_children")
    )
    parents = forest.join(child_counts, "osm_id").withColumns(
        {"n_descendants": col("n_children"), "height": lit(1)}
    )
    stride = 1
    while True:
        parents, (n_active,) = materialize_and_measure(parents, F.count("next_id"))
        if not n_active:
            return parents.drop("next_id")
        active = parents.where(isnotnull("next_id"))
        next_links = active.selectExpr("osm_id AS next_id", "next_id AS further")
        hot_keys = HotKeys.find(active, ["next_id"], n_active)
        jumps = skew_join(
            active, next_links, hot_keys.keys, "inner", hot=hot_keys
        ).select("osm_id", "further")
        ancestor_height = (col("height") + stride).alias("height")
        propagated = active.select(
            col("next_id").alias("osm_id"), "n_descendants", ancestor_height
        )
        parents = (
            parents.unionByName(propagated, allowMissingColumns=True)
            .unionByName(jumps, allowMissingColumns=True)
            .groupBy("osm_id")
            .agg(
                F.max("further").alias("next_id"),
                F.max("n_children").alias("n_children"),
                F.sum("n_descendants").alias("n_descendants"),
                F.max("height").alias("height"),
            )
        )
        stride *= 2


def _scan_cycles(members: DataFrame, value: Column, weight: Column) -> DataFrame:
    """Add each cycle's `length`, `total` weight and minimum value (`least`) to its members.

    Also add `least_ahead`, the minimum value among members at later positions.
    """
    segmented = members.withColumn("stretch", floor(col("place") / _STRETCH_UNITS))
    cycle_window = Window.partitionBy("cycle_id")
    preceding_rows = (Window.unboundedPreceding, -1)
    later_segments_window = cycle_window.orderBy(desc("stretch")).rowsBetween(
        *preceding_rows
    )
    segment_stats = segmented.groupBy("cycle_id", "stretch").agg(
        F.sum(F.count("*")).over(cycle_window).alias("length"),
        F.sum(F.sum(weight)).over(cycle_window).alias("total"),
        F.min(F.min(value)).over(cycle_window).alias("least"),
        F.min(F.min(value)).over(later_segments_window).alias("least_ahead"),
    )
    segment_window = Window.partitionBy("cycle_id", "stretch")
    segment_suffix_min = F.min(value).over(
        segment_window.orderBy(desc("place")).rowsBetween(*preceding_rows)
    )
    return segmented.join(segment_stats, ["cycle_id", "stretch"]).withColumn(
        "least_ahead", least("least_ahead", segment_suffix_min)
    )
