"""Queries that traverse the current and historical parent-child hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from placeledger.operators import hierarchy, tree_summaries
from placeledger.plans.workspace import Workspace
from placeledger.queries import sql
from placeledger.queries.inputs import (
    read_stored_history,
    read_delivered_rows,
    read_delivered_units,
)

# `members` pairs each unit with itself and its ancestors; `chains` keeps the most distant per unit.
_CHAINS = f"""{sql.UNITS},
    members AS (
        SELECT osm_id, osm_id AS member_id, 0 AS distance, par_osm_id, [osm_id] AS ids,
            coalesce(name, '?') AS name_path
        FROM units
        UNION ALL
        SELECT m.osm_id, u.osm_id, m.distance + 1, u.par_osm_id, list_append(m.ids, u.osm_id),
            coalesce(u.name, '?') || ' > ' || m.name_path
        FROM members m JOIN units u ON u.osm_id = m.par_osm_id
        WHERE NOT list_contains(m.ids, u.osm_id)),
    chains AS (FROM members QUALIFY distance = max(distance) OVER (PARTITION BY osm_id))"""


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's depth, top ancestor and path, tolerating broken links and cycles."""
    return hierarchy.build_hierarchy_paths(read_delivered_units(spark, data_dir))


HIERARCHY_PATHS_SQL = f"""
    WITH RECURSIVE {_CHAINS}
    SELECT osm_id, member_id AS top_osm_id, distance AS depth,
        CASE WHEN par_osm_id IS NULL THEN 'root'
             ELSE if(list_contains(ids, par_osm_id), 'cycle', 'broken') END AS ending,
        array_to_string(list_reverse(ids), '/') AS id_path, name_path
    FROM chains
"""


def hierarchy_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unit's descendants at any depth."""
    return tree_summaries.compute_subtree_sizes(read_delivered_units(spark, data_dir))


HIERARCHY_SUBTREE_SIZES_SQL = f"""
    WITH RECURSIVE {_CHAINS}
    SELECT member_id AS osm_id, count(*) FILTER (distance = 1) AS n_children,
        count(*) - 1 AS n_descendants, max(distance) AS height
    FROM members GROUP BY member_id
"""


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cycles in parent links and count the units each disconnects from the root."""
    return tree_summaries.cycles(read_delivered_units(spark, data_dir))


HIERARCHY_CYCLES_SQL = f"""
    WITH RECURSIVE {_CHAINS}
    SELECT osm_id AS cycle_id, len(ids)::INT AS cycle_length, array_to_string(ids, '/') AS members,
        (SELECT count(*) FROM members WHERE member_id = c.osm_id) - len(ids) AS n_cut_off
    FROM chains c WHERE par_osm_id = osm_id AND osm_id = list_min(ids)
"""


def hierarchy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose path is affected by this run, so consumers can refresh incrementally."""
    history_df = read_stored_history(spark, data_dir)
    return tree_summaries.compute_change_impact(
        history_df, read_delivered_rows(spark, data_dir)
    )


HIERARCHY_CHANGE_IMPACT_SQL = f"""
    WITH RECURSIVE {_CHAINS}, {sql.ACCEPTED}
    SELECT m.osm_id, arg_min(member_id, distance) AS nearest_changed_id, min(distance) AS distance,
        count(*)::INT AS n_changed
    FROM members m JOIN units u ON u.osm_id = m.member_id
    WHERE NOT EXISTS (FROM open_rows h WHERE h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")})
    GROUP BY m.osm_id
"""


def hierarchy_bridge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ancestor bridge table with validity periods for point-in-time rollups."""
    bridge_df = hierarchy.build_bridge_table(read_stored_history(spark, data_dir))
    return Workspace.fresh(spark).table("ancestor_bridge").replace(bridge_df)


HIERARCHY_BRIDGE_HISTORY_SQL = f"""
    WITH RECURSIVE {sql.ANCESTRY}
    SELECT * EXCLUDE (first_n, last_n) FROM {sql.runs("ancestry", "osm_id, ancestor_id, distance")}
"""
