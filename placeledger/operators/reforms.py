"""Detect boundary reforms from the unit moves, closures and creations in a history.

Most reforms appear as units changing parent on the same day: the old parents are the predecessors
and the new ones the successors. Moves out of a parent that closes that day, or into one created
that day, belong to one event if they share a parent, directly or transitively. Moves between two
continuing parents form a separate event, since a large parent would otherwise connect all of the
day's unrelated moves.

Leaf units produce no moves. For them, an event is one unit closing while several open, or several
closing while one opens, on the same day and under the same parent.

A unit counts as created only on its very first day and as closed only on its very last, so one that
is missing from a delivery and later reappears is not part of a reform. Neither is a place that is
only reissued under a new id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from placeledger.functions.labels import first_matching_label
from placeledger.model import OPEN_END_DATE
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.lineage import find_successor_links, first_and_last_versions
from placeledger.operators.links import label_components
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.operators.trends import MOVE_EVENT_TYPES
from placeledger.operators.views import build_change_log
from placeledger.scratch import materialize, materialize_and_measure

PREDECESSOR = "predecessor"
SUCCESSOR = "successor"
# Lifecycle status (`fate`) of a predecessor or successor on the event date.
CLOSED = "closed"
NEW = "new"
LASTING = "lasting"

_MEMBER_COLUMNS = ("event_date", "role", "osm_id", "fate")


def detect_reorganisations(history: DataFrame) -> DataFrame:
    """Return reform events, with one row for each predecessor and each successor.

    An event is a 'merger' if it has more predecessors than successors and a 'split' if it has
    fewer. On a tie, it is a merger if more members close than are created, a split if fewer do,
    and otherwise a 'transfer'. `n_moved` counts the units moved out of or into the member. The
    `evidence` is 'strong' if units moved and a member closed or was created, 'medium' if several
    moved between continuing parents, and 'weak' for a single move or none.
    """
    version_bounds = materialize(first_and_last_versions(history))
    reissues = materialize(find_successor_links(version_bounds))
    lifecycle_events = materialize(
        _find_closed_and_new_places(version_bounds, reissues)
    )
    move_members = _event_members_from_moves(
        _count_unit_moves(build_change_log(history), lifecycle_events, reissues)
    )
    sibling_members = (
        lifecycle_events.where(isnotnull("parent"))
        .join(move_members.where(col("fate") != LASTING), list(_MEMBER_COLUMNS), "anti")
        .select(
            _event_id("parent").alias("event_id"),
            *_MEMBER_COLUMNS,
            lit(0).alias("n_moved"),
        )
    )
    members, (n_members,) = materialize_and_measure(
        move_members.unionByName(sibling_members), count("*")
    )

    def count_members(df: DataFrame, groups: KeyGroups) -> DataFrame:
        return groups.with_totals(
            df,
            n_before=count_if(col("role") == PREDECESSOR),
            n_after=count_if(col("role") == SUCCESSOR),
            n_closed=count_if(col("fate") == CLOSED),
            n_new=count_if(col("fate") == NEW),
        )

    count_diff = col("n_before") - col("n_after")
    net_decrease = when(count_diff != 0, count_diff).otherwise(
        col("n_closed") - col("n_new")
    )
    kind = first_matching_label(
        {"merger": net_decrease > 0, "split": net_decrease < 0}, "transfer"
    )
    has_closed_or_new = col("n_closed") + col("n_new") > 0
    evidence_rules = {
        "strong": (col("n_moved") > 0) & has_closed_or_new,
        "medium": col("n_moved") > 1,
    }
    is_one_to_many = (least("n_before", "n_after") == 1) & (count_diff != 0)
    return (
        apply_per_key(
            members, HotKeys.find(members, ["event_id"], n_members), count_members
        )
        .where((col("n_moved") > 0) | is_one_to_many)
        .withColumns(
            {"kind": kind, "evidence": first_matching_label(evidence_rules, "weak")}
        )
        .select(
            "event_id",
            "event_date",
            "kind",
            "role",
            "osm_id",
            "fate",
            "n_moved",
            "evidence",
        )
    )


def _event_id(*columns: str) -> Column:
    return sha2(to_json(struct("event_date", *columns)), 256)


def _find_closed_and_new_places(
    version_bounds: DataFrame, reissues: DataFrame
) -> DataFrame:
    """Return permanently closed and newly created places with their parent, excluding reissues."""

    def select_members(
        version: str, date_field: str, role: str, status: str, reissue_key: str
    ) -> DataFrame:
        return version_bounds.join(
            reissues, col("osm_id") == col(reissue_key), "anti"
        ).select(
            col(f"{version}.{date_field}").alias("event_date"),
            lit(role).alias("role"),
            "osm_id",
            lit(status).alias("fate"),
            col(f"{version}.par_osm_id").alias("parent"),
        )

    closures = select_members("last", "valid_to", PREDECESSOR, CLOSED, "source")
    creations = select_members("first", "valid_from", SUCCESSOR, NEW, "target")
    return closures.unionByName(creations).where(
        col("event_date") != lit(OPEN_END_DATE)
    )


def _count_unit_moves(
    change_log: DataFrame, lifecycle_events: DataFrame, reissues: DataFrame
) -> DataFrame:
    """Count moved units per day, old parent and new parent, with each parent's lifecycle status."""
    event_date = col("event_date")
    parent_columns = ["old_par_osm_id", "new_par_osm_id"]
    moves = change_log.where(col("event").isin(*MOVE_EVENT_TYPES)).dropna(
        subset=parent_columns
    )
    reissue_pairs = reissues.select("source", "target").toDF(*parent_columns)
    move_counts = (
        moves.groupBy(event_date, *parent_columns)
        .count()
        .join(reissue_pairs, parent_columns, "anti")
    )
    move_counts, (n_rows,) = materialize_and_measure(move_counts, count("*"))

    # A closed parent's end date is either the move date or the day before.
    closures = lifecycle_events.where(col("fate") == CLOSED).withColumn(
        "event_date", explode(array(event_date, date_add(event_date, 1)))
    )
    creations = lifecycle_events.where(col("fate") == NEW)
    role_lookups = {
        PREDECESSOR: ("old_par_osm_id", closures),
        SUCCESSOR: ("new_par_osm_id", creations),
    }
    enriched = move_counts
    for role, (parent_column, statuses) in role_lookups.items():
        statuses = statuses.select(
            event_date, col("osm_id").alias(parent_column), "fate"
        )
        hot = HotKeys.find(move_counts, ["event_date", parent_column], n_rows)
        member = struct(
            lit(role).alias("role"),
            col(parent_column).alias("osm_id"),
            coalesce("fate", lit(LASTING)).alias("fate"),
        )
        enriched = skew_join(enriched, statuses, hot.keys, hot=hot)
        enriched = enriched.withColumn(role, member).drop("fate")
    return enriched.select(event_date, "count", *role_lookups)


def _event_members_from_moves(move_counts: DataFrame) -> DataFrame:
    is_standalone = (col(f"{PREDECESSOR}.fate") == LASTING) & (
        col(f"{SUCCESSOR}.fate") == LASTING
    )
    standalone_event_id = when(is_standalone, _event_id(PREDECESSOR, SUCCESSOR))
    edges = move_counts.withColumns(
        {
            "giver": standalone_event_id.otherwise(_event_id(PREDECESSOR)),
            "taker": standalone_event_id.otherwise(_event_id(SUCCESSOR)),
        }
    )
    return (
        label_components(edges, "giver", "taker")
        .select("*", inline(array(PREDECESSOR, SUCCESSOR)))
        .groupBy(col("component").alias("event_id"), *_MEMBER_COLUMNS)
        .agg(F.sum("count").alias("n_moved"))
    )
