"""Tests for long parent chains, cycles, connected components and reorganisation events."""

import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import date, timedelta
from itertools import pairwise, product

from pyspark.sql.functions import col

from placeledger.model import OPEN_END_DATE
from placeledger.operators import hierarchy, tree_summaries
from placeledger.operators.lineage import find_successor_links, first_and_last_versions
from placeledger.operators.links import label_components
from placeledger.operators.reforms import detect_reorganisations
from placeledger.queries.reports import reorganisation_events
from tests.support import (
    assert_same_rows,
    brute_force_daily_states,
    make_df,
    make_history_df,
    collect_records,
    make_units_df,
    make_version,
)

ONE_DAY = timedelta(1)


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, computed by brute force."""
    component_by_node = {}
    for edge in edges:
        component = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def make_reparented_village_history() -> list[dict]:
    """Build a history of villages reparented yearly, plus short-lived districts and hamlets."""
    rng = random.Random(4)
    run_dates = [date(year, 1, 1) for year in range(2020, 2025)]
    rows = []
    for district in "abcdefghijkl":
        start, end = sorted(rng.sample(run_dates, 2))
        unit = {"osm_id": district, "par_osm_id": "land"}
        rows.append(unit | {"valid_from": start, "valid_to": end})
    for hamlet in range(100, 160):
        start, end = sorted(rng.sample(run_dates, 2))
        unit = {"osm_id": str(hamlet), "par_osm_id": rng.choice("mnopqrst")}
        rows.append(unit | {"valid_from": start, "valid_to": end})
    for village, (start, end) in product("mnopqrstuv", pairwise(run_dates)):
        period = {"valid_from": start, "valid_to": end - ONE_DAY}
        rows.append(
            {"osm_id": village, "par_osm_id": rng.choice("abcdefghijkl")} | period
        )
    return rows


def test_detects_long_cycle_at_end_of_long_chain(spark):
    n_units, cycle_start = 150, 110
    ids = [f"{number:03}" for number in range(n_units)]
    parents = [*ids[1:], ids[cycle_start]]
    units = make_units_df(spark, *zip(ids, parents, strict=True))
    expected = (
        ids[cycle_start],
        n_units - cycle_start,
        "/".join(ids[cycle_start:]),
        cycle_start,
    )
    assert_same_rows(tree_summaries.cycles(units), [expected])


def test_detects_cycle_of_twenty_thousand_units_with_tail(spark):
    n_tail, n_units = 5_000, 25_000
    units = spark.range(n_units).selectExpr(
        "format_string('%05d', id) AS osm_id",
        f"format_string('%05d', if(id = {n_units - 1}, {n_tail}, id + 1)) AS par_osm_id",
    )
    members = "/".join(f"{number:05}" for number in range(n_tail, n_units))
    assert_same_rows(tree_summaries.cycles(units), [("05000", 20_000, members, n_tail)])


def test_tree_summaries_match_brute_force_on_cyclic_graph(spark, monkeypatch):
    monkeypatch.setattr(tree_summaries, "_STRETCH_UNITS", 3)
    rng = random.Random(5)
    ids = list(map(str, rng.sample(range(1000), 120)))
    parents = {ids[0]: ids[0], ids[1]: None, ids[2]: "lost"}
    for cycle in (ids[3:5], ids[5:9], ids[9:20]):
        parents |= dict(pairwise([*cycle, cycle[0]]))
    parents |= {ids[n]: rng.choice(ids[:n]) for n in range(20, len(ids))}
    marked, chains = rng.sample(ids[5:], 20), {}
    for unit in ids:
        chain = chains[unit] = [unit]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])

    units = make_units_df(spark, *parents.items())
    subtree_depths = {
        unit: [c.index(unit) for c in chains.values() if unit in c] for unit in ids
    }
    sizes = [
        (unit, depths.count(1), len(depths) - 1, max(depths))
        for unit, depths in subtree_depths.items()
    ]
    assert_same_rows(tree_summaries.compute_subtree_sizes(units), sizes)
    marked_ancestors = {
        unit: [member for member in chains[unit] if member in marked] for unit in ids
    }
    nearest = [
        (u, matches[0], chains[u].index(matches[0]), len(matches))
        for u, matches in marked_ancestors.items()
        if matches
    ]
    assert_same_rows(
        tree_summaries.find_marked_ancestors(units, col("osm_id").isin(marked)), nearest
    )


def test_hierarchy_paths_end_in_root_broken_link_or_cycle(spark):
    units = make_units_df(
        spark,
        ("1", None, "Land"),
        ("2", "1", None),
        ("3", "lost", "Isle"),
        ("4", "4", "Loop"),
        ("5", "4", "Tail"),
    )
    expected = [
        ("1", "1", 0, "root", "1", "Land"),
        ("2", "1", 1, "root", "1/2", "Land > ?"),
        ("3", "3", 0, "broken", "3", "Isle"),
        ("4", "4", 0, "cycle", "4", "Loop"),
        ("5", "4", 1, "cycle", "4/5", "Loop > Tail"),
    ]
    assert_same_rows(hierarchy.build_hierarchy_paths(units), expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges_df = make_df(
        spark, [(n, *edge) for n, edge in enumerate(edges)], "edge int, a int, b int"
    )
    component_by_node = components(edges)
    expected = [
        (edge_id, min(component_by_node[a])) for edge_id, (a, _) in enumerate(edges)
    ]
    assert_same_rows(label_components(edges_df, "a", "b"), expected)


def test_distinguishes_same_day_merger_split_and_transfer(spark):
    moves = [
        ("a", "ab"),
        ("a", "ab"),
        ("b", "ab"),
        ("cd", "c"),
        ("cd", "d"),
        ("e", "f"),
    ]
    history = [
        make_version(unit, None, unit, end="2024-01-01") for unit in ("a", "b", "cd")
    ]
    history += [
        make_version(unit, None, unit, start="2024-01-01") for unit in ("ab", "c", "d")
    ]
    history += [make_version(unit, None, unit) for unit in ("e", "f")]
    for number, (old_parent, new_parent) in enumerate(moves):
        history.append(
            make_version(str(number), old_parent, "Village", end="2023-12-31")
        )
        history.append(
            make_version(str(number), new_parent, "Village", start="2024-01-01")
        )

    events = detect_reorganisations(make_history_df(spark, *history))
    expected = [
        ("merger", "predecessor", "a", "closed", 2),
        ("merger", "predecessor", "b", "closed", 1),
        ("merger", "successor", "ab", "new", 3),
        ("split", "predecessor", "cd", "closed", 2),
        ("split", "successor", "c", "new", 1),
        ("split", "successor", "d", "new", 1),
        ("transfer", "predecessor", "e", "lasting", 1),
        ("transfer", "successor", "f", "lasting", 1),
    ]
    assert_same_rows(events.drop("event_id", "event_date", "evidence"), expected)
    expected_evidence = [
        ("merger", "strong"),
        ("split", "strong"),
        ("transfer", "weak"),
    ]
    assert_same_rows(events.select("kind", "evidence").distinct(), expected_evidence)


def test_gaps_and_id_changes_do_not_create_or_mask_reorganisations(spark):
    ends = {"end": "2024-01-01"}
    begins = {"start": "2024-01-01"}
    history = [
        # One unit's gap starts, and another's ends, on the day their siblings open or close.
        *(
            make_version("gap", "p", "Gap", **period)
            for period in (ends, {"start": "2024-02-01"})
        ),
        *(make_version(unit, "p", unit, **begins) for unit in ("x", "y")),
        *(
            make_version("back", "q", "Back", **period)
            for period in ({"end": "2023-06-01"}, begins)
        ),
        *(make_version(unit, "q", unit, **ends) for unit in ("v", "w")),
        # A district gets a new id and its villages are reparented to it, alongside a real merger.
        make_version("old", "r", "District", **ends),
        make_version("new", "r", "District", **begins),
        *(make_version(unit, "old", unit, end="2023-12-31") for unit in ("1", "2")),
        *(make_version(unit, "new", unit, **begins) for unit in ("1", "2")),
        *(make_version(unit, "r", unit, **ends) for unit in ("a", "b")),
        make_version("ab", "r", "ab", **begins),
    ]
    events = detect_reorganisations(make_history_df(spark, *history)).select(
        "kind", "osm_id", "evidence"
    )
    assert_same_rows(events, [("merger", unit, "weak") for unit in ("a", "b", "ab")])


def test_infers_merger_of_leaf_units_only_when_unambiguous(spark):
    closing = [
        ("a", "clear"),
        ("b", "clear"),
        ("c", "busy"),
        ("d", "busy"),
        ("e", "quiet"),
    ]
    opening = [("ab", "clear"), ("x", "busy"), ("y", "busy"), ("z", "quiet")]
    history = [make_version(*unit, None, end="2024-01-01") for unit in closing]
    history += [make_version(*unit, None, start="2024-01-01") for unit in opening]
    events = detect_reorganisations(make_history_df(spark, *history)).select(
        "kind", "role", "osm_id"
    )
    predecessors = [("merger", "predecessor", unit) for unit in "ab"]
    assert_same_rows(events, [*predecessors, ("merger", "successor", "ab")])


def test_reorganisation_events_match_brute_force(strained_spark, awkward_tables):
    history = awkward_tables["admin_history"] + make_reparented_village_history()
    boundary_dates = {
        row[column] for row in history for column in ("valid_from", "valid_to")
    } - {None, OPEN_END_DATE}
    states = brute_force_daily_states(
        history, {day + timedelta(n) for day in boundary_dates for n in range(-1, 3)}
    )

    active_days = defaultdict(list)
    for unit, day in sorted(states):
        active_days[unit].append(day)
    history_df = make_df(strained_spark, history, "admin_history")
    successor_ids = {
        row["source"]: row["target"]
        for row in collect_records(
            find_successor_links(first_and_last_versions(history_df))
        )
    }

    def is_lifetime_boundary(unit: str, day, is_start: bool) -> bool:
        if is_start:
            return active_days[unit][:1] == [day] and unit not in successor_ids.values()
        return active_days[unit][-1:] == [day - ONE_DAY] and unit not in successor_ids

    flows = Counter()
    for (unit, day), state in states.items():
        old_parent = states.get((unit, day - ONE_DAY), {}).get("par_osm_id")
        new_parent = state.get("par_osm_id")
        if None not in (old_parent, new_parent) and new_parent not in (
            old_parent,
            successor_ids.get(old_parent),
        ):
            is_closed = is_lifetime_boundary(
                old_parent, day, False
            ) or is_lifetime_boundary(old_parent, day + ONE_DAY, False)
            predecessor = (
                day,
                "predecessor",
                old_parent,
                "closed" if is_closed else "lasting",
            )
            successor = (
                day,
                "successor",
                new_parent,
                "new" if is_lifetime_boundary(new_parent, day, True) else "lasting",
            )
            flows[predecessor, successor] += 1

    structural_edges = [
        edge for edge in flows if {node[-1] for node in edge} != {"lasting"}
    ]
    component_by_node = components(structural_edges)
    expected = defaultdict(Counter)
    for edge, n_moved in flows.items():
        event = component_by_node[edge[0]] if edge in structural_edges else edge
        expected[event].update(dict.fromkeys(edge, n_moved))

    assigned_members = {member for members in expected.values() for member in members}
    siblings = defaultdict(set)
    for (unit, day), state in states.items():
        if day in boundary_dates and is_lifetime_boundary(unit, day + ONE_DAY, False):
            siblings[day, state.get("par_osm_id")].add(
                (day, "predecessor", unit, "closed")
            )
        if day in boundary_dates and is_lifetime_boundary(unit, day, True):
            siblings[day, state.get("par_osm_id")].add((day, "successor", unit, "new"))
    for (day, parent), members in siblings.items():
        role_counts = sorted(
            Counter(role for _, role, _, _ in members - assigned_members).values()
        )
        if (
            parent is not None
            and len(role_counts) == 2
            and role_counts[0] == 1 < role_counts[1]
        ):
            expected[day, parent] = dict.fromkeys(members - assigned_members, 0)

    actual = defaultdict(Counter)
    for row in collect_records(detect_reorganisations(history_df)):
        member = (row["event_date"], row["role"], row["osm_id"], row["fate"])
        actual[row["event_id"]][member] += row["n_moved"]
    assert structural_edges and expected.keys() & siblings.keys()
    assert_same_rows(
        (frozenset(members.items()) for members in actual.values()),
        (frozenset(members.items()) for members in expected.values()),
    )


def test_empty_history_has_no_reorganisation_events(inputs):
    assert reorganisation_events(*inputs["empty"]).isEmpty()
