"""Tests for reports and data quality checks on small inputs with hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from placeledger.queries import deliveries, reports, series
from tests.support import assert_same_rows, make_version, write_tables

day = date.fromisoformat
FIRST = day("2024-07-01")
SECOND = day("2024-07-15")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def make_delivery_row(
    osm_id, level=8, name=None, extract_date=FIRST, **ancestors
) -> dict:
    """Build a delivery row; `l4="1"` sets its level 4 ancestor to unit 1."""
    row = {"osm_id": osm_id, "level": level, "name": name, "extract_date": extract_date}
    return row | {f"admin_{column}d": value for column, value in ancestors.items()}


def test_gaps_include_only_days_not_covered_by_any_version(run):
    history = [
        make_version("back", "p", "A", end="2023-01-31"),
        make_version("back", "p", "A", 9, start="2023-02-02"),
        make_version("moved", "p", None, end="2023-01-31"),
        make_version("moved", None, None, start="2023-03-01"),
        make_version("adjoining", "p", "A", end="2023-01-31"),
        make_version("adjoining", "p", "B", start="2023-02-01", end="2023-05-01"),
        make_version("covered", "p", "Long"),
        make_version("covered", "p", "A", 8, "2023-02-01", "2023-02-05"),
        make_version("covered", "p", "B", 8, "2023-04-01", "2023-04-05"),
    ]
    expected = [
        ("back", day("2023-02-01"), day("2023-02-01"), 1, True),
        ("moved", day("2023-02-01"), day("2023-02-28"), 28, False),
    ]
    assert_same_rows(run(reports.history_gaps, admin_history=history), expected)


def test_rename_counts_as_reverted_within_62_days_but_not_63(run):
    def make_rename_history(
        osm_id: str, interim_name: str | None, interim_end: str, revert_date: str
    ) -> list[tuple]:
        return [
            make_version(osm_id, "p", "Town", end="2023-06-30"),
            make_version(osm_id, "p", interim_name, 8, "2023-07-01", "2023-07-10"),
            make_version(osm_id, "moved", interim_name, 8, "2023-07-11", interim_end),
            make_version(osm_id, "p", "Town", start=revert_date),
        ]

    history = [
        *make_rename_history("62", None, "2023-08-31", "2023-09-01"),
        *make_rename_history("63", "Oops", "2023-09-01", "2023-09-02"),
        *make_rename_history("gap", "Oops", "2023-07-20", "2023-07-22"),
    ]
    expected = [("62", day("2023-07-01"), day("2023-08-31"), "Town", None)]
    assert_same_rows(run(reports.reverted_renames, admin_history=history), expected)


def test_active_unit_is_counted_once_per_month_end(run):
    history = [
        *[make_version("1", None, "A", 8, "2024-03-31")] * 2,
        make_version("1", "p", None, None, "2024-04-30", "2024-04-30"),
        make_version("2", "p", "B", 8, "2024-03-01", "2024-04-29"),
        make_version("3", "p", "C", 8, "2024-05-02", "2024-05-30"),
    ]
    expected = [
        (day("2024-03-31"), 8, 2, 0, 1),
        (day("2024-04-30"), None, 1, 1, 0),
        (day("2024-05-31"), 8, 1, 0, 1),
    ]
    assert_same_rows(run(reports.monthly_unit_counts, admin_history=history), expected)


def test_reparenting_flows_count_by_year_and_exclude_moves_across_gaps(run):
    history = [
        make_version("1", "a", "A", end="2023-12-31"),
        make_version("1", None, "A", 8, "2024-01-01", "2024-01-31"),
        make_version("1", "a", "A", 8, "2024-02-01", "2024-02-29"),
        make_version("1", None, "A", start="2024-03-01"),
        make_version("2", "a", "B", end="2023-12-30"),
        make_version("2", "b", "B", start="2024-01-01"),
    ]
    expected = [(2024, "a", None, 2, 1), (2024, None, "a", 1, 1)]
    assert_same_rows(run(reports.reparenting_flows, admin_history=history), expected)


def test_id_lineage_links_only_unambiguous_successors(run):
    ends = {"end": "2023-06-01"}
    begins = {"start": "2023-06-01"}
    history = [
        make_version("1", None, "Town", **ends),
        make_version("2", None, "Town", **begins, end="2023-09-01"),
        make_version("3", None, "Town", start="2023-09-01"),
        make_version("twin", "p", "Twin", **ends),
        *(
            make_version(osm_id, "p", "Twin", **begins)
            for osm_id in ("twin a", "twin b")
        ),
        make_version("unnamed", "p", None, **ends),
        make_version("unnamed too", "p", None, **begins),
        make_version("coarse", "p", "Shire", 6, **ends),
        make_version("fine", "p", "Shire", 8, **begins),
    ]
    columns = ("osm_id", "next_osm_id", "handover_date", "latest_osm_id", "hops")
    expected = [
        ("1", "2", day("2023-06-01"), "3", 2),
        ("2", "3", day("2023-09-01"), "3", 1),
    ]
    assert_same_rows(
        run(reports.id_lineage, admin_history=history).select(*columns), expected
    )


def test_churn_is_attributed_to_new_region_unless_unit_was_removed(run):
    first = [
        make_delivery_row("same", l4="r"),
        make_delivery_row("gone", l4="r"),
        make_delivery_row("moves", l4="r"),
        make_delivery_row("skipped", 7),
    ]
    second = [
        make_delivery_row("same", 9, l4="r"),
        make_delivery_row("moves", l4="s"),
        make_delivery_row("new"),
    ]
    second = [row | {"extract_date": SECOND} for row in second]
    expected = [
        (SECOND, "r", 0, 1, 0, 1),
        (SECOND, "s", 0, 0, 1, 0),
        (SECOND, None, 1, 0, 0, 0),
    ]
    assert_same_rows(run(series.region_churn, extract_series=first + second), expected)


def test_reports_first_violation_for_each_invalid_parent_link(run):
    rows = [
        make_delivery_row("land", 2),
        make_delivery_row("sound", 4, l2="land"),
        make_delivery_row("orphan", l7="sound"),
        make_delivery_row("loop", l8="loop", l4="sound"),
        make_delivery_row("lost", l6="nowhere"),
        make_delivery_row("level", 4, l4="sound"),
    ]
    expected = [
        ("orphan", 8, None, None, "no_parent"),
        ("loop", 8, "loop", 8, "self"),
        ("lost", 8, "nowhere", None, "unknown_parent"),
        ("level", 4, "sound", 4, "not_coarser"),
    ]
    assert_same_rows(run(deliveries.parent_link_check, admin_extract=rows), expected)


def test_ancestor_majority_vote_includes_descendants_and_breaks_ties_by_lowest_id(run):
    rows = [
        make_delivery_row("district", 6, l4="a"),
        *[make_delivery_row("village", l6="district", l4="b")] * 2,
        make_delivery_row(None, 10, l7="parish", l2="y"),
        make_delivery_row("parish", 7, l2="x"),
    ]
    expected = [("district", 4, 2, 3, "b", 2), ("parish", 2, 2, 2, "x", 1)]
    assert_same_rows(
        run(deliveries.ancestor_column_conflicts, admin_extract=rows), expected
    )


def test_ancestor_conflicts_with_duplicates_hot_keys_and_nulls(any_spark, tmp_path):
    rows = [
        *[make_delivery_row("twice", l2="a")] * 2,
        make_delivery_row("twice", l2="b"),
        *[make_delivery_row("crowded", l2=str(number)) for number in range(12)],
        *[make_delivery_row("agreed", l2="a")] * 12,
        make_delivery_row("partial", l2="a"),
        make_delivery_row("partial"),
        make_delivery_row("own", 6, l6="other", l9="below"),
        make_delivery_row("relevelled", 4, l2="a"),
        make_delivery_row("relevelled", 11, l2="b"),
        make_delivery_row("no level", None, l2="a"),
        make_delivery_row("no level", None, l2="b"),
        make_delivery_row("first", 1, l2="top"),
        make_delivery_row("second", 1, l2="top"),
        make_delivery_row("", l2=""),
        make_delivery_row("", l2=" "),
        make_delivery_row(None, l2="a"),
        make_delivery_row(None, l2="b"),
        make_delivery_row(None, None),
    ]
    expected = [
        ("twice", 2, 2, 3, "a", 2),
        ("crowded", 2, 12, 12, "0", 1),
        ("below", 6, 2, 2, "other", 1),
        ("relevelled", 2, 2, 2, "a", 1),
        ("top", 1, 2, 2, "first", 1),
        ("", 2, 2, 2, "", 1),
    ]
    data_dir = write_tables(tmp_path, {"admin_extract": rows})
    assert_same_rows(
        deliveries.ancestor_column_conflicts(any_spark, data_dir), expected
    )


def test_sibling_name_clashes_normalise_case_and_whitespace_but_not_accents(run):
    names = {
        "9": " НОВЫЙ  Ям",
        "10": "новый ям",
        "11": "новый\u00a0ям",
        "12": "Cafe",
        "13": "Café",
    }
    names |= {"14": " ", "15": ""}
    rows = [
        make_delivery_row(osm_id, name=name, l4="p") for osm_id, name in names.items()
    ]
    rows += [
        make_delivery_row("16", name="Cafe", l4="q"),
        make_delivery_row("17", name="Cafe"),
        make_delivery_row("18", name="Cafe"),
    ]
    actual = run(deliveries.sibling_name_clashes, admin_extract=rows + rows)
    assert_same_rows(actual, [("p", "новый ям", 2, "10", "9")])


def test_profile_counts_nulls_distinct_values_padding_and_code_points(run):
    rows = [
        make_delivery_row("1", 7, name) for name in (None, "", " a", "a ", "a ", "𝔘𝔫𝔦")
    ]
    profile = run(deliveries.extract_profile, extract_series=rows)
    assert profile.count() == 12
    expected = [
        (FIRST, 7, "name", 6, 1, 4, 3, 3),
        (FIRST, 7, "name_en", 6, 6, 0, 0, None),
    ]
    assert_same_rows(profile.where("column_name LIKE 'name%'"), expected)


def test_drift_compares_each_delivery_with_feed_as_of_extract_date(run):
    history = [
        make_version(osm_id, None, "A") for osm_id in ("same", "edited", "missing")
    ]
    between_deliveries = datetime(2024, 7, 9, tzinfo=UTC)
    edit = {
        "osm_id": "edited",
        "op": "upsert",
        "name": "B",
        "changed_at": between_deliveries,
    }
    delivered = {"same": "A", "edited": "B", "extra": "A"}
    rows = [
        make_delivery_row(key, 8, name, extract_date)
        for key, name in delivered.items()
        for extract_date in (FIRST, SECOND)
    ]
    tables = {"admin_history": history, "unit_changes": [edit], "extract_series": rows}
    actual = run(series.feed_delivery_drift, **tables)
    assert_same_rows(actual, [(FIRST, 1, 1, 1, 1), (SECOND, 2, 0, 1, 1)])
