"""Tests for timelines against a brute-force daily reference, and for history repair invariants."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from placeledger.model import OPEN_END_DATE
from placeledger.operators import repair
from placeledger.operators.audit import find_violations
from placeledger.operators.timeline import build_timeline
from placeledger.queries.inputs import read_stored_history
from placeledger.sources.tables import HISTORY_SCHEMA, read_table
from tests.support import (
    assert_same_rows,
    brute_force_daily_states,
    make_df,
    make_history_df,
    collect_records,
    make_version,
)

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(12)]
VERSIONS = st.fixed_dictionaries(
    {
        "osm_id": st.sampled_from(["1", "2", "3", "4", None]),
        "name": st.sampled_from(["a", "b", None]),
        "level": st.sampled_from([4, 8, None]),
        "valid_from": st.sampled_from([*DAYS, None]),
        "valid_to": st.sampled_from([*DAYS[:-1], OPEN_END_DATE, None]),
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(VERSIONS, min_size=15, max_size=40))
def test_timeline_returns_latest_version_once_per_unit_and_day(strained_spark, history):
    days = [*DAYS, OPEN_END_DATE]
    actual = [
        (period["osm_id"], day, period["name"], period["level"], period["version_from"])
        for period in collect_records(
            build_timeline(make_df(strained_spark, history, "admin_history"))
        )
        for day in days
        if period["valid_from"] <= day <= period["valid_to"]
    ]
    expected = [
        (*key, row["name"], row["level"], row["valid_from"])
        for key, row in brute_force_daily_states(history, days).items()
    ]
    assert_same_rows(actual, expected)


def test_compaction_resolves_nested_versions_by_latest_start(spark):
    history = make_history_df(
        spark,
        make_version("1", None, "outer", 8, "2020-01-01"),
        make_version("1", None, "middle", 8, "2021-01-01", "2021-12-31"),
        make_version("1", None, "inner", 8, "2021-06-01", "2021-06-30"),
    )
    expected = [
        make_version("1", None, "outer", 8, "2020-01-01", "2020-12-31"),
        make_version("1", None, "middle", 8, "2021-01-01", "2021-05-31"),
        make_version("1", None, "inner", 8, "2021-06-01", "2021-06-30"),
        make_version("1", None, "middle", 8, "2021-07-01", "2021-12-31"),
        make_version("1", None, "outer", 8, "2022-01-01"),
    ]
    assert_same_rows(repair.compact(history), expected)


def test_compaction_preserves_extra_column_and_its_changes(any_spark):
    rows = [
        (*make_version("1", None, "A", 8, "2020-01-01", "2022-12-31"), None),
        (*make_version("1", None, "A"), "Ay"),
    ]
    history = make_df(any_spark, rows * 3, f"{HISTORY_SCHEMA}, name_en string")
    assert_same_rows(repair.compact(history), rows)


def test_compaction_repairs_violations_and_is_idempotent(spark, awkward_dir):
    compacted = spark.createDataFrame(
        repair.compact(read_stored_history(spark, awkward_dir)).toArrow()
    )
    assert {
        row["violation"] for row in collect_records(find_violations(compacted))
    } == {"null_level"}
    assert_same_rows(repair.compact(compacted), compacted)


def test_roll_back_is_idempotent(spark, awkward_dir):
    day = date(2023, 6, 30)
    first_result = repair.roll_back(
        read_stored_history(spark, awkward_dir), day
    ).toArrow()
    assert_same_rows(
        repair.roll_back(spark.createDataFrame(first_result), day), first_result
    )


def test_add_placeholders_is_idempotent(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, "registrations")
    day = date(2024, 6, 15)
    first_result = repair.add_placeholders(
        read_stored_history(spark, awkward_dir), facts, day
    ).toArrow()
    assert any(first_result["inferred"].to_pylist())
    assert_same_rows(
        repair.add_placeholders(spark.createDataFrame(first_result), facts, day),
        first_result,
    )
