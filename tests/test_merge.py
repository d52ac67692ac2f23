"""Tests for the SCD type 2 merge rules, using cases small enough to verify by hand."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, isnotnull

from placeledger.functions.text import name_key
from placeledger.operators.change_sets import apply_change_set, build_change_set
from placeledger.operators.scd2 import MergeRules, classify_changes, merge
from placeledger.operators.units import check_keys, deduplicate_units, stack_levels
from placeledger.queries.inputs import read_stored_history, read_delivered_rows
from tests.support import (
    assert_same_rows,
    make_df,
    make_history_df,
    collect_records,
    make_units_df,
    make_version,
)

TODAY = date(2024, 6, 15)


def test_merge_sets_validity_dates_for_each_change_type(spark):
    history = make_history_df(
        spark,
        make_version("same", "1", "Alpha"),
        make_version("renamed", "1", "Beta"),
        make_version("moved", "1", "Gamma"),
        make_version("vanished", "1", "Delta"),
        make_version("relevelled", None, "Epsilon", 6),
        make_version("returned", "1", "Zeta", 8, "2020-01-01", "2021-12-31"),
    )
    delivered = make_units_df(
        spark,
        ("same", "1", "Alpha", 8),
        ("renamed", "1", "Beta 2", 8),
        ("moved", "2", "Gamma", 8),
        ("relevelled", None, "Epsilon", 8),
        ("returned", "1", "Zeta", 8),
        ("new", "2", "Eta", 9),
    )
    expected = [
        make_version("same", "1", "Alpha"),
        make_version("renamed", "1", "Beta", end="2024-06-14"),
        make_version("renamed", "1", "Beta 2", start="2024-06-15"),
        make_version("moved", "1", "Gamma", end="2024-06-14"),
        make_version("moved", "2", "Gamma", start="2024-06-15"),
        make_version("vanished", "1", "Delta", end="2024-06-15"),
        make_version("relevelled", None, "Epsilon", 6),
        make_version("returned", "1", "Zeta", 8, "2020-01-01", "2021-12-31"),
        make_version("returned", "1", "Zeta", start="2024-06-15"),
        make_version("new", "2", "Eta", 9, start="2024-06-15"),
    ]
    assert_same_rows(merge(history, delivered, TODAY), expected)


def test_change_detection_is_null_safe(spark):
    states = list(product([None, "a", "b"], repeat=2))
    cases = {str(number): case for number, case in enumerate(product(states, repeat=2))}
    history = make_history_df(
        spark, *(make_version(key, *old) for key, (old, _) in cases.items())
    )
    delivered = make_units_df(
        spark, *((key, *new, 8) for key, (_, new) in cases.items())
    )

    change_types = [
        (key, "unchanged" if old == new else "updated")
        for key, (old, new) in cases.items()
    ]
    assert_same_rows(
        classify_changes(history, delivered).select("osm_id", "change_type"),
        change_types,
    )
    n_versions = Counter(
        row["osm_id"] for row in collect_records(merge(history, delivered, TODAY))
    )
    assert n_versions == {
        key: 1 if change_type == "unchanged" else 2 for key, change_type in change_types
    }


def test_duplicates_on_both_sides_cause_no_fan_out_or_row_loss(any_spark):
    matched_key_rows = [make_version("1", None, "A")] * 3 + [
        make_version("1", None, "Old")
    ]
    updated_key_rows = [make_version("2", None, "Old")] * 4
    history = make_history_df(any_spark, *matched_key_rows, *updated_key_rows)
    delivered = make_units_df(
        any_spark, *[("1", None, "A", 8), ("2", None, "B", 8)] * 3
    )
    expected = [
        *matched_key_rows[:3],
        make_version("1", None, "Old", end="2024-06-14"),
        *[make_version("2", None, "Old", end="2024-06-14")] * 4,
        make_version("2", None, "B", start="2024-06-15"),
    ]
    assert_same_rows(merge(history, delivered, TODAY), expected)


def test_deduplication_prefers_finest_level_with_nulls_last(any_spark):
    expected = [
        ("1", "b", "Z", 9, "kept"),
        ("1", "b", "Z", 9, "repeat"),
        ("1", "b", None, 9, "conflict"),
        ("1", None, "A", 9, "conflict"),
        ("1", "a", "A", 8, "conflict"),
        ("1 ", None, None, 2, "kept"),
        *[(None, "a", "A", 8, "null_id")] * 4,
    ]
    units = make_units_df(any_spark, *reversed(expected))
    assert_same_rows(check_keys(units), expected)
    assert_same_rows(
        deduplicate_units(units), [row[:4] for row in expected if row[4] == "kept"]
    )


def test_levels_and_parent_columns_are_configurable(spark):
    rows = [
        {"osm_id": "1", "admin_l7d": "7", "admin_l4d": "4", "level": n} for n in (8, 10)
    ]
    delivery = make_df(spark, rows, "admin_extract")
    assert_same_rows(stack_levels(delivery), [("1", "4", None, 8)])
    assert_same_rows(stack_levels(delivery, [10], [7, 4]), [("1", "7", None, 10)])


def test_merge_is_idempotent_across_run_dates(spark, awkward_dir):
    delivered = read_delivered_rows(spark, awkward_dir)
    merged = merge(read_stored_history(spark, awkward_dir), delivered, TODAY).toArrow()
    shuffled = delivered.repartition(5)
    assert_same_rows(
        merge(spark.createDataFrame(merged), shuffled, date(2024, 7, 1)), merged
    )


def test_text_history_preserves_unparseable_values(spark):
    # The corrupted levels and dates are synthetic.
    stored = [
        ("1", None, "A", "8.0", None, "31-12-9999"),
        ("2", None, "B", "x", "1.1.20", "soon"),
    ]
    merged = merge(
        make_df(spark, stored, "csv_history"),
        make_units_df(spark, ("1", None, "C", 8)),
        TODAY,
    )
    expected = [
        ("1", None, "A", "8.0", None, "2024-06-14"),
        ("1", None, "C", "8", "2024-06-15", "31-12-9999"),
        stored[1],
    ]
    assert_same_rows(merged, expected)


def test_custom_merge_rules_apply_together(spark):
    rules = MergeRules(
        tracked=("name",),
        overwritten=("par_osm_id",),
        compare_as={"name": name_key},
        vanished_offset=3,
        closable=col("level") == 8,
    )
    non_closable = [make_version("3", None, "C", 4), make_version("4", None, "D", None)]
    history = make_history_df(
        spark,
        make_version("1", "old", "Ёж  ЛОГ"),
        make_version("2", None, "B"),
        *non_closable
    )
    delivered = make_units_df(spark, ("1", None, " ёж лог", 8))
    expected = [
        make_version("1", None, "Ёж  ЛОГ"),
        make_version("2", None, "B", end="2024-06-12"),
        *non_closable,
    ]
    assert_same_rows(merge(history, delivered, TODAY, rules), expected)
    changes = classify_changes(history, delivered, rules).select(
        "osm_id", "change_type"
    )
    assert_same_rows(changes, [("1", "unchanged"), ("2", "closed")])


@pytest.mark.parametrize(
    "settings",
    [{"keys": ()}, {"overwritten": ("name",)}, {"compare_as": {"level": name_key}}],
)
def test_rejects_invalid_merge_rules(settings):
    with pytest.raises(ValueError):
        MergeRules(**settings)


def test_apply_change_set_matches_merge_and_is_idempotent(any_spark, awkward_dir):
    history = read_stored_history(any_spark, awkward_dir).dropna(
        subset=["osm_id", "valid_from"]
    )
    history = history.where(isnotnull("valid_to"))
    delivered = read_delivered_rows(any_spark, awkward_dir)
    changes = any_spark.createDataFrame(
        build_change_set(history, delivered, TODAY).toArrow()
    )

    updated = apply_change_set(history, changes).toArrow()
    assert_same_rows(updated, merge(history, delivered, TODAY))
    assert_same_rows(
        apply_change_set(any_spark.createDataFrame(updated), changes), updated
    )
