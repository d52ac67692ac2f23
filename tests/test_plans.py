"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from placeledger.operators.audit import reconcile
from placeledger.operators.delivery_checks import find_ancestor_conflicts
from placeledger.operators.skew import HOT_KEY_ROWS_SETTING
from placeledger.queries import deliveries, merges, registrations, reports, series
from placeledger.sources.tables import read_table
from tests.support import make_df, get_physical_plan, measure_shuffle_metric


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job: get_physical_plan(job(session, sample_dir))


@pytest.fixture(scope="module")
def static_spark(spark):
    """Return a session with adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (deliveries.parent_from_hierarchy, 0),
        (merges.scd2_classify, 1),
        (merges.scd2_custom_keys, 1),
        (merges.scd2_ignore_cosmetic, 1),
        (reports.history_as_of, 1),
        (reports.history_change_log, 1),
        (reports.history_diff_dates, 1),
        (reports.reverted_renames, 1),
        (reports.version_surrogate_keys, 1),
        (series.region_churn, 2),
        (registrations.registrations_as_of, 2),
        (registrations.registrations_restated, 3),
    ],
)
def test_job_has_no_unnecessary_shuffles(plan, job, n_shuffles):
    plan_text = plan(job)
    assert plan_text.count("Exchange ") == n_shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)


def test_hot_key_adds_one_scan_and_two_shuffles_to_lookup(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    plan_text = get_physical_plan(
        registrations.registrations_as_of(session, sample_dir)
    )
    assert "salt" in plan_text and plan_text.count("Exchange ") == 4
    assert len(re.findall(r"FileScan parquet \[registration_id", plan_text)) == 2
    assert plan_text.count("FileScan") == 3


def test_merge_shuffles_only_open_rows(plan):
    plan_text = plan(merges.scd2_custom_keys)
    open_filters, closed_filters = re.findall(
        r"admin_history.*PushedFilters: (.*)", plan_text
    )
    assert " EqualTo(valid_to,9999-12-31)" in open_filters
    assert "Not(EqualTo(valid_to,9999-12-31))" in closed_filters


def test_conflict_free_unit_is_shuffled_once_regardless_of_ancestor_count(static_spark):
    ancestors = {f"admin_l{level}d": f"at {level}" for level in (2, 4, 6, 8)}
    rows = [{"osm_id": str(number), "level": 9, **ancestors} for number in range(2000)]
    conflicts = find_ancestor_conflicts(make_df(static_spark, rows, "admin_extract"))
    assert measure_shuffle_metric(conflicts, "shuffleRecordsWritten") < 1.5 * len(rows)


def test_reconcile_shuffles_fewer_bytes_than_grouping_by_all_columns(
    static_spark, sample_dir
):
    df = read_table(static_spark, sample_dir, "csv_history")
    metric = "shuffleBytesWritten"
    baseline_df = df.union(df).groupBy(*df.columns).count()
    assert measure_shuffle_metric(
        reconcile(df, df, "a", "b"), metric
    ) < 0.9 * measure_shuffle_metric(baseline_df, metric)


def test_unused_columns_are_pruned(plan):
    assert not re.search("name_en|admin_l7d", plan(merges.scd2_classify))
    assert not re.search("place_name|persons", plan(registrations.registrations_as_of))


def test_as_of_date_filter_is_pushed_down(plan):
    plan_text = plan(reports.history_as_of)
    assert "LessThanOrEqual(valid_from,2022-01-01)" in plan_text
    assert "GreaterThanOrEqual(valid_to,2022-01-01)" in plan_text
