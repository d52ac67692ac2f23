"""Tests that approximate aggregates stay within tolerance of the exact values."""

from math import ceil, floor

import pytest

from placeledger.queries.deliveries import (
    EXACT_DELIVERY_COUNTS_SQL,
    approx_delivery_counts,
)
from placeledger.queries.reports import SORTED_LIFETIMES_SQL, approx_version_lifetimes
from tests.support import INPUT_KINDS, collect_records, run_sql


def index_by(key: str, result) -> dict:
    return {row[key]: row for row in collect_records(result)}


@pytest.mark.parametrize("kind", INPUT_KINDS)
def test_distinct_counts_are_within_five_percent(inputs, kind):
    spark, data_dir = inputs[kind]
    estimated = index_by("extract_date", approx_delivery_counts(spark, data_dir))
    exact = index_by("extract_date", run_sql(EXACT_DELIVERY_COUNTS_SQL, data_dir))
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        assert row["n_rows"] == exact[day]["n_rows"]
        for metric in ("ids", "names", "parents", "ids_so_far"):
            assert row[f"approx_{metric}"] == pytest.approx(
                exact[day][metric], rel=0.05, abs=3
            )


@pytest.mark.parametrize("kind", INPUT_KINDS)
def test_quantile_rank_error_is_within_half_a_percent(inputs, kind):
    spark, data_dir = inputs[kind]
    estimated = index_by("level", approx_version_lifetimes(spark, data_dir))
    exact = index_by("level", run_sql(SORTED_LIFETIMES_SQL, data_dir))
    assert estimated.keys() == exact.keys()
    for level, row in estimated.items():
        lifetimes = exact[level]["lifetimes"]
        assert row["n_versions"] == len(lifetimes)
        for percentile in (50, 90, 99):
            min_rank = max(1, floor((percentile - 0.5) / 100 * len(lifetimes)))
            max_rank = ceil((percentile + 0.5) / 100 * len(lifetimes))
            assert row[f"p{percentile}_days"] in lifetimes[min_rank - 1 : max_rank]
