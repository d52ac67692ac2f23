"""Tests for version numbering and unique, stable surrogate keys in the dimension table."""

import pytest

from placeledger.operators.views import dimension
from placeledger.queries.reports import NUMBERED_VERSIONS_SQL, version_surrogate_keys
from tests.support import (
    INPUT_KINDS,
    assert_same_rows,
    make_history_df,
    collect_records,
    run_sql,
    make_version,
)


@pytest.mark.parametrize("kind", INPUT_KINDS)
def test_versions_are_numbered_and_have_unique_surrogate_keys(inputs, kind):
    spark, data_dir = inputs[kind]
    result = version_surrogate_keys(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("version_key"), run_sql(NUMBERED_VERSIONS_SQL, data_dir)
    )
    assert len(set(result["version_key"].to_pylist()) - {None}) == result.num_rows


def test_surrogate_key_is_stable_across_runs_and_under_id_skew(strained_spark):
    def get_keys(*versions: tuple) -> dict[str, str]:
        rows = collect_records(dimension(make_history_df(strained_spark, *versions)))
        return {row["name"]: row["version_key"] for row in rows}

    before = get_keys(make_version("1", None, "First"))
    later_versions = [
        make_version("1", None, f"Later {n}", start=f"2024-0{n}-01")
        for n in range(1, 6)
    ]
    after = get_keys(
        make_version("0", None, "Other"),
        *later_versions,
        make_version("1", None, "First", end="2023-12-31"),
    )
    assert after["First"] == before["First"]
