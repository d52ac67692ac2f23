"""End-to-end tests for each store, including interrupted, repeated, concurrent and failed runs."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from placeledger.errors import (
    ConcurrentRunError,
    InputError,
)
from placeledger.operators.history import is_text
from placeledger.operators.scd2 import MergeRules
from placeledger.operators.units import check_keys
from placeledger.sources.storage import Storage
from placeledger.sources.stores import Run
from placeledger.sources.text_history import TextHistory
from tests.support import (
    assert_same_rows,
    make_delivery_df,
    make_history_df,
    make_version,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 7, day) for day in (1, 2, 3))


@pytest.fixture
def named(spark):
    """Return a function that builds a delivery from `id=name` keyword arguments."""
    return lambda **names: make_delivery_df(
        spark, *((key, None, names[key], 8) for key in names)
    )


def make_text_history(spark, folder: Path, *lines: str) -> TextHistory:
    header = "OSM_ID;PAR_OSM_ID;NAME;LEVEL;VALID_FROM;VALID_TO"
    (folder / "old.csv").write_text("\n".join([header, *lines, ""]))
    return TextHistory(spark, f"{folder}/old.csv")


# Synthetic data: a duplicate, a closed row, and null-key, all-null, blank, short and long lines.
EDGE_CASE_LINES = [
    *["a;;A;8;;31-12-9999"] * 2,
    "a;;Old;8;2020-01-01;2020-12-31",
    ";;B;8;;31-12-9999",
    ";;;;;",
    "",
    "c;;C",
    "d;;;8;;31-12-9999;surplus",
]


def test_reading_empty_quarantine_raises_descriptive_error(work):
    with pytest.raises(InputError, match="no run has quarantined"):
        work.journal.quarantined("refresh")


def test_concurrent_text_publish_at_any_file_operation_creates_no_duplicates(
    spark, tmp_path
):
    def stage_revision(path: str, name: str):
        history = make_history_df(spark, make_version("a", None, name))
        revision = TextHistory(spark, path).begin(Run(MONDAY))
        return revision.stage(history.withColumn("reason", lit(None).cast("string")))

    def simulate_race(path: str, call_index: int) -> tuple[list[str], bool]:
        """Return the runs that published and whether the concurrent run was triggered."""
        pending_runs = {name: stage_revision(path, name) for name in ("first", "rival")}
        winners, call_counter = [], count()

        def publish(name: str) -> None:
            with suppress(ConcurrentRunError):
                pending_runs.pop(name).publish()
                winners.append(name)

        def inject_concurrent_publish(operation):
            def wrapper(*args):
                if next(call_counter) == call_index:
                    publish("rival")
                return operation(*args)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            for name in ("exists", "write_text", "try_rename", "read_text"):
                patch.setattr(
                    Storage, name, inject_concurrent_publish(getattr(Storage, name))
                )
            publish("first")
        return winners, not pending_runs

    outcomes = set()
    for call_index in count():
        path = str(tmp_path / f"{call_index}.csv")
        (winner,), race_triggered = simulate_race(path, call_index)
        assert_same_rows(TextHistory(spark, path).read().select("name"), [(winner,)])
        if not race_triggered:
            break
        outcomes.add(winner)
    assert outcomes == {"first", "rival"}
