"""Tests for multi-day catch-up jobs and jobs that repair or migrate a stored history."""

from datetime import date

import pytest

from placeledger.errors import RunOrderError
from placeledger.plans import backlog
from placeledger.queries.inputs import read_pending_deliveries, read_stored_history
from placeledger.queries.series import HISTORY_CATCH_UP_SQL, UNIT_MASTER_UPSERT_SQL
from placeledger.sources.stores import Run
from tests.awkward_tables import DELIVERY_DAYS
from tests.support import (
    assert_same_rows,
    run_sql,
)


def test_catch_up_processes_all_pending_deliveries_in_one_run(spark, work, awkward_dir):
    deliveries_df = read_pending_deliveries(spark, awkward_dir)
    work.history.load(read_stored_history(spark, awkward_dir))
    assert (
        backlog.catch_up(work.history, work.journal, deliveries_df)[-1]
        == DELIVERY_DAYS[-1]
    )
    assert_same_rows(work.history.read(), run_sql(HISTORY_CATCH_UP_SQL, awkward_dir))

    latest = work.history.table.latest()
    assert backlog.catch_up(work.history, work.journal, deliveries_df) == []
    assert work.history.table.latest() == latest
    assert (
        latest.notes["closed_rows"]
        == work.history.read().where("year(valid_to) < 9999").count()
    )
    with pytest.raises(RunOrderError, match="catch-up"):
        work.history.begin(Run(latest.as_of))


def test_master_upsert_is_order_independent_and_idempotent(spark, work, awkward_dir):
    deliveries_df = read_pending_deliveries(spark, awkward_dir)
    master = work.table("master")
    for days in ("10, 2", "20, 10", "1, 3, 11, 15", "1"):
        backlog.update_master(
            master, deliveries_df.where(f"day(extract_date) IN ({days})")
        )
    assert_same_rows(master.read(), run_sql(UNIT_MASTER_UPSERT_SQL, awkward_dir))
    assert master.numbers() == [1, 2, 3]
