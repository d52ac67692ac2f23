"""Jobs that ingest multiple days at once from a delivery backlog, an archive or an edit feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placeledger.errors import InputError, RunOrderError
from placeledger.functions.dates import day_literal, utc_day
from placeledger.operators.feed import invalid_edits, merge_feed, valid_changes
from placeledger.operators.history import extra_delivery_columns, rejected_rows
from placeledger.operators.series import (
    DATED_KEYS,
    apply_deliveries,
    compute_corrections,
    stack_dated_rows,
    deduplicate_dated_rows,
    get_delivery_dates,
    rebuild_history,
    upsert_master,
)
from placeledger.operators.units import check_keys
from placeledger.plans.journal import Journal
from placeledger.sources.snapshot_history import SnapshotHistory, get_snapshot_run
from placeledger.sources.snapshots import Snapshot, SnapshotTable

logger = logging.getLogger(__name__)


def catch_up(
    store: SnapshotHistory,
    journal: Journal,
    deliveries: DataFrame,
    through: date = date.max,
) -> list[date]:
    """Apply deliveries newer than the published history and return their dates.

    Equivalent to one refresh per delivery, but the open rows are read and written only once.
    The new snapshot takes the date of the last delivery, and the next call resumes from there.
    The history's extra columns are also tracked, so the deliveries must include them.
    """
    base = store.table.latest()
    stored = _validate_and_read_active_rows(store, base, offered=deliveries.columns)
    extra = extra_delivery_columns(stored)
    watermark = base.as_of if base else date.min
    extract_date = col("extract_date")
    pending = deliveries.where(
        (extract_date > day_literal(watermark)) & (extract_date <= day_literal(through))
    )
    dates = get_delivery_dates(pending)
    if not dates:
        return []
    checked = check_keys(stack_dated_rows(pending, extra=extra), DATED_KEYS)
    units = journal.file_delivery(checked, dates[-1]).current
    journal.quarantine("history", rejected_rows(stored), dates[-1])
    store.advance(
        apply_deliveries(stored, units, dates, extra), base, dates[-1], "catch-up"
    )
    logger.info("applied %d deliveries, up to %s", len(dates), dates[-1])
    return dates


def backfill(store: SnapshotHistory, deliveries: DataFrame) -> None:
    """Rebuild the history from scratch from a delivery archive and publish it."""
    dates = get_delivery_dates(deliveries)
    history = rebuild_history(
        deduplicate_dated_rows(stack_dated_rows(deliveries)), dates
    )
    store.load(history, max(dates, default=date.min), "backfill")


def apply_corrections(store: SnapshotHistory, deliveries: DataFrame) -> DataFrame:
    """Rerun the backfill on an archive with late-arriving rows and return the changed versions."""
    previous_history = store.read()
    backfill(store, deliveries)
    return compute_corrections(previous_history, store.read())


def apply_feed(store: SnapshotHistory, journal: Journal, feed: DataFrame) -> None:
    """Merge complete days of newer edits into the published history.

    Older edits would close versions before their start date, so a feed containing any is rejected.
    This also prevents a feed from being applied twice. Edits have no extra columns, so the history
    must not track any.
    """
    base = store.table.latest()
    stored = _validate_and_read_active_rows(store, base, offered=[])
    watermark = base.as_of if base else date.min
    change_date = utc_day("changed_at")
    first_date, last_date = (
        valid_changes(feed).agg(F.min(change_date), F.max(change_date)).first()
    )
    if first_date and first_date <= watermark:
        raise RunOrderError(
            f"the feed starts on {first_date}, but the history already reflects {watermark}; "
            "roll the history back first"
        )
    as_of = last_date or watermark
    journal.quarantine("edits", invalid_edits(feed), as_of)
    journal.quarantine("history", rejected_rows(stored), as_of)
    store.advance(merge_feed(stored, feed), base, as_of, "feed merge")


def _validate_and_read_active_rows(
    store: SnapshotHistory, base: Snapshot | None, offered: list[str]
) -> DataFrame:
    """Read the history's active rows.

    Raises `InputError` if the history uses custom rules or tracks columns missing from `offered`,
    since merging without them would corrupt it.
    """
    if base and get_snapshot_run(base).custom_rules:
        raise InputError(
            f"{store.location} is kept by custom rules; use one refresh per delivery"
        )
    stored = store.read_unsettled(base)
    if missing := [
        column for column in extra_delivery_columns(stored) if column not in offered
    ]:
        raise InputError(
            f"the history tracks {', '.join(missing)}, which this input does not have"
        )
    return stored


def update_master(master: SnapshotTable, deliveries: DataFrame) -> None:
    """Upsert complete deliveries, in any order, into a table with one row per id.

    Applied dates are stored in the snapshot metadata, so repeated deliveries are skipped.
    """
    base = master.latest()
    applied_dates = (
        [date.fromisoformat(day) for day in base.notes["deliveries"]] if base else []
    )
    pending = deliveries.where(~col("extract_date").isin(applied_dates))
    dates = sorted([*applied_dates, *get_delivery_dates(pending)])
    if base and dates == applied_dates:
        return
    latest_date = max(dates, default=date.min)
    units = deduplicate_dated_rows(stack_dated_rows(pending))
    merged = upsert_master(master.read(base) if base else None, units, latest_date)
    notes = {"deliveries": [day.isoformat() for day in dates]}
    master.publish(master.stage(merged, base, as_of=latest_date, notes=notes))
