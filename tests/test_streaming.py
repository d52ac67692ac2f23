"""Tests that streaming results are independent of batch order, batch size and restarts."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from placeledger.errors import RunOrderError
from placeledger.queries import streams
from placeledger.queries.inputs import read_pending_deliveries, read_stored_history
from placeledger.sources.tables import read_table
from placeledger.streaming import tables
from placeledger.streaming.base import StreamJob
from placeledger.streaming.deliveries import DeliveryHistory
from placeledger.streaming.edits import (
    CurrentUnits,
    DailyEditCounts,
    EditBursts,
    TimedHistory,
)
from placeledger.streaming.health import FeedHealth
from placeledger.streaming.registrations import MonthlyParentTotals
from placeledger.streaming.tables import BatchTable, LogTable
from tests.support import (
    assert_same_rows,
    make_df,
    make_history_df,
    run_sql,
    make_version,
    write_tables,
)

# A week boundary; stored edits are partitioned by week.
MONDAY = datetime(2024, 7, 1, tzinfo=UTC)
WEEK = 7 * 24 * 60


def timestamp_at(minute: int) -> datetime:
    return MONDAY + timedelta(minutes=minute)


@pytest.fixture
def edits(spark):
    """Build a batch of one unit's edits from (change_id, minute, name); a None name is a delete."""

    def make_row(change_id: int, minute: int, name: str | None) -> dict:
        values = {"osm_id": "1", "op": "upsert" if name else "delete", "name": name}
        metadata = {
            "change_id": change_id,
            "editor_id": change_id % 2,
            "changed_at": timestamp_at(minute),
        }
        return values | metadata

    return lambda *changes: make_df(
        spark, [make_row(*change) for change in changes], "unit_changes"
    )


def take(job: StreamJob, *batches: DataFrame) -> DataFrame:
    """Apply the batches in order and return the job's result.

    The last batch is replayed to simulate a restart before its commit.
    """
    for batch_id in (*range(len(batches)), len(batches) - 1):
        job.apply(batches[batch_id], batch_id)
    return job.read()


def test_timed_history_orders_late_edits_by_event_time(spark, tmp_path, edits):
    job = TimedHistory(spark, str(tmp_path))
    result = take(
        job,
        edits(
            (1, -3 * WEEK, "Z"),
            (2, -2 * WEEK, "A"),
            (3, 0, "lost the tie"),
            (5, WEEK, "A"),
        ),
        edits((4, 0, "A"), (7, 2 * WEEK, None)).union(
            edits((9, 0, "X")).replace("upsert", "?")
        ),
        edits((6, 10, "B"), (5, WEEK, "A")),
    )
    expected = [
        ("Z", timestamp_at(-3 * WEEK), timestamp_at(-2 * WEEK)),
        ("A", timestamp_at(-2 * WEEK), timestamp_at(10)),
        ("B", timestamp_at(10), timestamp_at(WEEK)),
        ("A", timestamp_at(WEEK), timestamp_at(2 * WEEK)),
    ]
    assert_same_rows(result.select("name", "valid_from", "valid_until"), expected)
    assert_same_rows(
        job.quarantined().select("change_id", "reason"), [(9, "unknown_op")]
    )
    first_batch_part = job.table.stored.snapshot(1).parts[0]
    assert first_batch_part in job.table.stored.latest().parts


def test_late_edit_merges_bursts_across_week_boundary(spark, tmp_path, edits):
    result = take(
        EditBursts(spark, str(tmp_path)),
        edits((1, -50, "A"), (2, -20, None)),
        edits((4, 40, "A"), (5, 71, "too late to belong")),
        edits((3, 10, "B"), (4, 40, "A")),
    )
    assert_same_rows(result, [("1", timestamp_at(-50), timestamp_at(40), 4, 1, 2)])


def test_stale_upsert_does_not_restore_deleted_unit(spark, tmp_path, edits):
    job = CurrentUnits(spark, str(tmp_path))
    history = make_history_df(
        spark, make_version("1", None, "A"), make_version("2", None, "Untouched")
    )
    job.seed(history)
    take(job, edits((3, 10, None)), edits((2, 5, "B")), edits(), edits((1, 0, "C")))
    job.seed(history)
    assert_same_rows(job.read(), [("2", None, "Untouched", 8, None)])


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path, edits):
    job = CurrentUnits(spark, str(tmp_path))
    take(job, edits((1, 0, "A")), edits((2, 5, "B")))
    with pytest.raises(RunOrderError, match="at batch 1"):
        job.apply(edits((3, 10, "C")), 0)


def test_late_deliveries_do_not_rewrite_earlier_years(spark, tmp_path, awkward_tables):
    year_by_day = {1: 2021, 2: 2022, 3: 2023}
    rows = [
        row | {"extract_date": day.replace(year=year_by_day.get(day.day, day.year))}
        for row in awkward_tables["extract_series"]
        for day in [row["extract_date"]]
    ]
    data_dir = write_tables(tmp_path, {"extract_series": rows})
    deliveries = read_pending_deliveries(spark, data_dir)
    late_filter = "day(extract_date) = 11 AND level = 8"
    batch_filters = [
        "day(extract_date) <= 3",
        f"day(extract_date) > 3 AND NOT ({late_filter})",
        late_filter,
    ]

    job = DeliveryHistory(spark, str(tmp_path / "job"))
    result = take(job, *map(deliveries.where, batch_filters))
    assert_same_rows(result, run_sql(streams.STREAM_EXTRACTS_TO_HISTORY_SQL, data_dir))
    first = job.table.stored.snapshot(1)
    latest = job.table.stored.latest()
    assert first.parts[0] == latest.parts[0]


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (FeedHealth, streams.STREAM_FEED_HEALTH_SQL),
        (DailyEditCounts, streams.STREAM_CHANGE_COUNTS_SQL),
    ],
    ids=["sums", "stored log"],
)
def test_crash_before_commit_does_not_double_count(
    spark, tmp_path, awkward_dir, kind, statement
):
    class CrashingJob(kind):
        def apply(self, batch: DataFrame, batch_id: int) -> None:
            super().apply(batch, batch_id)
            raise InterruptedError

    feed = read_table(spark, awkward_dir, "unit_changes")
    input_dir = str(tmp_path / "inbox")
    feed.where("day(received_at) < 17").write.parquet(input_dir)
    stream = spark.readStream.schema(feed.schema).parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        CrashingJob(spark, str(tmp_path)).start(
            stream, availableNow=True
        ).awaitTermination()

    feed.where("day(received_at) >= 17").write.mode("append").parquet(input_dir)
    job = kind(spark, str(tmp_path))
    job.start(stream, availableNow=True).awaitTermination()
    assert_same_rows(job.read(), run_sql(statement, awkward_dir))


def test_deduplicates_registrations_across_batches(spark, tmp_path, awkward_dir):
    job = MonthlyParentTotals(
        spark, str(tmp_path), read_stored_history(spark, awkward_dir)
    )
    registrations = read_table(spark, awkward_dir, "registrations")
    day_filters = ("> 20", "<= 10", "BETWEEN 10 AND 21", "IN (1, 30)")
    batches = [
        job.prepare(registrations.where(f"day(received_at) {day_filter}"))
        for day_filter in day_filters
    ]
    expected = run_sql(streams.STREAM_REGISTRATIONS_ENRICH_SQL, awkward_dir)
    assert_same_rows(take(job, *batches), expected)


def test_feed_health_counts_duplicate_resent_ten_days_late_after_restart(
    spark, tmp_path, edits
):
    input_dir = str(tmp_path / "inbox")
    job = FeedHealth(spark, str(tmp_path))
    for change in (
        (1, 0, "A"),
        (2, 10 * 24 * 60, "B"),
        (3, 11 * 24 * 60, "C"),
        (1, 0, "A"),
    ):
        batch_df = edits(change).withColumn("received_at", col("changed_at"))
        batch_df.write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        job.start(stream, availableNow=True).awaitTermination()
    expected = [
        (timestamp_at(0), 2),
        (timestamp_at(10 * 24 * 60), 1),
        (timestamp_at(11 * 24 * 60), 1),
    ]
    assert_same_rows(job.read().select("hour", "n_rows"), expected)


def read_last_written_parts(table: BatchTable) -> DataFrame:
    latest = table.require_latest()
    return table.read_parts(latest.own_parts, latest.schema)


@pytest.mark.parametrize(
    ("kind", "source", "time", "key"),
    [
        (TimedHistory, "unit_changes", "changed_at", "osm_id"),
        (EditBursts, "unit_changes", "changed_at", "osm_id"),
        (DailyEditCounts, "unit_changes", "changed_at", "change_date"),
        (DeliveryHistory, "extract_series", "extract_date", "osm_id"),
    ],
)
def test_late_row_from_first_day_rewrites_only_affected_key(
    spark, tmp_path, sample_dir, kind, source, time, key
):
    source_df = read_table(spark, sample_dir, source)
    oldest_row = (
        source_df.dropna(subset=["osm_id", "name", time])
        .orderBy(time, "osm_id")
        .first()
        .asDict()
    )
    late_df = make_df(
        spark, [oldest_row | {"name": "Late", "change_id": -1, "level": 9}], source
    )
    job = kind(spark, str(tmp_path))
    take(job, source_df, late_df)
    assert read_last_written_parts(job.table.stored).select(key).distinct().count() == 1


@pytest.mark.parametrize(
    ("kind", "source", "statement"),
    [
        (TimedHistory, "unit_changes", streams.STREAM_CHANGES_TO_HISTORY_SQL),
        (EditBursts, "unit_changes", streams.STREAM_EDIT_BURSTS_SQL),
        (DeliveryHistory, "extract_series", streams.STREAM_EXTRACTS_TO_HISTORY_SQL),
    ],
    ids=["versions", "bursts", "deliveries"],
)
def test_result_is_independent_of_row_order_across_compactions(
    spark, tmp_path, awkward_dir, monkeypatch, kind, source, statement
):
    monkeypatch.setattr(tables, "_FOLD_SHARE", 100)
    monkeypatch.setattr(tables, "_MAX_PENDING_BATCHES", 2)
    source_df = read_table(spark, awkward_dir, source)
    batches = [
        source_df.where(pmod(F.hash(*source_df.columns), 6) == bucket)
        for bucket in range(6)
    ]
    assert_same_rows(
        take(kind(spark, str(tmp_path)), *batches), run_sql(statement, awkward_dir)
    )


def test_log_table_bounds_manifest_size_and_deletes_compacted_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_KEPT_SNAPSHOTS", 3)
    log = LogTable(spark, str(tmp_path))
    for batch_id in range(24):
        batch_df = spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1)
        snapshot = log.append(batch_df, batch_id, col("id") % 2)
        assert len(snapshot.own_parts) == 2 and len(snapshot.parts) <= 16
    assert_same_rows(log.read_section("1"), [(n,) for n in range(1, 48, 2)])
    assert len(list(tmp_path.glob("data/*/section=1"))) < 16
