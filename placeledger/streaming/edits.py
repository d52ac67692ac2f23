"""Streaming jobs that maintain tables from the live change feed."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from placeledger.functions.dates import MICROS_PER_SECOND, utc_week_start
from placeledger.model import OPEN_END_DATE, UNIT_COLUMNS
from placeledger.operators import feed
from placeledger.operators.skew import join_narrow
from placeledger.operators.views import as_of
from placeledger.scratch import materialize_and_measure
from placeledger.sources.snapshots import Snapshot, section_name
from placeledger.streaming.base import StreamJob
from placeledger.streaming.tables import (
    SEED_BATCH,
    LogTable,
    PartialOverwriteTable,
    UpsertTable,
)

_QUARANTINE = "quarantine"


class CurrentUnits(StreamJob):
    """Maintains one row per existing unit, reflecting its latest change.

    A deleted unit is retained as a tombstone so that an older upsert cannot restore it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{self.root}/units", _latest_change_per_id)

    def seed(self, history_df: DataFrame) -> None:
        """Seed the table with the open rows of `history_df`. No-op once the table has rows."""
        change_defaults = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "is_absent": lit(False),
        }
        df = (
            as_of(history_df, OPEN_END_DATE)
            .select(*UNIT_COLUMNS)
            .withColumns(change_defaults)
        )
        self.table.upsert(df, SEED_BATCH)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.valid_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(feed.latest_changes(batch_df), batch_id)

    def read(self) -> DataFrame:
        active_df = self.table.read().where(~col("is_absent"))
        return active_df.select(*UNIT_COLUMNS, col("change_id").alias("last_change_id"))


def _latest_change_per_id(rows: DataFrame) -> DataFrame:
    order_columns = ("changed_at", "change_id")
    change = struct(*order_columns, *rows.drop("osm_id", *order_columns).columns)
    return (
        rows.groupBy("osm_id")
        .agg(F.max(change).alias("last"))
        .select("osm_id", "last.*")
    )


class LoggedFeedJob(StreamJob):
    """Logs the feed partitioned by the week of `changed_at` and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = LogTable(spark, f"{self.root}/log")

    def quarantined(self) -> DataFrame:
        """Read the invalid feed rows with their `reason`."""
        return self.log.read_section(_QUARANTINE)

    def _log_batch(
        self, df: DataFrame, batch_id: int
    ) -> tuple[Snapshot, DataFrame, set[str]]:
        """Log a batch; return the log snapshot, the batch's logged changes and their weeks."""
        week = utc_week_start("changed_at").cast("string")
        section = when(isnull("reason"), week).otherwise(_QUARANTINE)
        snapshot = self.log.append(
            df.withColumn("reason", feed.invalid_edit_reason()), batch_id, section
        )
        parts = [
            part for part in snapshot.own_parts if section_name(part) != _QUARANTINE
        ]
        return (
            snapshot,
            self.log.read_parts(parts, snapshot.schema),
            set(map(section_name, parts)),
        )


class PerUnitFeedJob(LoggedFeedJob):
    """A job in which a change, however late, affects only its own ID from its own week onward.

    Each batch recomputes and rewrites the rows of its IDs, starting from each ID's earliest week
    in the batch. Rows for other IDs and earlier weeks are not rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, first_week: Column, last_week: Column
    ):
        """Each result row originates in `first_week`; changes after `last_week` don't affect it."""
        super().__init__(spark, root)
        self.table = PartialOverwriteTable(
            spark, f"{self.root}/result", horizon=last_week
        )
        self._reaches_into_since = (first_week < col("since")) & (
            last_week >= col("since")
        )

    @abstractmethod
    def derive(self, changes_df: DataFrame, prior_df: DataFrame | None) -> DataFrame:
        """Compute result rows from the given weeks' changes and the prior result rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot, changes_df, weeks = self._log_batch(batch_df, batch_id)
        if not self.table.stored.latest():
            self.table.replace(self.derive(changes_df, None), date.min, batch_id)
        elif weeks and not self.table.stored.has_taken(batch_id):
            earliest_week = date.fromisoformat(min(weeks))
            affected_df = changes_df.groupBy("osm_id").agg(
                F.min(utc_week_start("changed_at")).alias("since")
            )
            affected_df, (n_ids,) = materialize_and_measure(affected_df, count("*"))

            def filter_affected(rows: DataFrame, condition: Column) -> DataFrame:
                return (
                    join_narrow(rows, affected_df, n_ids, "osm_id")
                    .where(condition)
                    .drop("since")
                )

            parts = snapshot.parts_in(
                lambda name: name != _QUARANTINE and name >= min(weeks)
            )
            recent_df = self.log.read_parts(parts, snapshot.schema)
            recomputed_df = self.derive(
                filter_affected(
                    recent_df, utc_week_start("changed_at") >= col("since")
                ),
                filter_affected(
                    self.table.read(earliest_week), self._reaches_into_since
                ),
            )
            self.table.revise(recomputed_df, affected_df, earliest_week, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class TimedHistory(PerUnitFeedJob):
    """Maintains an SCD Type 2 history with exact edit timestamps; `valid_until` is exclusive."""

    def __init__(self, spark: SparkSession, root: str):
        last_week = coalesce(utc_week_start("valid_until"), lit(OPEN_END_DATE))
        super().__init__(spark, root, utc_week_start("valid_from"), last_week)

    def derive(self, changes_df: DataFrame, prior_df: DataFrame | None) -> DataFrame:
        return feed.timed_versions(changes_df, prior_df)


class EditBursts(PerUnitFeedJob):
    """Sessionizes edits per unit into bursts, including open ones. A late edit may merge two."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_pause_seconds: int = 1800,
        min_changes: int = 3,
    ):
        end_micros = unix_micros("last_at") + max_pause_seconds * MICROS_PER_SECOND
        super().__init__(
            spark, root, col("week"), utc_week_start(timestamp_micros(end_micros))
        )
        self._max_pause_seconds = max_pause_seconds
        self._min_changes = min_changes

    def derive(self, changes_df: DataFrame, prior_df: DataFrame | None) -> DataFrame:
        return feed.burst_shares(changes_df, self._max_pause_seconds, prior_df)

    def read(self) -> DataFrame:
        return feed.summarize_bursts(self.table.read(), self._min_changes)


class DailyEditCounts(LoggedFeedJob):
    """Maintains exact counts of changes, edited units and late arrivals per UTC day and operation.

    Each batch is deduplicated against the log, so a change counts once and a unit once per group.
    """

    def __init__(self, spark: SparkSession, root: str, late_after_seconds: int = 3600):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{self.root}/result", _sum_daily_counts)
        self._late_after_seconds = late_after_seconds

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot, changes_df, weeks = self._log_batch(batch_df, batch_id)
        seen_df = None
        if parts := sorted(
            set(snapshot.parts_in(weeks.__contains__)) - set(snapshot.own_parts)
        ):
            ids_df = changes_df.select("osm_id").distinct()
            ids_df, (n_ids,) = materialize_and_measure(ids_df, count("*"))
            seen_df = join_narrow(
                self.log.read_parts(parts, snapshot.schema), ids_df, n_ids, "osm_id"
            )
        self.table.upsert(
            feed.daily_counts(changes_df, self._late_after_seconds, seen_df), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    measures = counts.drop("change_date", "op").columns
    return counts.groupBy("change_date", "op").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
