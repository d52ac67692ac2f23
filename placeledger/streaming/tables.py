"""Streaming sink tables with idempotent writes whose cost scales with the batch size."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from placeledger.errors import RunOrderError
from placeledger.functions.dates import day_literal
from placeledger.operators.skew import skew_join
from placeledger.sources.snapshots import (
    Snapshot,
    SnapshotTable,
    section_name,
    stored_section,
)

# Batch id for rows loaded before the stream's first batch.
SEED_BATCH = -1

# Compact a table once appended rows exceed this fraction of its base size or span this many batches.
_FOLD_SHARE = 0.25
_MAX_PENDING_BATCHES = 32
_MAX_PARTS_PER_SECTION = 8
# Retention: a reader's snapshot stays available for this many subsequent snapshots.
_KEPT_SNAPSHOTS = 200
_PENDING, _MARKERS = "pending", "markers"


class BatchTable(SnapshotTable):
    """A snapshot table that records its last committed batch id to make writes idempotent."""

    def has_taken(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed.

        Only the last batch can be replayed. An earlier id means the checkpoint was lost and batch
        ids restarted. That raises `RunOrderError`, as new rows would be mistaken for a replay.
        """
        if not (latest := self.latest()):
            return False
        last_batch_id = latest.notes["batch_id"]
        if SEED_BATCH < batch_id < last_batch_id:
            raise RunOrderError(
                f"{self.root} is at batch {last_batch_id}, the stream at {batch_id}"
            )
        return batch_id <= last_batch_id

    def put(
        self,
        rows: DataFrame,
        batch_id: int,
        section: Column | None = None,
        keep: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a snapshot for the batch containing `rows` and the existing parts in `keep`."""
        notes = {**(notes or {}), "batch_id": batch_id}
        staged = self.stage(
            rows, self.latest(), section=section, keep=keep, notes=notes
        )
        if self.publish(staged).number % _KEPT_SNAPSHOTS == 0:
            self.expire(_KEPT_SNAPSHOTS)

    def is_outgrown(
        self, base_parts: Sequence[str], pending_parts: Sequence[str]
    ) -> bool:
        """Return whether `pending_parts` should be compacted into `base_parts`."""
        n_batches = len({part.rpartition("/")[0] for part in pending_parts})
        if n_batches >= _MAX_PENDING_BATCHES:
            return True
        return bool(pending_parts) and self.size(
            pending_parts
        ) > _FOLD_SHARE * self.size(base_parts)


class LogTable(BatchTable):
    """An append-only table that compacts small parts to keep the manifest short."""

    def append(self, rows: DataFrame, batch_id: int, section: Column) -> Snapshot:
        """Append a batch idempotently and return the snapshot whose `own_parts` hold its rows."""
        if not self.has_taken(batch_id):
            self._merge_crowded_sections()
            latest = self.latest()
            self.put(rows, batch_id, section, keep=latest.parts if latest else ())
        return self.require_latest()

    def _merge_crowded_sections(self) -> None:
        """Compact the newest parts of each section that has reached the part limit.

        Compaction stops at the first part larger than all selected newer parts combined, so each
        row is rewritten a logarithmic number of times.
        """
        latest = self.latest()
        parts_by_section = defaultdict(list)
        for part in latest.parts if latest else ():
            parts_by_section[section_name(part)].append(part)
        parts_to_compact = []
        for parts in parts_by_section.values():
            if len(parts) >= _MAX_PARTS_PER_SECTION:
                newest_parts = [parts.pop(), parts.pop()]
                while parts and self.size(parts[-1:]) <= self.size(newest_parts):
                    newest_parts.append(parts.pop())
                parts_to_compact += newest_parts
        if parts_to_compact:
            rows = self.read_parts(parts_to_compact, latest.schema).withColumn(
                "section", stored_section()
            )
            retained_parts = [
                part for part in latest.parts if part not in parts_to_compact
            ]
            self.put(rows, latest.notes["batch_id"], col("section"), retained_parts)


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the batch rather than the table.

    Each batch is appended, and `resolve` merges all rows for a key into its current state. Once
    the appended rows exceed the compaction threshold, the next upsert rewrites the merged table.
    """

    def __init__(
        self, spark: SparkSession, root: str, resolve: Callable[[DataFrame], DataFrame]
    ):
        self.stored = BatchTable(spark, root)
        self._resolve = resolve

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Rows that share a key within the batch must already be resolved."""
        if self.stored.has_taken(batch_id):
            return
        latest = self.stored.latest()
        parts = latest.parts if latest else []
        if self.stored.is_outgrown(parts[:1], parts[1:]):
            self.stored.put(
                self._resolve(self.stored.read().unionByName(rows)), batch_id
            )
        else:
            self.stored.put(rows, batch_id, keep=parts)

    def read(self) -> DataFrame:
        """Return the table with all committed upserts applied."""
        latest = self.stored.require_latest()
        rows = self.stored.read(latest)
        return self._resolve(rows) if len(latest.parts) > 1 else rows


class PartialOverwriteTable:
    """A table with many rows per `osm_id`, where a batch overwrites the recent rows of some ids.

    `horizon` gives each row a date, coarse enough to partition by, after which it is immutable.
    A batch appends its new rows and one delete marker per id, which hides that id's older rows
    from a horizon onward. Appended rows are compacted once they exceed the compaction threshold.
    """

    def __init__(self, spark: SparkSession, root: str, horizon: Column):
        self.stored = BatchTable(spark, root)
        self._horizon = horizon

    def read(self, since: date = date.min) -> DataFrame:
        """Return the live rows with a horizon on or after `since`, pruning earlier partitions."""
        latest = self.stored.require_latest()

        def read_sections(predicate: Callable[[str], bool]) -> DataFrame:
            return self.stored.read_parts(latest.parts_in(predicate), latest.schema)

        rows = read_sections(
            lambda name: name != _MARKERS and name >= since.isoformat()
        )
        if "revised_since" in latest.notes:
            delete_markers = read_sections(lambda name: name == _MARKERS).selectExpr(
                "osm_id", "since AS hidden_since", "batch_id AS hidden_before"
            )
            is_older = col("batch_id") < col("hidden_before")
            is_deleted = is_older & (self._horizon >= col("hidden_since"))
            rows = rows.where(self._horizon >= day_literal(since))
            rows = skew_join(rows, delete_markers, ["osm_id"], "anti", where=is_deleted)
        return rows.drop("batch_id", "since")

    def replace(
        self,
        rows: DataFrame,
        since: date,
        batch_id: int,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the data for all ids with `rows`, from the horizon `since` onward."""
        retained_parts = []
        if latest := self.stored.latest():
            rewrite_from = min(since, self._revised_since(latest))
            retained_parts = latest.parts_in(
                lambda name: name < rewrite_from.isoformat()
            )
            if rewrite_from < since:
                rows = rows.unionByName(
                    self.read(rewrite_from).where(self._horizon < day_literal(since))
                )
        output_rows = rows.withColumns(
            {"since": lit(None).cast("date"), **_batch_id_column(batch_id)}
        )
        self.stored.put(
            output_rows, batch_id, self._horizon.cast("string"), retained_parts, notes
        )

    def revise(
        self,
        rows: DataFrame,
        changed_ids: DataFrame,
        min_horizon: date,
        batch_id: int,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the data for each changed id with `rows`, from its own `since` horizon onward.

        `changed_ids` has one row per id, and `min_horizon` is its earliest `since` value.
        """
        latest = self.stored.require_latest()
        pending_parts = latest.parts_in(lambda name: name in (_PENDING, _MARKERS))
        if self.stored.is_outgrown(
            [part for part in latest.parts if part not in pending_parts], pending_parts
        ):
            is_replaced = self._horizon >= col("since")
            unchanged_rows = skew_join(
                self.read(min_horizon),
                changed_ids,
                ["osm_id"],
                "anti",
                where=is_replaced,
            )
            self.replace(unchanged_rows.unionByName(rows), min_horizon, batch_id, notes)
            return
        output_rows = rows.unionByName(
            changed_ids, allowMissingColumns=True
        ).withColumns(_batch_id_column(batch_id))
        section = when(isnull("since"), _PENDING).otherwise(_MARKERS)
        revision_notes = {
            "revised_since": min(min_horizon, self._revised_since(latest)).isoformat()
        }
        self.stored.put(
            output_rows,
            batch_id,
            section,
            latest.parts,
            {**(notes or {}), **revision_notes},
        )

    @staticmethod
    def _revised_since(snapshot: Snapshot) -> date:
        return date.fromisoformat(
            snapshot.notes.get("revised_since", date.max.isoformat())
        )


def _batch_id_column(batch_id: int) -> dict[str, Column]:
    return {"batch_id": lit(batch_id).cast("bigint")}
