"""Typed history stored as dated Parquet snapshots, with open and closed rows in separate partitions.

Closed rows are immutable, so a new snapshot references their directories instead of copying them.
The cost of a run therefore scales with the number of current units, not the length of the history.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lpad,
    when,
)

from placeledger.functions.dates import is_open
from placeledger.operators.history import is_rejected
from placeledger.sources.snapshots import Snapshot, SnapshotTable, stored_section
from placeledger.sources.stores import Revision, Run, StagedOutput
from placeledger.sources.tables import HISTORY_SCHEMA, empty_table

OPEN_SECTION = "open"
REJECTED_SECTION = "rejected"
CLOSED_SECTION_PREFIX = "closed_"
# Excluded rows are written alongside a run's history, but never referenced by a snapshot.
_LEFT_OUT_SECTION = "left_out"


def history_section(history_df: DataFrame) -> Column:
    """Return each row's partition value: 'rejected', 'open' or 'closed_<end year>'."""
    year = lpad(F.year("valid_to").cast("string"), 4, "0")
    return (
        when(is_rejected(history_df), REJECTED_SECTION)
        .when(is_open(), OPEN_SECTION)
        .otherwise(concat(lit(CLOSED_SECTION_PREFIX), year))
    )


def _get_closed_parts(snapshot: Snapshot) -> list[str]:
    return snapshot.parts_in(lambda section: section.startswith(CLOSED_SECTION_PREFIX))


def get_snapshot_run(snapshot: Snapshot) -> Run:
    """Return the metadata of the run that published a history snapshot."""
    return Run.from_notes({**snapshot.notes, "run_date": snapshot.as_of.isoformat()})


class SnapshotHistory:
    """History store at `root`. Each snapshot is dated with the latest delivery it includes."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root)
        self.location = self.table.root

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return self.table.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest history, or an earlier snapshot with nulls for columns added since."""
        latest = self.table.require_latest()
        snapshot = latest if version is None else self.table.snapshot(version)
        return self.table.read_parts(
            self.table.require_kept(snapshot).parts, latest.schema
        )

    def read_unsettled(self, snapshot: Snapshot | None) -> DataFrame:
        """Read a snapshot's open and rejected rows, which are the only rows a merge needs."""
        if snapshot is None:
            return empty_table(self.table.spark, HISTORY_SCHEMA)
        closed = set(_get_closed_parts(snapshot))
        parts = [
            part
            for part in self.table.require_kept(snapshot).parts
            if part not in closed
        ]
        return self.table.read_parts(parts, snapshot.schema)

    def describe_sections(self) -> DataFrame:
        """Compute each partition's row count, distinct ID count and date range from its files."""
        return (
            self.read()
            .withColumn("section", stored_section())
            .groupBy("section")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("osm_id").alias("n_ids"),
                F.min("valid_from").alias("first_from"),
                F.max("valid_to").alias("last_to"),
            )
        )

    def load(
        self, df: DataFrame, as_of: date = date.min, origin: str = "import"
    ) -> Snapshot:
        """Publish `df` unchanged as the full history, independent of the stored one."""
        return self.rewrite(df, self.table.latest(), as_of, origin)

    def rewrite(
        self, df: DataFrame, base: Snapshot | None, as_of: date, origin: str
    ) -> Snapshot:
        """Publish `df` as a full replacement for `base`, which must still be the latest snapshot."""
        run = _build_continuation_run(base, as_of, origin)
        return self.table.publish(self._stage(df, history_section(df), base, run))

    def advance(
        self, df: DataFrame, base: Snapshot | None, as_of: date, origin: str
    ) -> Snapshot:
        """Publish like `rewrite`, but replace only the rows of `read_unsettled(base)`."""
        staged = self._stage(
            df, history_section(df), base, _build_continuation_run(base, as_of, origin)
        )
        return self.table.publish(_with_closed_parts(staged, base))

    def begin(self, run: Run) -> Revision:
        """Start a revision from the open and rejected rows of the base snapshot for `run`."""
        latest = self.table.latest()
        base = run.choose_base(self._published(latest))

        def stage(df: DataFrame) -> StagedOutput:
            section = when(isnull("reason"), history_section(df)).otherwise(
                _LEFT_OUT_SECTION
            )
            written = self._stage(df, section, latest, run)
            excluded = written.parts_in(lambda name: name == _LEFT_OUT_SECTION)
            included = [part for part in written.parts if part not in excluded]
            staged = replace(
                written, parts=included, schema=df.drop("reason").schema.toNullable()
            )
            return StagedOutput(
                rows=self.table.read(staged),
                left_out=self.table.read_parts(excluded, written.schema),
                publish=lambda: self.table.publish(_with_closed_parts(staged, base)),
            )

        n_carried = base.notes["closed_rows"] if base else 0
        return Revision(self.read_unsettled(base), base is None, stage, n_carried)

    def _published(self, snapshot: Snapshot | None) -> Iterator[tuple[Run, Snapshot]]:
        """Yield (run, snapshot) pairs for `snapshot` and its predecessors, newest first."""
        while snapshot:
            yield get_snapshot_run(snapshot), snapshot
            snapshot = (
                self.table.snapshot(snapshot.number - 1)
                if snapshot.number > 1
                else None
            )

    def _stage(
        self, df: DataFrame, section: Column, previous: Snapshot | None, run: Run
    ) -> Snapshot:
        observation = Observation()
        n_closed = count_if(section.startswith(CLOSED_SECTION_PREFIX)).alias(
            "closed_rows"
        )
        observed_df = df.observe(observation, n_closed)
        staged = self.table.stage(
            observed_df, previous, as_of=run.run_date, section=section
        )
        return replace(staged, notes=run.to_notes() | observation.get)


def _build_continuation_run(base: Snapshot | None, as_of: date, origin: str) -> Run:
    """Build a non-refresh run that inherits the `custom_rules` flag from `base`."""
    return Run(
        as_of, origin, custom_rules=bool(base) and get_snapshot_run(base).custom_rules
    )


def _with_closed_parts(staged: Snapshot, base: Snapshot | None) -> Snapshot:
    """Add the closed partitions and closed row count of `base` to a staged snapshot."""
    if base is None:
        return staged
    notes = {
        **staged.notes,
        "closed_rows": staged.notes["closed_rows"] + base.notes["closed_rows"],
    }
    return replace(staged, parts=[*_get_closed_parts(base), *staged.parts], notes=notes)
