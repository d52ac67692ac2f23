"""Parquet tables with atomic commits, so readers only ever see complete snapshots.

    <root>/data/<random id>/section=<name>/   immutable data files
    <root>/published/<number>/manifest.json   the partition directories of one snapshot
    <root>/expired/<number>/                  marks this and all earlier snapshots as expired

Staged data is invisible to readers. A snapshot becomes visible when its manifest is committed
under the next version number, which only one writer can claim.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from placeledger.errors import ExpiredSnapshotError, InputError
from placeledger.sources.manifests import ManifestLog
from placeledger.sources.storage import Storage

_SECTION_PREFIX = "section="


def section_name(part: str) -> str:
    """Extract the `section` value from a partition directory path."""
    return part.rpartition(_SECTION_PREFIX)[2]


def stored_section() -> Column:
    """Extract the `section` partition value from each row's source file path."""
    path_suffix = substring_index("_metadata.file_path", _SECTION_PREFIX, -1)
    return substring_index(path_suffix, "/", 1)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table.

    Attributes:
        number: Version number in commit order, starting at 1.
        run_id: Name of the directory under `data` with the rows written for this snapshot.
        as_of: Effective date of the snapshot.
        parts: All partition directories, relative to the root; may be shared with older snapshots.
        schema: Table schema. Partitions written before a column was added read it as null.
        notes: Job metadata committed together with the data.
    """

    number: int
    run_id: str
    as_of: date
    parts: Sequence[str]
    schema: StructType
    notes: Mapping[str, Any]

    @property
    def own_parts(self) -> list[str]:
        """The partition directories written for this snapshot."""
        return [part for part in self.parts if part.startswith(f"data/{self.run_id}/")]

    def parts_in(self, predicate: Callable[[str], bool]) -> list[str]:
        """Return the partition directories whose `section` value satisfies `predicate`."""
        return [part for part in self.parts if predicate(section_name(part))]

    def to_json(self) -> str:
        """Serialize this snapshot to a JSON manifest."""
        encoded = {"as_of": self.as_of.isoformat(), "schema": self.schema.jsonValue()}
        return json.dumps(asdict(self) | encoded, indent=2)

    @classmethod
    def from_json(cls, manifest: str) -> "Snapshot":
        """Deserialize a snapshot from a JSON manifest."""
        fields = json.loads(manifest)
        fields["as_of"] = date.fromisoformat(fields["as_of"])
        fields["schema"] = StructType.fromJson(fields["schema"])
        return cls(**fields)


class SnapshotTable:
    """A table updated by publishing snapshots, which stay readable until they expire."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)
        self._manifests = ManifestLog(self._storage, f"{self.root}/published")
        # Partition directories written by this instance, by run ID. It never deletes any others.
        self._written: dict[str, set[str]] = {}

    def numbers(self) -> list[int]:
        """Return the published snapshot versions in ascending order."""
        return list(range(1, self._manifests.last_number() + 1))

    def snapshot(self, version: int) -> Snapshot:
        """Return the published snapshot with the given version number."""
        return Snapshot.from_json(self._manifests.read(version))

    def latest(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none."""
        version = self._manifests.last_number()
        return self.snapshot(version) if version else None

    def require_kept(self, snapshot: Snapshot) -> Snapshot:
        """Return `snapshot`, or raise `ExpiredSnapshotError` if it has expired."""
        if snapshot.number <= self._last_expired():
            raise ExpiredSnapshotError(
                f"the snapshot of {snapshot.as_of} in {self.root} expired"
            )
        return snapshot

    def require_latest(self) -> Snapshot:
        """Return the latest published snapshot, or raise `InputError` if there is none."""
        if latest := self.latest():
            return latest
        raise InputError(f"nothing has been published at {self.root}")

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the latest."""
        snapshot = self.require_kept(snapshot) if snapshot else self.require_latest()
        return self.read_parts(snapshot.parts, snapshot.schema)

    def read_section(self, name: str) -> DataFrame:
        """Read one partition of the latest snapshot without scanning the others."""
        latest = self.require_latest()
        return self.read_parts(
            latest.parts_in(lambda section: section == name), latest.schema
        )

    def read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given partition directories with `schema`."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{part}" for part in parts]
        )

    def size(self, parts: Sequence[str]) -> int:
        """Return the total size in bytes of the given partition directories."""
        return sum(self._storage.size(f"{self.root}/{part}") for part in parts)

    def outdated_folders(self, keep_last: int) -> list[str]:
        """List existing directories referenced only by snapshots before the last `keep_last`."""
        outdated, retained_parts = self._outdated(keep_last, first=1)
        stale_parts = {
            part for snapshot in outdated for part in snapshot.parts
        } - retained_parts
        return sorted(
            filter(
                self._storage.exists, (f"{self.root}/{part}" for part in stale_parts)
            )
        )

    def expire(self, keep_last: int) -> None:
        """Expire all but the last `keep_last` snapshots and delete data no longer referenced.

        Only directories written by this instance are deleted, never a path read from a manifest.
        Those written by earlier applications remain listed in `outdated_folders`. Staged output is
        not part of a published snapshot yet and is unaffected.
        """
        outdated, retained_parts = self._outdated(
            keep_last, first=self._last_expired() + 1
        )
        if not outdated:
            return
        self._storage.make_folder(f"{self.root}/expired/{outdated[-1].number:010d}")
        run_ids = {snapshot.run_id for snapshot in outdated}
        run_ids |= {
            part.split("/")[1] for snapshot in outdated for part in snapshot.parts
        }
        for run_id in run_ids & self._written.keys():
            for part in self._written[run_id] - retained_parts:
                self._storage.remove(f"{self.root}/{part}")
            if remaining_parts := self._written.pop(run_id) & retained_parts:
                self._written[run_id] = remaining_parts

    def stage(
        self,
        df: DataFrame,
        previous: Snapshot | None,
        *,
        as_of: date = date.min,
        section: Column | None = None,
        keep: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Write the snapshot that follows `previous` without publishing it.

        It consists of `df`, partitioned by `section`, and the existing directories in `keep`.
        """
        run_id = uuid4().hex
        run_dir = f"{self.root}/data/{run_id}"
        output_df = df.withColumn("section", lit("all") if section is None else section)
        output_df.write.partitionBy("section").parquet(run_dir)
        names = [
            name
            for name in self._storage.names(run_dir)
            if name.startswith(_SECTION_PREFIX)
        ]
        new_parts = [f"data/{run_id}/{name}" for name in names]
        self._written[run_id] = set(new_parts)
        return Snapshot(
            number=previous.number + 1 if previous else 1,
            run_id=run_id,
            as_of=as_of,
            parts=[*keep, *new_parts],
            schema=output_df.drop("section").schema.toNullable(),
            notes=dict(notes or {}),
        )

    def publish(self, staged: Snapshot) -> Snapshot:
        """Commit a staged snapshot, failing if another writer has claimed its version number."""
        self._manifests.publish(staged.number, staged.to_json())
        return staged

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the published rows."""
        return self.read(self.publish(self.stage(df, self.latest())))

    def _last_expired(self) -> int:
        return self._storage.highest_number(f"{self.root}/expired")

    def _outdated(self, keep_last: int, first: int) -> tuple[list[Snapshot], set[str]]:
        """Return outdated snapshots from version `first` onward, and the directories to retain."""
        if keep_last < 1:
            raise ValueError("the latest snapshot is always kept")
        snapshots = list(
            map(self.snapshot, range(first, self._manifests.last_number() + 1))
        )
        retained_parts = {
            part for snapshot in snapshots[-keep_last:] for part in snapshot.parts
        }
        return snapshots[:-keep_last], retained_parts
