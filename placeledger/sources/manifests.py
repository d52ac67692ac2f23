"""Append-only log of manifest files in which exactly one writer commits each version.

    <folder>/<version>/manifest.json

A manifest is committed by renaming its staging folder to the next version number. This requires a
file system with atomic folder renames, such as HDFS or a POSIX mount; on a plain object store, run
one writer at a time. Published manifests are never moved or modified.
"""

from uuid import uuid4

from placeledger.errors import ConcurrentRunError
from placeledger.sources.storage import Storage


class ManifestLog:
    """Log of the manifests in `folder`, with consecutive versions starting at 1."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest version, or 0 if there is none. Only the first call lists all versions."""
        version = self._last_seen or self._storage.highest_number(self._folder)
        while self._storage.exists(self._slot(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def read(self, version: int) -> str:
        """Return the contents of a published manifest."""
        return self._storage.read_text(f"{self._slot(version)}/manifest.json")

    def publish(self, version: int, manifest: str) -> None:
        """Commit `manifest`, which must be unique to this writer, as `version`; raise on conflict."""
        staging_path = f"{self._folder}/_claim-{uuid4().hex}"
        if not self._storage.exists(self._slot(version)):
            self._storage.write_text(f"{staging_path}/manifest.json", manifest)
            # Renaming onto an existing folder either fails or nests the staging folder inside it.
            # Either way the first writer's manifest is intact, so reading it back detects a conflict.
            self._storage.try_rename(staging_path, self._slot(version))
        if self.read(version) != manifest:
            raise ConcurrentRunError(
                f"another run published {self._slot(version)} first"
            )

    def _slot(self, version: int) -> str:
        return f"{self._folder}/{version:010d}"
