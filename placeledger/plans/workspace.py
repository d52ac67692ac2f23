"""The layout of a work directory."""

from pyspark.sql import SparkSession

from placeledger.errors import AmbiguousHistoryError
from placeledger.plans.journal import Journal
from placeledger.scratch import new_scratch_path
from placeledger.sources.database import DatabaseSettings
from placeledger.sources.database_history import DatabaseHistory
from placeledger.sources.snapshot_history import SnapshotHistory
from placeledger.sources.snapshots import SnapshotTable
from placeledger.sources.stores import HistoryStore
from placeledger.sources.text_history import TextHistory

# Current and legacy file names for a history stored as delimited text.
TEXT_HISTORY_NAME = "history.csv"
LEGACY_TEXT_HISTORY_NAME = "res.csv"


class Workspace:
    """A work directory containing a history, its run journal and derived tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = SnapshotHistory(spark, self.path("history"))
        self.journal = Journal(spark, self.path("journal"))

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "work"))

    def path(self, name: str) -> str:
        """Return the path of an entry in the work directory."""
        return f"{self.root}/{name}"

    def text_history(self, *, single_file: bool = False) -> TextHistory:
        """Return the delimited text history, using the legacy path if it is the only one found."""
        default, legacy = self._text_histories(single_file)
        return legacy if legacy.exists() and not default.exists() else default

    def histories(self, *, single_file: bool = False) -> list[HistoryStore]:
        """List existing histories in this workspace and the session's configured database table."""
        stores = [self.history, *self._text_histories(single_file)]
        if settings := DatabaseSettings.from_session(self.spark):
            stores.append(self.database_history(settings))
        return [store for store in stores if store.exists()]

    def sole_history(self, *, single_file: bool = False) -> HistoryStore:
        """Return the only existing history, or the snapshot history if none exists yet."""
        existing = self.histories(single_file=single_file)
        if len(existing) > 1:
            raise AmbiguousHistoryError(
                f"name the history to continue: {_format_locations(existing)}"
            )
        return existing[0] if existing else self.history

    def require_no_other(self, store: HistoryStore) -> None:
        """Raise if `store` does not exist yet and the workspace already has another history."""
        if not store.exists() and (existing := self.histories()):
            raise AmbiguousHistoryError(
                f"{store.location} would start a second history beside {_format_locations(existing)}"
            )

    def database_history(self, settings: DatabaseSettings) -> DatabaseHistory:
        """Return a database-backed history that stores its backups in this workspace."""
        return DatabaseHistory(self.spark, settings, self.path("backups"))

    def table(self, name: str) -> SnapshotTable:
        """Return the derived table with the given name."""
        return SnapshotTable(self.spark, self.path(f"tables/{name}"))

    def _text_histories(self, single_file: bool) -> list[TextHistory]:
        paths = map(self.path, (TEXT_HISTORY_NAME, LEGACY_TEXT_HISTORY_NAME))
        return [
            TextHistory(self.spark, path, single_file=single_file) for path in paths
        ]


def _format_locations(stores: list[HistoryStore]) -> str:
    return " and ".join(store.location for store in stores)
