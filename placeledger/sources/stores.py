"""The history store interface and run metadata used by refresh jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date
from typing import Any, Protocol, TypeVar

from pyspark.sql import DataFrame

from placeledger.errors import RunOrderError

# A rerun may only replace states with this origin, since they add just one day's merge.
REFRESH = "refresh"

State = TypeVar("State")


@dataclass(frozen=True)
class Run:
    """Job metadata that a store records with each published state.

    Attributes:
        run_date: Latest date included in the state.
        origin: Job type.
        levels: Levels covered by a partial refresh, or None for all levels.
        end_offsets: Offsets, in days before `run_date`, of the end dates of versions it closes.
        custom_rules: Whether the merge rules were customized beyond their tracked columns.
    """

    run_date: date
    origin: str = REFRESH
    levels: Sequence[int] | None = None
    end_offsets: Sequence[int] = (0, 1)
    custom_rules: bool = False

    def to_notes(self) -> dict[str, Any]:
        """Convert the run to a JSON-serializable dict."""
        return asdict(self) | {"run_date": self.run_date.isoformat()}

    @classmethod
    def from_notes(cls, notes: Mapping[str, Any]) -> "Run":
        """Build a run from the output of `to_notes`, ignoring unknown keys."""
        kwargs = {
            field.name: notes[field.name]
            for field in fields(cls)
            if field.name in notes
        }
        return cls(**kwargs | {"run_date": date.fromisoformat(notes["run_date"])})

    def choose_base(self, published: Iterable[tuple["Run", State]]) -> State | None:
        """Select the base state from `published` (newest first), or None for an initial load.

        This run replaces the latest runs of the same date as long as it covers their levels, and
        builds on runs with disjoint levels. Raises `RunOrderError` if it would partially replace a
        run or undo any other work.
        """
        base = None
        for prior_run, state in published:
            if prior_run.run_date < self.run_date:
                return base or state
            if prior_run.run_date > self.run_date or prior_run.origin != REFRESH:
                raise RunOrderError(
                    f"a run for {self.run_date} would undo the {prior_run.origin} of "
                    f"{prior_run.run_date}; roll the history back first"
                )
            if base is None and self._covers(prior_run):
                continue
            if None in (self.levels, prior_run.levels) or set(self.levels) & set(
                prior_run.levels
            ):
                raise RunOrderError(
                    f"levels {list(self.levels)} cannot be redone alone on {self.run_date}; "
                    "run them together with all the other levels of that day"
                )
            base = base or state
        return base

    def _covers(self, other: "Run") -> bool:
        if None in (self.levels, other.levels):
            return self.levels is None
        return set(self.levels) >= set(other.levels)


@dataclass(frozen=True)
class StagedOutput:
    """A run's output, written but not yet visible to readers.

    Attributes:
        rows: History rows, read back from storage.
        left_out: Excluded rows with their `reason`, read back from storage.
        publish: Commits `rows`, or raises `ConcurrentRunError`.
    """

    rows: DataFrame
    left_out: DataFrame
    publish: Callable[[], object]


@dataclass(frozen=True)
class Revision:
    """A run's base state and the callback that stages its output.

    Attributes:
        stored: Existing rows that the run replaces; empty on an initial load.
        is_first_load: Whether no history exists yet, as opposed to an empty one.
        stage: Writes the replacement for `stored` in one pass. Rows with a non-null `reason` are
            written separately and excluded from the history.
        n_carried: Number of closed rows omitted from `stored` because the store carries them
            forward without reading them.
        n_stored: Row count of `stored`, if the store computed it while reading.
    """

    stored: DataFrame
    is_first_load: bool
    stage: Callable[[DataFrame], StagedOutput]
    n_carried: int = 0
    n_stored: int | None = None


class HistoryStore(Protocol):
    """A history store with atomic updates. `location` identifies it in messages."""

    location: str

    def exists(self) -> bool:
        """Return whether a history, even an empty one, has been published."""

    def read(self) -> DataFrame:
        """Read the latest published history."""

    def begin(self, run: Run) -> Revision:
        """Start a refresh from the state selected by `Run.choose_base`."""
