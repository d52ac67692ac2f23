"""Exceptions that abort a job. All of them leave the published history intact."""


class LedgerError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class InputError(LedgerError):
    """A required file, column, table or setting is missing."""


class AmbiguousHistoryError(LedgerError):
    """A work directory has more than one history, or the run would create a second one."""


class ExpiredSnapshotError(LedgerError):
    """The snapshot is outside the retention window."""


class DuplicateKeyError(LedgerError):
    """A delivery contains duplicate ids in strict mode."""


class DeliveryRefusedError(LedgerError):
    """A delivery was rejected because too many open ids are missing from it."""


class RunOrderError(LedgerError):
    """The run would discard changes published after its required base state."""


class ConcurrentRunError(LedgerError):
    """A concurrent run published first, so this run's result is based on stale state."""


class VerificationError(LedgerError):
    """The written rows do not reconcile with the job's computed result."""
