"""History store backed by a single database table.

Overwriting a table that the same Spark plan reads loses data, because the table is emptied before
the plan runs. Each run therefore snapshots the rows it may change to shared storage: open rows,
rejected rows, and rows closed on one of the run's end dates. Older closed rows are neither read nor
written. Only ids whose rows have changed are staged, validated, and replaced in one transaction.
Validation also catches duplicates written by a task that was retried after it had committed.

The same transaction records the run in `<history>_runs` under the next run number. That number is
the primary key, so only one of two runs that started from the same state can commit. The record
also stores the run's folder, whose snapshot serves as a backup and as the base for a rerun.
"""

import json
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull

from placeledger.errors import (
    ConcurrentRunError,
    InputError,
    RunOrderError,
    VerificationError,
)
from placeledger.model import OPEN_END_DATE, OPEN_END_TEXT
from placeledger.operators.audit import table_fingerprint, find_stale_ids, with_id_key
from placeledger.operators.skew import skew_join
from placeledger.scratch import materialize, materialize_and_measure
from placeledger.sources.database import ConstraintError, Database, DatabaseSettings
from placeledger.sources.storage import Storage
from placeledger.sources.stores import Revision, Run, StagedOutput
from placeledger.sources.tables import HISTORY_SCHEMA, empty_table

_STAGING_ATTEMPTS = 3
_RUN_COLUMNS = (
    "run_no INTEGER NOT NULL PRIMARY KEY, run_date CHAR(10), base_path VARCHAR(2000)"
)
_LOOKUP_COLUMNS = ("osm_id", "valid_to")
_ALL_ROWS = "1 = 1"


@dataclass(frozen=True)
class _RunRecord:
    """A row in the runs table. `folder` is empty unless the run was a refresh."""

    number: int = 0
    run_date: date = date.min
    folder: str = ""


class DatabaseHistory:
    """The history table in `settings`. Columns may be typed or text; names are case-insensitive.

    Each refresh writes a folder under `backup_folder`. Tables created by this class are indexed on
    the id. Add that index to existing tables too, since reads are partitioned by id range.
    """

    def __init__(
        self, spark: SparkSession, settings: DatabaseSettings, backup_folder: str
    ):
        self.spark = spark
        self.location = f"table {settings.table}"
        self._backup_folder = backup_folder
        self._storage = Storage(spark, backup_folder)
        self._table = settings.table
        self._runs_table = f"{settings.table}_runs"
        self._database = Database(spark, settings)

    def exists(self) -> bool:
        """Return whether the history table exists."""
        return self._database.has_table(self._table)

    def read(self, condition: str = _ALL_ROWS) -> DataFrame:
        """Read the rows matching a SQL condition in parallel, with lowercase column names."""
        predicates = self._database.range_slices(self._table, "osm_id", condition)
        return self._database.read(self._table, predicates)

    def load(self, history_df: DataFrame) -> None:
        """Create the table and load every row of `history_df` unchanged."""
        if self.exists():
            raise InputError(f"{self._table} exists already")
        self._exchange(_RunRecord(self._last_entry().number + 1), history_df)

    def sync(self, source_df: DataFrame) -> DataFrame:
        """Sync the table with `source_df`, rewriting only the ids that differ, and verify it.

        Returns the result of `find_stale_ids`. Nothing is written if no ids are stale.
        """
        last_record = self._last_entry()
        stored_df = materialize(self.read().select(*source_df.columns))
        return self._apply(
            _RunRecord(last_record.number + 1, last_record.run_date),
            _ALL_ROWS,
            stored_df,
            source_df,
            0,
        )

    def begin(self, run: Run) -> Revision:
        """Begin a revision from the rows that `run` may change, as of its base state."""
        last_record = self._last_entry()
        run_folder = f"{self._backup_folder}/{run.run_date}-{uuid4().hex}"
        record = _RunRecord(last_record.number + 1, run.run_date, run_folder)
        base_folder = run.choose_base(self._states(run, record))
        scope, n_out_of_scope, stored_df = _ALL_ROWS, 0, None
        if self.exists():
            scope = self._changeable_rows(run)
            self.read(scope).write.parquet(f"{run_folder}/before")
            stored_df = self.spark.read.parquet(f"{run_folder}/before")
            n_out_of_scope = self._database.count(self._table, f"NOT ({scope})")

        def stage(df: DataFrame) -> StagedOutput:
            self._storage.write_text(
                f"{run_folder}/run.json", json.dumps(run.to_notes())
            )
            staged_df = materialize(df)
            accepted_df = staged_df.where(isnull("reason")).drop("reason")
            excluded_df = staged_df.where(isnotnull("reason"))
            existing_df = accepted_df.where("false") if stored_df is None else stored_df
            publish = partial(
                self._apply, record, scope, existing_df, accepted_df, n_out_of_scope
            )
            return StagedOutput(accepted_df, excluded_df, publish)

        if not self._storage.exists(f"{base_folder}/before"):
            return Revision(empty_table(self.spark, HISTORY_SCHEMA), True, stage)
        return Revision(
            self.spark.read.parquet(f"{base_folder}/before"),
            False,
            stage,
            n_out_of_scope,
        )

    def _states(self, run: Run, next_record: _RunRecord) -> Iterator[tuple[Run, str]]:
        """Yield each prior run, newest first, with the folder where the next run saved its output."""
        while True:
            record = self._entry(next_record.number - 1)
            previous_run = Run(
                record.run_date, origin="refresh" if record.folder else "rewrite"
            )
            if record.folder and record.run_date == run.run_date:
                metadata = json.loads(
                    self._storage.read_text(f"{record.folder}/run.json")
                )
                previous_run = Run.from_notes(metadata)
                if set(previous_run.end_offsets) != set(run.end_offsets):
                    raise RunOrderError(
                        f"the runs of {run.run_date} end versions on other days"
                    )
            yield previous_run, next_record.folder
            next_record = record

    def _last_entry(self) -> _RunRecord:
        if not self._database.has_table(self._runs_table):
            return _RunRecord()
        (run_number,) = self._database.first_row(
            f"SELECT MAX(run_no) FROM {self._runs_table}"
        )
        return self._entry(int(run_number or 0))

    def _entry(self, run_number: int) -> _RunRecord:
        if run_number < 1:
            return _RunRecord()
        query = f"SELECT run_date, base_path FROM {self._runs_table} WHERE run_no = {run_number}"
        run_date, run_folder = self._database.first_row(query)
        return _RunRecord(run_number, date.fromisoformat(run_date), run_folder or "")

    def _changeable_rows(self, run: Run) -> str:
        """Build a never-null SQL predicate matching every row the run may modify or produce."""
        columns = self._database.columns(self._table)
        valid_to = columns["valid_to"]
        end_dates = [run.run_date - timedelta(offset) for offset in run.end_offsets]
        if valid_to.is_text:
            date_literals = [f"'{day}'" for day in (OPEN_END_TEXT, *end_dates)]
        else:
            date_literals = [f"{{d '{day}'}}" for day in (OPEN_END_DATE, *end_dates)]
        null_checks = [
            f"{columns[name].quoted} IS NULL"
            for name in ("osm_id", "valid_from", "valid_to")
        ]
        return " OR ".join(
            [f"{valid_to.comparable} IN ({', '.join(date_literals)})", *null_checks]
        )

    def _apply(
        self,
        record: _RunRecord,
        scope: str,
        stored_df: DataFrame,
        desired_df: DataFrame,
        n_out_of_scope: int,
    ) -> DataFrame:
        """Update the rows in `scope` from `stored_df` to `desired_df`, then read back and verify."""
        if missing_columns := [
            column for column in desired_df.columns if column not in stored_df.columns
        ]:
            raise InputError(
                f"{self._table} has no column {', '.join(missing_columns)}"
            )
        stale_df, (n_stale,) = materialize_and_measure(
            find_stale_ids(stored_df, desired_df), count("*")
        )
        if n_stale or record.folder:
            replacements_df = skew_join(
                with_id_key(desired_df), stale_df.select("key"), ["key"], "semi"
            )
            self._exchange(record, replacements_df.drop("key"), stale_df, scope)
        expected = table_fingerprint(desired_df).first()
        actual = table_fingerprint(self.read(scope).select(*desired_df.columns)).first()
        if actual != expected:
            raise VerificationError(
                f"{self._table} holds {actual} instead of {expected}"
            )
        if (
            n_rows := self._database.count(self._table)
        ) != n_out_of_scope + expected.n_rows:
            raise VerificationError(
                f"{self._table} has {n_rows} rows, {n_out_of_scope} of them settled"
            )
        return stale_df

    def _exchange(
        self,
        record: _RunRecord,
        df: DataFrame,
        stale_df: DataFrame | None = None,
        scope: str = _ALL_ROWS,
    ) -> None:
        """In one transaction, delete the stale ids' rows within `scope` and insert `df`."""
        with ExitStack() as stack:
            staging_table = stack.enter_context(self._staging_table(df))
            self._create_missing_tables(df)
            columns = self._database.columns(self._table)
            deletions = (
                {} if stale_df is None else self._deletions(stale_df, scope, stack)
            )
            with self._database.transaction() as execute:
                try:
                    insert_run_sql = (
                        f"INSERT INTO {self._runs_table} VALUES ({record.number}, ?, ?)"
                    )
                    execute(insert_run_sql, record.run_date.isoformat(), record.folder)
                except ConstraintError:
                    raise ConcurrentRunError(
                        f"another run changed {self._table} first"
                    ) from None
                for statement, n_expected in deletions.items():
                    if (n_deleted := execute(statement)) != n_expected:
                        raise VerificationError(
                            f"{n_deleted} rows would go, not {n_expected}"
                        )
                column_list = ", ".join(columns[column].quoted for column in df.columns)
                execute(
                    f"INSERT INTO {self._table} ({column_list}) SELECT * FROM {staging_table}"
                )

    def _deletions(
        self, stale_df: DataFrame, scope: str, stack: ExitStack
    ) -> dict[str, int]:
        """Build the DELETE statements for the stale ids, mapped to their expected row counts."""
        row_counts = dict(
            stale_df.groupBy(isnull("key.osm_id")).sum("n_stored").collect()
        )
        id_column = self._database.columns(self._table)["osm_id"]
        delete_sql = f"DELETE FROM {self._table} WHERE ({scope})"
        deletions = {}
        if n_without_id := row_counts.get(True):
            deletions[f"{delete_sql} AND {id_column.quoted} IS NULL"] = n_without_id
        if n_with_id := row_counts.get(False):
            ids_df = (
                stale_df.where("n_stored > 0")
                .select(col("key.osm_id").alias("stale_id"))
                .dropna()
            )
            ids_table = stack.enter_context(
                self._staging_table(ids_df, indexed="stale_id")
            )
            join_condition = self._database.same_text(
                self._database.quote("stale_id"), id_column.comparable
            )
            deletions[
                f"{delete_sql} AND EXISTS (SELECT 1 FROM {ids_table} WHERE {join_condition})"
            ] = n_with_id
        return deletions

    def _create_missing_tables(self, history_df: DataFrame) -> None:
        if not self.exists():
            self._database.create(
                self._table, history_df.where("false"), _LOOKUP_COLUMNS
            )
            self._database.index(self._table, "osm_id")
        if not self._database.has_table(self._runs_table):
            with self._database.transaction() as execute:
                execute(f"CREATE TABLE {self._runs_table} ({_RUN_COLUMNS})")

    @contextmanager
    def _staging_table(
        self, df: DataFrame, indexed: str | None = None
    ) -> Iterator[str]:
        """Yield a staging table holding each row of `df` exactly once, and drop it on exit."""
        df, (n_rows,) = materialize_and_measure(df, count("*"))
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{self._table}_{uuid4().hex[:12]}"
            try:
                self._database.create(staging_table, df, [indexed] if indexed else [])
                if self._database.count(staging_table) == n_rows:
                    if indexed:
                        self._database.index(staging_table, indexed)
                    yield staging_table
                    return
            finally:
                if self._database.has_table(staging_table):
                    with self._database.transaction() as execute:
                        execute(f"DROP TABLE {staging_table}")
        raise VerificationError(
            f"the rows for {self._table} did not reach the database intact"
        )
