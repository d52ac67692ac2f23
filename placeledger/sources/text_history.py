"""History stored as delimited text, in immutable generations that are never moved.

    <path>                               an optional file or part-file directory from another job
    <path>/_generations/data/<id>        the part files of a later or abandoned generation
    <path>/_generations/published/<n>    the manifest committing a data directory as generation n

If `<path>` is a plain file, generations are stored in `<path>.generations` instead. Each one is
fully written before its manifest is published, so a complete history is always available and
readers keep seeing the generation they started reading.
"""

import json
from collections.abc import Iterator
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from placeledger.errors import InputError, VerificationError
from placeledger.model import HISTORY_COLUMNS
from placeledger.operators.audit import count_rows_per_table
from placeledger.scratch import materialize_and_measure
from placeledger.sources.delimited import (
    delimited_reader,
    delimited_writer,
    header_line,
    read_delimited,
    write_delimited,
)
from placeledger.sources.manifests import ManifestLog
from placeledger.sources.storage import Storage
from placeledger.sources.stores import Revision, Run, StagedOutput
from placeledger.sources.tables import TEXT_HISTORY_SCHEMA, empty_table

_NO_REASON = "none"
_IMPORT = Run(date.min, origin="import")


class TextHistory:
    """Delimited history store at `path`. All columns are strings and are never cast."""

    def __init__(self, spark: SparkSession, path: str, *, single_file: bool = False):
        self.spark = spark
        self.location = path.rstrip("/")
        self._single_file = single_file
        self._storage = Storage(spark, path)
        is_file = self._storage.is_file(self.location)
        self._generations = self.location + (
            ".generations" if is_file else "/_generations"
        )
        self._manifests = ManifestLog(self._storage, f"{self._generations}/published")

    def exists(self) -> bool:
        """Return whether a complete history exists."""
        return any(self._published(self._manifests.last_number()))

    def current_path(self) -> str:
        """Return the file or directory path of the latest complete history, for external tools."""
        for _, path in self._published(self._manifests.last_number()):
            return path
        raise InputError(f"missing file {self.location}")

    def read(self) -> DataFrame:
        """Read the latest complete history."""
        return self._read(self.current_path())

    def load(self, df: DataFrame) -> None:
        """Publish `df` unchanged as the full history, independent of the stored one.

        The output is read back first to verify its row count. The format has one row per line, so
        a line break in a value fails verification.
        """
        path = self._write(df)
        n_expected, n_actual = count_rows_per_table(df, self._read(path))
        if n_actual != n_expected:
            raise VerificationError(
                f"{path} reads back as {n_actual} rows instead of {n_expected}"
            )
        self._publish(self._manifests.last_number() + 1, path, _IMPORT)

    def begin(self, run: Run) -> Revision:
        """Start a revision from the base generation for `run`, parsed and counted in one pass."""
        last_version = self._manifests.last_number()
        base_path = run.choose_base(self._published(last_version))

        def stage(df: DataFrame) -> StagedOutput:
            path, excluded_df = self._write_apart(df)
            staged_df = self._read(path)
            return StagedOutput(
                staged_df,
                excluded_df,
                lambda: self._publish(last_version + 1, path, run),
            )

        if base_path is None:
            return Revision(empty_table(self.spark, TEXT_HISTORY_SCHEMA), True, stage)
        stored_df, (n_stored,) = materialize_and_measure(
            self._read(base_path), count("*")
        )
        return Revision(stored_df, False, stage, n_stored=n_stored)

    def _published(self, last_version: int) -> Iterator[tuple[Run, str]]:
        """Yield the run and path of every complete history, newest first."""
        for version in range(last_version, 0, -1):
            manifest = json.loads(self._manifests.read(version))
            yield Run.from_notes(manifest), f"{self._generations}/{manifest['folder']}"
        if self._storage.holds_data(self.location):
            yield _IMPORT, self.location

    def _publish(self, version: int, path: str, run: Run) -> None:
        manifest = {
            "folder": path.removeprefix(f"{self._generations}/"),
            **run.to_notes(),
        }
        self._manifests.publish(version, json.dumps(manifest, indent=2))

    def _read(self, path: str) -> DataFrame:
        return read_delimited(self.spark, path, HISTORY_COLUMNS, keep_others=True)

    def _new_folder(self) -> str:
        return f"{self._generations}/data/{uuid4().hex}"

    def _write(self, df: DataFrame) -> str:
        path = self._new_folder()
        write_delimited(df, path, single_file=self._single_file)
        return path

    def _write_apart(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Write `df` partitioned by `reason`; return the null-reason path and the excluded rows."""
        spark = self.spark
        root = self._new_folder()
        columns = df.drop("reason").columns
        delimited_writer(df.fillna({"reason": _NO_REASON})).partitionBy("REASON").save(
            root
        )
        path = f"{root}/REASON={_NO_REASON}"
        if not self._storage.exists(path):
            self._storage.write_text(f"{path}/part-00000.csv", header_line(columns))
        self._storage.write_text(f"{path}/_SUCCESS", "")
        if self._single_file:
            path = self._write(self._read(path))
        written_df = (
            delimited_reader(spark, [*columns, "REASON"])
            .csv(root)
            .toDF(*columns, "reason")
        )
        return path, written_df.where(written_df["reason"] != _NO_REASON)
