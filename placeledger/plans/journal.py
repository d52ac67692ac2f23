"""Audit records for runs: checked deliveries, quarantined rows and the run log."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from placeledger.errors import DuplicateKeyError, InputError
from placeledger.operators.units import VERDICT_KEPT
from placeledger.sources.storage import Storage

logger = logging.getLogger(__name__)

MODE_FIRST_LOAD = "first_load"
MODE_MERGE = "merge"

_LOG_SCHEMA = (
    "run_date date, mode string, published boolean, n_new bigint, n_updated bigint, "
    "n_unchanged bigint, n_closed bigint, history_rows bigint, n_quarantined bigint, "
    "open_ids bigint, delivered_ids bigint, vanished_ids bigint, logged_at timestamp"
)


@dataclass(frozen=True)
class RunReport:
    """A run log entry. For a rejected run, the counts describe what it would have done."""

    run_date: date
    mode: str
    n_new: int
    n_updated: int
    n_unchanged: int
    n_closed: int
    n_quarantined: int
    open_ids: int
    delivered_ids: int
    vanished_ids: int
    published: bool = False
    history_rows: int | None = None


@dataclass(frozen=True)
class CheckedDelivery:
    """A stored delivery after key validation, split into deduplicated and quarantined rows."""

    current: DataFrame
    quarantine: DataFrame


class Journal:
    """Append-only audit records under `root`. Every entry is a new file or directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)

    def file_delivery(
        self, checked: DataFrame, run_date: date, *, strict: bool = False
    ) -> CheckedDelivery:
        """Write the output of `check_keys` to current and quarantine partitions in one pass.

        If `strict` is set, a duplicate key raises `DuplicateKeyError`.
        """
        folder = f"{self.root}/deliveries/{_entry_name(run_date)}"
        section = when(col("verdict") == VERDICT_KEPT, "current").otherwise(
            "quarantine"
        )
        checked.withColumn("section", section).write.partitionBy("section").parquet(
            folder
        )

        def read_partition(name: str) -> DataFrame:
            paths = filter(self._storage.exists, [f"{folder}/section={name}"])
            return self.spark.read.schema(checked.schema).parquet(*paths)

        delivery = CheckedDelivery(
            read_partition("current"), read_partition("quarantine")
        )
        if strict and (
            row := delivery.quarantine.where(col("verdict") != "null_id").first()
        ):
            raise DuplicateKeyError(f"id {row.osm_id!r} is delivered more than once")
        return delivery

    def quarantine(self, source: str, df: DataFrame, run_date: date) -> None:
        """Write a run's rejected rows from `source` to quarantine."""
        df.write.parquet(f"{self.root}/quarantine/{source}/{_entry_name(run_date)}")

    def quarantined(self, source: str) -> DataFrame:
        """Read the quarantined rows for `source` across all runs."""
        folder = f"{self.root}/quarantine/{source}"
        if not self._storage.exists(folder):
            raise InputError(f"no run has quarantined rows in {folder}")
        return self.spark.read.parquet(
            folder, recursiveFileLookup=True, mergeSchema=True
        )

    def record(self, report: RunReport) -> None:
        """Append a line to the run log."""
        logger.info("%s", report)
        line = json.dumps(
            {**asdict(report), "logged_at": datetime.now(UTC)}, default=str
        )
        name = f"{_entry_name(report.run_date)}.json"
        self._storage.write_text(f"{self.root}/runs/_{name}", line + "\n")
        self._storage.rename(f"{self.root}/runs/_{name}", f"{self.root}/runs/{name}")

    def runs(self) -> DataFrame:
        """Read the run log, with one row per published or rejected run."""
        paths = list(filter(self._storage.exists, [f"{self.root}/runs"]))
        return self.spark.read.schema(_LOG_SCHEMA).json(paths)


def _entry_name(run_date: date) -> str:
    return f"{run_date}-{uuid4().hex}"
