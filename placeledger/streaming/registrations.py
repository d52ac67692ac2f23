"""Running registration totals, using a point-in-time join to the history on the event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, zeroifnull

from placeledger.functions.dates import SECONDS_PER_DAY
from placeledger.operators.facts import daily_totals, monthly_parent_totals
from placeledger.operators.timeline import build_timeline
from placeledger.scratch import materialize
from placeledger.streaming.base import StreamJob
from placeledger.streaming.tables import LogTable, UpsertTable

_GROUP_KEYS = ("month_start", "par_osm_id")


class MonthlyParentTotals(StreamJob):
    """Aggregate registrations and persons by month and parent, counting each registration once.

    A redelivered row keeps its original `received_at`, so each batch is deduplicated only against
    logged registrations within the batch's arrival time range. This is exact however late a
    duplicate arrives, and avoids state that grows with every registration ever seen.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        super().__init__(spark, root)
        self.log = LogTable(spark, f"{self.root}/log")
        self.table = UpsertTable(spark, f"{self.root}/totals", _sum_totals)
        self._parents = materialize(
            build_timeline(history).drop("name", "level", "version_from")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_seconds = zeroifnull(unix_seconds("received_at")).alias("arrival")
        return stream.select(
            "registration_id", "osm_id", "event_date", "persons", arrival_seconds
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.log.has_taken(batch_id):
            self._log_first_arrivals(batch, batch_id)
        snapshot = self.log.require_latest()
        new_rows = self.log.read_parts(snapshot.own_parts, snapshot.schema)
        matched_parents = self._parents.join(
            new_rows.select("osm_id").distinct(), "osm_id", "semi"
        )
        self.table.upsert(
            monthly_parent_totals(daily_totals(new_rows), matched_parents), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _log_first_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append it to the log section for its latest arrival day."""
        arrival_bounds = (zeroifnull(F.min("arrival")), zeroifnull(F.max("arrival")))
        min_arrival, max_arrival = batch.agg(*arrival_bounds).first()
        new_rows = batch.dropDuplicates(["registration_id"])
        if snapshot := self.log.latest():
            parts = snapshot.parts_in(
                lambda section: int(section) >= min_arrival // SECONDS_PER_DAY
            )
            existing_rows = self.log.read_parts(parts, snapshot.schema)
            existing_rows = existing_rows.where(
                col("arrival").between(min_arrival, max_arrival)
            )
            new_rows = new_rows.join(existing_rows, "registration_id", "anti")
        self.log.append(new_rows, batch_id, lit(str(max_arrival // SECONDS_PER_DAY)))


def _sum_totals(totals: DataFrame) -> DataFrame:
    measures = totals.drop(*_GROUP_KEYS).columns
    return totals.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
