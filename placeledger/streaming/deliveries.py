"""Streaming history built from full deliveries whose rows may arrive late or out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trunc

from placeledger.functions.dates import day_literal
from placeledger.model import LOADED_LEVELS, OPEN_END_DATE
from placeledger.operators.series import (
    apply_deliveries,
    stack_dated_rows,
    deduplicate_dated_rows,
    reapply_deliveries,
    rebuild_history,
)
from placeledger.operators.skew import Transform, join_narrow
from placeledger.scratch import materialize_and_measure
from placeledger.sources.snapshots import section_name
from placeledger.streaming.base import StreamJob
from placeledger.streaming.tables import LogTable, PartialOverwriteTable


class DeliveryHistory(StreamJob):
    """Archives incoming rows by `extract_date` and publishes the history after every batch.

    The first rows for a new date affect all IDs, since any ID not yet received counts as absent.
    A batch with only known dates reprocesses just its own IDs, from the last unaffected delivery.
    Earlier deliveries and versions that ended in earlier years are not read.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.archive = LogTable(spark, f"{self.root}/archive")
        self.table = PartialOverwriteTable(
            spark, f"{self.root}/history", trunc("valid_to", "year")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Also archive levels that are not loaded, since they show that a date was delivered.
        dated_df = stack_dated_rows(batch_df, levels=None)
        archived = self.archive.append(
            dated_df, batch_id, col("extract_date").cast("string")
        )
        if self.table.stored.has_taken(batch_id):
            return
        dates = _get_partition_dates(archived.parts)
        latest = self.table.stored.latest()
        min_batch_date = min(_get_partition_dates(archived.own_parts), default=date.max)
        n_unaffected = sum(day < min_batch_date for day in dates)
        n_processed = latest.notes["n_dates"] if latest else None
        notes = {"n_dates": len(dates)}

        if n_processed and n_processed == n_unaffected < len(dates):
            since = _truncate_to_year(OPEN_END_DATE)
            new_dates = dates[n_unaffected:]
            merged_df = apply_deliveries(
                self.table.read(since), self._units(new_dates), new_dates
            )
            self.table.replace(merged_df, since, batch_id, notes)
        elif n_processed != len(dates):
            self.table.replace(*self._redo(dates, n_unaffected), batch_id, notes)
        elif archived.own_parts:
            ids_df = self.archive.read_parts(
                archived.own_parts, archived.schema
            ).select("osm_id")
            ids_df, (n_ids,) = materialize_and_measure(
                ids_df.dropna().distinct(), count("*")
            )
            recomputed_df, since = self._redo(
                dates,
                n_unaffected,
                lambda df: join_narrow(df, ids_df, n_ids, "osm_id", "semi"),
            )
            affected_df = ids_df.withColumn("since", day_literal(since))
            self.table.revise(recomputed_df, affected_df, since, batch_id, notes)

    def read(self) -> DataFrame:
        return self.table.read()

    def _redo(
        self,
        dates: list[date],
        n_unaffected: int,
        row_filter: Transform = lambda df: df,
    ) -> tuple[DataFrame, date]:
        """Recompute versions after the unaffected dates; return them and their minimum horizon."""
        if not n_unaffected:
            return rebuild_history(self._units(dates, row_filter), dates), date.min
        replay_dates = dates[n_unaffected - 1 :]
        since = _truncate_to_year(replay_dates[0])
        stored_df = row_filter(self.table.read(since))
        return (
            reapply_deliveries(
                stored_df, self._units(replay_dates, row_filter), replay_dates
            ),
            since,
        )

    def _units(
        self, dates: list[date], row_filter: Transform = lambda df: df
    ) -> DataFrame:
        archived = self.archive.require_latest()
        parts = archived.parts_in(lambda section: date.fromisoformat(section) in dates)
        df = self.archive.read_parts(parts, archived.schema)
        return deduplicate_dated_rows(
            row_filter(df.where(col("level").isin(*LOADED_LEVELS)))
        )


def _get_partition_dates(parts: list[str]) -> list[date]:
    return sorted({date.fromisoformat(section_name(part)) for part in parts})


def _truncate_to_year(day: date) -> date:
    return date(day.year, 1, 1)
