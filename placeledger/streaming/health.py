"""Streaming feed health metrics: row counts, invalid row counts and ingestion latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds, unix_seconds

from placeledger.functions.dates import SECONDS_PER_HOUR
from placeledger.operators.feed import invalid_edit_reason
from placeledger.streaming.base import StreamJob
from placeledger.streaming.tables import UpsertTable


class FeedHealth(StreamJob):
    """Track the row count, invalid row count and maximum delay per hour of first arrival.

    A redelivered row counts toward the hour of its first arrival, however late it is. Each batch
    is aggregated separately and merged into the stored metrics, so no state needs to be evicted.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{self.root}/hours", _aggregate_by_hour)

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_seconds = unix_seconds("received_at")
        return stream.select(
            timestamp_seconds(
                arrival_seconds - pmod(arrival_seconds, SECONDS_PER_HOUR)
            ).alias("hour"),
            lit(1).alias("n_rows"),
            invalid_edit_reason().isNotNull().cast("int").alias("n_faulty"),
            (arrival_seconds - unix_seconds("changed_at")).alias("max_delay_seconds"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(_aggregate_by_hour(batch), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    aggregations = {"n_rows": F.sum, "n_faulty": F.sum, "max_delay_seconds": F.max}
    return rows.groupBy("hour").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
