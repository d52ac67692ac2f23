"""Base class for streaming jobs, built on a checkpointed `foreachBatch` query.

Late data must be processed regardless of its delay, so no job uses a watermark. Job state is
persisted in tables, never held in memory.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeledger.scratch import interim_scope


class StreamJob(ABC):
    """Maintains a result under `root`. Restarting with the same root resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming `stream_df`, passing `trigger` to `DataStreamWriter.trigger`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with interim_scope(self.spark):
                self.apply(batch_df, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and publish the result. Must be idempotent on replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
