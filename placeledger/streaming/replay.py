"""Replay an archived table through a streaming job in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from placeledger.scratch import new_scratch_path
from placeledger.sources.storage import Storage
from placeledger.streaming.base import StreamJob


def replay(
    archive: DataFrame, job: StreamJob, batches_per_start: Sequence[int] = (2, 1)
) -> DataFrame:
    """Stream `archive` through `job` in batches of similar size and return the job's result.

    Batches are ordered by `received_at`. For each entry in `batches_per_start`, the query starts
    from its checkpoint, processes that many batches, and stops.
    """
    spark = archive.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    storage = Storage(spark, scratch_dir)
    pending_batches = _write_batches(
        archive, sum(batches_per_start), f"{scratch_dir}/waiting", storage
    )
    storage.make_folder(f"{scratch_dir}/inbox")
    storage.discard_at_exit(scratch_dir)
    stream = spark.readStream.schema(archive.schema).parquet(
        f"{scratch_dir}/inbox", recursiveFileLookup=True
    )
    for n_batches in batches_per_start:
        current_batches = pending_batches[:n_batches]
        pending_batches = pending_batches[n_batches:]
        query = job.start(stream)
        try:
            for name in current_batches:
                storage.rename(
                    f"{scratch_dir}/waiting/{name}", f"{scratch_dir}/inbox/{name}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()


def _write_batches(
    archive: DataFrame, n_batches: int, output_dir: str, storage: Storage
) -> list[str]:
    """Write one subdirectory per batch and return their names, earliest first."""
    arrival_micros = unix_micros("received_at")
    quantiles = [batch_index / n_batches for batch_index in range(n_batches)]
    (boundaries,) = archive.agg(percentile_approx(arrival_micros, quantiles)).first()
    if boundaries is None:
        archive.write.parquet(f"{output_dir}/empty")
        return ["empty"]
    batch_index = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    archive.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        output_dir
    )
    names = (f"batch={batch_index}" for batch_index in range(n_batches))
    return [name for name in names if storage.exists(f"{output_dir}/{name}")]
