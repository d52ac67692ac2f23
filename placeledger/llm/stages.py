"""Run corpus stages in sequence with checkpoints, so an interrupted run loses at most one stage."""

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from placeledger.errors import InputError
from placeledger.llm.tables import read_table
from placeledger.scratch import interim_scope, new_scratch_path
from placeledger.sources.storage import Storage

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the named stages on the `documents` table in `data_dir` and return the final output.

    Each stage's output is written as Parquet to a staging path, then renamed to
    `<work_dir>/<name>`. Stages with existing output are skipped, so use a new `work_dir` after
    changing tables or settings. A `work_dir` created for a different `data_dir` is rejected.
    Intermediate tables are released after each stage. Without a `work_dir`, outputs are kept in
    the shared scratch directory until the application exits.
    """
    base_dir = work_dir.rstrip("/") if work_dir else new_scratch_path(spark, "corpus")
    storage = Storage(spark, base_dir)
    _record_or_validate_input_dir(storage, base_dir, data_dir.rstrip("/"))
    if not work_dir:
        storage.discard_at_exit(base_dir)

    docs_df = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        output_path = f"{base_dir}/{name}"
        if storage.exists(output_path):
            logger.info("%s was finished by an earlier run", name)
        else:
            staging_path = f"{base_dir}/_{name}-{uuid4().hex}"
            observation = Observation()
            with interim_scope(spark):
                df = stage(spark, docs_df, data_dir)
                df.observe(observation, count("*").alias("n_rows")).write.parquet(
                    staging_path
                )
            storage.rename(staging_path, output_path)
            logger.info(
                "%s wrote %d rows to %s", name, observation.get["n_rows"], output_path
            )
        docs_df = spark.read.parquet(output_path)
    return docs_df


def _record_or_validate_input_dir(
    storage: Storage, work_dir: str, data_dir: str
) -> None:
    marker_path = f"{work_dir}/_input"
    if not storage.exists(marker_path):
        storage.write_text(marker_path, data_dir)
    elif (recorded_dir := storage.read_text(marker_path)) != data_dir:
        raise InputError(
            f"{work_dir} holds the results for {recorded_dir}; name a new folder"
        )
