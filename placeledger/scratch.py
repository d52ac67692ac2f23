"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from placeledger.errors import InputError
from placeledger.session import is_local
from placeledger.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    A local session falls back to a temporary directory. A cluster must configure one explicitly,
    because a temporary directory would exist on only one node.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placeledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table, deleted at application exit, and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache, the table also enables
    downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "interim")
    rows.write.parquet(path)
    Storage(spark, path).discard_at_exit(path)
    _scoped_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and also return the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    return materialize(rows.observe(observation, *metrics)), list(
        observation.get.values()
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_context = copy_context()
    with interim_scope(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def interim_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` creates inside the block and delete them on exit.

    Otherwise, a streaming query would accumulate tables from every micro-batch while it runs.
    """
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            Storage(spark, path).discard(path)
