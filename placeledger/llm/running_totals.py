"""Distributed running totals that avoid putting a whole table or group in one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from placeledger.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the inclusive cumulative sum of `value` for each `within` group.

    Rows are range-partitioned and summed in parallel, then each partition is offset by the totals
    of the preceding partitions. No task processes more than one range of a group, regardless of
    group size. `order_by` must uniquely order the rows in each group.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", struct(*within, spark_partition_id().alias("_number"))
        )
    )
    offset_window = Window.partitionBy(*[col("_range")[key] for key in within]).orderBy(
        "_range"
    )
    offsets = partitioned.groupBy("_range").agg(
        (F.sum(F.sum(value)).over(offset_window) - F.sum(value)).alias("_earlier")
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, "_range")
        .withColumn(output_col, col("_earlier") + F.sum(value).over(local_window))
        .drop("_range", "_earlier")
    )
