"""Per-key transformations, written once and run with one of two strategies depending on skew.

Rows of non-skewed keys are shuffled by key once; subsequent windows and aggregates need no further
shuffle. Rows of a hot key are never gathered in a single task. Their totals use partial
aggregation, and ordered window functions run over range partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from placeledger.operators.skew import HotKeys
from placeledger.scratch import materialize

_RANGE = "_range"


@dataclass(frozen=True)
class KeyGroups(ABC):
    """Skew-aware replacements for window functions partitioned by key."""

    keys: tuple[str, ...]

    @abstractmethod
    def numbered(self, df: DataFrame) -> DataFrame:
        """Add `row`, an arbitrary unique id that distinguishes even exact duplicates."""

    @abstractmethod
    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the per-key `aggregates` to each row. Each aggregate must have a bounded size."""

    @abstractmethod
    def with_neighbours(
        self, df: DataFrame, order_by: Sequence[str], carried: Sequence[str] = ()
    ) -> DataFrame:
        """Add each row's `position` within its key, and the `previous` and `following` row.

        `order_by` sorts ascending with nulls first and must be unique within a key. The neighbours
        are structs of the `order_by` and `carried` columns, null at either end. The result may be
        filtered and passed in again with the same `order_by`.
        """


def apply_per_key(
    df: DataFrame, hot: HotKeys, transform: Callable[[DataFrame, KeyGroups], DataFrame]
) -> DataFrame:
    """Apply `transform`, which must process each value of `hot.keys` independently."""
    return hot.route(
        df,
        ordinary=lambda regular_df: transform(
            regular_df.repartition(*hot.keys), _ColocatedGroups(hot.keys)
        ),
        crowded=lambda skewed_df: transform(skewed_df, _SkewedGroups(hot.keys)).drop(
            _RANGE
        ),
    )


class _ColocatedGroups(KeyGroups):
    """Strategy for keys whose rows are colocated in one partition."""

    def numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("row", monotonically_increasing_id())

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def with_neighbours(
        self, df: DataFrame, order_by: Sequence[str], carried: Sequence[str] = ()
    ) -> DataFrame:
        return _scan(df, self.keys, order_by, struct(*order_by, *carried))


class _SkewedGroups(KeyGroups):
    """Strategy for hot keys, of which there are at most four per shuffle partition."""

    def numbered(self, df: DataFrame) -> DataFrame:
        # Materialize so that the ids stay stable across downstream steps and task retries.
        return materialize(df.withColumn("row", monotonically_increasing_id()))

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        keyed = df.withColumn("_key", struct(*self.keys))
        totals = keyed.groupBy("_key").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        # One row per hot key, so the broadcast does not grow with the data.
        return keyed.join(broadcast(totals), "_key").drop("_key")

    def with_neighbours(
        self, df: DataFrame, order_by: Sequence[str], carried: Sequence[str] = ()
    ) -> DataFrame:
        """Scan range partitions in parallel, then combine them using one summary row per range."""
        if _RANGE not in df.columns:
            range_id = struct(*self.keys, spark_partition_id().alias("number"))
            partitioned = df.repartitionByRange(*self.keys, *order_by).withColumn(
                _RANGE, range_id
            )
            df = materialize(partitioned)
        row_struct = struct(*order_by, *carried)
        range_window = Window.partitionBy(*self.keys).orderBy(_RANGE)
        boundaries = df.groupBy(*self.keys, _RANGE).agg(
            (F.sum(count("*")).over(range_window) - count("*")).alias("_rows_before"),
            lag(F.max(row_struct)).over(range_window).alias("_before"),
            lead(F.min(row_struct)).over(range_window).alias("_after"),
        )
        adjusted_columns = {
            "position": col("position") + col("_rows_before"),
            "previous": coalesce("previous", "_before"),
            "following": coalesce("following", "_after"),
        }
        return (
            _scan(df, [_RANGE], order_by, row_struct)
            .join(boundaries.drop(*self.keys), _RANGE)
            .withColumns(adjusted_columns)
            .drop("_rows_before", "_before", "_after")
        )


def _scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(row_struct).over(window),
            "following": lead(row_struct).over(window),
        }
    )
