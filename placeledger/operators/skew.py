"""Hot key detection and salted joins for skewed data.

Key frequencies are estimated first, and only hot keys are salted. The estimate decides how a row is
routed, never whether it is processed, so a bad estimate affects performance but not correctness.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from placeledger.functions.labels import all_of
from placeledger.session import shuffle_partitions

# A key is hot if its row count exceeds this setting. If unset, the count must exceed both the
# default and the given fraction of an average shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.placeledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
_HOT_KEY_PARTITION_FRACTION = 0.25
# The sampling fraction is chosen so that a key at the threshold yields about this many rows.
_SAMPLES_PER_HOT_KEY = 100
# Using more salts than partitions evens out the load when salts of one key hash to one partition.
_SALTS_PER_PARTITION = 8
# Maximum row count for broadcasting a table with a few narrow columns.
BROADCAST_ROWS_SETTING = "spark.placeledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the `keys` columns. `ways` maps each value's hash to its number of salts.

    A key whose hash collides with a hot key is salted unnecessarily, which does not affect results.
    """

    keys: tuple[str, ...]
    ways: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one sampling job that reads only the keys. Null counts as a value.

        The job is skipped if `n_rows` is known and too small for any key to be hot.
        """
        spark = rows.sparkSession
        setting = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
        threshold = int(setting or DEFAULT_HOT_KEY_ROWS)
        if n_rows is not None and n_rows <= threshold:
            return cls(tuple(keys), {})
        sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
        n_partitions = shuffle_partitions(spark)
        # At most this many keys can each fill the allowed fraction of an average partition.
        max_hot_keys = ceil(n_partitions / _HOT_KEY_PARTITION_FRACTION)
        counts = dict(
            rows.select(*keys)
            .sample(sample_threshold / threshold, seed=0)
            .rollup(xxhash64(*keys))
            .count()
            .where(f"count > {sample_threshold}")
            .orderBy(desc("count"))
            .take(max_hot_keys + 1)
        )
        skew_threshold = (
            _HOT_KEY_PARTITION_FRACTION * counts.pop(None, 0) / n_partitions
        )
        hot_counts = {
            key: n for key, n in counts.items() if setting or n > skew_threshold
        }
        rows_per_salt = (
            max(sample_threshold, sum(hot_counts.values()) / n_partitions)
            / _SALTS_PER_PARTITION
        )
        return cls(
            tuple(keys), {key: ceil(n / rows_per_salt) for key, n in hot_counts.items()}
        )

    def __bool__(self) -> bool:
        return bool(self.ways)

    @cached_property
    def is_hot(self) -> Column:
        """Whether the row has a hot key."""
        return xxhash64(*self.keys).isin(list(self.ways)) if self else lit(False)

    def route(
        self, rows: DataFrame, *, ordinary: Transform = _identity, crowded: Transform
    ) -> DataFrame:
        """Apply `crowded` to rows with hot keys and `ordinary` to the rest, then union them."""
        if not self:
            return ordinary(rows)
        return ordinary(rows.where(~self.is_hot)).unionByName(
            crowded(rows.where(self.is_hot))
        )

    def scatter(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a deterministic hash of the row and its input partition, independent of row
        order. Exact duplicates are therefore spread too, and a retried task assigns the same salts.
        """
        salt = pmod(xxhash64(spark_partition_id(), *rows.columns), self._ways)
        return rows.withColumn(
            salt_column, when(self.is_hot, salt.cast("int")).otherwise(0)
        )

    def replicate(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        max_salt = when(self.is_hot, self._ways - 1).otherwise(0)
        return rows.withColumn(salt_column, explode(sequence(lit(0), max_salt)))

    @cached_property
    def _ways(self) -> Column:
        entries = ", ".join(f"{key}L, {n_salts}" for key, n_salts in self.ways.items())
        return expr(f"map({entries})")[xxhash64(*self.keys)]


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with few rows per key, salting hot keys to handle skew.

    `how` must be inner, left, semi or anti, and `where` is an additional join condition. Pass `hot`
    if the hot keys are already known or can be estimated from a cheaper source than `rows`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    keys = list(keys)
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if hot:
        key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
        lookup = hot.replicate(lookup.withColumns(key_casts), "_salt")
        rows = hot.scatter(rows, "_salt")
        keys.append("_salt")
    lookup_keys = {key: f"_table_{key}" for key in keys}
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(lookup.withColumnsRenamed(lookup_keys), all_of(conditions), how)
    return joined.drop("_salt", *lookup_keys.values())


def join_narrow(
    rows: DataFrame, lookup: DataFrame, n_lookup_rows: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide or skewed `rows` to a narrow `lookup` table with one row per `key`.

    A small table is broadcast to avoid shuffling `rows`. A larger one falls back to `skew_join`.
    Both strategies give the same result.
    """
    broadcast_limit = rows.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    if n_lookup_rows <= int(broadcast_limit):
        return rows.join(broadcast(lookup), key, how)
    return skew_join(rows, lookup, [key], how)
