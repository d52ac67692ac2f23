"""Build histories, counts and edit bursts from a change feed. Ids not in the feed are unchanged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from placeledger.functions.dates import MICROS_PER_SECOND, utc_day, utc_week_start
from placeledger.functions.labels import first_matching_label
from placeledger.model import OPEN_END_DATE, TRACKED_COLUMNS, UNIT_COLUMNS
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.scd2 import append_versions
from placeledger.operators.skew import HotKeys, skew_join

UPSERT = "upsert"
DELETE = "delete"

_STATE_COLUMNS = ("is_absent", *TRACKED_COLUMNS)


def invalid_edit_reason() -> Column:
    """Return the reason a feed row is invalid, or null if it is a valid change."""
    return first_matching_label(
        {
            "null_id": isnull("osm_id"),
            "null_time": isnull("changed_at"),
            "unknown_op": isnull("op") | ~col("op").isin(UPSERT, DELETE),
        }
    )


def invalid_edits(feed: DataFrame) -> DataFrame:
    """Return the invalid feed rows with their `reason`."""
    return feed.withColumn("reason", invalid_edit_reason()).where(isnotnull("reason"))


def valid_changes(feed: DataFrame) -> DataFrame:
    """Return the upserts and deletes that have an id and a timestamp, without deduplicating."""
    has_id_and_timestamp = isnotnull("osm_id") & isnotnull("changed_at")
    return feed.where(has_id_and_timestamp & col("op").isin(UPSERT, DELETE))


def latest_changes(changes: DataFrame, *group_by: Column) -> DataFrame:
    """Return the state after the latest valid change per id and optional `group_by` columns.

    Changes are ordered by `changed_at`, with ties broken by the greatest `change_id`, so no separate
    deduplication is needed. After a delete, `is_absent` is true and the attributes are null.
    """
    is_absent = col("op") == DELETE
    attributes = [
        when(~is_absent, col(c)).alias(c) for c in (*TRACKED_COLUMNS, "level")
    ]
    change = struct(
        "changed_at", "change_id", is_absent.alias("is_absent"), *attributes
    )
    latest = changes.groupBy("osm_id", *group_by).agg(F.max(change).alias("last"))
    return latest.select(*latest.columns[:-1], "last.*")


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the latest change per id and UTC day into a typed history, in date order."""
    window = Window.partitionBy("osm_id").orderBy("valid_from")
    state = struct(*_STATE_COLUMNS)
    next_start = lead("valid_from").over(window)
    end_date = when(lead("is_absent").over(window), next_start).otherwise(
        coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))
    )

    def to_periods(df: DataFrame, _: KeyGroups) -> DataFrame:
        return (
            latest_changes(df, utc_day("changed_at").alias("valid_from"))
            .withColumn("previous", lag(state).over(window))
            .where(~col("previous").eqNullSafe(state))
            .select(
                *UNIT_COLUMNS,
                "valid_from",
                end_date.alias("valid_to"),
                "is_absent",
                isnull("previous").alias("is_first"),
            )
        )

    changes = valid_changes(feed)
    periods = apply_per_key(changes, HotKeys.find(changes, ["osm_id"]), to_periods)
    return append_versions(history, periods, unmentioned_until=OPEN_END_DATE)


def timed_versions(feed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Build each id's versions as half-open timestamp intervals [`valid_from`, `valid_until`).

    An upsert that changes neither name nor parent does not start a new version. Versions in
    `earlier` must start before any change in `feed` and are carried forward.
    """
    changes = valid_changes(feed).select(*UNIT_COLUMNS, "op", "changed_at", "change_id")
    if earlier is not None:
        changed_at = col("valid_from").alias("changed_at")
        upserts = earlier.select(*UNIT_COLUMNS, lit(UPSERT).alias("op"), changed_at)
        changes = changes.unionByName(upserts, allowMissingColumns=True)
    has_changed = struct(
        *[f"previous.{column}" for column in _STATE_COLUMNS]
    ) != struct(*_STATE_COLUMNS)

    def find_transitions(df: DataFrame, groups: KeyGroups) -> DataFrame:
        states = latest_changes(df, col("changed_at").alias("valid_from"))
        states = states.drop("changed_at", "change_id")
        transitions = groups.with_neighbours(
            states, ["valid_from"], _STATE_COLUMNS
        ).where(has_changed)
        return groups.with_neighbours(transitions, ["valid_from"])

    return (
        apply_per_key(changes, HotKeys.find(changes, ["osm_id"]), find_transitions)
        .where(~col("is_absent"))
        .select(
            *UNIT_COLUMNS,
            "valid_from",
            col("following.valid_from").alias("valid_until"),
        )
    )


def daily_counts(
    feed: DataFrame, late_after_seconds: int = 3600, processed: DataFrame | None = None
) -> DataFrame:
    """Count changes, distinct ids and late-arriving changes per UTC day and operation.

    If `processed` is given, return only the increments that `feed` adds to those rows' counts.
    """
    edits = feed.withColumn("is_new", lit(True))
    is_new = col("is_new")
    if processed is not None:
        edits = edits.unionByName(processed.withColumn("is_new", lit(False)))
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    is_late = (delay_micros > late_after_seconds * MICROS_PER_SECOND).alias("is_late")
    return (
        valid_changes(edits)
        .groupBy(
            "change_id",
            "osm_id",
            "op",
            utc_day("changed_at").alias("change_date"),
            is_late,
        )
        .agg(bool_and(is_new).alias("is_new"))
        .groupBy("change_date", "op", "osm_id")
        .agg(
            count_if(is_new).alias("n_changes"),
            bool_and(is_new).cast("int").alias("n_units"),
            count_if(is_new & col("is_late")).alias("n_late"),
        )
        .where("n_changes > 0")
        .groupBy("change_date", "op")
        .agg(*[F.sum(name).alias(name) for name in ("n_changes", "n_units", "n_late")])
    )


def burst_shares(
    feed: DataFrame, max_pause_seconds: int = 1800, earlier: DataFrame | None = None
) -> DataFrame:
    """Count changes and deletes per burst, editor and week, with each burst's bounds and size.

    A burst is a session of changes to one id with no gap longer than `max_pause_seconds`. Shares in
    `earlier` must come from weeks before any change in `feed`; their bursts can be extended.

    Hot keys are split into time buckets as wide as the maximum gap. Rows starting in the same bucket
    belong to one burst, so only one row per bucket is sorted, however often the id is edited.
    """
    max_gap_micros = max_pause_seconds * MICROS_PER_SECOND
    intervals = valid_changes(feed).select(
        "change_id",
        "osm_id",
        "editor_id",
        utc_week_start("changed_at").alias("week"),
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        lit(1).alias("n_changes"),
        (col("op") == DELETE).cast("int").alias("n_deletes"),
    )
    if earlier is not None:
        intervals = intervals.unionByName(
            earlier.drop("burst_size"), allowMissingColumns=True
        )
    n_changes, n_deletes = (
        F.sum(column).alias(column) for column in ("n_changes", "n_deletes")
    )

    def aggregate_shares(sessionized: DataFrame) -> DataFrame:
        burst = [
            col(f"burst.{c}").alias(c) for c in ("first_at", "last_at", "burst_size")
        ]
        return sessionized.groupBy("osm_id", *burst, "editor_id", "week").agg(
            n_changes, n_deletes
        )

    def sessionize_rows(df: DataFrame) -> DataFrame:
        return aggregate_shares(
            _with_burst(df.repartition("osm_id").distinct(), max_gap_micros)
        )

    def sessionize_buckets(df: DataFrame) -> DataFrame:
        start_micros = unix_micros("first_at")
        df = df.withColumn(
            "cell", start_micros - pmod(start_micros, lit(max_gap_micros))
        )
        hot = HotKeys.find(df, ["osm_id", "cell"])
        df = df.distinct()
        buckets = df.groupBy(*hot.keys).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            n_changes,
        )
        bursts = _with_burst(buckets, max_gap_micros).select(*hot.keys, "burst")
        return aggregate_shares(skew_join(df, bursts, hot.keys, "inner", hot=hot))

    return HotKeys.find(intervals, ["osm_id"]).route(
        intervals, ordinary=sessionize_rows, crowded=sessionize_buckets
    )


def summarize_bursts(shares: DataFrame, min_changes: int = 3) -> DataFrame:
    """Aggregate `burst_shares` to one row per burst with at least `min_changes` changes."""
    return (
        shares.where(col("burst_size") >= min_changes)
        .groupBy("osm_id", "first_at", "last_at")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_deletes").alias("n_deletes"),
            count_distinct("editor_id").alias("n_editors"),
        )
    )


def _with_burst(intervals: DataFrame, max_gap_micros: int) -> DataFrame:
    """Add a `burst` struct for the session containing each [`first_at`, `last_at`] interval."""
    unit_window = Window.partitionBy("osm_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = (
        unix_micros("first_at") - unix_micros(prev_max_end) <= max_gap_micros
    )
    burst_window = Window.partitionBy("osm_id", "opened_at")
    burst = struct(
        col("opened_at").alias("first_at"),
        F.max("last_at").over(burst_window).alias("last_at"),
        F.sum("n_changes").over(burst_window).alias("burst_size"),
    )
    return (
        intervals.withColumn(
            "opens_at", when(~is_same_burst.eqNullSafe(True), col("first_at"))
        )
        .withColumn("opened_at", F.max("opens_at").over(unit_window))
        .withColumn("burst", burst)
    )
