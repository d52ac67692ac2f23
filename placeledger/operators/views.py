"""Consumer views of a history: point-in-time snapshots, diffs, a change log and a dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)

from placeledger.functions.dates import covers, is_open
from placeledger.functions.labels import classify_edit, first_matching_label
from placeledger.model import (
    HISTORY_COLUMNS,
    OPEN_END_DATE,
    PERIOD_COLUMNS,
    TRACKED_COLUMNS,
)
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.history import VERSION_ORDER, latest_versions, valid_versions
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.operators.timeline import (
    join_periods,
    pad_periods,
    collapse_unchanged_periods,
    build_timeline,
)
from placeledger.scratch import materialize


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return each id's latest version that is valid on `day`."""
    return latest_versions(valid_versions(history).where(covers(day)))


def build_directory(history: DataFrame) -> DataFrame:
    """Return one row per open id, with its parent's name and its child count."""
    units = materialize(as_of(history, OPEN_END_DATE).drop("valid_to"))
    parents = units.select(
        col("osm_id").alias("par_osm_id"), col("name").alias("parent_name")
    )
    child_counts = units.groupBy(col("par_osm_id").alias("osm_id")).agg(
        count("*").alias("n_children")
    )
    with_parents = skew_join(units, parents, ["par_osm_id"])
    return with_parents.join(child_counts, "osm_id", "left").fillna({"n_children": 0})


def diff_between_dates(history: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the net changes between two dates: ids added, removed, renamed or moved."""

    def state_as_of(day: date) -> Column:
        return F.max(when(covers(day), struct(*VERSION_ORDER)))

    old, new = col("old"), col("new")
    presence_change = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}
    )
    return (
        valid_versions(history)
        .where(covers(old_date) | covers(new_date))
        .groupBy("osm_id")
        .agg(state_as_of(old_date).alias("old"), state_as_of(new_date).alias("new"))
        .select(
            "osm_id",
            coalesce(presence_change, classify_edit(old, new)).alias("change"),
            *_old_and_new_columns(),
        )
        .where(isnotnull("change"))
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one event for each date on which an id's existence, name or parent changes."""
    id_window = Window.partitionBy("osm_id").orderBy("valid_from")
    periods = build_timeline(history).select(
        "osm_id",
        *PERIOD_COLUMNS,
        struct(*TRACKED_COLUMNS).alias("state"),
        lag(struct(*TRACKED_COLUMNS)).over(id_window).alias("previous_state"),
        datediff("valid_from", lag("valid_to").over(id_window)).alias("step_back"),
        datediff(lead("valid_from").over(id_window), "valid_to").alias("step_on"),
    )

    def build_event(day: Column, label: Column, old: Column, new: Column) -> Column:
        return struct(
            day.alias("event_date"),
            label.alias("event"),
            old.alias("old"),
            new.alias("new"),
        )

    state = col("state")
    days_since_prev = col("step_back")
    prev_state = when(days_since_prev == 1, col("previous_state"))
    start_label = first_matching_label(
        {"created": days_since_prev.isNull(), "returned": days_since_prev > 1}
    )
    end_label = when(~is_open() & ~col("step_on").eqNullSafe(1), "vanished")
    events = array(
        build_event(
            col("valid_from"),
            coalesce(start_label, classify_edit(prev_state, state)),
            prev_state,
            state,
        ),
        build_event(date_add("valid_to", 1), end_label, state, lit(None)),
    )
    return (
        periods.select("osm_id", inline(events))
        .where(isnotnull("event"))
        .select("osm_id", "event_date", "event", *_old_and_new_columns())
    )


def _old_and_new_columns() -> list[Column]:
    return [
        col(f"{side}.{column}").alias(f"{side}_{column}")
        for column in TRACKED_COLUMNS
        for side in ("old", "new")
    ]


def dimension(history: DataFrame) -> DataFrame:
    """Return distinct versions with a surrogate key, version number, and previous and latest name.

    The key excludes the end date, so it stays stable when a version is closed. Versions that are
    otherwise identical are disambiguated by a row number ordered by end date.
    """
    versions = valid_versions(history).select(*HISTORY_COLUMNS)
    version = struct(*VERSION_ORDER)
    key_columns = [column for column in HISTORY_COLUMNS if column != "valid_to"]
    tiebreaker = row_number().over(Window.partitionBy(*key_columns).orderBy("valid_to"))

    def number_versions(subset: DataFrame, groups: KeyGroups) -> DataFrame:
        ordered = groups.with_neighbours(subset.distinct(), VERSION_ORDER)
        return groups.with_totals(
            ordered, latest=F.max(version), current=F.max(when(is_open(), version))
        ).withColumn("twin_no", tiebreaker)

    key_json = to_json(struct(*key_columns, "twin_no"), {"ignoreNullFields": "false"})
    return apply_per_key(
        versions, HotKeys.find(versions, ["osm_id"]), number_versions
    ).select(
        sha2(key_json, 256).alias("version_key"),
        *HISTORY_COLUMNS,
        col("position").cast("int").alias("version_no"),
        version.eqNullSafe(col("current")).alias("is_current"),
        col("previous.name").alias("previous_name"),
        col("latest.name").alias("latest_name"),
    )


def with_parent_names(history: DataFrame) -> DataFrame:
    """Add parent names, splitting periods wherever the parent is renamed, appears or disappears.

    Both sides of the join are already collapsed, so adjacent output periods always differ and do
    not need to be merged.
    """
    unit_periods = materialize(
        collapse_unchanged_periods(build_timeline(history), *TRACKED_COLUMNS)
    )
    name_periods = pad_periods(
        collapse_unchanged_periods(unit_periods, "name"), "osm_id", "parent"
    )
    parents = name_periods.withColumnRenamed("osm_id", "par_osm_id")
    return join_periods(
        unit_periods, parents, HotKeys.find(unit_periods, ["par_osm_id"])
    ).select(
        "osm_id",
        "name",
        "par_osm_id",
        isnotnull("parent").alias("parent_known"),
        col("parent.name").alias("parent_name"),
        *PERIOD_COLUMNS,
    )
