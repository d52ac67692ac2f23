"""Resolve a history into non-overlapping validity periods.

A stored history may contain duplicates and overlaps. An id's *state* on a date is its latest
version valid on that date. Its *timeline* lists those states as periods, so it has at most one
row per id and calendar day regardless of the input row count. That bound makes it safe to sort,
window and join a timeline by id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    element_at,
    greatest,
    inline,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    reverse,
    row_number,
    struct,
    when,
)

from placeledger.functions.dates import day_literal, is_open
from placeledger.model import HISTORY_COLUMNS, OPEN_END_DATE
from placeledger.operators.history import VERSION_ORDER, latest_versions, valid_versions
from placeledger.operators.skew import HotKeys, skew_join


def build_timeline(history: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build each id's timeline, with `version_from` set to the effective version's start date.

    A version takes precedence from its start until the next version starts. If it ends sooner, the
    remainder falls back to earlier overlapping versions. Hot ids are first deduplicated to the
    latest version per start date, so window and array sizes are bounded by the number of days.
    The result is partitioned by id. Additional columns are kept only if listed in `extra`.
    """
    rows = valid_versions(history).select(*HISTORY_COLUMNS, *extra)
    rows = HotKeys.find(rows, ["osm_id"]).route(
        rows, crowded=lambda df: latest_versions(df, "valid_from")
    )
    window = Window.partitionBy("osm_id").orderBy(*VERSION_ORDER, *extra)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    version = struct(*VERSION_ORDER, *extra)
    segment_end = col("turn_end")
    day_before_next = date_sub(lead("valid_from").over(window), 1)
    overlapped = collect_list(when(col("valid_to") > segment_end, version)).over(
        preceding_window
    )

    def make_period(source: Column, start: Column) -> Column:
        return struct(
            *[
                source[column].alias(column)
                for column in ("par_osm_id", "name", "level", *extra)
            ],
            start.alias("valid_from"),
            least(source["valid_to"], segment_end).alias("valid_to"),
            source["valid_from"].alias("version_from"),
        )

    def fill_gap(acc: Column, older: Column) -> Column:
        filled_until = element_at(acc, -1)["valid_to"]
        can_extend = filled_until < least(older["valid_to"], segment_end)
        extended = concat(acc, array(make_period(older, date_add(filled_until, 1))))
        return when(can_extend, extended).otherwise(acc)

    initial = array(make_period(version, col("valid_from")))
    skip_fill = (col("valid_to") >= segment_end) | (array_size("covered_up") == 0)
    periods = when(skip_fill, initial).otherwise(
        aggregate(reverse("covered_up"), initial, fill_gap)
    )
    return (
        rows.withColumn("turn_end", coalesce(day_before_next, lit(OPEN_END_DATE)))
        .where(col("valid_from") <= segment_end)
        .withColumn("covered_up", overlapped)
        .select("osm_id", periods.alias("periods"))
        .select("osm_id", inline_outer("periods"))
    )


def merge_periods(
    periods: DataFrame,
    compare_columns: Sequence[str],
    keys: Sequence[str] = ("osm_id",),
    max_gap: int = 0,
) -> DataFrame:
    """Merge a key's consecutive periods with equal `compare_columns`, up to `max_gap` days apart.

    A key's periods must not overlap. Other columns keep the value from the first period.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*compare_columns)
    is_within_gap = datediff("valid_from", "previous_end") <= max_gap + 1
    is_continuation = is_within_gap & (col("previous_values") == values)
    return (
        periods.select(
            "*",
            lag("valid_to").over(window).alias("previous_end"),
            lag(values).over(window).alias("previous_values"),
            F.max("valid_to").over(full_window).alias("last_end"),
        )
        .where(~coalesce(is_continuation, lit(False)))
        .withColumn("valid_to", coalesce(lead("previous_end").over(window), "last_end"))
        .select(*periods.columns)
    )


def collapse_unchanged_periods(timeline: DataFrame, *columns: str) -> DataFrame:
    """Collapse a timeline into the longest periods in which `columns` do not change."""
    return merge_periods(
        timeline.select("osm_id", *columns, "valid_from", "valid_to"), columns
    )


def pad_periods(timeline: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Pack the value columns into `struct_name` and fill each key's gaps with null periods."""
    values = struct(*timeline.drop(key, "valid_from", "valid_to").columns)
    window = Window.partitionBy(key).orderBy("valid_from")
    gap_end = coalesce(date_sub("next_start", 1), lit(OPEN_END_DATE))

    def make_period(start: Column, end: Column, value: Column) -> Column:
        return struct(
            start.alias("valid_from"), end.alias("valid_to"), value.alias(struct_name)
        )

    gap_before = make_period(
        day_literal(date.min), date_sub("valid_from", 1), lit(None)
    )
    current = make_period(col("valid_from"), col("valid_to"), values)
    gap_after = make_period(date_add("valid_to", 1), gap_end, lit(None))
    periods = array(
        when(col("is_first"), gap_before), current, when(~is_open(), gap_after)
    )
    return (
        timeline.select(
            "*",
            (row_number().over(window) == 1).alias("is_first"),
            lead("valid_from").over(window).alias("next_start"),
        )
        .select(key, inline(periods))
        .where(col("valid_from") <= col("valid_to"))
    )


def join_periods(rows: DataFrame, lookup: DataFrame, hot: HotKeys) -> DataFrame:
    """Left join on `hot.keys` and overlapping periods, clipping each period to the overlap.

    If `lookup` comes from `pad_periods`, each row's output periods cover exactly its input period.
    """
    right = lookup.withColumnsRenamed(
        {"valid_from": "other_from", "valid_to": "other_to"}
    )
    overlap_start = greatest("valid_from", "other_from")
    overlap_end = least("valid_to", "other_to")
    return (
        skew_join(rows, right, hot.keys, where=overlap_start <= overlap_end, hot=hot)
        .withColumns({"valid_from": overlap_start, "valid_to": overlap_end})
        .drop("other_from", "other_to")
    )
