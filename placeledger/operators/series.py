"""Build histories and statistics from a series of dated full-snapshot deliveries.

All dates are processed in one pass instead of one merge per date. After `deduplicate_dated_rows`,
an id has at most one row per date, so windows by id are bounded by the number of dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from placeledger.functions.dates import (
    covers,
    day_literal,
    is_open,
    next_date_in,
    utc_day,
)
from placeledger.functions.labels import first_matching_label
from placeledger.model import (
    HISTORY_COLUMNS,
    LOADED_LEVELS,
    OPEN_END_DATE,
    TRACKED_COLUMNS,
    UNIT_COLUMNS,
)
from placeledger.operators.scd2 import append_versions
from placeledger.operators.skew import HotKeys
from placeledger.operators.timeline import merge_periods, build_timeline
from placeledger.operators.units import (
    deduplicate_units,
    dedup_sort_columns,
    stack_levels,
)

DATED_KEYS = ("osm_id", "extract_date")


def get_delivery_dates(series: DataFrame) -> list[date]:
    """Collect the distinct `extract_date` values in ascending order (at most one per day)."""
    return sorted(day for (day,) in series.select("extract_date").distinct().collect())


def stack_dated_rows(
    series: DataFrame,
    levels: Sequence[int] | None = LOADED_LEVELS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Stack the levels of every delivery into rows, keeping `extract_date`."""
    return stack_levels(series, levels, extra=("extract_date", *extra))


def deduplicate_dated_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of `stack_dated_rows` to one row per id and date.

    The result is partitioned by id and sorted by date, so downstream windows by id need no
    additional shuffle or sort.
    """
    extra = [
        column for column in rows.columns if column not in (*UNIT_COLUMNS, *DATED_KEYS)
    ]
    rows = rows.where(isnotnull("osm_id"))
    rows = HotKeys.find(rows, ["osm_id"]).route(
        rows, crowded=lambda df: deduplicate_units(df, DATED_KEYS)
    )
    dedup_window = Window.partitionBy("osm_id").orderBy(
        "extract_date", *dedup_sort_columns(extra)
    )
    return (
        rows.withColumn("previous_date", lag("extract_date").over(dedup_window))
        .where(~equal_null("previous_date", "extract_date"))
        .drop("previous_date")
    )


def filter_on_time_rows(series: DataFrame) -> DataFrame:
    """Keep the rows received by the end of their `extract_date` in UTC."""
    return series.where(utc_day("received_at") <= col("extract_date"))


def rebuild_history(
    units: DataFrame, dates: Sequence[date], extra: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the history from dated `units`, equivalent to an initial load and one merge per date.

    `dates` lists all delivery dates in ascending order, including empty deliveries. The `extra`
    columns are tracked in addition to name and parent.
    """
    period_end = coalesce(
        date_sub(next_date_in("extract_date", dates), 1), lit(OPEN_END_DATE)
    )
    period_columns = (
        col("extract_date").alias("valid_from"),
        period_end.alias("valid_to"),
    )
    periods = units.select(*UNIT_COLUMNS, *period_columns, *extra)
    next_start = lead("valid_from").over(
        Window.partitionBy("osm_id").orderBy("valid_from")
    )
    next_run_date = date_add("valid_to", 1)
    is_deleted = ~is_open() & ~next_start.eqNullSafe(next_run_date)
    return merge_periods(periods, (*TRACKED_COLUMNS, *extra)).withColumn(
        "valid_to", when(is_deleted, next_run_date).otherwise(col("valid_to"))
    )


def apply_deliveries(
    history: DataFrame,
    units: DataFrame,
    dates: Sequence[date],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge dated `units` into a typed history in date order. `dates` must be ascending."""
    periods = rebuild_history(units, dates, extra).withColumns(
        {"is_first": col("valid_from") == lit(dates[0]), "is_absent": lit(False)}
    )
    return append_versions(history, periods, unmentioned_until=dates[0], extra=extra)


def reapply_deliveries(
    history: DataFrame, units: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Replay deliveries to correct a history whose deliveries after `dates[0]` have changed.

    Versions valid on the first date are reopened and later versions are dropped. That date is then
    replayed with the others, so units that were deleted on it are closed again.
    """
    cutoff = lit(dates[0])
    valid_to = when(col("valid_to") >= cutoff, lit(OPEN_END_DATE)).otherwise(
        col("valid_to")
    )
    reopened = history.where(col("valid_from") <= cutoff).withColumn(
        "valid_to", valid_to
    )
    return apply_deliveries(reopened, units, dates)


def compute_corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the versions to 'remove' from and 'add' to `published` to produce `corrected`."""
    count_diff = col("balance")
    return (
        published.withColumn("weight", lit(-1))
        .unionByName(corrected.withColumn("weight", lit(1)))
        .groupBy(*HISTORY_COLUMNS)
        .agg(F.sum("weight").alias("balance"))
        .where(count_diff != 0)
        .select(
            first_matching_label({"add": count_diff > 0}, "remove").alias("action"),
            *HISTORY_COLUMNS,
        )
    )


def upsert_master(
    master: DataFrame | None, units: DataFrame, latest_date: date
) -> DataFrame:
    """Upsert previously unprocessed dated `units` into `master`, keeping one row per id.

    Each id takes the values from its latest delivery, regardless of arrival order. It is active
    if it appears in the delivery for `latest_date`.
    """
    records = units.select(
        *UNIT_COLUMNS,
        col("extract_date").alias("first_seen"),
        col("extract_date").alias("last_seen"),
        lit(1).cast("bigint").alias("n_deliveries"),
    )
    if master is not None:
        records = records.unionByName(master.drop("is_active"))
    return (
        records.groupBy("osm_id")
        .agg(
            F.max(struct("last_seen", "par_osm_id", "name", "level")).alias("last"),
            F.min("first_seen").alias("first_seen"),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select(
            "osm_id",
            "last.par_osm_id",
            "last.name",
            "last.level",
            "first_seen",
            "last.last_seen",
            "n_deliveries",
            (col("last.last_seen") == day_literal(latest_date)).alias("is_active"),
        )
    )


def compute_churn_by_region(
    series: DataFrame, region_column: str = "admin_l4d"
) -> DataFrame:
    """Count new, vanished, updated and unchanged ids per date and region.

    Each delivery is compared with the previous one. A vanished id is attributed to the region it
    was last delivered in.
    """
    dates = get_delivery_dates(series)
    window = Window.partitionBy("osm_id").orderBy("extract_date")
    extract_date = col("extract_date")
    next_date = col("next_date")
    values = struct(*TRACKED_COLUMNS)
    change_conditions = {
        "new": ~lag(next_date).over(window).eqNullSafe(extract_date),
        "unchanged": lag(values).over(window) == values,
    }
    changes = (
        deduplicate_dated_rows(stack_dated_rows(series, extra=(region_column,)))
        .withColumn("next_date", next_date_in("extract_date", dates))
        .select(
            extract_date,
            col(region_column).alias("region_id"),
            first_matching_label(change_conditions, "updated").alias("kind"),
            when(
                ~lead(extract_date).over(window).eqNullSafe(next_date), next_date
            ).alias("gone_on"),
        )
    )
    delete_event = struct(
        col("gone_on").alias("extract_date"), lit("vanished").alias("kind")
    )
    change_types = ("new", "vanished", "updated", "unchanged")
    return (
        changes.select(
            "region_id", inline(array(struct(extract_date, "kind"), delete_event))
        )
        .where(extract_date.isin(dates[1:]))
        .groupBy(extract_date, "region_id")
        .agg(
            *[count_if(col("kind") == kind).alias(f"n_{kind}") for kind in change_types]
        )
    )


def compute_drift(history: DataFrame, series: DataFrame) -> DataFrame:
    """Reconcile each delivery with `history` as of its date, counting matching and mismatched ids.

    `valid_to` is inclusive, so a unit that was closed on a delivery date counts as 'undelivered'
    on that date.
    """
    dates = array(*map(day_literal, get_delivery_dates(series))).cast("array<date>")
    values = struct(*TRACKED_COLUMNS)
    expected = (
        build_timeline(history)
        .withColumn("extract_date", explode(F.filter(dates, covers)))
        .select(*DATED_KEYS, values.alias("expected"))
    )
    delivered = deduplicate_dated_rows(stack_dated_rows(series)).select(
        *DATED_KEYS, values.alias("delivered")
    )
    metrics = {
        "n_agreeing": col("expected") == col("delivered"),
        "n_differing": col("expected") != col("delivered"),
        "n_undelivered": isnull("delivered"),
        "n_unexpected": isnull("expected"),
    }
    return (
        expected.join(delivered, list(DATED_KEYS), "full")
        .groupBy("extract_date")
        .agg(
            *[
                count_if(condition).alias(metric)
                for metric, condition in metrics.items()
            ]
        )
    )
