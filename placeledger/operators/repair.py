"""History repair operations: roll back runs, resolve overlaps, and fix data from legacy jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    isnotnull,
    lead,
    lit,
    when,
)

from placeledger.model import INFERRED_COLUMN, OPEN_END_DATE, TRACKED_COLUMNS
from placeledger.operators.history import accepted_rows, extra_columns, reject_reason
from placeledger.operators.skew import skew_join
from placeledger.operators.timeline import merge_periods, build_timeline

# Statuses that `from_text` assigns to rows without a valid id, level or date.
UNPARSEABLE_STATUSES = ("null_id", "bad_level", "bad_date")


def roll_back(history: DataFrame, target_date: date) -> DataFrame:
    """Roll back all runs after `target_date`.

    Later versions are dropped and the versions those runs closed are reopened. A version ending
    on `target_date` itself was closed by a later run only if a successor starts the next day.
    """
    rows = accepted_rows(history)
    cutoff = lit(target_date)
    retained = rows.where(col("valid_from") <= cutoff)
    superseded_ids = (
        rows.where(col("valid_from") == lit(target_date + timedelta(1)))
        .select("osm_id", lit(True).alias("reopens"))
        .distinct()
    )
    boundary_rows = skew_join(
        retained.where(col("valid_to") == cutoff), superseded_ids, ["osm_id"]
    )
    other_rows = retained.where(col("valid_to") != cutoff).withColumn(
        "reopens", col("valid_to") > cutoff
    )
    valid_to = when(col("reopens"), lit(OPEN_END_DATE)).otherwise(col("valid_to"))
    return (
        other_rows.unionByName(boundary_rows)
        .withColumn("valid_to", valid_to)
        .drop("reopens")
    )


def compact(history: DataFrame, max_gap_days: int = 0) -> DataFrame:
    """Deduplicate, resolve overlaps and merge adjacent equal versions, preserving daily state.

    Gaps of up to `max_gap_days` between equal versions are filled, which repairs units that were
    closed by a truncated delivery.
    """
    extra = extra_columns(history)
    timeline = build_timeline(history, extra).select(*history.columns)
    return merge_periods(timeline, [*TRACKED_COLUMNS, *extra], max_gap=max_gap_days)


def unusable_rows(history: DataFrame) -> DataFrame:
    """Return the rejected rows and inverted date ranges that `compact` drops, with a `reason`."""
    inverted = when(col("valid_from") > col("valid_to"), "inverted")
    reason = coalesce(reject_reason(history), inverted)
    return history.withColumn("reason", reason).where(isnotnull("reason"))


def add_placeholders(history: DataFrame, facts: DataFrame, run_date: date) -> DataFrame:
    """Add an open, `inferred` version for each id in `facts` that is missing from the history.

    The version starts on the id's earliest `event_date`, or on `run_date` if its facts have no
    date. Later merges leave it open until the id is delivered.
    """
    if INFERRED_COLUMN not in history.columns:
        history = history.withColumn(INFERRED_COLUMN, lit(False))
    placeholders = (
        facts.where(isnotnull("osm_id"))
        .groupBy("osm_id")
        .agg(coalesce(F.min("event_date"), lit(run_date)).alias("valid_from"))
        .join(history.select("osm_id").distinct(), "osm_id", "anti")
        .withColumns({"valid_to": lit(OPEN_END_DATE), INFERRED_COLUMN: lit(True)})
    )
    return history.unionByName(placeholders, allowMissingColumns=True)


def fix_swapped_dates(parsed: DataFrame) -> DataFrame:
    """Drop unparseable rows from the output of `from_text` and fix the dates of 'swapped' rows.

    A swapped row has its start date in `valid_to`. The job that wrote it did not recognize it as
    open and reinserted the unit, so it is closed the day before the id's next version, if any.
    """
    is_swapped = col("status") == "swapped"
    start = when(is_swapped, col("valid_to")).otherwise(col("valid_from"))
    parseable = parsed.where(~col("status").isin(*UNPARSEABLE_STATUSES)).withColumn(
        "valid_from", start
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("osm_id").orderBy("valid_from")
    )
    end_dates = (
        parseable.groupBy("osm_id", "valid_from")
        .agg(bool_or(is_swapped).alias("is_needed"))
        .withColumn("valid_to", coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE)))
        .where("is_needed")
    )
    repaired = skew_join(
        parseable.where(is_swapped).drop("valid_to"),
        end_dates,
        ["osm_id", "valid_from"],
    )
    return (
        parseable.where(~is_swapped)
        .unionByName(repaired.drop("is_needed"))
        .drop("status")
    )
