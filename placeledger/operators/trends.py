"""Trend analysis over a history: gaps, reverted renames, growth, moves and lifetimes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    trunc,
    year,
)

from placeledger.functions.dates import days_between_inclusive, is_open
from placeledger.model import TRACKED_COLUMNS
from placeledger.operators.history import valid_versions
from placeledger.operators.timeline import collapse_unchanged_periods, build_timeline
from placeledger.operators.views import build_change_log

# Change log event types in which a unit's parent changes.
MOVE_EVENT_TYPES = ("moved", "renamed_moved")
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def find_gaps(history: DataFrame) -> DataFrame:
    """Return the gaps in each id's timeline and whether the id reappeared unchanged."""
    id_window = Window.partitionBy("osm_id").orderBy("valid_from")
    state = struct(*TRACKED_COLUMNS)
    return (
        build_timeline(history)
        .select(
            "osm_id",
            date_add("valid_to", 1).alias("gap_from"),
            date_sub(lead("valid_from").over(id_window), 1).alias("gap_to"),
            (lead(state).over(id_window) == state).alias("same_after"),
        )
        .withColumn("gap_days", days_between_inclusive("gap_from", "gap_to"))
        .where(col("gap_days") > 0)
        .select("osm_id", "gap_from", "gap_to", "gap_days", "same_after")
    )


def find_reverted_renames(history: DataFrame, max_days: int = 62) -> DataFrame:
    """Return renames reverted within `max_days`, with no timeline gap on either side."""
    id_window = Window.partitionBy("osm_id").orderBy("valid_from")
    period = struct("name", "valid_from", "valid_to")
    return (
        collapse_unchanged_periods(build_timeline(history), "name")
        .withColumns(
            {
                "before": lag(period).over(id_window),
                "after": lead(period).over(id_window),
            }
        )
        .where(days_between_inclusive("valid_from", "valid_to") <= max_days)
        .where(datediff("valid_from", "before.valid_to") == 1)
        .where(datediff("after.valid_from", "valid_to") == 1)
        .where(col("before.name").eqNullSafe(col("after.name")))
        .select(
            "osm_id",
            col("valid_from").alias("spell_from"),
            col("valid_to").alias("spell_to"),
            "before.name",
            col("name").alias("interim_name"),
        )
    )


def count_units_at_month_end(history: DataFrame, through: date) -> DataFrame:
    """Count total, unnamed and parentless units per level at each month end up to `through`.

    To avoid exploding each period into one row per month, it contributes +1 at its first month
    end and -1 after its last. A running total over these deltas gives the counts.
    """
    measures = {
        "n_units": lit(True),
        "n_unnamed": isnull("name"),
        "n_parentless": isnull("par_osm_id"),
    }

    def build_delta(day: Column, sign: int) -> Column:
        amounts = [
            (condition.cast("int") * sign).alias(name)
            for name, condition in measures.items()
        ]
        return struct(trunc(day, "month").alias("month"), *amounts)

    deltas = array(
        build_delta(col("valid_from"), 1), build_delta(date_add("valid_to", 1), -1)
    )
    end_month_exclusive = trunc(date_add(lit(through), 1), "month")
    level_window = Window.partitionBy("level").orderBy("month")
    next_delta_month = coalesce(lead("month").over(level_window), end_month_exclusive)
    months = sequence("month", add_months("next_step", -1), expr("interval 1 month"))
    return (
        build_timeline(history)
        .select("level", inline(deltas))
        .where(col("month") < end_month_exclusive)
        .groupBy("level", "month")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {
                "next_step": next_delta_month,
                **{n: F.sum(n).over(level_window) for n in measures},
            }
        )
        .where(col("n_units") > 0)
        .withColumn("month", explode(months))
        .select(last_day("month").alias("month_end"), "level", *measures)
    )


def count_yearly_moves(history: DataFrame) -> DataFrame:
    """Count moves and distinct moved units by year, old parent and new parent."""
    return (
        build_change_log(history)
        .where(col("event").isin(*MOVE_EVENT_TYPES))
        .groupBy(year("event_date").alias("year"), "old_par_osm_id", "new_par_osm_id")
        .agg(count("*").alias("n_moves"), count_distinct("osm_id").alias("n_units"))
    )


def estimate_lifetime_quantiles(history: DataFrame) -> DataFrame:
    """Count closed versions per level and estimate their lifetime percentiles in days."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        days_between_inclusive("valid_from", "valid_to"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    quantile_columns = [
        col("days")[index].alias(f"p{p}_days") for index, p in enumerate(percentiles)
    ]
    return (
        valid_versions(history)
        .where(~is_open())
        .distinct()
        .groupBy("level")
        .agg(count("*").alias("n_versions"), quantiles.alias("days"))
        .select("level", "n_versions", *quantile_columns)
    )
