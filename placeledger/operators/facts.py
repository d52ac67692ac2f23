"""Point-in-time lookups of registrations against the history by event date.

Registrations far outnumber versions. They are shuffled by id once, and that partitioning is reused
for both deduplication and the history join. One town may hold a large share of them, so hot keys
are salted or, where only totals are needed, pre-aggregated to one row per day before the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    trim,
    trunc,
    when,
    year,
    zeroifnull,
)

from placeledger.functions.dates import covers
from placeledger.functions.labels import all_of, first_matching_label
from placeledger.functions.text import name_key
from placeledger.operators.groups import apply_per_key
from placeledger.operators.hierarchy import build_temporal_ancestor_chains
from placeledger.operators.history import valid_versions
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.operators.timeline import build_timeline

_ID_DATE_COLUMNS = ("osm_id", "event_date")
_MEASURES = ("n_registrations", "persons")


def attach_versions(registrations: DataFrame, history: DataFrame) -> DataFrame:
    """Join each registration to its unit's version on its date; `status` explains non-matches."""
    facts = registrations.select("registration_id", *_ID_DATE_COLUMNS)
    hot = HotKeys.find(facts, ["osm_id"])
    periods = _with_period_bounds(build_timeline(history))
    join_keys = ["osm_id"]
    routed_facts = hot.route(facts, crowded=DataFrame.distinct)
    if hot:
        routed_facts = hot.scatter(routed_facts, "salt")
        periods = hot.replicate(periods, "salt")
        join_keys.append("salt")
    is_covered = covers(col("event_date"))
    version = struct(
        "par_osm_id", "name", "level", col("version_from").alias("valid_from")
    )
    status_rules = {
        "no_key": isnull("osm_id") | isnull("event_date"),
        "unknown_id": isnull("valid_from"),
        "matched": is_covered,
    }
    status = first_matching_label(status_rules, "not_valid").alias("status")
    return (
        _join_periods(
            routed_facts.repartition(*join_keys).distinct(),
            periods,
            _is_nearest_period(),
            join_keys,
        )
        .select(*facts.columns, status, when(is_covered, version).alias("version"))
        .select(*facts.columns, "status", "version.*")
    )


def restate_totals(
    registrations: DataFrame, history: DataFrame, today: date
) -> DataFrame:
    """Return totals per year and parent, using the parent as of the event date and of `today`."""
    parent = col("par_osm_id")
    current_parent = F.max(when(covers(today), parent)).over(
        Window.partitionBy("osm_id")
    )
    views = ("then", "now")
    totals = [
        F.sum(when(col("view") == view, col(measure)).otherwise(0)).alias(
            f"{prefix}_{view}"
        )
        for prefix, measure in zip(("n", "persons"), _MEASURES, strict=True)
        for view in views
    ]
    periods = _with_period_bounds(
        build_timeline(history).withColumn("now", current_parent)
    )
    return (
        _join_periods(
            _deduplicated_measures(registrations), periods, _is_nearest_period()
        )
        .withColumn("then", when(covers(col("event_date")), parent))
        .unpivot(["event_date", *_MEASURES], views, "view", "par_osm_id")
        .groupBy(year("event_date").alias("year"), "par_osm_id")
        .agg(*totals)
    )


def roll_up(registrations: DataFrame, history: DataFrame) -> DataFrame:
    """Return yearly totals for each unit, including its descendants as of each event date."""
    return (
        _join_periods(
            _deduplicated_measures(registrations),
            build_temporal_ancestor_chains(history),
            covers(col("event_date")),
        )
        .withColumn("osm_id", explode("ids"))
        .groupBy("osm_id", year("event_date").alias("year"))
        .agg(*_sum_measures())
    )


def daily_totals(distinct_registrations: DataFrame) -> DataFrame:
    """Sum registrations and persons per id and day. Null dates are dropped; null ids are kept."""
    return (
        _select_measures(distinct_registrations)
        .groupBy(*_ID_DATE_COLUMNS)
        .agg(*_sum_measures())
    )


def monthly_parent_totals(totals: DataFrame, timeline: DataFrame) -> DataFrame:
    """Sum `daily_totals` per month and parent, looking up each day's parent in `timeline`."""
    n_unmatched = when(isnull("valid_from"), col("n_registrations")).otherwise(0)
    n_registrations, persons = _sum_measures()
    return (
        _join_periods(totals, timeline, covers(col("event_date")))
        .groupBy(trunc("event_date", "month").alias("month_start"), "par_osm_id")
        .agg(n_registrations, F.sum(n_unmatched).alias("n_unmatched"), persons)
    )


def _select_measures(registrations: DataFrame) -> DataFrame:
    return registrations.where(isnotnull("event_date")).select(
        "registration_id",
        *_ID_DATE_COLUMNS,
        lit(1).alias("n_registrations"),
        zeroifnull("persons").alias("persons"),
    )


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in _MEASURES]


def _deduplicated_measures(registrations: DataFrame) -> DataFrame:
    """Return the measures of the deduplicated, dated registrations, partitioned by id.

    A resent registration is an exact duplicate. Hot keys are pre-aggregated to one row per day.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return daily_totals(df.distinct()).withColumn("registration_id", lit(None))

    facts = _select_measures(registrations)
    preaggregated = HotKeys.find(facts, ["osm_id"]).route(
        facts, crowded=aggregate_daily
    )
    return preaggregated.repartition("osm_id").distinct().drop("registration_id")


def _join_periods(
    facts: DataFrame,
    periods: DataFrame,
    condition: Column,
    join_keys: Sequence[str] = ("osm_id",),
) -> DataFrame:
    """Left join on `join_keys` and `condition`. Neither side may be skewed on the join keys."""
    aliases = {key: f"period_{key}" for key in join_keys}
    keys_match = all_of(
        col(key) == col(period_key) for key, period_key in aliases.items()
    )
    joined = facts.join(
        periods.withColumnsRenamed(aliases), keys_match & condition, "left"
    )
    return joined.drop(*aliases.values())


def _with_period_bounds(timeline: DataFrame) -> DataFrame:
    window = Window.partitionBy("osm_id").orderBy("valid_from")
    return timeline.select(
        "*",
        (row_number().over(window) == 1).alias("is_first"),
        lead("valid_from").over(window).alias("next_start"),
    )


def _is_nearest_period() -> Column:
    """Return an as-of join condition matching one `_with_period_bounds` row per dated fact.

    It selects the latest period starting on or before the event date, falling back to the first.
    """
    event_date = col("event_date")
    has_started = col("is_first") | (event_date >= col("valid_from"))
    return has_started & (isnull("next_start") | (event_date < col("next_start")))


def resolve_names(registrations: DataFrame, history: DataFrame) -> DataFrame:
    """For each registration without an id, count the units matching its place name on its date.

    `osm_id` is set if exactly one unit matches. Thousands of units may share a name, so facts are
    joined to one count per name and day, never to the individual units, to avoid join fan-out.
    """
    unresolved = registrations.where(isnull("osm_id")).select(
        "registration_id", name_key("place_name").alias("key"), "event_date"
    )
    named = valid_versions(history).where(trim("name") != "")
    periods = named.select(
        name_key("name").alias("key"), "osm_id", "valid_from", "valid_to"
    )
    lookups = unresolved.select("key", col("event_date").alias("valid_from")).dropna()
    combined = periods.unionByName(lookups, allowMissingColumns=True)
    match_counts = apply_per_key(
        combined, HotKeys.find(combined, ["key"]), lambda df, _: _count_name_matches(df)
    )

    hot = HotKeys.find(unresolved, ["key", "event_date"])
    return skew_join(unresolved.distinct(), match_counts, hot.keys, hot=hot).select(
        "registration_id", zeroifnull("n_candidates").alias("n_candidates"), "osm_id"
    )


def _count_name_matches(df: DataFrame) -> DataFrame:
    """Count the matching ids per name and lookup date with a sweep-line algorithm.

    A row without an id is a lookup for its `valid_from` date. Each id's overlapping periods are
    trimmed first to avoid double counting. When exactly one id matches, it is the one with the
    latest end among the periods already started. Each window has one row per day.
    """

    def sweep_event(event_date: Column, delta: int, candidate: Column) -> Column:
        fields = {"event_date": event_date, "change": lit(delta), "holder": candidate}
        return struct(*[value.alias(name) for name, value in fields.items()])

    start_date = col("valid_from")
    no_candidate = lit(None)
    start_event = sweep_event(start_date, 1, struct("valid_to", "osm_id"))
    end_event = sweep_event(date_add("valid_to", 1), -1, no_candidate)
    events = when(
        isnull("osm_id"), array(sweep_event(start_date, 0, no_candidate))
    ).when(start_date <= col("valid_to"), array(start_event, end_event))
    unit_window = Window.partitionBy("key", "osm_id").orderBy("valid_from")
    prev_max_end = F.max("valid_to").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = Window.partitionBy("key").orderBy("event_date")
    return (
        df.groupBy("key", "osm_id", "valid_from")
        .agg(F.max("valid_to").alias("valid_to"))
        .withColumn("valid_from", greatest(start_date, date_add(prev_max_end, 1)))
        .select("key", inline(events))
        .groupBy("key", "event_date")
        .agg(
            bool_or(col("change") == 0).alias("is_asked"),
            F.sum(F.sum("change")).over(running_window).alias("n_candidates"),
            F.max(F.max("holder")).over(running_window).alias("holder"),
        )
        .where("is_asked")
        .withColumn("osm_id", when(col("n_candidates") == 1, col("holder.osm_id")))
        .select("key", "event_date", "n_candidates", "osm_id")
    )
