"""Track successor ids for places that were closed and reissued under a new id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from placeledger.model import OPEN_END_DATE
from placeledger.operators.history import VERSION_ORDER, valid_versions
from placeledger.operators.links import resolve_final_targets
from placeledger.scratch import materialize


def first_and_last_versions(history: DataFrame) -> DataFrame:
    """Return the versions in effect on each id's `first` and `last` day."""
    negated_start = (-unix_date("valid_from")).alias("earliness")
    return (
        valid_versions(history)
        .groupBy("osm_id")
        .agg(
            F.max(struct(negated_start, *VERSION_ORDER)).alias("first"),
            F.max(struct(col("valid_to").alias("lateness"), *VERSION_ORDER)).alias(
                "last"
            ),
        )
    )


def find_reissued_ids(history: DataFrame) -> DataFrame:
    """Return each source id in `find_successor_links` with its successor and the place's latest id.

    The links cannot form a cycle, because each link in a chain is dated later than the previous one.
    """
    links = materialize(find_successor_links(first_and_last_versions(history)))
    latest_ids = resolve_final_targets(links).withColumnRenamed(
        "target", "latest_osm_id"
    )
    return links.join(latest_ids, "source").withColumnsRenamed(
        {"source": "osm_id", "target": "next_osm_id"}
    )


def find_successor_links(version_bounds: DataFrame) -> DataFrame:
    """Link each closed `source` id to the `target` id that starts on its end date as the same place.

    `version_bounds` is the output of `first_and_last_versions`. Places match on name, parent and
    level. A link is created only if exactly one id ends and one starts for that place and date.
    """

    def boundary_event(version: str, day: Column) -> Column:
        place_key = [
            col(f"{version}.{column}") for column in ("name", "par_osm_id", "level")
        ]
        return struct(
            day.alias("handover_date"), *place_key, lit(version == "last").alias("ends")
        )

    start_date = col("first.valid_from")
    end_date = col("last.valid_to")
    is_end = col("ends")
    has_ended = (end_date > start_date) & (end_date != lit(OPEN_END_DATE))
    events = array(
        boundary_event("first", start_date),
        boundary_event("last", when(has_ended, end_date)),
    )
    return (
        version_bounds.select("osm_id", inline(events))
        .dropna(subset=["handover_date", "name"])
        .groupBy("handover_date", "name", "par_osm_id", "level")
        .agg(
            F.max(when(is_end, col("osm_id"))).alias("source"),
            F.max(when(~is_end, col("osm_id"))).alias("target"),
            ((count_if(is_end) == 1) & (count_if(~is_end) == 1)).alias("is_clear"),
        )
        .where("is_clear")
        .select("source", "target", "handover_date")
    )
