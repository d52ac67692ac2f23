"""Point-in-time joins of registrations to the history on event date."""

from pyspark.sql import DataFrame, SparkSession

from placeledger.operators import facts
from placeledger.queries import sql
from placeledger.queries.inputs import RUN_DATE, read_stored_history
from placeledger.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "registrations"), read_stored_history(
        spark, data_dir
    )


def registrations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registration to the version valid on its event date, with a reason if unmatched."""
    return facts.attach_versions(*_read_inputs(spark, data_dir))


REGISTRATIONS_AS_OF_SQL = f"""
    WITH {sql.STATES}, {sql.FACTS}
    SELECT registration_id, osm_id, event_date,
        CASE WHEN osm_id IS NULL OR event_date IS NULL THEN 'no_key'
             WHEN osm_id NOT IN (SELECT osm_id FROM versions) THEN 'unknown_id'
             ELSE if(valid_from IS NULL, 'not_valid', 'matched') END AS status,
        par_osm_id, name, level, valid_from
    FROM facts LEFT JOIN states USING (osm_id, n)
"""


def registrations_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations by year and parent under both event-date and current boundaries."""
    return facts.restate_totals(*_read_inputs(spark, data_dir), today=RUN_DATE)


REGISTRATIONS_RESTATED_SQL = f"""
    WITH {sql.STATES}, {sql.FACTS},
    now AS (FROM states WHERE {sql.TODAY} BETWEEN first_day AND last_day),
    both_views AS (
        SELECT event_date, persons, par_osm_id, false AS is_now
        FROM facts LEFT JOIN states USING (osm_id, n)
        UNION ALL
        SELECT event_date, persons, par_osm_id, true FROM facts LEFT JOIN now USING (osm_id))
    SELECT year(event_date)::INT AS year, par_osm_id,
        count(*) FILTER (NOT is_now) AS n_then, count(*) FILTER (is_now) AS n_now,
        sum(if(is_now, 0, persons))::BIGINT AS persons_then,
        sum(if(is_now, persons, 0))::BIGINT AS persons_now
    FROM both_views WHERE event_date IS NOT NULL GROUP BY ALL
"""


def registrations_resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the unit id for registrations that have only a free-text place name."""
    return facts.resolve_names(*_read_inputs(spark, data_dir))


REGISTRATIONS_RESOLVE_NAMES_SQL = f"""
    WITH {sql.VERSIONS}
    SELECT registration_id, count(DISTINCT v.osm_id) AS n_candidates,
        if(n_candidates = 1, min(v.osm_id), NULL) AS osm_id
    FROM (FROM registrations WHERE osm_id IS NULL) r
    LEFT JOIN versions v ON nullif({sql.name_key("r.place_name")}, '') = {sql.name_key("v.name")}
        AND event_date BETWEEN valid_from AND valid_to
    GROUP BY registration_id
"""


def registrations_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registrations to every ancestor, using the hierarchy as of each event date."""
    return facts.roll_up(*_read_inputs(spark, data_dir))


REGISTRATIONS_ROLLUP_SQL = f"""
    WITH RECURSIVE {sql.ANCESTRY}, {sql.FACTS}
    SELECT ancestor_id AS osm_id, year(event_date)::INT AS year, count(*) AS n_registrations,
        sum(persons)::BIGINT AS persons
    FROM facts JOIN ancestry USING (osm_id, n) GROUP BY ALL
"""
