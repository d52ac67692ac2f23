"""Reports on the history: point-in-time snapshots, change events, trends and lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placeledger.operators import lineage, reforms, trends, views
from placeledger.plans.workspace import Workspace
from placeledger.queries import sql
from placeledger.queries.inputs import RUN_DATE, read_stored_history

_EDIT_KIND = """
    WHEN o.name IS DISTINCT FROM s.name
        THEN if(o.par_osm_id IS DISTINCT FROM s.par_osm_id, 'renamed_moved', 'renamed')
    WHEN o.par_osm_id IS DISTINCT FROM s.par_osm_id THEN 'moved'"""
_BOTH_SIDES = """
    o.par_osm_id AS old_par_osm_id, s.par_osm_id AS new_par_osm_id,
    o.name AS old_name, s.name AS new_name"""
_STATE_ON = f"""(
    FROM versions WHERE DATE '{{}}' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY {sql.LAST_VERSION_FIRST}) = 1)"""


def current_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per active unit, with its parent name and child count."""
    directory_df = views.build_directory(read_stored_history(spark, data_dir))
    return Workspace.fresh(spark).table("directory").replace(directory_df)


CURRENT_DIRECTORY_SQL = f"""
    WITH {sql.VERSIONS}, now AS {_STATE_ON.format("9999-12-31")}
    SELECT * EXCLUDE (valid_to), (SELECT name FROM now WHERE osm_id = u.par_osm_id) AS parent_name,
        (SELECT count(*) FROM now WHERE par_osm_id = u.osm_id) AS n_children
    FROM now u
"""


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the directory as of 2022-01-01."""
    return views.as_of(read_stored_history(spark, data_dir), date(2022, 1, 1))


HISTORY_AS_OF_SQL = f"WITH {sql.VERSIONS} FROM {_STATE_ON.format('2022-01-01')}"


def history_diff_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net differences in the directory between 2021-01-01 and 2024-01-01."""
    return views.diff_between_dates(
        read_stored_history(spark, data_dir), date(2021, 1, 1), date(2024, 1, 1)
    )


HISTORY_DIFF_DATES_SQL = f"""
    WITH {sql.VERSIONS}
    SELECT osm_id, CASE WHEN o.osm_id IS NULL THEN 'added' WHEN s.osm_id IS NULL THEN 'removed'
                        {_EDIT_KIND} END AS change, {_BOTH_SIDES}
    FROM {_STATE_ON.format("2021-01-01")} o
    FULL JOIN {_STATE_ON.format("2024-01-01")} s USING (osm_id)
    WHERE change IS NOT NULL
"""


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history into dated events for change feed consumers."""
    return views.build_change_log(read_stored_history(spark, data_dir))


HISTORY_CHANGE_LOG_SQL = f"""
    WITH {sql.STATES}, births AS (SELECT osm_id, min(n) AS birth FROM states GROUP BY ALL)
    SELECT osm_id, spans.first_day AS event_date,
        CASE WHEN o.osm_id IS NULL THEN if(n = birth, 'created', 'returned')
             WHEN s.osm_id IS NULL THEN 'vanished' {_EDIT_KIND} END AS event, {_BOTH_SIDES}
    FROM (SELECT * REPLACE (n + 1 AS n) FROM states) o
    FULL JOIN states s USING (osm_id, n) JOIN spans USING (n) JOIN births USING (osm_id)
    WHERE event IS NOT NULL AND event_date <= {sql.OPEN_END_DATE}
"""


def version_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table from the history, with a stable surrogate key per version."""
    return views.dimension(read_stored_history(spark, data_dir))


NUMBERED_VERSIONS_SQL = f"""
    WITH {sql.VERSIONS}
    SELECT *, (count(*) OVER (PARTITION BY osm_id) + 1 - row_number() OVER back)::INT AS version_no,
        valid_to = {sql.OPEN_END_DATE} AND row_number() OVER (
            PARTITION BY osm_id, valid_to ORDER BY {sql.LAST_VERSION_FIRST}) = 1 AS is_current,
        lead(name) OVER back AS previous_name, first_value(name) OVER back AS latest_name
    FROM versions WINDOW back AS (PARTITION BY osm_id ORDER BY {sql.LAST_VERSION_FIRST})
"""


def parent_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit's history to its parent's name over time, flagging missing parents."""
    return views.with_parent_names(read_stored_history(spark, data_dir))


PARENT_NAME_HISTORY_SQL = f"""
    WITH {sql.STATES},
    paired AS (
        SELECT s.*, p.osm_id IS NOT NULL AS parent_known, p.name AS parent_name
        FROM states s LEFT JOIN states p ON p.osm_id = s.par_osm_id AND p.n = s.n)
    SELECT * EXCLUDE (first_n, last_n)
    FROM {sql.runs("paired", "osm_id, name, par_osm_id, parent_known, parent_name")}
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in unit histories. A unit that reappears unchanged suggests a faulty delivery."""
    return trends.find_gaps(read_stored_history(spark, data_dir))


HISTORY_GAPS_SQL = f"""
    WITH {sql.STATES}
    SELECT o.osm_id, o.last_day + 1 AS gap_from, s.first_day - 1 AS gap_to,
        (gap_to - gap_from + 1)::INT AS gap_days, {sql.tracked_columns_equal("o", "s")} AS same_after
    FROM states o ASOF JOIN states s ON s.osm_id = o.osm_id AND o.n < s.n
    WHERE s.n > o.n + 1
"""


def reverted_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renames reverted within 62 days, which suggest vandalism or a faulty delivery."""
    return trends.find_reverted_renames(read_stored_history(spark, data_dir))


REVERTED_RENAMES_SQL = f"""
    WITH {sql.STATES}
    SELECT r.osm_id, r.valid_from AS spell_from, r.valid_to AS spell_to, o.name,
        r.name AS interim_name
    FROM {sql.runs("states", "osm_id, name")} r
    JOIN states o ON o.osm_id = r.osm_id AND o.n = r.first_n - 1
    JOIN states s ON s.osm_id = r.osm_id AND s.n = r.last_n + 1
    WHERE r.valid_to - r.valid_from < 62 AND o.name IS NOT DISTINCT FROM s.name
"""


def monthly_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per level at every month end before the run date."""
    return trends.count_units_at_month_end(
        read_stored_history(spark, data_dir), through=RUN_DATE
    )


MONTHLY_UNIT_COUNTS_SQL = f"""
    WITH {sql.STATES},
    months AS (
        SELECT last_day(unnest(generate_series(
            date_trunc('month', min(valid_from)), DATE '2024-05-01', INTERVAL 1 MONTH
        ))) AS month_end
        FROM versions)
    SELECT month_end, level, count(*) AS n_units, count(*) - count(name) AS n_unnamed,
        count(*) - count(par_osm_id) AS n_parentless
    FROM states s JOIN months ON month_end BETWEEN s.first_day AND s.last_day GROUP BY ALL
"""


def reparenting_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reparented units by year, old parent and new parent."""
    return trends.count_yearly_moves(read_stored_history(spark, data_dir))


REPARENTING_FLOWS_SQL = f"""
    WITH {sql.STATES}
    SELECT year(s.first_day)::INT AS year, o.par_osm_id AS old_par_osm_id,
        s.par_osm_id AS new_par_osm_id, count(*) AS n_moves, count(DISTINCT s.osm_id) AS n_units
    FROM states o JOIN states s ON s.osm_id = o.osm_id AND s.n = o.n + 1
    WHERE o.par_osm_id IS DISTINCT FROM s.par_osm_id GROUP BY ALL
"""


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime quantiles per level to help choose a refresh interval."""
    return trends.estimate_lifetime_quantiles(read_stored_history(spark, data_dir))


SORTED_LIFETIMES_SQL = f"""
    WITH {sql.VERSIONS}
    SELECT level, list_sort(list(valid_to - valid_from + 1)) AS lifetimes
    FROM versions WHERE valid_to <> {sql.OPEN_END_DATE} GROUP BY level
"""


def id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ids that were reissued for the same place and resolve each to the latest id."""
    return lineage.find_reissued_ids(read_stored_history(spark, data_dir))


ID_LINEAGE_SQL = f"""
    WITH RECURSIVE {sql.STATES},
    lives AS (
        SELECT *, min(first_day) OVER per_id AS begins, max(last_day) OVER per_id AS ends
        FROM states WINDOW per_id AS (PARTITION BY osm_id)),
    endings AS (
        SELECT ends, name, par_osm_id, level, min(osm_id) AS osm_id FROM lives
        WHERE last_day = ends AND ends > begins AND ends < {sql.OPEN_END_DATE}
        GROUP BY ALL HAVING count(*) = 1),
    beginnings AS (
        SELECT begins, name, par_osm_id, level, min(osm_id) AS osm_id FROM lives
        WHERE first_day = begins GROUP BY ALL HAVING count(*) = 1),
    links AS (
        SELECT e.osm_id, b.osm_id AS next_osm_id, e.ends AS handover_date
        FROM endings e JOIN beginnings b ON b.begins = e.ends AND b.name = e.name
            AND {sql.tracked_columns_equal("e", "b")} AND b.level IS NOT DISTINCT FROM e.level),
    walks AS (
        SELECT *, next_osm_id AS latest_osm_id, 1 AS hops FROM links
        UNION ALL
        SELECT w.osm_id, w.next_osm_id, w.handover_date, l.next_osm_id, w.hops + 1
        FROM walks w JOIN links l ON l.osm_id = w.latest_osm_id)
    FROM walks WHERE latest_osm_id NOT IN (SELECT osm_id FROM links)
"""


def reorganisation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unit moves, closures and creations into mergers, splits and transfers."""
    return reforms.detect_reorganisations(read_stored_history(spark, data_dir))
