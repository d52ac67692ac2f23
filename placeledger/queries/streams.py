"""Streaming jobs that replay the archived tables in arrival order, with one restart."""

from pyspark.sql import DataFrame, SparkSession

from placeledger.queries import sql
from placeledger.queries.inputs import read_pending_deliveries, read_stored_history
from placeledger.scratch import new_scratch_path
from placeledger.sources.tables import read_table
from placeledger.streaming.deliveries import DeliveryHistory
from placeledger.streaming.edits import (
    CurrentUnits,
    DailyEditCounts,
    EditBursts,
    TimedHistory,
)
from placeledger.streaming.health import FeedHealth
from placeledger.streaming.registrations import MonthlyParentTotals
from placeledger.streaming.replay import replay


def stream_extracts_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history from full deliveries that may arrive late or out of order."""
    job = DeliveryHistory(spark, new_scratch_path(spark, "delivery-history"))
    return replay(read_pending_deliveries(spark, data_dir), job)


STREAM_EXTRACTS_TO_HISTORY_SQL = f"FROM {sql.rebuilt_history_sql('extract_series')}"


def stream_changes_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timestamped history from the change feed, ordering late edits by event time."""
    job = TimedHistory(spark, new_scratch_path(spark, "timed-history"))
    return replay(read_table(spark, data_dir, "unit_changes"), job)


STREAM_CHANGES_TO_HISTORY_SQL = f"""
    WITH {sql.CHANGES},
    instants AS (
        SELECT *, dense_rank() OVER (PARTITION BY osm_id ORDER BY changed_at) AS n FROM changes
        QUALIFY change_id = max(change_id) OVER (PARTITION BY osm_id, changed_at)),
    turns AS (
        FROM instants u WHERE op = 'delete' OR NOT EXISTS (
            FROM instants h WHERE h.osm_id = u.osm_id AND h.n = u.n - 1
                AND h.op = 'upsert' AND {sql.tracked_columns_equal("h", "u")}))
    SELECT osm_id, par_osm_id, name, level, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY osm_id ORDER BY n) AS valid_until
    FROM turns QUALIFY op = 'upsert'
"""


def stream_current_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current units from the change feed, seeded with the open history rows."""
    job = CurrentUnits(spark, new_scratch_path(spark, "current-units"))
    job.seed(read_stored_history(spark, data_dir))
    return replay(read_table(spark, data_dir, "unit_changes"), job)


STREAM_CURRENT_UNITS_SQL = f"""
    WITH {sql.ACCEPTED}, {sql.CHANGES}
    SELECT osm_id, par_osm_id, name, level, change_id AS last_change_id FROM changes
    QUALIFY op = 'upsert'
        AND row_number() OVER (PARTITION BY osm_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT osm_id, par_osm_id, name, level, NULL FROM open_rows ANTI JOIN changes USING (osm_id)
    QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY {sql.LAST_VERSION_FIRST}) = 1
"""


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's edits, distinct units and late arrivals per day and operation."""
    job = DailyEditCounts(spark, new_scratch_path(spark, "edit-counts"))
    return replay(read_table(spark, data_dir, "unit_changes"), job)


STREAM_CHANGE_COUNTS_SQL = f"""
    WITH {sql.CHANGES}
    SELECT change_date, op, count(*) AS n_changes, count(DISTINCT osm_id) AS n_units,
        count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late
    FROM changes GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the change feed's volume, invalid rows and lag per arrival hour."""
    job = FeedHealth(spark, new_scratch_path(spark, "feed-health"))
    return replay(read_table(spark, data_dir, "unit_changes"), job)


STREAM_FEED_HEALTH_SQL = """
    SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour, count(*) AS n_rows,
        count(*) FILTER (osm_id IS NULL OR changed_at IS NULL
                         OR coalesce(op, '') NOT IN ('upsert', 'delete')) AS n_faulty,
        max(epoch_us(received_at) // 1000000 - epoch_us(changed_at) // 1000000)
            AS max_delay_seconds
    FROM unit_changes GROUP BY ALL
"""


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag units that are edited in quick succession, a sign of an edit war or a runaway bot."""
    job = EditBursts(spark, new_scratch_path(spark, "edit-bursts"))
    return replay(read_table(spark, data_dir, "unit_changes"), job)


STREAM_EDIT_BURSTS_SQL = f"""
    WITH {sql.CHANGES},
    paced AS (
        SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order) AS pause
        FROM changes WINDOW in_order AS (PARTITION BY osm_id ORDER BY changed_at)),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (
            PARTITION BY osm_id ORDER BY changed_at) AS burst
        FROM paced)
    SELECT osm_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
        count(*) FILTER (op = 'delete') AS n_deletes, count(DISTINCT editor_id) AS n_editors
    FROM numbered GROUP BY osm_id, burst HAVING count(*) >= 3
"""


def stream_registrations_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming registrations from the history and maintain monthly totals per parent."""
    history_df = read_stored_history(spark, data_dir)
    job = MonthlyParentTotals(
        spark, new_scratch_path(spark, "monthly-totals"), history_df
    )
    return replay(read_table(spark, data_dir, "registrations"), job)


STREAM_REGISTRATIONS_ENRICH_SQL = f"""
    WITH {sql.STATES}, {sql.FACTS}
    SELECT date_trunc('month', event_date)::DATE AS month_start, par_osm_id,
        count(*) AS n_registrations, count(*) - count(valid_from) AS n_unmatched,
        sum(persons)::BIGINT AS persons
    FROM facts LEFT JOIN states USING (osm_id, n) WHERE event_date IS NOT NULL GROUP BY ALL
"""
