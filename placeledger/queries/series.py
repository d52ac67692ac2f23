"""Batch ingestion of multiple deliveries or a change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placeledger.operators.feed import merge_feed
from placeledger.operators.series import (
    compute_churn_by_region,
    get_delivery_dates,
    compute_drift,
    filter_on_time_rows,
)
from placeledger.plans import backlog
from placeledger.plans.workspace import Workspace
from placeledger.queries import sql
from placeledger.queries.inputs import (
    RUN_DATE,
    read_pending_deliveries,
    read_stored_history,
    create_workspace_with_history,
)
from placeledger.scratch import materialize
from placeledger.sources.tables import read_table


def _median_delivery_date(deliveries_df: DataFrame) -> date:
    dates = get_delivery_dates(deliveries_df)
    return dates[(len(dates) - 1) // 2] if dates else RUN_DATE


def history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivery backlog, stopping midway and resuming from the persisted state."""
    workspace = create_workspace_with_history(spark, data_dir, as_of=date.min)
    deliveries_df = read_pending_deliveries(spark, data_dir)
    backlog.catch_up(
        workspace.history,
        workspace.journal,
        deliveries_df,
        through=_median_delivery_date(deliveries_df),
    )

    workspace = Workspace(spark, workspace.root)
    backlog.catch_up(workspace.history, workspace.journal, deliveries_df)
    return workspace.history.read()


HISTORY_CATCH_UP_SQL = f"""
    WITH {sql.ACCEPTED}, {sql.DATED_UNITS},
    added AS (
        SELECT u.osm_id, u.par_osm_id, u.name, u.level, extract_date AS valid_from
        FROM dated u JOIN steps USING (extract_date)
        WHERE NOT EXISTS (FROM dated h WHERE h.extract_date = previous
                          AND h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")})
          AND NOT EXISTS (FROM open_rows h WHERE previous IS NULL
                          AND h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")})),
    opened AS (
        SELECT * EXCLUDE (valid_to), DATE '0001-01-01' AS since FROM open_rows
        UNION ALL SELECT *, valid_from FROM added)
    SELECT * FROM accepted WHERE valid_to <> {sql.OPEN_END_DATE}
    UNION ALL
    SELECT h.* EXCLUDE (since), coalesce((
        SELECT min(d.extract_date - (u.osm_id IS NOT NULL)::INT)
        FROM dates d LEFT JOIN (FROM dated WHERE osm_id = h.osm_id) u USING (extract_date)
        WHERE d.extract_date > h.since AND (u.osm_id IS NULL OR NOT {sql.tracked_columns_equal("h", "u")})
    ), {sql.OPEN_END_DATE})
    FROM opened h
"""


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the archive, as if the job had run on each delivery date."""
    store = Workspace.fresh(spark).history
    backlog.backfill(store, read_pending_deliveries(spark, data_dir))
    return store.read()


HISTORY_BACKFILL_SQL = f"FROM {sql.rebuilt_history_sql('extract_series')}"


def late_delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from on-time rows, apply late-arriving rows and return the diff."""
    store = Workspace.fresh(spark).history
    deliveries_df = read_pending_deliveries(spark, data_dir)
    backlog.backfill(store, filter_on_time_rows(deliveries_df))
    return backlog.apply_corrections(store, deliveries_df)


LATE_DELIVERY_CORRECTIONS_SQL = f"""
    WITH punctual AS (
        FROM extract_series WHERE make_timestamp(epoch_us(received_at))::DATE <= extract_date),
    early AS {sql.rebuilt_history_sql("punctual")}, complete AS {sql.rebuilt_history_sql("extract_series")}
    SELECT 'remove' AS action, * FROM (FROM early EXCEPT FROM complete)
    UNION ALL SELECT 'add', * FROM (FROM complete EXCEPT FROM early)
"""


def change_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes to the history."""
    workspace = create_workspace_with_history(spark, data_dir, as_of=date.min)
    backlog.apply_feed(
        workspace.history,
        workspace.journal,
        read_table(spark, data_dir, "unit_changes"),
    )
    return workspace.history.read()


CHANGE_FEED_MERGE_SQL = f"""
    WITH {sql.ACCEPTED}, {sql.CHANGES},
    daily AS (
        SELECT *, lag(change_date) OVER (PARTITION BY osm_id ORDER BY change_date) AS previous
        FROM (FROM changes QUALIFY row_number() OVER (
            PARTITION BY osm_id, change_date ORDER BY changed_at DESC, change_id DESC) = 1)),
    opened AS (
        SELECT * EXCLUDE (valid_to), DATE '0001-01-01' AS since FROM open_rows
        UNION ALL
        SELECT osm_id, par_osm_id, name, level, change_date, change_date FROM daily u
        WHERE op = 'upsert'
          AND NOT EXISTS (FROM daily h WHERE h.change_date = u.previous AND h.op = 'upsert'
                          AND h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")})
          AND NOT EXISTS (FROM open_rows h WHERE u.previous IS NULL
                          AND h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")}))
    SELECT * FROM accepted WHERE valid_to <> {sql.OPEN_END_DATE}
    UNION ALL
    SELECT h.* EXCLUDE (since), coalesce((
        SELECT min(u.change_date - (u.op = 'upsert')::INT) FROM daily u
        WHERE u.osm_id = h.osm_id AND u.change_date > h.since
          AND (u.op = 'delete' OR NOT {sql.tracked_columns_equal("h", "u")})
    ), {sql.OPEN_END_DATE})
    FROM opened h
"""


def feed_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between a history maintained from the change feed and each full delivery."""
    feed_df = read_table(spark, data_dir, "unit_changes")
    merged_df = materialize(merge_feed(read_stored_history(spark, data_dir), feed_df))
    return compute_drift(merged_df, read_pending_deliveries(spark, data_dir))


FEED_DELIVERY_DRIFT_SQL = f"""
    WITH {sql.DATED_UNITS},
    expected AS (
        FROM ({CHANGE_FEED_MERGE_SQL}) JOIN dates ON extract_date BETWEEN valid_from AND valid_to
        QUALIFY row_number() OVER (
            PARTITION BY osm_id, extract_date ORDER BY {sql.LAST_VERSION_FIRST}) = 1)
    SELECT extract_date,
        count(*) FILTER (h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")}) AS n_agreeing,
        count(*) FILTER (h.osm_id = u.osm_id AND NOT {sql.tracked_columns_equal("h", "u")}) AS n_differing,
        count(*) FILTER (u.osm_id IS NULL) AS n_undelivered,
        count(*) FILTER (h.osm_id IS NULL) AS n_unexpected
    FROM expected h FULL JOIN dated u USING (osm_id, extract_date) GROUP BY ALL
"""


def unit_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries, newer half first, into a master table with one row per unit."""
    master_table = Workspace.fresh(spark).table("unit_master")
    deliveries_df = read_pending_deliveries(spark, data_dir)
    backlog.update_master(
        master_table,
        deliveries_df.where(col("extract_date") > _median_delivery_date(deliveries_df)),
    )
    backlog.update_master(master_table, deliveries_df)
    return master_table.read()


UNIT_MASTER_UPSERT_SQL = f"""
    WITH {sql.DATED_UNITS}
    SELECT osm_id, par_osm_id, name, level, min(extract_date) OVER per_id AS first_seen,
        extract_date AS last_seen, count(*) OVER per_id AS n_deliveries,
        extract_date = (SELECT max(extract_date) FROM dates) AS is_active
    FROM dated WINDOW per_id AS (PARTITION BY osm_id)
    QUALIFY extract_date = max(extract_date) OVER per_id
"""


def region_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn per region between consecutive deliveries to detect missing regional data."""
    return compute_churn_by_region(read_pending_deliveries(spark, data_dir))


REGION_CHURN_SQL = f"""
    WITH {sql.DATED_UNITS},
    this AS (FROM dated JOIN steps USING (extract_date) WHERE previous IS NOT NULL),
    prior AS (
        SELECT d.* REPLACE (s.extract_date AS extract_date)
        FROM dated d JOIN steps s ON s.previous = d.extract_date)
    SELECT extract_date, if(u.osm_id IS NULL, h.admin_l4d, u.admin_l4d) AS region_id,
        count(*) FILTER (h.osm_id IS NULL) AS n_new,
        count(*) FILTER (u.osm_id IS NULL) AS n_vanished,
        count(*) FILTER (h.osm_id = u.osm_id AND NOT {sql.tracked_columns_equal("h", "u")}) AS n_updated,
        count(*) FILTER (h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")}) AS n_unchanged
    FROM this u FULL JOIN prior h USING (osm_id, extract_date) GROUP BY ALL
"""
