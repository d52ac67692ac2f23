"""Jobs that return individual branches of the SCD2 merge, for consumers that need only one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placeledger.model import HISTORY_COLUMNS
from placeledger.operators import scd2
from placeledger.operators.history import closed_rows, open_rows
from placeledger.queries import sql
from placeledger.queries.inputs import (
    RUN_DATE,
    read_stored_history,
    read_delivered_rows,
)
from placeledger.queries.merges import (
    SCD2_CHANGE_SET_SQL,
    SCD2_CLASSIFY_SQL,
    scd2_classify,
)

_CHANGED_ROWS = f"SELECT {sql.HISTORY_SELECT_LIST} FROM ({SCD2_CHANGE_SET_SQL})"


def _get_rows_by_action(
    action: str, spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    history = read_stored_history(spark, data_dir)
    delivered = read_delivered_rows(spark, data_dir)
    outcomes = scd2.merge_with_outcomes(history, delivered, RUN_DATE)
    return outcomes.where(col("action") == action).select(*HISTORY_COLUMNS, *extra)


def history_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored open versions, which a merge compares with the delivery."""
    return open_rows(read_stored_history(spark, data_dir))


HISTORY_OPEN_SQL = f"WITH {sql.ACCEPTED} FROM open_rows"


def history_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored closed versions, which a merge passes through unchanged."""
    return closed_rows(read_stored_history(spark, data_dir))


HISTORY_CLOSED_SQL = (
    f"WITH {sql.ACCEPTED} FROM accepted WHERE valid_to <> {sql.OPEN_END_DATE}"
)


def scd2_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions that are unchanged in the current delivery."""
    return _get_rows_by_action(scd2.KEEP, spark, data_dir)


SCD2_UNCHANGED_SQL = f"""
    WITH {sql.UNITS}, {sql.ACCEPTED}
    SELECT h.* FROM open_rows h JOIN units u ON u.osm_id = h.osm_id AND {sql.tracked_columns_equal("h", "u")}
"""


def scd2_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions that changed in the current delivery, with their new values."""
    classified = scd2_classify(spark, data_dir)
    return classified.where(col("change_type") == "updated").drop("change_type")


SCD2_UPDATED_SQL = f"SELECT * EXCLUDE (change_type) FROM ({SCD2_CLASSIFY_SQL}) WHERE change_type = 'updated'"


def scd2_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions inserted for delivered ids that have no open version."""
    return _get_rows_by_action(scd2.ACTION_INSERT, spark, data_dir)


SCD2_NEW_SQL = f"{_CHANGED_ROWS} WHERE action = 'insert'"


def scd2_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of ids missing from the delivery, closed on the run date."""
    return _get_rows_by_action(scd2.CLOSE, spark, data_dir)


SCD2_DELETED_SQL = f"{_CHANGED_ROWS} WHERE action = 'close'"


def scd2_close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superseded versions of updated ids, closed the day before the run date."""
    return _get_rows_by_action(scd2.SUPERSEDE, spark, data_dir)


SCD2_CLOSE_VERSIONS_SQL = f"{_CHANGED_ROWS} WHERE action = 'supersede'"


def scd2_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement versions opened for updated ids."""
    return _get_rows_by_action(scd2.ACTION_REPLACE, spark, data_dir)


SCD2_OPEN_VERSIONS_SQL = f"{_CHANGED_ROWS} WHERE action = 'replace'"


def scd2_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and delivery rows quarantined by the current run, with their reasons."""
    return _get_rows_by_action(scd2.ACTION_LEAVE_OUT, spark, data_dir, "reason")


SCD2_LEFT_OUT_SQL = f"""
    WITH {sql.VERDICTS}
    SELECT *, if(osm_id IS NULL, 'stored_null_id', 'stored_null_date') AS reason FROM admin_history
    WHERE osm_id IS NULL OR valid_from IS NULL OR valid_to IS NULL
    UNION ALL
    SELECT * EXCLUDE (verdict), NULL, NULL, 'delivered_' || verdict FROM verdicts
    WHERE verdict <> 'kept'
"""
