"""Run dates and input helpers shared by the built-in jobs."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from placeledger.operators.units import deduplicate_units, stack_levels
from placeledger.plans.workspace import Workspace
from placeledger.sources.database import DatabaseSettings
from placeledger.sources.database_history import DatabaseHistory
from placeledger.sources.level_files import read_level_files, restore_level_files
from placeledger.sources.tables import read_table

# Snapshot date of `admin_extract` and the archived level files.
RUN_DATE = date(2024, 6, 15)
DAY_BEFORE_RUN = RUN_DATE - timedelta(1)


def read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table as it was before the run."""
    return read_table(spark, data_dir, "admin_history")


def read_current_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery for the run date."""
    return read_table(spark, data_dir, "admin_extract")


def read_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the current delivery's loaded levels, with each row's parent id."""
    return stack_levels(read_current_delivery(spark, data_dir))


def read_delivered_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the units delivered for the run date, deduplicated by id."""
    return deduplicate_units(read_delivered_rows(spark, data_dir))


def read_pending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated deliveries that have not been applied yet."""
    return read_table(spark, data_dir, "extract_series")


def create_workspace_with_history(
    spark: SparkSession, data_dir: str, as_of: date = DAY_BEFORE_RUN
) -> Workspace:
    """Create a workspace with the stored history published as of the given date."""
    workspace = Workspace.fresh(spark)
    workspace.history.load(read_stored_history(spark, data_dir), as_of)
    return workspace


def get_or_create_database_history(
    workspace: Workspace, history_df: DataFrame, suffix: str = ""
) -> DatabaseHistory:
    """Return the database history store, creating its table from `history_df` if missing.

    Falls back to an embedded database if none is configured. Appends `suffix` to the table name.
    """
    settings = DatabaseSettings.from_session(
        workspace.spark
    ) or DatabaseSettings.embedded(workspace.spark)
    store = workspace.database_history(replace(settings, table=settings.table + suffix))
    if not store.exists():
        store.load(history_df)
    return store


def stage_and_read_delivery_files(workspace: Workspace, data_dir: str) -> DataFrame:
    """Stage the archived level files in the workspace and read them."""
    files_df = read_table(workspace.spark, data_dir, "extract_files")
    lines_df = read_table(workspace.spark, data_dir, "extract_lines")
    restore_level_files(files_df, lines_df, workspace.path("incoming"))
    return read_level_files(workspace.spark, workspace.path("incoming"))
