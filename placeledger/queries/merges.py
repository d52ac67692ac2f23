"""SCD Type 2 merge of the current delivery into the stored history, and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placeledger.functions.text import name_key
from placeledger.model import PERIOD_COLUMNS, TRACKED_COLUMNS
from placeledger.operators.change_sets import build_change_set
from placeledger.operators.scd2 import (
    MergeRules,
    classify_changes,
    build_initial_history,
    merge,
    summarize_changes,
)
from placeledger.operators.units import stack_levels
from placeledger.plans.maintenance import publish_change_set, update_copy
from placeledger.plans.refresh import Refresh
from placeledger.queries import sql
from placeledger.queries.inputs import (
    RUN_DATE,
    read_stored_history,
    read_current_delivery,
    read_delivered_rows,
    read_delivered_units,
    create_workspace_with_history,
)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current delivery into the history and publish the result as a dated snapshot."""
    workspace = create_workspace_with_history(spark, data_dir)
    Refresh(workspace.history, workspace.journal).run(
        read_current_delivery(spark, data_dir), RUN_DATE
    )
    return workspace.history.read()


SCD2_APPLY_SQL = f"WITH {sql.UNITS}, {sql.ACCEPTED} FROM {sql.merged_history_sql()}"


def scd2_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial typed history from the current delivery only."""
    return build_initial_history(read_delivered_units(spark, data_dir), RUN_DATE)


SCD2_FIRST_LOAD_SQL = f"""
    WITH {sql.UNITS}
    SELECT osm_id, par_osm_id, name, level, {sql.TODAY} AS valid_from, {sql.OPEN_END_DATE} AS valid_to
    FROM units
"""


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, returning each unit's change type with its old and new values."""
    return classify_changes(
        read_stored_history(spark, data_dir), read_delivered_rows(spark, data_dir)
    )


SCD2_CLASSIFY_SQL = f"""
    WITH {sql.UNITS}, {sql.ACCEPTED}
    SELECT coalesce(h.osm_id, u.osm_id) AS osm_id,
        CASE WHEN h.osm_id IS NULL THEN 'new' WHEN u.osm_id IS NULL THEN 'closed'
             WHEN {sql.tracked_columns_equal("h", "u")} THEN 'unchanged' ELSE 'updated' END AS change_type,
        h.par_osm_id AS old_par_osm_id, h.name AS old_name, h.level AS old_level,
        h.valid_from AS old_valid_from,
        u.par_osm_id AS new_par_osm_id, u.name AS new_name, u.level AS new_level
    FROM open_rows h FULL JOIN units u ON u.osm_id = h.osm_id
"""


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run's changes by level and change type for review before publishing."""
    return summarize_changes(scd2_classify(spark, data_dir))


_TRANSITION = """
    CASE WHEN change_type IN ('new', 'closed') THEN 'none'
         WHEN old_{0} IS NULL THEN if(new_{0} IS NULL, 'both_null', 'filled')
         WHEN new_{0} IS NULL THEN 'cleared'
         ELSE if(old_{0} = new_{0}, 'same', 'different') END"""
CHANGE_SUMMARY_SQL = f"""
    SELECT if(change_type = 'closed', old_level, new_level) AS level, change_type,
        {_TRANSITION.format("name")} AS name_change,
        {_TRANSITION.format("par_osm_id")} AS parent_change, count(*) AS n_rows
    FROM ({SCD2_CLASSIFY_SQL}) GROUP BY ALL
"""


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the rows the run closes or inserts, and upsert them into a downstream copy."""
    downstream = create_workspace_with_history(spark, data_dir)
    changes_df = build_change_set(
        read_stored_history(spark, data_dir),
        read_delivered_rows(spark, data_dir),
        RUN_DATE,
    )
    published_df = publish_change_set(
        downstream.table("change_sets"), changes_df, RUN_DATE
    )
    update_copy(downstream.history, published_df, RUN_DATE)
    return published_df


SCD2_CHANGE_SET_SQL = f"""
    WITH {sql.UNITS}, {sql.ACCEPTED}
    SELECT if(u.osm_id IS NULL, 'close', 'supersede') AS action,
        h.* REPLACE (if(u.osm_id IS NULL, {sql.TODAY}, {sql.TODAY} - 1) AS valid_to)
    FROM open_rows h LEFT JOIN units u ON u.osm_id = h.osm_id
    WHERE u.osm_id IS NULL OR NOT {sql.tracked_columns_equal("h", "u")}
    UNION ALL
    SELECT if(osm_id IN (SELECT osm_id FROM open_rows), 'replace', 'insert'),
        osm_id, par_osm_id, name, level, {sql.TODAY}, {sql.OPEN_END_DATE}
    FROM units u
    WHERE NOT EXISTS (FROM open_rows h WHERE h.osm_id = u.osm_id AND {sql.tracked_columns_equal("h", "u")})
"""


def scd2_custom_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on id and level, tracking only the name and overwriting the parent (SCD Type 1)."""
    rules = MergeRules(
        keys=("osm_id", "level"),
        tracked=("name",),
        overwritten=("par_osm_id",),
        vanished_offset=1,
    )
    return merge(
        read_stored_history(spark, data_dir),
        read_delivered_rows(spark, data_dir),
        RUN_DATE,
        rules,
    )


_SAME_KEY_AND_NAME = (
    "h.osm_id = u.osm_id AND h.level = u.level AND h.name IS NOT DISTINCT FROM u.name"
)
SCD2_CUSTOM_KEYS_SQL = f"""
    WITH units AS {sql.deduplicated_units_sql("admin_extract", "osm_id, level")}, {sql.ACCEPTED}
    SELECT * FROM accepted WHERE valid_to <> {sql.OPEN_END_DATE}
    UNION ALL
    SELECT h.osm_id, if(u.osm_id IS NULL, h.par_osm_id, u.par_osm_id), h.name, h.level,
        h.valid_from, if(u.osm_id IS NULL, {sql.TODAY} - 1, {sql.OPEN_END_DATE})
    FROM open_rows h LEFT JOIN units u ON {_SAME_KEY_AND_NAME}
    UNION ALL
    SELECT osm_id, par_osm_id, name, level, {sql.TODAY}, {sql.OPEN_END_DATE} FROM units u
    WHERE NOT EXISTS (FROM open_rows h WHERE {_SAME_KEY_AND_NAME})
"""


def scd2_partial_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh levels 6 and 8 without closing units at levels that were not delivered."""
    levels = (6, 8)
    delivered_df = stack_levels(read_current_delivery(spark, data_dir), levels)
    rules = MergeRules(closable=col("level").isin(*levels))
    return merge(read_stored_history(spark, data_dir), delivered_df, RUN_DATE, rules)


SCD2_PARTIAL_LEVELS_SQL = f"""
    WITH units AS {sql.deduplicated_units_sql("admin_extract", levels="level IN (6, 8)")}, {sql.ACCEPTED}
    FROM {sql.merged_history_sql(closable="h.level IN (6, 8)")}
"""


def scd2_ignore_cosmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge without creating versions for names that differ only in case or whitespace."""
    rules = MergeRules(compare_as={"name": name_key})
    return merge(
        read_stored_history(spark, data_dir),
        read_delivered_rows(spark, data_dir),
        RUN_DATE,
        rules,
    )


_LOOKS_THE_SAME = f"""
    h.par_osm_id IS NOT DISTINCT FROM u.par_osm_id
    AND {sql.name_key("h.name")} IS NOT DISTINCT FROM {sql.name_key("u.name")}"""
SCD2_IGNORE_COSMETIC_SQL = f"WITH {sql.UNITS}, {sql.ACCEPTED} FROM {sql.merged_history_sql(equal=_LOOKS_THE_SAME)}"


def scd2_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `name_en` as a tracked column. Closed rows are not rewritten, so it is null for them."""
    workspace = create_workspace_with_history(spark, data_dir)
    rules = MergeRules(tracked=(*TRACKED_COLUMNS, "name_en"))
    Refresh(workspace.history, workspace.journal, rules=rules).run(
        read_current_delivery(spark, data_dir), RUN_DATE
    )
    return workspace.history.read().select(
        "osm_id", *rules.tracked, "level", *PERIOD_COLUMNS
    )


_SAME_AND_NO_SECOND_NAME = f"h.osm_id = u.osm_id AND {sql.tracked_columns_equal('h', 'u')} AND u.name_en IS NULL"
SCD2_ADD_COLUMN_SQL = f"""
    WITH units AS {sql.deduplicated_units_sql("admin_extract", then="name_en")}, {sql.ACCEPTED}
    SELECT h.osm_id, h.par_osm_id, h.name, NULL AS name_en, h.level, h.valid_from,
        CASE WHEN h.valid_to <> {sql.OPEN_END_DATE} OR {_SAME_AND_NO_SECOND_NAME} THEN h.valid_to
             ELSE {sql.TODAY} - (u.osm_id IS NOT NULL)::INT END AS valid_to
    FROM accepted h LEFT JOIN units u ON u.osm_id = h.osm_id
    UNION ALL
    SELECT osm_id, par_osm_id, name, name_en, level, {sql.TODAY}, {sql.OPEN_END_DATE} FROM units u
    WHERE NOT EXISTS (FROM open_rows h WHERE {_SAME_AND_NO_SECOND_NAME})
"""
