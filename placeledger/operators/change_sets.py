"""Build the change set for a run and apply it to a replica of the history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from placeledger.functions.dates import is_open
from placeledger.operators import scd2
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.history import open_rows
from placeledger.operators.skew import HotKeys


def build_change_set(
    history: DataFrame,
    delivered: DataFrame,
    run_date: date,
    rules: scd2.MergeRules = scd2.DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that a merge closes ('close', 'supersede') or adds ('insert', 'replace')."""
    if rules.overwritten:
        raise ValueError(
            "a change set cannot carry values that are overwritten in place"
        )
    outcomes = scd2.merge_with_outcomes(open_rows(history), delivered, run_date, rules)
    changed = outcomes.where(
        col("action").isin(*scd2.CLOSING_ACTIONS, *scd2.INSERTING_ACTIONS)
    )
    return changed.select("action", *outcomes.drop(*scd2.OUTCOME_COLUMNS).columns)


def apply_change_set(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a change set into a typed history. The operation is idempotent.

    Changes are matched to open rows on every history column except `valid_to`.
    """
    rows = target.where(is_open()).unionByName(changes, allowMissingColumns=True)
    non_open_rows = target.where(isnull("valid_to") | ~is_open())
    action = col("action")
    is_stored = action.isNull()

    def match_changes(df: DataFrame, groups: KeyGroups) -> DataFrame:
        ends_on = F.min(when(action.isin(*scd2.CLOSING_ACTIONS), col("valid_to")))
        return groups.with_totals(df, ends_on=ends_on, is_present=F.max(is_stored))

    hot_keys = HotKeys.find(rows, rows.drop("valid_to", "action").columns)
    return (
        apply_per_key(rows, hot_keys, match_changes)
        .where(is_stored | (action.isin(*scd2.INSERTING_ACTIONS) & ~col("is_present")))
        .withColumn("valid_to", coalesce("ends_on", "valid_to"))
        .drop("action", "ends_on", "is_present")
        .unionByName(non_open_rows, allowMissingColumns=True)
    )
