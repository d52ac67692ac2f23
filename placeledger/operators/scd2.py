"""SCD Type 2 merge: compare a delivery with the open history rows, then close and insert versions.

Open and delivered rows are unioned and shuffled by key once. That shuffle deduplicates ids, matches
the two sides, and checks whether any open row already equals the unit; a join would need extra
shuffles for the deduplication and the equality check. Closed rows are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_sub,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from placeledger.functions.labels import all_of, first_matching_label
from placeledger.model import (
    HISTORY_COLUMNS,
    INFERRED_COLUMN,
    OPEN_END_DATE,
    TRACKED_COLUMNS,
    UNIT_COLUMNS,
)
from placeledger.operators import units
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.history import (
    closed_rows,
    is_placeholder,
    is_rejected,
    open_rows,
    reject_reason,
    to_stored_date,
)
from placeledger.operators.skew import HotKeys

# Merge actions for stored rows.
KEEP = "keep"
SUPERSEDE = "supersede"
CLOSE = "close"
ACTION_CARRY = "carry"
# Actions for a delivered unit whose key has no open row, only differing ones, or an equal one.
ACTION_INSERT = "insert"
ACTION_REPLACE = "replace"
ACTION_CONFIRM = "confirm"
# Action for rejected rows from either input.
ACTION_LEAVE_OUT = "leave_out"

CLOSING_ACTIONS = (SUPERSEDE, CLOSE)
INSERTING_ACTIONS = (ACTION_INSERT, ACTION_REPLACE)
# Columns that describe a row's merge outcome and are not part of the history schema.
OUTCOME_COLUMNS = ("action", "reason", "counts_key")


@dataclass(frozen=True)
class MergeRules:
    """Merge configuration: business keys, change detection and end-dating.

    Attributes:
        keys: Columns that identify a unit. A stored row with a null key matches no unit.
        tracked: Type 2 columns, where a change starts a new version. Comparison is null-safe.
        overwritten: Type 1 columns, updated in place without a new version.
        compare_as: Normalization functions applied to tracked columns for comparison.
        superseded_offset: A superseded version ends this many days before the run date.
        vanished_offset: The version of a missing unit ends this many days before the run date.
        closable: Predicate for the open rows to close when their unit is missing from the
            delivery; all of them if None. Placeholders are always excluded.
    """

    keys: tuple[str, ...] = ("osm_id",)
    tracked: tuple[str, ...] = TRACKED_COLUMNS
    overwritten: tuple[str, ...] = ()
    compare_as: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    superseded_offset: int = 1
    vanished_offset: int = 0
    closable: Column | None = None

    def __post_init__(self):
        if not self.keys or len(set(self._columns)) < len(self._columns):
            raise ValueError("rules need a key, and no column may have two roles")
        if not set(self.compare_as) <= set(self.tracked):
            raise ValueError("only tracked columns are compared")

    @property
    def extra_columns(self) -> tuple[str, ...]:
        """The delivered columns that these rules require in addition to `UNIT_COLUMNS`."""
        return tuple(column for column in self._columns if column not in UNIT_COLUMNS)

    @property
    def is_custom(self) -> bool:
        """Whether the rules are non-default, ignoring extra tracked columns and `closable`."""
        defaults = MergeRules(tracked=(*TRACKED_COLUMNS, *self.extra_columns))
        if set(self.tracked) != set(defaults.tracked):
            return True
        return replace(self, tracked=defaults.tracked, closable=None) != defaults

    def equals_unit(self) -> Column:
        """Check whether the row's tracked columns equal those in its `unit` struct."""

        def column_equals(column: str) -> Column:
            stored = col(column)
            delivered = col(f"unit.{column}")
            if normalize := self.compare_as.get(column):
                return stored.eqNullSafe(delivered) | normalize(stored).eqNullSafe(
                    normalize(delivered)
                )
            return stored.eqNullSafe(delivered)

        return all_of([isnotnull("unit"), *map(column_equals, self.tracked)])

    @property
    def _columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.tracked, *self.overwritten)


DEFAULT_RULES = MergeRules()


def build_initial_history(snapshot: DataFrame, run_date: date) -> DataFrame:
    """Build the initial history, with an open version for each unit starting on `run_date`."""
    return snapshot.withColumns(
        {"valid_from": lit(run_date), "valid_to": lit(OPEN_END_DATE)}
    )


def assign_merge_actions(
    history: DataFrame, delivered: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Assign an `action` to every open `history` row and every stacked `delivered` row.

    Either input may contain duplicate keys. The `unit` struct holds the key's top-ranked delivered
    row, if any. `reason` explains why a row was rejected. `counts_key` flags one closable open row
    per key, so counting the flagged rows gives a distinct key count.
    """
    rows = _union_inputs(open_rows(history), delivered)
    columns = [column for column in rows.columns if column != "is_stored"]
    extra = [
        column for column in columns if column not in (*HISTORY_COLUMNS, *rules.keys)
    ]
    is_stored = col("is_stored")
    is_delivered = ~col("is_stored")
    is_closable = is_stored & ~is_placeholder(history)
    if rules.closable is not None:
        is_closable &= rules.closable
    candidate = struct(*units.dedup_sort_columns(extra), "row")

    def match_rows(df: DataFrame, groups: KeyGroups) -> DataFrame:
        with_unit = groups.with_totals(
            groups.numbered(df),
            unit=F.min(when(is_delivered & units.has_key(rules.keys), candidate)),
            counted_row=F.min(when(is_closable, col("row"))),
        )
        return _with_equality_flags(with_unit, groups, rules)

    is_discarded = col("verdict") != units.VERDICT_KEPT
    action_conditions = {
        ACTION_LEAVE_OUT: is_discarded,
        ACTION_INSERT: is_delivered & isnull("any_equal"),
        ACTION_CONFIRM: is_delivered & col("any_equal"),
        ACTION_REPLACE: is_delivered,
        KEEP: col("is_equal"),
        SUPERSEDE: isnotnull("unit"),
        CLOSE: is_closable,
    }
    return (
        apply_per_key(rows, HotKeys.find(rows, rules.keys), match_rows)
        .withColumn(
            "verdict", when(is_delivered, units.dedup_verdict(rules.keys, extra))
        )
        .select(
            *columns,
            "unit",
            first_matching_label(action_conditions, ACTION_CARRY).alias("action"),
            when(is_discarded, concat(lit("delivered_"), "verdict")).alias("reason"),
            equal_null("row", "counted_row").alias("counts_key"),
        )
    )


def merge_with_outcomes(
    history: DataFrame,
    delivered: DataFrame,
    run_date: date,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the merge and return every row of both inputs with its `OUTCOME_COLUMNS`.

    The history may be typed or text, and its column types are preserved. A column present in only
    one input is null in rows from the other.
    """
    action = col("action")
    open_end = to_stored_date(history, OPEN_END_DATE)
    is_inserted = action.isin(*INSERTING_ACTIONS)
    updates = {
        column: when(action == KEEP, col(f"unit.{column}")).otherwise(col(column))
        for column in rules.overwritten
    }
    updates["valid_from"] = when(
        is_inserted, to_stored_date(history, run_date)
    ).otherwise(col("valid_from"))
    superseded_end = run_date - timedelta(rules.superseded_offset)
    vanished_end = run_date - timedelta(rules.vanished_offset)
    updates["valid_to"] = (
        when(is_inserted, open_end)
        .when(action == SUPERSEDE, to_stored_date(history, superseded_end))
        .when(action == CLOSE, to_stored_date(history, vanished_end))
        .otherwise(col("valid_to"))
    )
    merged = (
        assign_merge_actions(history, delivered, rules)
        .withColumns(updates)
        .drop("unit")
    )

    rejected = is_rejected(history)
    passthrough = history.where(rejected | (col("valid_to") != open_end)).withColumns(
        {
            "action": first_matching_label({ACTION_LEAVE_OUT: rejected}, ACTION_CARRY),
            "reason": concat(lit("stored_"), reject_reason(history)),
        }
    )
    return merged.unionByName(passthrough, allowMissingColumns=True)


def merge(
    history: DataFrame,
    delivered: DataFrame,
    run_date: date,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge one day's stacked rows into `history` and return the full updated history."""
    outcomes = merge_with_outcomes(history, delivered, run_date, rules)
    return outcomes.where(~col("action").isin(ACTION_CONFIRM, ACTION_LEAVE_OUT)).drop(
        *OUTCOME_COLUMNS
    )


def append_versions(
    history: DataFrame,
    periods: DataFrame,
    unmentioned_until: date,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Append the versions from multiple runs to a typed history in one pass.

    `periods` holds each id's incoming versions, at most one per day. Only the period flagged
    `is_first` is compared with the open rows: equal rows are kept in its place and take its end
    date, and the rest are closed the day before it starts. A period flagged `is_absent` is a
    deletion; it adds no version and closes open rows on its start date. Open rows of ids without a
    first period end on `unmentioned_until`. A placeholder stays open until its id has a version.
    The `extra` columns are also tracked.
    """
    stored = open_rows(history).withColumns(
        {"is_first": lit(False), "is_absent": lit(False)}
    )
    rules = MergeRules(tracked=(*TRACKED_COLUMNS, *extra, "is_absent"))
    first_period = when(
        col("is_first"), struct(*rules.tracked, "valid_from", "valid_to")
    )

    def match_rows(df: DataFrame, groups: KeyGroups) -> DataFrame:
        start = when(~col("is_stored") & ~col("is_absent"), col("valid_from"))
        with_unit = groups.with_totals(
            df, unit=F.min(first_period), first_start=F.min(start)
        )
        return _with_equality_flags(with_unit, groups, rules)

    valid_to = (
        when(~col("is_stored"), col("valid_to"))
        .when(is_placeholder(history), coalesce(date_sub("first_start", 1), "valid_to"))
        .when(isnull("unit"), lit(unmentioned_until))
        .when(col("is_equal"), col("unit.valid_to"))
        .when(col("unit.is_absent"), col("unit.valid_from"))
        .otherwise(date_sub("unit.valid_from", 1))
    )
    is_confirmed = col("is_first") & col("any_equal").eqNullSafe(True)
    return (
        apply_per_key(
            _union_inputs(stored, periods), HotKeys.find(stored, rules.keys), match_rows
        )
        .where(~col("is_absent") & ~is_confirmed)
        .withColumn("valid_to", valid_to)
        .select(*history.columns)
        .unionByName(closed_rows(history))
    )


def _union_inputs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both inputs with an `is_stored` flag, casting `incoming` to the stored column types."""
    stored_types = dict(stored.dtypes)
    if INFERRED_COLUMN in stored_types:
        incoming = incoming.withColumn(INFERRED_COLUMN, lit(False))
    casts = {
        column: col(column).cast(stored_types[column])
        for column, dtype in incoming.dtypes
        if stored_types.get(column, dtype) != dtype
    }
    return stored.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumns({**casts, "is_stored": lit(False)}),
        allowMissingColumns=True,
    )


def _with_equality_flags(
    rows: DataFrame, groups: KeyGroups, rules: MergeRules
) -> DataFrame:
    """Add `is_equal` (stored row equals its unit) and per-key `any_equal` (null if none stored)."""
    is_equal = rules.equals_unit() & ~is_placeholder(rows)
    compared = rows.withColumn("is_equal", when(col("is_stored"), is_equal))
    return groups.with_totals(compared, any_equal=F.max("is_equal"))


def classify_changes(
    history: DataFrame, delivered: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run the merge, labeling old and new values 'new', 'closed', 'unchanged' or 'updated'."""
    action = col("action")
    actions = {
        "new": ACTION_INSERT,
        "closed": CLOSE,
        "unchanged": KEEP,
        "updated": SUPERSEDE,
    }
    value_columns = [column for column in delivered.columns if column not in rules.keys]
    is_stored = action != ACTION_INSERT
    return (
        assign_merge_actions(history, delivered, rules)
        .where(action.isin(*actions.values()))
        .select(
            *rules.keys,
            first_matching_label(
                {label: action == actions[label] for label in actions}
            ).alias("change_type"),
            *[
                when(is_stored, col(c)).alias(f"old_{c}")
                for c in (*value_columns, "valid_from")
            ],
            *[col(f"unit.{c}").alias(f"new_{c}") for c in value_columns],
        )
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Count `classify_changes` rows by level and change type, separating changes to/from null."""
    change_type = col("change_type")

    def classify_transition(column: str) -> Column:
        old = col(f"old_{column}")
        new = col(f"new_{column}")
        conditions = {
            "none": change_type.isin("new", "closed"),
            "both_null": old.isNull() & new.isNull(),
            "filled": old.isNull(),
            "cleared": new.isNull(),
            "same": old == new,
        }
        return first_matching_label(conditions, "different")

    return changes.groupBy(
        coalesce("new_level", "old_level").alias("level"),
        change_type,
        classify_transition("name").alias("name_change"),
        classify_transition("par_osm_id").alias("parent_change"),
    ).agg(count("*").alias("n_rows"))
