"""Convert delivered rows to units: resolve each row's parent and deduplicate by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    negate,
    struct,
    when,
)

from placeledger.functions.labels import all_of, first_matching_label
from placeledger.model import (
    LOADED_LEVELS,
    PARENT_LEVELS,
    TRACKED_COLUMNS,
    UNIT_COLUMNS,
    ancestor_column,
)
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.skew import HotKeys

# Verdict for the one row per key that deduplication retains.
VERDICT_KEPT = "kept"


def resolve_parent(
    parent_levels: Sequence[int] = PARENT_LEVELS, coarser_only: bool = False
) -> Column:
    """Return the row's first non-null ancestor in `parent_levels`.

    If `coarser_only` is set, only levels above the row's own are considered.
    """
    ancestors = {level: ancestor_column(level) for level in parent_levels}
    if coarser_only:
        return coalesce(*[when(col("level") > n, col(ancestors[n])) for n in ancestors])
    return coalesce(*ancestors.values())


def stack_levels(
    delivery: DataFrame,
    levels: Sequence[int] | None = LOADED_LEVELS,
    parent_levels: Sequence[int] = PARENT_LEVELS,
    extra: Sequence[str] = (),
    coarser_only: bool = False,
) -> DataFrame:
    """Select the rows at `levels` (all rows if None) and add the parent from `resolve_parent`.

    Only the unit columns and those in `extra` are kept.
    """
    parent = resolve_parent(parent_levels, coarser_only).alias("par_osm_id")
    filtered = (
        delivery if levels is None else delivery.where(col("level").isin(*levels))
    )
    return filtered.select("osm_id", parent, "name", "level", *extra)


def explain_parents(
    delivery: DataFrame,
    levels: Sequence[int] = LOADED_LEVELS,
    parent_levels: Sequence[int] = PARENT_LEVELS,
) -> DataFrame:
    """Return each row's parent, the level it was found at, and its parent at coarser levels only.

    The two parents differ when a row lists itself, or a unit below it, as an ancestor.
    """
    candidate_levels = [
        when(isnotnull(ancestor_column(level)), level) for level in parent_levels
    ]
    return delivery.where(col("level").isin(*levels)).select(
        "osm_id",
        "name",
        "level",
        resolve_parent(parent_levels).alias("par_osm_id"),
        coalesce(*candidate_levels).alias("par_level"),
        resolve_parent(parent_levels, coarser_only=True).alias("strict_par_osm_id"),
    )


def deduplicate_units(df: DataFrame, keys: Sequence[str] = ("osm_id",)) -> DataFrame:
    """Keep one stacked row per key, preferring the finest level, then the lowest parent and name.

    Any extra columns break remaining ties. Rows with a null key are dropped.
    """
    preferred_row = F.min(struct(*dedup_sort_columns(_extra_columns(df, keys))))
    return (
        df.where(has_key(keys))
        .groupBy(*keys)
        .agg(preferred_row.alias("unit"))
        .select(
            *[column if column in keys else f"unit.{column}" for column in df.columns]
        )
    )


def check_keys(df: DataFrame, keys: Sequence[str] = ("osm_id",)) -> DataFrame:
    """Add a `verdict` column describing how `deduplicate_units` handles each stacked row."""
    extra = _extra_columns(df, keys)

    def add_preferred_row(subset: DataFrame, groups: KeyGroups) -> DataFrame:
        preferred_row = F.min(struct(*dedup_sort_columns(extra), "row"))
        return groups.with_totals(groups.numbered(subset), unit=preferred_row)

    with_preferred = apply_per_key(df, HotKeys.find(df, keys), add_preferred_row)
    return with_preferred.select(
        *df.columns, dedup_verdict(keys, extra).alias("verdict")
    )


def has_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return all_of(map(isnotnull, keys))


def dedup_sort_columns(extra: Sequence[str]) -> list[Column | str]:
    """Return sort columns that order each key's preferred row first and nulls last."""
    fields = [negate(col("level").try_cast("int")).alias("coarseness")]
    for column in (*TRACKED_COLUMNS, *extra):
        fields += [isnull(column).alias(f"lacks_{column}"), column]
    return [*fields, "level"]


def dedup_verdict(keys: Sequence[str], extra: Sequence[str]) -> Column:
    """Classify a numbered `row` against its key's preferred row in the `unit` struct.

    The preferred row is 'kept', exact duplicates are 'repeat', and rows with different values are
    'conflict'. Rows with a null key are 'null_id'.
    """
    value_columns = ("level", *TRACKED_COLUMNS, *extra)
    verdicts = {
        "null_id": ~has_key(keys),
        VERDICT_KEPT: col("row") == col("unit.row"),
        "repeat": all_of(
            equal_null(column, f"unit.{column}") for column in value_columns
        ),
    }
    return first_matching_label(verdicts, "conflict")


def _extra_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in (*UNIT_COLUMNS, *keys)]
