"""Column expressions for labelling rows by condition."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def classify_edit(old: Column, new: Column) -> Column:
    """Classify the change between two unit structs as renamed, moved or both; null if neither."""
    renamed = ~old["name"].eqNullSafe(new["name"])
    moved = ~old["par_osm_id"].eqNullSafe(new["par_osm_id"])
    return first_matching_label(
        {"renamed_moved": renamed & moved, "renamed": renamed, "moved": moved}
    )
