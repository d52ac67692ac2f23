"""Data model terminology and schema constants for the directory.

A *delivery* is a full extract of the directory for one day. A *unit* is a delivery's single row
for an id after deduplication and conflict resolution. The *history* is an SCD Type 2 table with
one row per *version* of a unit, valid from `valid_from` to `valid_to` inclusive. A version that
is still current is *open*.
"""

from collections.abc import Sequence
from datetime import date

# Sentinel end date of an open version, in typed tables and in delimited text.
OPEN_END_DATE = date(9999, 12, 31)
OPEN_END_TEXT = "31-12-9999"

# Administrative levels run from 2 (country) down to 10.
TOP_LEVEL = 2
ALL_LEVELS = tuple(range(TOP_LEVEL, 11))
# The levels that a refresh loads.
LOADED_LEVELS = (2, 3, 4, 5, 6, 8, 9)
# The levels searched when resolving a parent, finest first.
PARENT_LEVELS = (10, 9, 8, 6, 5, 4, 3, 2)

UNIT_COLUMNS = ("osm_id", "par_osm_id", "name", "level")
PERIOD_COLUMNS = ("valid_from", "valid_to")
HISTORY_COLUMNS = (*UNIT_COLUMNS, *PERIOD_COLUMNS)
# A change in one of these starts a new version; a change of level alone does not.
TRACKED_COLUMNS = ("par_osm_id", "name")
# Optional flag for inferred members: placeholder versions of ids referenced only by facts.
INFERRED_COLUMN = "inferred"


def ancestor_column(level: int) -> str:
    """Return the name of the delivery column that holds a row's ancestor at `level`."""
    return f"admin_l{level}d"


def delivery_columns(
    parent_levels: Sequence[int], extra: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the columns required in every level file."""
    return tuple(
        dict.fromkeys(("osm_id", "name", *map(ancestor_column, parent_levels), *extra))
    )


DELIVERY_COLUMNS = delivery_columns(PARENT_LEVELS)
