"""Validate and filter history rows, and convert between the typed and text schemas."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StringType

from placeledger.functions.dates import date_to_text, day_literal, is_open, text_to_date
from placeledger.functions.labels import first_matching_label
from placeledger.model import (
    HISTORY_COLUMNS,
    INFERRED_COLUMN,
    OPEN_END_DATE,
    OPEN_END_TEXT,
    PERIOD_COLUMNS,
)

# When versions of an id overlap on a day, the last in this order takes precedence. Nulls sort first.
VERSION_ORDER = ("valid_from", "valid_to", "level", "par_osm_id", "name")


def is_text(history: DataFrame) -> bool:
    """Return whether the history stores its dates as strings, as delimited files do."""
    return isinstance(history.schema["valid_to"].dataType, StringType)


def to_stored_date(history: DataFrame, day: date) -> Column:
    """Return `day` as a literal in the history's date representation."""
    if not is_text(history):
        return day_literal(day)
    return lit(OPEN_END_TEXT if day == OPEN_END_DATE else day.isoformat())


def is_rejected(history: DataFrame) -> Column:
    """Return whether a row is missing the id or a date required for a merge.

    In a text history, `valid_from` is passed through unparsed, so it may be null.
    """
    is_incomplete = isnull("osm_id") | isnull("valid_to")
    return is_incomplete if is_text(history) else is_incomplete | isnull("valid_from")


def reject_reason(history: DataFrame) -> Column:
    """Return the reason a row is rejected, or null if it is accepted."""
    return first_matching_label(
        {"null_id": isnull("osm_id"), "null_date": is_rejected(history)}
    )


def rejected_rows(history: DataFrame) -> DataFrame:
    """Return the rows excluded from a merge, with their `reason`."""
    return history.where(is_rejected(history)).withColumn(
        "reason", reject_reason(history)
    )


def accepted_rows(history: DataFrame) -> DataFrame:
    """Return the rows that a merge processes or passes through."""
    return history.where(~is_rejected(history))


def open_rows(history: DataFrame) -> DataFrame:
    """Return the accepted rows that are still current; only these can change in a merge."""
    return accepted_rows(history).where(
        col("valid_to") == to_stored_date(history, OPEN_END_DATE)
    )


def closed_rows(history: DataFrame) -> DataFrame:
    """Return the accepted rows whose validity period is closed."""
    return accepted_rows(history).where(
        col("valid_to") != to_stored_date(history, OPEN_END_DATE)
    )


def valid_versions(history: DataFrame) -> DataFrame:
    """Return typed history rows that have an id and cover at least one day, keeping duplicates."""
    return history.where(isnotnull("osm_id") & (col("valid_from") <= col("valid_to")))


def extra_columns(history: DataFrame) -> list[str]:
    """Return the columns beyond the six standard `HISTORY_COLUMNS`."""
    return [column for column in history.columns if column not in HISTORY_COLUMNS]


def extra_delivery_columns(history: DataFrame) -> list[str]:
    """Return the extra columns populated from deliveries."""
    return [column for column in extra_columns(history) if column != INFERRED_COLUMN]


def is_placeholder(history: DataFrame) -> Column:
    """Return whether the row is an inferred placeholder for a unit that was never delivered."""
    if INFERRED_COLUMN not in history.columns:
        return lit(False)
    return col(INFERRED_COLUMN).try_cast("boolean").eqNullSafe(True)


def latest_versions(df: DataFrame, *group_by: str) -> DataFrame:
    """Return the last row in `VERSION_ORDER` per id and optional `group_by` columns."""
    version = struct(*VERSION_ORDER, *extra_columns(df))
    latest = df.groupBy("osm_id", *group_by).agg(F.max(version).alias("last"))
    return latest.select(*[c if c == "osm_id" else f"last.{c}" for c in df.columns])


def to_text(history: DataFrame) -> DataFrame:
    """Format the level and dates of a typed history as strings for delimited files."""
    dates = {column: date_to_text(col(column)) for column in PERIOD_COLUMNS}
    return history.withColumns({"level": col("level").cast("string"), **dates})


def from_text(text_history: DataFrame) -> DataFrame:
    """Parse a text history into typed columns without failing on, dropping or repairing bad rows.

    Unparseable values become null. `status` holds a row's first validation error, or 'open' or
    'closed' if it is valid. A row is 'swapped' if its `valid_from` is the open-end sentinel.
    """
    level = col("level")
    parsed = text_history.withColumns(
        {
            "starts_with_marker": col("valid_from") == OPEN_END_TEXT,
            "level": when(level.rlike(r"\A[0-9]{1,2}\z"), level.try_cast("int")),
            **{column: text_to_date(col(column)) for column in PERIOD_COLUMNS},
        }
    )
    is_inverted = col("valid_from") > col("valid_to")
    status_rules = {
        "null_id": isnull("osm_id"),
        "bad_level": isnull("level"),
        "bad_date": isnull("valid_from") | isnull("valid_to"),
        "swapped": is_inverted & col("starts_with_marker"),
        "inverted": is_inverted,
        "open": is_open(),
    }
    return parsed.withColumn(
        "status", first_matching_label(status_rules, "closed")
    ).drop("starts_with_marker")
