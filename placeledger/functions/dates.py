"""Column expressions for dates, validity periods and their format in delimited text."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    trunc,
    try_element_at,
    unix_seconds,
    when,
)

from placeledger.model import OPEN_END_DATE, OPEN_END_TEXT

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, such as `date.min`."""
    return expr(f"date'{day.isoformat()}'")


def is_open() -> Column:
    """Return whether a typed history row is the current (open-ended) version."""
    return col("valid_to") == lit(OPEN_END_DATE)


def covers(day: Column | date) -> Column:
    """Return whether `day` is within the row's validity period, inclusive."""
    return lit(day).between(col("valid_from"), col("valid_to"))


def days_between_inclusive(start_col: str, end_col: str) -> Column:
    """Return the number of days from `start_col` to `end_col`, inclusive."""
    return datediff(end_col, start_col) + 1


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def next_date_in(day: str, dates: Sequence[date]) -> Column:
    """Return the entry in `dates` that follows the value of `day`, or null for the last entry."""
    map_entries = ", ".join(
        f"date'{current}', date'{following}'" for current, following in pairwise(dates)
    )
    if not map_entries:
        return lit(None).cast("date")
    return try_element_at(expr(f"map({map_entries})"), col(day))


def date_to_text(day: Column) -> Column:
    """Format a date for a delimited history as yyyy-MM-dd or the open-end sentinel."""
    return when(day == lit(OPEN_END_DATE), OPEN_END_TEXT).otherwise(day.cast("string"))


def text_to_date(text: Column) -> Column:
    """Parse the open-end sentinel or a valid yyyy-MM-dd date; return null otherwise."""
    return when(text == OPEN_END_TEXT, lit(OPEN_END_DATE)).when(
        text.rlike(_ISO_DATE), text.try_cast("date")
    )
