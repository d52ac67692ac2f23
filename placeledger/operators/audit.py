"""Audit checks for a stored history: integrity violations and reconciliation between copies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from placeledger.functions.dates import is_open
from placeledger.model import HISTORY_COLUMNS
from placeledger.operators.groups import apply_per_key
from placeledger.operators.skew import HotKeys


def find_violations(history: DataFrame) -> DataFrame:
    """Count violating rows per id and rule. The result is empty for a valid history.

    Rows without an id are reported only as 'null_id'. Other rows are checked for 'null_level',
    'null_date', 'inverted', 'repeated', 'many_open', and 'overlap' with another row of their id.
    """
    rows = history.select(*HISTORY_COLUMNS)
    per_id = apply_per_key(
        rows, HotKeys.find(rows, ["osm_id"]), lambda df, _: _count_violations(df)
    )
    rule_applies = isnull("osm_id") == (col("violation") == "null_id")
    return per_id.unpivot("osm_id", None, "violation", "n_rows").where(
        rule_applies & isnotnull("n_rows")
    )


def _count_violations(history: DataFrame) -> DataFrame:
    """Count violations per id, one column per rule. Windows see one row per id and start date."""
    copies = col("copies")
    has_valid_period = col("valid_from") <= col("valid_to")
    row_checks = {
        "null_level": isnull("level"),
        "null_date": isnull("valid_from") | isnull("valid_to"),
        "inverted": ~has_valid_period,
        "repeated": copies > 1,
    }
    conditions = {
        **row_checks,
        "any": lit(True),
        "open": is_open(),
        "covering": has_valid_period,
    }
    per_start = (
        history.groupBy(*HISTORY_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("osm_id", "valid_from")
        .agg(
            F.max(when(has_valid_period, col("valid_to"))).alias("last_day"),
            *[
                F.sum(when(cond, copies)).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )

    window = Window.partitionBy("osm_id", "is_void").orderBy("valid_from")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (
        (col("covering") > 1)
        | (F.max("last_day").over(preceding_window) >= col("valid_from"))
        | (lead("valid_from").over(window) <= col("last_day"))
    )
    n_open = F.sum("open")
    return (
        per_start.withColumn("is_void", isnull("covering"))
        .withColumn("overlap", when(overlaps, col("covering")))
        .groupBy("osm_id")
        .agg(
            F.sum("any").alias("null_id"),
            when(n_open > 1, n_open).alias("many_open"),
            *[F.sum(rule).alias(rule) for rule in (*row_checks, "overlap")],
        )
    )


def reconcile(
    left: DataFrame, right: DataFrame, left_count: str, right_count: str
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables, with both counts.

    Every distinct row has to be shuffled, and Spark adds 8 to 15 bytes per string value, about the
    size of an id or a date. A row's string columns are therefore compared as one encoded string.
    """
    in_left = col("in_left")
    rows = left.withColumn("in_left", lit(True))
    rows = rows.unionByName(right.withColumn("in_left", lit(False)))
    string_cols = [column for column, dtype in rows.dtypes if dtype == "string"]
    other_cols = [column for column in left.columns if column not in string_cols]
    return (
        rows.groupBy(*other_cols, _encode_row(string_cols).alias("_line"))
        .agg(count_if(in_left).alias(left_count), count_if(~in_left).alias(right_count))
        .where(col(left_count) != col(right_count))
        .withColumns(
            {column: _decode_field("_line", i) for i, column in enumerate(string_cols)}
        )
        .select(*left.columns, left_count, right_count)
    )


def _encode_row(columns: Sequence[str]) -> Column:
    """Join string columns with ';', percent-encoding '%' and ';' and writing null as '%'."""

    def encode_field(column: str) -> Column:
        text = replace(replace(column, lit("%"), lit("%25")), lit(";"), lit("%3B"))
        return coalesce(text, lit("%"))

    return concat_ws(";", *map(encode_field, columns))


def _decode_field(encoded_col: str, index: int) -> Column:
    """Decode one field of an `_encode_row` string. Unlike `split`, this preserves invalid UTF-8."""
    field = substring_index(substring_index(encoded_col, ";", index + 1), ";", -1)
    text = nullif(field, lit("%"))
    return replace(replace(text, lit("%3B"), lit(";")), lit("%25"), lit("%"))


def with_id_key(history: DataFrame) -> DataFrame:
    """Add `key`, a null-safe join key that wraps the id in a struct."""
    return history.withColumn("key", struct("osm_id"))


def find_stale_ids(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the `key` and `n_stored` row count of each id whose rows differ between histories.

    Rows are compared exactly, as multisets. All null ids are treated as one id.
    """
    is_stored = col("is_stored")
    per_row = (
        stored.withColumn("is_stored", lit(True))
        .unionByName(expected.withColumn("is_stored", lit(False)))
        .groupBy(*stored.columns)
        .agg(
            count_if(is_stored).alias("n_stored"),
            count_if(~is_stored).alias("n_wanted"),
        )
    )
    differs = bool_or(col("n_stored") != col("n_wanted")).alias("differs")
    per_id = (
        with_id_key(per_row)
        .groupBy("key")
        .agg(F.sum("n_stored").alias("n_stored"), differs)
    )
    return per_id.where("differs").drop("differs")


def count_rows_per_table(*tables: DataFrame) -> list[int]:
    """Count the rows of several tables in a single job."""
    tagged = [
        table.select(lit(index).alias("table")) for index, table in enumerate(tables)
    ]
    counts = dict(reduce(DataFrame.union, tagged).groupBy("table").count().collect())
    return [counts.get(index, 0) for index in range(len(tables))]


def table_fingerprint(history: DataFrame) -> DataFrame:
    """Compute a one-row fingerprint for comparing copies of a history without shuffling them.

    It holds the row count and checksums over the ids and over whole rows. It is independent of
    row order, but a missing, duplicated or modified row almost certainly changes it.
    """

    def checksum(*columns: str) -> Column:
        row_hash = xxhash64(*columns, *map(isnull, columns))
        return F.sum(row_hash.cast("decimal(38,0)")).cast("string")

    return history.agg(
        count("*").alias("n_rows"),
        checksum("osm_id").alias("id_checksum"),
        checksum(*history.columns).alias("row_checksum"),
    )
