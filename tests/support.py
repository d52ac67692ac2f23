"""Test helpers for building small tables and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from placeledger.model import OPEN_END_DATE
from placeledger.operators.history import VERSION_ORDER
from placeledger.sources.tables import HISTORY_SCHEMA, SCHEMAS

INPUT_KINDS = ("sample", "awkward", "empty")
UNIT_SCHEMA = "osm_id string, par_osm_id string, name string, level int"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with null."""
    types = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def make_version(
    osm_id, parent_id, name, level=8, start="2023-01-01", end=str(OPEN_END_DATE)
) -> tuple:
    """Build one history row, parsing `start` and `end` as ISO dates."""
    return (
        osm_id,
        parent_id,
        name,
        level,
        *(day and date.fromisoformat(day) for day in (start, end)),
    )


def make_history_df(spark: SparkSession, *versions: tuple) -> DataFrame:
    return make_df(spark, versions, HISTORY_SCHEMA)


def make_units_df(spark: SparkSession, *units: tuple) -> DataFrame:
    return make_df(spark, units, UNIT_SCHEMA)


def make_delivery_df(spark: SparkSession, *units: tuple) -> DataFrame:
    """Build a delivery DataFrame from (id, parent, name, level) tuples."""
    columns = ("osm_id", "admin_l2d", "name", "level")
    return make_df(
        spark,
        [dict(zip(columns, unit, strict=True)) for unit in units],
        "admin_extract",
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, stripping the time zone from timestamp types."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def collect_row_counts(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each distinct row."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return Counter(result)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dicts keyed by column name."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute `df` and sum `metric` over its shuffle exchanges. AQE must be disabled."""

    def sum_metric(node) -> int:
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return value + sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def brute_force_daily_states(
    history: Iterable[dict], days: Iterable[date]
) -> dict[tuple[str, date], dict]:
    """Compute the effective version of each id on each of `days` by brute force."""

    def sort_key(row: dict) -> list[tuple]:
        return [
            (row.get(column) is not None, row.get(column)) for column in VERSION_ORDER
        ]

    required_cols = ("osm_id", "valid_from", "valid_to")
    valid_rows = sorted(
        (r for r in history if None not in map(r.get, required_cols)), key=sort_key
    )
    return {
        (row["osm_id"], day): row
        for day in days
        for row in valid_rows
        if row["valid_from"] <= day <= row["valid_to"]
    }


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_row_counts(actual)
    expected = collect_row_counts(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"
