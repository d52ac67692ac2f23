"""Schemas and readers for the typed input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeledger.errors import InputError
from placeledger.model import ALL_LEVELS, HISTORY_COLUMNS, ancestor_column
from placeledger.sources.storage import Storage

_ANCESTORS = ", ".join(
    f"{ancestor_column(level)} string" for level in reversed(ALL_LEVELS)
)
_DELIVERY = f"osm_id string, name string, name_en string, {_ANCESTORS}, level int"

HISTORY_SCHEMA = "osm_id string, par_osm_id string, name string, level int, valid_from date, valid_to date"
TEXT_HISTORY_SCHEMA = ", ".join(f"{column} string" for column in HISTORY_COLUMNS)

SCHEMAS = {
    "extract_files": "file_name string, header string",
    "extract_lines": "line_id bigint, file_name string, line string",
    "admin_extract": _DELIVERY,
    "extract_series": f"{_DELIVERY}, extract_date date, received_at timestamp",
    "admin_history": HISTORY_SCHEMA,
    "csv_history": TEXT_HISTORY_SCHEMA,
    "unit_changes": (
        "change_id bigint, osm_id string, op string, par_osm_id string, name string, level int, "
        "editor_id bigint, changed_at timestamp, received_at timestamp"
    ),
    "change_reviews": "change_id bigint, harmful int",
    "registrations": (
        "registration_id bigint, osm_id string, place_name string, event_date date, persons int, "
        "received_at timestamp"
    ),
    "successor_pairs": "pair_id bigint, old_osm_id string, new_osm_id string, same_place int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_typed(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read an external Parquet table and validate that it has every column of the named schema.

    Applying the schema alone would read a missing column as null, and a merge would then treat
    every unit as changed or deleted. Extra columns are preserved with lowercase names.
    """
    if not Storage(spark, path).exists(path):
        raise InputError(f"missing table {path}")
    df = spark.read.parquet(path)
    target_schema = StructType.fromDDL(SCHEMAS[schema_name])
    source_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in target_schema.names if column not in source_columns
    ]:
        raise InputError(f"missing column {', '.join(missing)} in {path}")
    for field in df.schema:
        if field.name.lower() not in target_schema.names:
            target_schema.add(field.name.lower(), field.dataType)
    return df.to(target_schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan using it."""
    return spark.createDataFrame([], schema).where("false")
