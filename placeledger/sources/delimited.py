"""Read and write the delimited text format used by level files and history exports.

Files are UTF-8 and ';'-delimited, with an uppercase header. Double-quoted fields may contain ';'
and backslash-escaped quotes or backslashes. Empty fields are null, and whitespace is preserved.
A path may also point to a folder of part files that each start with the same header.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import regexp_replace, split
from pyspark.sql.types import StringType, StructField, StructType

from placeledger.errors import InputError
from placeledger.sources.storage import Storage

SEPARATOR = ";"
_DIALECT = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": "\\",
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches a quoted field. Group 1 matches only if the field is not empty.
_QUOTED_FIELD = r'(?s)(?<![^;])(?:""|(")(?:[^"\\]++|\\.)*+")'


def read_header(spark: SparkSession, path: str) -> str:
    """Return the file's header line, or an empty string if the file has no text."""
    storage = Storage(spark, path)
    if not storage.exists(path):
        raise InputError(f"missing file {path}")
    return storage.first_line(path)


def header_line(columns: Sequence[str]) -> str:
    """Return the contents of a header-only file with the given columns."""
    return SEPARATOR.join(columns).upper() + "\n"


def delimited_reader(spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
    """Return a reader for this format that maps fields to `columns` by position, as strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**_DIALECT).schema(schema)


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], *, keep_others: bool = False
) -> DataFrame:
    """Read `columns` as strings, matching them to the file's header case-insensitively.

    Missing fields become null, extra fields are dropped and blank lines are skipped. Spark applies
    a schema by position, so the schema is built from the header, and each part file is validated
    against it on read.
    """
    header = next(csv.reader([read_header(spark, path)], delimiter=SEPARATOR))
    header = [name if name.upper() in header else name.upper() for name in header]
    selected_columns = [column.upper() for column in columns]
    if invalid_columns := [
        name for name in selected_columns if header.count(name) != 1
    ]:
        raise InputError(
            f"missing or repeated column {', '.join(invalid_columns)} in {path}"
        )
    if keep_others:
        selected_columns += [name for name in header if name not in selected_columns]
    field_names = [
        name if name in selected_columns else f"_unused{index}"
        for index, name in enumerate(header)
    ]
    reader = delimited_reader(spark, field_names).options(
        enforceSchema=False, columnPruning=True
    )
    df = reader.csv(path, recursiveFileLookup=True)
    return df.selectExpr(
        *[f"`{name}` AS `{name.lower()}`" for name in selected_columns]
    )


def delimited_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df` in this format, with its uppercased column names as the header."""
    renamed_df = df.toDF(*[column.upper() for column in df.columns])
    return renamed_df.write.format("csv").options(**_DIALECT)


def write_delimited(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write part files to a new folder. `single_file` uses one task, so it suits small outputs only."""
    delimited_writer(df.repartition(1) if single_file else df).save(path)


def field_presence_markers(line: Column) -> Column:
    """Return an array with one marker per field of a raw line, empty exactly when the field is."""
    return split(regexp_replace(line, _QUOTED_FIELD, "$1"), SEPARATOR)
