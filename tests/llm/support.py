"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeledger.llm.tables import SCHEMAS

DOC_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "İstanbul ΟΔΟΣ e\u0301",
    "𝔘𝔫𝔦 😀\u00a0梦",
    "a\nb  c ",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is"]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random ten-word sentences separated by spaces or newlines."""
    sentences = (
        " ".join(generate_words(rng, 10)).capitalize() + "."
        for _ in range(n_words // 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *[f"'clutter' AS `{name}`" for name in (*names, "odd.name")]
    )


def evaluate(spark: SparkSession, column: Column, texts: Iterable[str | None]) -> list:
    """Evaluate an expression over the `text` column and return the results in input order."""
    results = (
        make_df(spark, enumerate(texts))
        .select("doc_id", column.alias("result"))
        .toArrow()
    )
    return results.sort_by("doc_id")["result"].to_pylist()


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(table(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the corpus tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
