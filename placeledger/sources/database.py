"""JDBC access: bulk reads and writes on the executors, and small statements on the driver."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from placeledger.errors import InputError
from placeledger.scratch import new_scratch_path
from placeledger.session import is_local

SETTING_PREFIX = "spark.placeledger.jdbc."
PASSWORD_VARIABLE = "PLACELEDGER_JDBC_PASSWORD"

# SQLSTATE codes for "no such table": PostgreSQL; Derby; MySQL, SQL Server and H2; Db2.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42X05", "42S02", "42704")
# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION_CLASS = "23"
# Only explicit partition predicates are sent to the database. Predicate pushdown is disabled
# because the database's string comparisons may ignore case or trailing spaces.
_TRANSFER_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "pushDownPredicate": "false",
}
# For the same reason, these per-dialect templates make comparisons respect case and trailing spaces.
_EXACT_MATCH_TEMPLATES = {
    "mysql": "CAST({} AS BINARY)",
    "mariadb": "CAST({} AS BINARY)",
    "sqlserver": "CAST(CAST({} AS NVARCHAR(MAX)) AS VARBINARY(MAX))",
}
_DEFAULT_EXACT_MATCH_TEMPLATE = "{} || '.'"
# SQL type for string lookup columns. Every common database can index it.
_INDEXABLE_TEXT_TYPE = "VARCHAR(700)"
# java.sql.Types codes for CHAR, VARCHAR, LONGVARCHAR, their national variants, and CLOB/NCLOB.
_PLAIN_TEXT_TYPES = (1, 12, -1, -15, -9, -16)
_LARGE_TEXT_TYPES = (2005, 2011)


class ConstraintError(Exception):
    """Raised when a statement violates a constraint, such as by inserting a duplicate key."""


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings for the history table, including the per-job connection limit."""

    url: str = field(repr=False)
    table: str = "unit_history"
    connections: int = 4
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSettings | None":
        """Read the `spark.placeledger.jdbc.*` settings, or return None if `url` is not set.

        Keys other than `url`, `table` and `connections` become connection properties, e.g. `user`.
        `driver` sets the JDBC driver class, which is otherwise discovered in the application's jars.
        The password may come from the environment instead, which keeps it out of event logs.
        """
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            return None
        if PASSWORD_VARIABLE in os.environ:
            options["password"] = os.environ[PASSWORD_VARIABLE]
        return cls(
            url=options.pop("url"),
            table=options.pop("table", cls.table),
            connections=int(options.pop("connections", cls.connections)),
            properties=options,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "DatabaseSettings":
        """Return settings for a new embedded Derby database in the shared folder (local mode only)."""
        database_uri = urlparse(new_scratch_path(spark, "database"), scheme="file")
        if not is_local(spark) or database_uri.scheme != "file":
            raise InputError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        return cls(f"jdbc:derby:{database_uri.path};create=true")


@dataclass(frozen=True)
class TableColumn:
    """Column metadata for building SQL: the quoted identifier and an expression for comparisons."""

    quoted: str
    comparable: str
    is_text: bool


class Database:
    """JDBC client for the database configured in `settings`."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self._spark = spark
        self._settings = settings
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            settings.url
        )

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def same_text(self, left: str, right: str) -> str:
        """Build an exact string equality predicate that can still use an index."""
        template = _EXACT_MATCH_TEMPLATES.get(
            self._settings.url.split(":")[1], _DEFAULT_EXACT_MATCH_TEMPLATE
        )
        return (
            f"{left} = {right} AND {template.format(left)} = {template.format(right)}"
        )

    def columns(self, table: str) -> dict[str, TableColumn]:
        """Return the column metadata of `table`, keyed by lowercase name."""
        with closing(self._connect()) as connection:
            query = f"SELECT * FROM {table} WHERE 1 = 0"
            metadata = connection.createStatement().executeQuery(query).getMetaData()
            columns_by_name = {}
            for position in range(1, metadata.getColumnCount() + 1):
                name, jdbc_type = metadata.getColumnLabel(
                    position
                ), metadata.getColumnType(position)
                quoted, is_clob = self.quote(name), jdbc_type in _LARGE_TEXT_TYPES
                comparable = (
                    f"CAST({quoted} AS {_INDEXABLE_TEXT_TYPE})" if is_clob else quoted
                )
                is_text = is_clob or jdbc_type in _PLAIN_TEXT_TYPES
                columns_by_name[name.lower()] = TableColumn(quoted, comparable, is_text)
            return columns_by_name

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching a SQL condition."""
        return int(self.first_row(f"SELECT COUNT(*) FROM {table} WHERE {condition}")[0])

    def range_slices(
        self, table: str, partition_column: str, condition: str
    ) -> list[str]:
        """Build partition predicates for the rows matching `condition`, at most one per connection.

        Each covers a range of `partition_column`, with nulls in the first. The database finds the
        boundaries in one pass over the column's index, so ranges are even and follow its collation.
        """
        column = self.columns(table)[partition_column]
        key_expr, bounds = column.comparable, []
        partition_size = self.count(table) // self._settings.connections
        offset_clause = f"OFFSET {partition_size} ROWS FETCH FIRST 1 ROWS ONLY"
        if self._dialect.getLimitClause(1).startswith("LIMIT"):
            offset_clause = f"LIMIT 1 OFFSET {partition_size}"
        while len(bounds) < self._settings.connections - 1:
            seek_predicate = (
                f"{key_expr} > {bounds[-1]}" if bounds else f"{key_expr} IS NOT NULL"
            )
            row = self.first_row(
                f"SELECT {key_expr} FROM {table} WHERE {seek_predicate} ORDER BY 1 {offset_clause}"
            )
            if not row:
                break
            bounds.append(
                self._dialect.compileValue(row[0]) if column.is_text else row[0]
            )
        if not bounds:
            return [condition]
        predicates = [
            f"{key_expr} >= {low} AND {key_expr} < {high}"
            for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{key_expr} < {bounds[0]} OR {key_expr} IS NULL",
            *predicates,
            f"{key_expr} >= {bounds[-1]}",
        ]
        return [f"({condition}) AND ({predicate})" for predicate in predicates]

    def has_table(self, table: str) -> bool:
        """Return whether `table` exists. Other errors propagate to avoid a false initial load."""
        try:
            self.first_row(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def read(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read `table` with one partition per predicate and lowercase the column names."""
        df = self._spark.read.jdbc(
            self._settings.url, table, predicates=predicates, properties=self._options
        )
        return df.toDF(*map(str.lower, df.columns))

    def create(
        self, table: str, df: DataFrame, lookup_columns: Sequence[str] = ()
    ) -> None:
        """Write `df` to a new table. Only string columns in `lookup_columns` get a length limit."""
        writer = df.write.option("numPartitions", self._settings.connections)
        if varchar_columns := [
            name
            for name, dtype in df.dtypes
            if name in lookup_columns and dtype == "string"
        ]:
            column_types = ", ".join(
                f"{name} {_INDEXABLE_TEXT_TYPE}" for name in varchar_columns
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(
            self._settings.url, table, mode="errorifexists", properties=self._options
        )

    def index(self, table: str, column: str) -> None:
        """Create an index on one column."""
        with self.transaction() as execute:
            execute(
                f"CREATE INDEX ix_{uuid4().hex[:24]} ON {table} ({self.quote(column)})"
            )

    def first_row(self, query: str) -> list[str] | None:
        """Run a small query and return its first row as strings, or None if there are no rows."""
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(query)
            if not result_set.next():
                return None
            return [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield a function that executes a statement, binding a string to each `?` placeholder.

        The function returns the number of affected rows. The transaction commits when the block
        exits, or rolls back if it raises.
        """
        with closing(self._connect()) as connection:

            def execute(statement: str, *params: str) -> int:
                with closing(connection.prepareStatement(statement)) as prepared:
                    for position, param in enumerate(params, 1):
                        prepared.setString(position, param)
                    try:
                        return prepared.executeUpdate()
                    except Py4JJavaError as error:
                        if _sql_state(error).startswith(_CONSTRAINT_VIOLATION_CLASS):
                            raise ConstraintError(
                                error.java_exception.getMessage()
                            ) from error
                        raise

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> JavaObject:
        return self._connection_factory.apply(-1)

    @cached_property
    def _connection_factory(self) -> JavaObject:
        """Spark's connection factory, which unlike plain JDBC can use the jars added at launch."""
        jvm = self._spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options)
        options_class = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions
        options = options_class(self._settings.url, self._settings.table, scala_options)
        return self._dialect.createConnectionFactory(options)

    @cached_property
    def _options(self) -> dict[str, str]:
        options = {**_TRANSFER_OPTIONS, **self._settings.properties}
        return (
            options
            if "driver" in options
            else {**options, "driver": self._find_jdbc_class()}
        )

    def _find_jdbc_class(self) -> str:
        java = self._spark._jvm.java
        driver_interface = java.lang.Class.forName("java.sql.Driver")
        drivers = java.util.ServiceLoader.load(driver_interface).iterator()
        for driver in drivers:
            if driver.acceptsURL(self._settings.url):
                return driver.getClass().getName()
        raise InputError(f"no jar serves {SETTING_PREFIX}url; add one with --jars")


def _sql_state(error: Py4JJavaError) -> str:
    return error.java_exception.getSQLState() or ""
