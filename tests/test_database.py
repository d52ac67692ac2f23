"""Tests for the JDBC history store, using an embedded database that opens no network port."""

import os
import shlex
import shutil
import subprocess
import sys
from datetime import date
from zipfile import ZipFile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from placeledger.errors import InputError
from placeledger.model import DELIVERY_COLUMNS
from placeledger.sources.database import (
    PASSWORD_VARIABLE,
    SETTING_PREFIX,
    Database,
    DatabaseSettings,
)
from placeledger.sources.delimited import header_line
from placeledger.sources.stores import Run
from tests.support import assert_same_rows, make_history_df, make_version

MONDAY = date(2024, 7, 1)
# Test JDBC driver that delegates jdbc:derby-wrapped: URLs to the embedded Derby driver.
WRAPPER_SOURCE = """
import java.sql.*;
import java.util.Properties;

public class Wrapper extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) {
        return url.startsWith("jdbc:derby-wrapped:");
    }

    public Connection connect(String url, Properties info) throws SQLException {
        return acceptsURL(url) ? super.connect(url.replace("-wrapped", ""), info) : null;
    }
}
"""


@pytest.fixture
def settings(spark) -> DatabaseSettings:
    return DatabaseSettings.embedded(spark)


def track_deletions(spark, settings: DatabaseSettings) -> DataFrame:
    """Add a delete trigger to the history table and return a DataFrame of the ids it records."""
    database = Database(spark, settings)
    with database.transaction() as execute:
        execute("CREATE TABLE deleted (id VARCHAR(20))")
        execute(
            f"CREATE TRIGGER watch AFTER DELETE ON {settings.table} REFERENCING OLD AS gone "
            'FOR EACH ROW INSERT INTO deleted VALUES (gone."osm_id")'
        )
    return database.read("deleted", ["1 = 1"])


def test_settings_load_from_session_and_repr_hides_password(spark, monkeypatch):
    session = spark.newSession()
    assert DatabaseSettings.from_session(session) is None
    # The URL and credentials are dummy values.
    conf = {
        "url": "jdbc:example:host",
        "table": "units",
        "connections": "9",
        "user": "clerk",
    }
    for key, value in conf.items():
        session.conf.set(SETTING_PREFIX + key, value)
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up")

    actual = DatabaseSettings.from_session(session)
    credentials = {"user": "clerk", "password": "made-up"}
    assert actual == DatabaseSettings("jdbc:example:host", "units", 9, credentials)
    assert "made-up" not in repr(actual)


def test_partitioned_read_returns_each_row_exactly_once(spark, settings, work):
    ids = [*map(str, range(120)), None, "", "7 ", "-7", "x"]
    rows = [make_version(osm_id, None, "long " * 400) for osm_id in ids]
    work.database_history(settings).load(make_history_df(spark, *rows))
    for connections in (1, 3, 12):
        store = work.database_history(
            DatabaseSettings(settings.url, connections=connections)
        )
        assert_same_rows(store.read(), rows)
    with pytest.raises(InputError, match="exists already"):
        store.load(make_history_df(spark))


def test_staging_is_retried_when_write_duplicates_rows(
    spark, settings, work, monkeypatch
):
    original_create, attempts = Database.create, []

    def duplicate_on_first_attempt(
        database: Database, table: str, rows, searched
    ) -> None:
        original_create(
            database, table, rows if attempts else rows.union(rows), searched
        )
        attempts.append(table)

    monkeypatch.setattr(Database, "create", duplicate_on_first_attempt)
    store = work.database_history(settings)
    store.load(make_history_df(spark, make_version("1", None, "A")))
    assert_same_rows(store.read(), [make_version("1", None, "A")])
    assert not Database(spark, settings).has_table(attempts[0])


def test_unreachable_database_is_not_treated_as_initial_load(spark, settings, work):
    missing_db_settings = DatabaseSettings(settings.url.removesuffix(";create=true"))
    with pytest.raises(Py4JJavaError, match="not found"):
        work.database_history(missing_db_settings).begin(Run(MONDAY))


@pytest.mark.skipif(
    not shutil.which("javac"), reason="building the jar needs a Java compiler"
)
def test_loads_jdbc_driver_from_spark_submit_jars(spark, tmp_path):
    (tmp_path / "Wrapper.java").write_text(WRAPPER_SOURCE)
    class_path = spark._jvm.System.getProperty("java.class.path")
    javac_cmd = ["javac", "-proc:none", "-cp", class_path]
    subprocess.run([*javac_cmd, tmp_path / "Wrapper.java"], check=True)
    with ZipFile(tmp_path / "wrapper.jar", "w") as jar:
        jar.write(tmp_path / "Wrapper.class", "Wrapper.class")
        jar.writestr("META-INF/services/java.sql.Driver", "Wrapper\n")
    (tmp_path / "admin_lev8.txt").write_text(header_line(DELIVERY_COLUMNS) + "1;Town\n")

    submit_args = [
        *("--master", "local[2]", "--jars", tmp_path / "wrapper.jar"),
        *("--conf", f"{SETTING_PREFIX}url=jdbc:derby-wrapped:memory:units;create=true"),
        *("--conf", "spark.sql.shuffle.partitions=2", "pyspark-shell"),
    ]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": shlex.join(map(str, submit_args)),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    refresh_cmd = [
        sys.executable,
        "-m",
        "placeledger",
        "refresh",
        tmp_path,
        "--store",
        "jdbc",
    ]
    result = subprocess.run(
        [*refresh_cmd, "--levels", "8"],
        env=env,
        cwd=tmp_path,
        capture_output=True,
        text=True,
    )
    assert "published=True, history_rows=1" in result.stderr, result.stderr[-3000:]
