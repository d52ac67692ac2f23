"""End-to-end tests for the CLI commands, invoked as a scheduler or user would run them."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from placeledger import cli
from placeledger.model import DELIVERY_COLUMNS, LOADED_LEVELS
from placeledger.plans.journal import RunReport
from placeledger.queries.__main__ import main as run_job
from placeledger.queries.catalog import discover_jobs
from placeledger.queries.reports import HISTORY_AS_OF_SQL
from placeledger.queries.series import HISTORY_BACKFILL_SQL
from placeledger.sources.delimited import header_line
from tests.support import (
    assert_same_rows,
    make_history_df,
    run_sql,
    make_version,
    write_tables,
)

HISTORY_HEADER = "OSM_ID;PAR_OSM_ID;NAME;LEVEL;VALID_FROM;VALID_TO"


@pytest.fixture
def command(spark, work):
    """Provide a function that runs a command in the work directory and returns its exit code."""
    return lambda name, *args: cli.main([name, work.root, *map(str, args)], spark)


def write_delivery_files(folder: str, lines_by_level: dict[int, str]) -> None:
    Path(folder).mkdir(exist_ok=True)
    for level in LOADED_LEVELS:
        text = header_line(DELIVERY_COLUMNS) + lines_by_level.get(level, "")
        Path(folder, f"admin_lev{level}.txt").write_text(text)


def read_output_lines(output_dir: str) -> set[str]:
    (part_file,) = Path(output_dir.strip()).glob("part-*")
    return set(part_file.read_text().splitlines())


@pytest.mark.parametrize(
    "options",
    [
        ["surplus"],
        ["--run-date", "15.06.2024"],
        ["--max-vanished-share", "2"],
        ["--store", "jdbc", "--csv-history", "elsewhere"],
    ],
)
def test_invalid_arguments_print_usage_and_write_nothing(tmp_path, capsys, options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["refresh", str(tmp_path), *options])
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_missing_input_is_logged_and_fails_command(command, work, awkward_dir, caplog):
    assert command("refresh") == 1
    assert "admin_lev2.txt" in caplog.text
    assert command("catch-up", f"{awkward_dir}/admin_extract.parquet") == 1
    assert "missing column extract_date" in caplog.text
    write_delivery_files(work.root, {})
    assert command("refresh", "--store", "jdbc") == 1
    assert "jdbc.url" in caplog.text


def test_refresh_updates_external_csv_history(command, work, tmp_path, capsys):
    history_path = tmp_path / "units.csv"
    history_path.write_text(f"{HISTORY_HEADER}\n1;;Old;8;2020-01-01;31-12-9999\n")
    write_delivery_files(work.root, {8: "1;New;;;;6\n"})
    options = [
        "--csv-history",
        history_path,
        "--single-file",
        "--run-date",
        "2024-06-15",
    ]
    assert command("refresh", *options) == 0
    expected_lines = {
        "1;;Old;8;2020-01-01;2024-06-14",
        "1;6;New;8;2024-06-15;31-12-9999",
    }
    assert command("locate", "--csv-history", history_path) == 0
    assert read_output_lines(capsys.readouterr().out) == {
        HISTORY_HEADER,
        *expected_lines,
    }


def test_refresh_handles_padded_values_and_self_referencing_ancestors(command, work):
    write_delivery_files(work.root, {8: " 1 ; Town ;;;1;  ;;4\n"})
    assert (
        command("refresh", "--trim", "--coarser-parents", "--run-date", "2024-06-15")
        == 0
    )
    assert_same_rows(
        work.history.read(), [make_version("1", "4", "Town", start="2024-06-15")]
    )


def test_check_dry_run_and_partial_refresh(command, spark, work, capsys):
    stored = [
        make_version("1", None, "Land", 2),
        make_version("2", None, "Town"),
        make_version("3", None, "Gone"),
    ]
    work.history.load(make_history_df(spark, *stored))
    write_delivery_files(work.root, {8: "2; TOWN\n;No id\n"})
    options = [
        "--levels",
        8,
        "--partial",
        "--ignore-cosmetic",
        "--run-date",
        "2024-06-15",
    ]

    def run_and_capture(*args) -> str:
        assert command(*args) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|admin_lev8.txt|2|0|2|0|1||" in run_and_capture("check")
    assert "|8|closed|none|none|1|" in run_and_capture("refresh", *options, "--dry-run")
    assert work.history.table.numbers() == [1]
    assert command("refresh", *options) == 0
    closed_version = make_version("3", None, "Gone", end="2024-06-15")
    assert_same_rows(work.history.read(), [*stored[:2], closed_version])
    assert "|2024-06-15|merge|true|" in run_and_capture("log")
    assert run_and_capture("outdated", "--keep", 1).endswith("section=open\n")


def test_migrate_repair_and_export(command, spark, tmp_path, caplog, capsys):
    rows = ["1;;A;8;2020-01-01;2022-12-31"] * 2 + ["1;;B;8;31-12-9999;2023-01-01"]
    (tmp_path / "old.csv").write_text("\n".join([HISTORY_HEADER, *rows]))
    assert command("migrate", tmp_path / "old.csv") == 0
    assert command("audit") == 1
    assert "overlap: 2, repeated: 2" in caplog.text
    assert command("compact") == command("audit") == 0

    assert command("as-of", "2024-01-01", tmp_path / "day") == 0
    snapshot_df = spark.read.parquet(str(tmp_path / "day"))
    assert_same_rows(snapshot_df, [make_version("1", None, "B", start="2023-01-01")])
    assert command("rollback", "2022-06-30") == 0
    assert command("export", tmp_path / "new.csv", "--single-file") == 0
    assert read_output_lines(capsys.readouterr().out) == {
        HISTORY_HEADER,
        "1;;A;8;2020-01-01;31-12-9999",
    }


def test_catch_up_backfills_missing_history(command, work, awkward_dir):
    assert command("catch-up", f"{awkward_dir}/extract_series.parquet") == 0
    assert_same_rows(work.history.read(), run_sql(HISTORY_BACKFILL_SQL, awkward_dir))


def test_apply_feed_rejects_replay_and_quarantines_invalid_rows(
    command, work, awkward_dir
):
    assert command("apply-feed", f"{awkward_dir}/unit_changes.parquet") == 0
    assert command("apply-feed", f"{awkward_dir}/unit_changes.parquet") == 1
    reasons_df = work.journal.quarantined("edits").select("reason").distinct()
    assert_same_rows(reasons_df, [("null_id",), ("null_time",), ("unknown_op",)])
    assert not work.history.read().isEmpty()


def test_commands_use_existing_history_store_without_creating_another(
    command, spark, work, awkward_dir, caplog
):
    write_delivery_files(work.root, {8: "1;New\n"})
    Path(work.path("res.csv")).write_text(
        f"{HISTORY_HEADER}\n1;;Old;8;2020-01-01;31-12-9999\n"
    )
    assert command("refresh", "--run-date", "2024-06-15") == 0
    assert command("refresh", "--store", "parquet") == 1
    assert command("catch-up", f"{awkward_dir}/extract_series.parquet") == 1
    assert work.text_history().read().count() == 2 and not work.history.exists()

    work.history.load(make_history_df(spark))
    assert command("refresh", "--run-date", "2024-06-16") == 1
    assert f"{work.path('history')} and {work.path('res.csv')}" in caplog.text
    assert command("refresh", "--store", "parquet") == 0


def test_catch_up_tracks_extra_columns_and_feed_without_them_is_rejected(
    command, work, tmp_path, caplog
):
    Path(work.root).mkdir()
    header = header_line(["name_en", *DELIVERY_COLUMNS])
    Path(work.path("admin_lev8.txt")).write_text(f"{header}One;1;A\nTwo;2;B\n")
    assert (
        command(
            "refresh", "--levels", 8, "--track", "name_en", "--run-date", "2024-06-15"
        )
        == 0
    )
    common_fields = {"level": 8, "extract_date": date(2024, 7, 1)}
    next_delivery = [
        {"osm_id": "1", "name": "A", "name_en": "Uno", **common_fields},
        {"osm_id": "2", "name": "C", "name_en": "Two", **common_fields},
    ]
    write_tables(tmp_path, {"extract_series": next_delivery})

    assert command("catch-up", tmp_path / "extract_series.parquet") == 0
    expected = [
        ("A", "One", False),
        ("A", "Uno", True),
        ("B", "Two", False),
        ("C", "Two", True),
    ]
    actual_df = work.history.read().selectExpr(
        "name", "name_en", "year(valid_to) = 9999"
    )
    assert_same_rows(actual_df, expected)
    assert command("apply-feed", tmp_path / "unit_changes.parquet") == 1
    assert "the history tracks name_en" in caplog.text


def test_catch_up_rejects_history_with_custom_rules(command, work, awkward_dir, caplog):
    write_delivery_files(work.root, {8: "1;Town\n"})
    assert command("refresh", "--ignore-cosmetic", "--run-date", "2024-06-15") == 0
    assert command("compact") == 0
    assert command("catch-up", f"{awkward_dir}/extract_series.parquet") == 1
    assert "custom rules" in caplog.text


def test_log_shows_all_runs_unless_limited(command, work, capsys):
    for offset in range(1100):
        work.journal.record(
            RunReport(date(2020, 1, 1) + timedelta(offset), "merge", *[0] * 8)
        )
    for options, n_runs in (([], 1100), (["--last", 3], 3)):
        assert command("log", *options) == 0
        assert capsys.readouterr().out.count("merge") == n_runs


def test_all_catalog_jobs_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in guide] == []


def test_runs_catalog_job_by_name(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    run_job(["history_as_of", awkward_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), run_sql(HISTORY_AS_OF_SQL, awkward_dir)
    )
