"""Keeps the history of a directory of units. Every command works in a directory that holds:

admin_lev<N>.txt   the level files, unless --input names another folder
history/           the typed history, or else
history.csv        the delimited one, which may also be called res.csv or lie at --csv-history
backups/           for a history in a database, the changeable rows before each run
journal/           the run log and the quarantined rows
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from placeledger.errors import InputError, LedgerError, VerificationError
from placeledger.functions.text import name_key, trim_to_null
from placeledger.model import (
    LOADED_LEVELS,
    PARENT_LEVELS,
    TRACKED_COLUMNS,
    delivery_columns,
)
from placeledger.operators import views
from placeledger.operators.audit import find_violations
from placeledger.operators.delivery_checks import check_file_quality
from placeledger.operators.scd2 import MergeRules, summarize_changes
from placeledger.plans import backlog, maintenance
from placeledger.plans.refresh import Refresh
from placeledger.plans.workspace import Workspace
from placeledger.scratch import materialize_and_measure
from placeledger.session import build_session
from placeledger.sources.database import SETTING_PREFIX, DatabaseSettings
from placeledger.sources.database_history import DatabaseHistory
from placeledger.sources.level_files import read_level_files, read_raw_lines
from placeledger.sources.stores import HistoryStore
from placeledger.sources.tables import read_typed
from placeledger.sources.text_history import TextHistory

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Invalid arguments exit before Spark starts."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(
            Workspace(spark or build_session(), arguments.work_dir), arguments
        )
    except LedgerError as error:
        logger.error("%s", error)
        return 1
    return 0


def log_progress() -> None:
    """Configure logging to send the library's progress messages to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placeledger").setLevel(logging.INFO)


def _run_refresh(work: Workspace, arguments: Arguments) -> None:
    """merge the level files into the history, or start one"""
    is_loaded_level = col("level").try_cast("int").isin(arguments.levels)
    rules = MergeRules(
        tracked=tuple(dict.fromkeys((*TRACKED_COLUMNS, *arguments.track))),
        compare_as={"name": name_key} if arguments.ignore_cosmetic else {},
        closable=is_loaded_level if arguments.partial else None,
    )
    columns = delivery_columns(arguments.parent_levels, rules.extra_columns)
    delivery_df = read_level_files(
        work.spark, arguments.input or work.root, arguments.levels, columns
    )
    if arguments.trim:
        delivery_df = delivery_df.withColumns(
            {column: trim_to_null(column) for column in columns}
        )
    refresh = Refresh(
        _get_history_store(work, arguments),
        work.journal,
        levels=arguments.levels,
        parent_levels=arguments.parent_levels,
        coarser_parents=arguments.coarser_parents,
        rules=rules,
        strict=arguments.strict,
        max_vanished_share=arguments.max_vanished_share,
    )
    if arguments.dry_run:
        summary_df = summarize_changes(refresh.preview(delivery_df, arguments.run_date))
        _print_table(summary_df, *summary_df.columns)
    else:
        refresh.run(delivery_df, arguments.run_date)


def _get_history_store(work: Workspace, arguments: Arguments) -> HistoryStore:
    single_file = arguments.single_file
    if arguments.csv_history:
        store = TextHistory(work.spark, arguments.csv_history, single_file=single_file)
    elif arguments.store is None:
        return work.sole_history(single_file=single_file)
    elif arguments.store == "csv":
        store = work.text_history(single_file=single_file)
    elif arguments.store == "parquet":
        store = work.history
    else:
        store = _database(work)
    work.require_no_other(store)
    return store


def _database(work: Workspace) -> DatabaseHistory:
    if settings := DatabaseSettings.from_session(work.spark):
        return work.database_history(settings)
    raise InputError(f"a history in a database needs the setting {SETTING_PREFIX}url")


def _run_check(work: Workspace, arguments: Arguments) -> None:
    """count blank, ragged and keyless lines per level file"""
    files, lines = read_raw_lines(
        work.spark, arguments.input or work.root, arguments.levels
    )
    _print_table(check_file_quality(files, lines), "file_name")


def _run_catch_up(work: Workspace, arguments: Arguments) -> None:
    """apply the archived deliveries that are newer than the history"""
    archive_df = read_typed(work.spark, arguments.archive, "extract_series")
    work.require_no_other(work.history)
    backlog.catch_up(work.history, work.journal, archive_df, arguments.through)


def _run_apply_feed(work: Workspace, arguments: Arguments) -> None:
    """apply a feed of upserts and deletes"""
    feed_df = read_typed(work.spark, arguments.feed, "unit_changes")
    work.require_no_other(work.history)
    backlog.apply_feed(work.history, work.journal, feed_df)


def _run_migrate(work: Workspace, arguments: Arguments) -> None:
    """import a delimited history into the typed one"""
    source = TextHistory(work.spark, arguments.source)
    maintenance.migrate(source.read(), work.history, work.journal)


def _run_export(work: Workspace, arguments: Arguments) -> None:
    """write the typed history as delimited text, and print the folder of its parts"""
    target = TextHistory(
        work.spark, arguments.target, single_file=arguments.single_file
    )
    maintenance.export(work.history.read(), target)
    print(target.current_path())


def _run_locate(work: Workspace, arguments: Arguments) -> None:
    """print the file or folder that holds the current delimited history"""
    path = arguments.csv_history
    print(
        (TextHistory(work.spark, path) if path else work.text_history()).current_path()
    )


def _run_sync_database(work: Workspace, _: Arguments) -> None:
    """make the database table a copy of the typed history, rewriting only ids that differ"""
    maintenance.sync_copy(work.history.read(), _database(work))


def _run_as_of(work: Workspace, arguments: Arguments) -> None:
    """write the directory as it stood on a day"""
    views.as_of(work.history.read(), arguments.day).write.parquet(arguments.target)


def _run_audit(work: Workspace, _: Arguments) -> None:
    """count the history's faulty rows, and fail if there are any"""
    violation_counts = (
        find_violations(work.history.read())
        .groupBy("violation")
        .sum("n_rows")
        .collect()
    )
    if violation_counts:
        details = ", ".join(
            f"{rule}: {n_rows}" for rule, n_rows in sorted(violation_counts)
        )
        raise VerificationError(f"the history has faulty rows ({details})")


def _run_compact(work: Workspace, arguments: Arguments) -> None:
    """remove repeats and overlaps from the history"""
    maintenance.compact(work.history, work.journal, arguments.max_gap_days)


def _run_rollback(work: Workspace, arguments: Arguments) -> None:
    """undo the runs after a date"""
    maintenance.roll_back(work.history, work.journal, arguments.last_kept_run)


def _print_run_log(work: Workspace, arguments: Arguments) -> None:
    """print the run log, latest run first"""
    _print_table(work.journal.runs(), desc("logged_at"), n_rows=arguments.last)


def _run_expire(work: Workspace, arguments: Arguments) -> None:
    """make older snapshots unreadable, and list the folders that can then be deleted"""
    work.history.table.expire(arguments.keep)
    _outdated(work, arguments)


def _outdated(work: Workspace, arguments: Arguments) -> None:
    """list the folders that the latest snapshots no longer need"""
    for folder in work.history.table.outdated_folders(arguments.keep):
        print(folder)


def _print_table(
    df: DataFrame, *order_by: Column | str, n_rows: int | None = None
) -> None:
    """Print the first `n_rows` (default: all) of a summary with one row per file, run or type."""
    materialized_df, (row_count,) = materialize_and_measure(df, count("*"))
    materialized_df.orderBy(*order_by).show(
        min(n_rows or row_count, row_count), truncate=False
    )


def _parse_fraction(text: str) -> float:
    if not 0 <= (fraction := float(text)) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return fraction


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return int(text)


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a date of the form YYYY-MM-DD"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "placeledger",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Workspace, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("work_dir", help="path or URI of the work directory")
        subparser.set_defaults(command=command)
        return subparser

    refresh = add_command("refresh", _run_refresh)
    _add_level_options(refresh)
    _add_refresh_options(refresh)
    _add_level_options(add_command("check", _run_check))

    catch_up = add_command("catch-up", _run_catch_up)
    catch_up.add_argument("archive", help="Parquet table of dated deliveries")
    catch_up.add_argument(
        "--through", type=_parse_date, default=date.max, help="last date to apply"
    )
    add_command("apply-feed", _run_apply_feed).add_argument(
        "feed", help="Parquet table of edits"
    )
    add_command("migrate", _run_migrate).add_argument(
        "source", help="the delimited history"
    )

    export = add_command("export", _run_export)
    export.add_argument("target", help="where consumers read the export")
    export.add_argument(
        "--single-file", action="store_true", help="one part; for small histories"
    )
    as_of = add_command("as-of", _run_as_of)
    as_of.add_argument("day", type=_parse_date, help="the day to show")
    as_of.add_argument("target", help="new folder for the Parquet table")

    add_command("audit", _run_audit)
    add_command("compact", _run_compact).add_argument(
        "--max-gap-days",
        type=_parse_positive_int,
        default=0,
        help="close gaps between equal versions",
    )
    rollback = add_command("rollback", _run_rollback)
    rollback.add_argument(
        "last_kept_run", type=_parse_date, help="runs up to this day stay"
    )
    add_command("log", _print_run_log).add_argument(
        "--last", type=_parse_positive_int, help="runs to print; all by default"
    )
    add_command("locate", _run_locate).add_argument(
        "--csv-history", metavar="PATH", help="one kept elsewhere"
    )
    add_command("sync-database", _run_sync_database)
    for retention in (
        add_command("outdated", _outdated),
        add_command("expire", _run_expire),
    ):
        retention.add_argument(
            "--keep", type=_parse_positive_int, default=30, help="snapshots to keep"
        )
    return parser


def _add_level_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", help="folder of the level files")
    add(
        "--levels",
        type=int,
        nargs="+",
        default=list(LOADED_LEVELS),
        help="levels to load",
    )


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    store_group = parser.add_mutually_exclusive_group()
    store_group.add_argument(
        "--store", choices=("parquet", "csv", "jdbc"), help="found out by default"
    )
    store_group.add_argument(
        "--csv-history", metavar="PATH", help="a delimited history kept elsewhere"
    )

    today = datetime.now(UTC).date()
    add = parser.add_argument
    add(
        "--run-date",
        type=_parse_date,
        default=today,
        help="the day delivered; today (UTC) by default",
    )
    add(
        "--parent-levels",
        type=int,
        nargs="+",
        default=PARENT_LEVELS,
        help="where parents are",
    )
    add(
        "--coarser-parents",
        action="store_true",
        help="take parents only from coarser levels",
    )
    add("--trim", action="store_true", help="remove the spaces around delivered values")
    add("--partial", action="store_true", help="close only units of the loaded levels")
    add(
        "--track",
        nargs="+",
        type=str.lower,
        default=[],
        help="further columns to track",
    )
    add(
        "--ignore-cosmetic",
        action="store_true",
        help="ignore case and spacing in names",
    )
    add("--strict", action="store_true", help="fail if an id is delivered twice")
    add(
        "--max-vanished-share",
        type=_parse_fraction,
        help="refuse to close a greater share of the open ids",
    )
    add(
        "--single-file",
        action="store_true",
        help="write a small delimited history as one part",
    )
    add("--dry-run", action="store_true", help="print the changes and publish nothing")
