"""Tests for snapshot publishing and the shared folder for interim tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from placeledger.errors import ConcurrentRunError, InputError
from placeledger.plans.workspace import Workspace
from placeledger.scratch import (
    SHARED_FOLDER_SETTING,
    interim_scope,
    materialize,
    get_shared_folder,
)
from placeledger.sources.storage import Storage
from tests.support import assert_same_rows, make_history_df, make_version


def test_staged_rows_are_invisible_until_published(spark, work):
    table = work.table("numbers")
    staged = table.stage(spark.range(1), None)
    with pytest.raises(InputError, match="nothing has been published"):
        table.read()
    table.publish(staged)
    assert_same_rows(table.read(), [(0,)])


def test_second_writer_fails_when_both_claim_same_snapshot_number(
    spark, work, monkeypatch
):
    table = work.table("numbers")
    winner, loser = (table.stage(spark.range(n, n + 1), None) for n in (1, 2))
    table.publish(winner)
    with monkeypatch.context() as patch, pytest.raises(ConcurrentRunError):
        patch.setattr(Storage, "exists", lambda *_: False)
        table.publish(loser)
    assert_same_rows(table.read(), [(1,)])


def test_exactly_one_concurrent_writer_succeeds(spark, work):
    table = work.table("numbers")
    staged = table.stage(spark.range(1), None)
    barrier = Barrier(8)

    def wait_and_publish(run_id: str) -> str:
        barrier.wait()
        return table.publish(replace(staged, run_id=run_id)).run_id

    with ThreadPoolExecutor(barrier.parties) as pool:
        futures = [
            pool.submit(wait_and_publish, str(number))
            for number in range(barrier.parties)
        ]
    winners = [
        f.result() for f in futures if not isinstance(f.exception(), ConcurrentRunError)
    ]
    assert winners == [table.latest().run_id]


def test_sections_are_read_independently_and_load_is_idempotent(spark, work):
    sections = {
        "open": make_version("1", None, "A"),
        "closed_2023": make_version("2", None, "B", end="2023-05-05"),
        "rejected": make_version(None, None, "C"),
    }
    for _ in range(2):
        work.history.load(make_history_df(spark, *sections.values()))
    for name, row in sections.items():
        assert_same_rows(work.history.table.read_section(name), [row])


def test_outdated_folders_exclude_those_shared_with_newer_snapshots(spark, work):
    closed_version = make_version("1", None, "A", end="2023-05-05")
    open_version = make_version("2", None, "B")
    first_snapshot = work.history.load(
        make_history_df(spark, closed_version, open_version)
    )
    work.history.advance(
        make_history_df(spark, open_version), first_snapshot, date(2024, 1, 1), "test"
    )

    table = work.history.table
    assert table.outdated_folders(1) == [
        f"{table.root}/data/{first_snapshot.run_id}/section=open"
    ]
    assert table.outdated_folders(2) == []


def test_expiry_lists_but_does_not_delete_folders_written_by_another_application(
    spark, work
):
    for name in "AB":
        work.history.load(make_history_df(spark, make_version("1", None, name)))
    table = Workspace(spark, work.root).history.table
    table.expire(1)
    assert [Path(folder).exists() for folder in table.outdated_folders(1)] == [True]


def test_interim_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with interim_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_discard_skips_folders_not_created_by_library(spark, tmp_path):
    Storage(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_without_shared_folder_does_not_fall_back_to_local():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
