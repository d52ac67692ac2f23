"""Tests for reading and writing delimited text. The malformed files are synthetic."""

import gzip
from itertools import product

import pytest
from placeledger.sources.delimited import read_delimited, write_delimited
from tests.awkward_tables import NAMES
from tests.support import assert_same_rows, make_df, write_tables

COLUMNS = ("osm_id", "name")


def test_ragged_quoted_and_blank_lines(spark, tmp_path):
    lines = [
        "OSM_ID;NAME",
        "1",
        "2;B;surplus",
        "",
        "   ",
        '3;""',
        ';"a;\\"b\\"\\\\"',
        " 4 ; d ",
    ]
    (tmp_path / "file").write_text("\n".join(lines))
    expected = [("1", None), ("2", "B"), ("3", None), (None, 'a;"b"\\'), (" 4 ", " d ")]
    assert_same_rows(read_delimited(spark, str(tmp_path / "file"), COLUMNS), expected)


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("marked.txt", "\ufeffOSM_ID;NAME\r\n1;Ёж\r\n".encode()),
        ("quoted.txt", '\n"NAME";"OSM_ID"\nЁж;1'.encode()),
        ("lower.txt", "osm_id;name;NAME\n1;unused;Ёж".encode()),
        ("packed.txt.gz", gzip.compress("OSM_ID;NAME\n1;Ёж\n".encode())),
    ],
    ids=["byte order mark", "quoted header", "lower case", "compressed"],
)
def test_reads_files_from_other_tools(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_delimited(spark, str(tmp_path / name), COLUMNS), [("1", "Ёж")]
    )


def test_read_fails_on_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-1").write_text("OSM_ID;NAME\n1;A\n")
    (tmp_path / "part-2").write_text("NAME;OSM_ID\nB;2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), COLUMNS).collect()


@pytest.mark.parametrize(("single_file", "n_parts"), [(False, 3), (True, 1)])
def test_round_trip_preserves_special_characters(spark, tmp_path, single_file, n_parts):
    names = NAMES + [
        "".join(chars) for n in range(1, 5) for chars in product('a ;"\\', repeat=n)
    ]
    df = make_df(spark, [(name, name) for name in names], "osm_id string, name string")
    write_delimited(df.repartition(3), str(tmp_path / "out"), single_file=single_file)

    parts = [part.read_text("utf-8") for part in (tmp_path / "out").glob("part-*")]
    assert [part.partition("\n")[0] for part in parts] == ["OSM_ID;NAME"] * n_parts
    expected = [(name or None, name or None) for name in names]
    assert_same_rows(read_delimited(spark, str(tmp_path / "out"), COLUMNS), expected)
