"""Tests that reconciliation compares two copies of a table exactly, for any column values."""

from collections import Counter
from itertools import product

from placeledger.operators.audit import reconcile
from tests.support import assert_same_rows, make_df


def test_distinguishes_nulls_empty_strings_delimiters_and_duplicates(spark):
    values = (None, "", " ", "a", ";", "a;", ";a", "%", "%25", "%3B", "%;", "\n", "Ям")
    rows = list(product(values, repeat=3))
    left = Counter(rows + rows[::5])
    right = Counter(rows[::2] + [("right", "side", "only")] * 2)
    schema = "a string, b string, c string"
    tables = [make_df(spark, side.elements(), schema) for side in (left, right)]
    expected = [
        (*row, left[row], right[row]) for row in left | right if left[row] != right[row]
    ]
    assert_same_rows(reconcile(*tables, "n_left", "n_right"), expected)


def test_preserves_and_distinguishes_invalid_utf8(spark):
    # Synthetic corrupted text: truncated sequences, invalid bytes and the replacement character.
    hex_values = ("D0", "F0", "FF", "D03B", "25D0", "EFBFBD")
    hex_df = make_df(spark, product(hex_values, repeat=2), "a string, b string")
    text_df = hex_df.selectExpr("string(unhex(a)) AS a", "string(unhex(b)) AS b")
    diff_df = reconcile(text_df, text_df.where("false"), "n_left", "n_right")
    assert_same_rows(diff_df.selectExpr("hex(a)", "hex(b)"), hex_df)


def test_preserves_order_and_types_of_non_string_columns(spark):
    left = make_df(spark, [(1, "a", None), (2, "a", 3)], "n int, name string, m bigint")
    right = make_df(
        spark, [("a", None, 1), ("a", 4, 2)], "name string, m bigint, n int"
    )
    diff_df = reconcile(left, right, "n_left", "n_right")
    assert diff_df.dtypes == [*left.dtypes, ("n_left", "bigint"), ("n_right", "bigint")]
    assert_same_rows(diff_df, [(2, "a", 3, 1, 0), (2, "a", 4, 0, 1)])
    numeric_diff_df = reconcile(
        left.select("m"), right.select("m"), "n_left", "n_right"
    )
    assert_same_rows(numeric_diff_df, [(3, 1, 0), (4, 0, 1)])
