"""Test exact Hamming nearest-neighbour search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from placeledger.llm.hamming import MultiIndex, find_nearest_codes, binary_quantize
from placeledger.llm.queries import HAMMING_NEIGHBOURS_SQL, hamming_neighbours
from tests.llm.support import make_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows

CODE_SCHEMA = "id bigint, code binary"


def hamming_distance(left: bytes, right: bytes) -> int:
    return (
        int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
    ).bit_count()


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    return [
        (query_id, rank, row_id, distance)
        for query_id, query in queries
        for neighbours in [
            sorted((hamming_distance(query, code), row_id) for row_id, code in rows)
        ]
        for rank, (distance, row_id) in enumerate(neighbours[:k], 1)
    ]


@settings(deadline=None)
@given(
    st.integers(1, 9),
    st.integers(1, 300),
    st.integers(1, 6),
    st.integers(0, 80),
    st.randoms(),
)
def test_index_matches_brute_force_within_max_distance(
    n_bytes, n_rows, k, max_distance, rng
):
    codes = np.random.default_rng(rng.getrandbits(32)).integers(
        256, size=(n_rows + 3, n_bytes)
    )
    rows = codes[:n_rows].astype(np.uint8)
    queries = codes[-5:].astype(np.uint8)
    actual = MultiIndex(rows).search(queries, np.full(len(queries), max_distance), k)
    ranked = brute_force_top_k(
        *(list(enumerate(map(bytes, data))) for data in (rows, queries)), k
    )
    expected = [
        (query, row, distance)
        for query, _, row, distance in ranked
        if distance <= max_distance
    ]
    assert list(zip(*actual)) == expected


def test_search_stops_once_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(5000, 8)).astype(np.uint8)
    query = codes[:1].copy()
    original_probe = MultiIndex._probe
    steps = []
    query[0, 0] ^= 0b111

    def spy_probe(index, keys, queries, step):
        steps.append(step)
        return original_probe(index, keys, queries, step)

    monkeypatch.setattr(MultiIndex, "_probe", spy_probe)
    assert list(zip(*MultiIndex(codes).search(query, np.array([64]), 1))) == [(0, 0, 3)]
    assert steps == [0, 1, 2, 3]


def test_sharded_search_handles_skewed_codes(strained_spark):
    rng = random.Random(9)
    rows = [
        (n, rng.randbytes(3) if n % 3 else b"abc") for n in rng.sample(range(5000), 600)
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    input_dfs = (make_df(strained_spark, data, CODE_SCHEMA) for data in (rows, queries))
    actual = find_nearest_codes(*input_dfs, k=7, shard_rows=30, block_queries=10)
    assert_same_rows(actual, brute_force_top_k(rows, queries, 7))


def test_search_handles_nulls_duplicates_and_empty_inputs(spark):
    valid_rows = [(1, b"\x01"), (2, b"\x01\x00\x07"), (3, b"")]
    df = make_df(
        spark,
        [*valid_rows, (1, b"\x01"), (1, b"\xff"), (None, b"\x01"), (4, None)],
        CODE_SCHEMA,
    )
    df = with_conflicting_columns(df, "rank", "distance", "limit", "shard")
    assert_same_rows(
        find_nearest_codes(df, df, k=5), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert_same_rows(find_nearest_codes(make_df(spark, [], CODE_SCHEMA), df), [])
    assert_same_rows(find_nearest_codes(df, make_df(spark, [], CODE_SCHEMA)), [])


def test_binary_quantize_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, math.nan, math.inf], [0.5] * 9]
    df = make_df(spark, enumerate(vectors), "id bigint, vector array<float>")
    expected = enumerate([None, b"\x00", bytes([0b10000100]), b"\xff\x80"])
    assert_same_rows(df.select("id", binary_quantize(col("vector"))), expected)


def test_neighbours_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(HAMMING_NEIGHBOURS_SQL, sample_dir)
    assert_same_rows(hamming_neighbours(spark, sample_dir), expected)


def test_search_rejects_zero_k(spark):
    with pytest.raises(ValueError):
        find_nearest_codes(
            make_df(spark, [], CODE_SCHEMA), make_df(spark, [], CODE_SCHEMA), k=0
        )
