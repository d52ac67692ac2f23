"""Test polynomial prefix hashes against direct string comparison."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from placeledger.llm.fingerprints import (
    BASES,
    MODULI,
    PrefixHashes,
    common_prefix_length,
    compare_texts,
    fingerprint,
    span_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_records

PAIR_SCHEMA = "text string, start bigint, other string, other_start bigint"


def by_definition(text: str) -> str:
    hashes = [0] * len(MODULI)
    for character in reversed(text):
        hashes = [
            (h * base + ord(character) + 1) % p
            for h, base, p in zip(hashes, BASES, MODULI)
        ]
    return "".join(f"{value:08x}" for value in (len(text), *hashes))


@given(st.text(max_size=5), st.text(max_size=30), st.integers(0, 300), st.data())
def test_span_fingerprint_matches_substring_hash(
    preceding_text, pattern, repeats, data
):
    text = (pattern + "\U0010ffff") * repeats
    start, end = sorted(data.draw(st.integers(0, len(text))) for _ in range(2))
    hashes = PrefixHashes(pa.array([preceding_text, text]))
    actual = hashes.fingerprints(
        *(hashes.starts[1] + np.array([n]) for n in (start, end))
    )
    assert actual.to_pylist() == [by_definition(text[start:end])]


def test_fingerprints_match_iff_texts_are_equal(spark):
    # These Thue-Morse strings collide under every polynomial hash modulo a power of two.
    collision_pair = [
        "".join(letters[n.bit_count() % 2] for n in range(4096))
        for letters in ("ab", "ba")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\x00\x00",
        "\U0010ffff" * 5000,
        *collision_pair,
    ]
    actual = evaluate(spark, fingerprint(), texts)
    assert actual == [by_definition(text or "") for text in texts]
    assert len(set(actual)) == len({text or "" for text in texts})
    assert evaluate(spark, fingerprint(), []) == []


def test_spans_are_clipped_and_comparable_across_texts(spark):
    spans = [(0, 3), (4, 3), (-2, 1), (5, 99), (99, 1), (1, -1), (None, None), None]
    rows = [("abc abc", spans), (None, spans[:1]), ("abc", None)]
    docs = make_df(
        spark, rows, "text string, spans array<struct<start int, length int>>"
    )
    actual = dict(
        docs.select("text", span_fingerprints("text", col("spans"))).collect()
    )
    expected = ["abc", "abc", "a", "bc", "", "", "", ""]
    assert actual["abc abc"] == list(map(by_definition, expected))
    assert (actual[None], actual["abc"]) == ([by_definition("")], [])


def test_common_prefix_suffix_and_similarity_match_direct_comparison(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("aaaé😀", k=rng.randint(0, 9))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = [
        (a, rng.randint(-1, 5), rng.choice([a, *texts[-9:]]), rng.randint(0, 5))
        for a in texts
    ]
    long_text = "".join(rng.choices("ab", k=1_500_000))
    rows += [
        (long_text, 0, f"{long_text[:1_400_000]}!{long_text[1_400_001:]}", 0),
        (None,) * 4,
    ]
    pairs = with_conflicting_columns(
        make_df(spark, rows, PAIR_SCHEMA), "fingerprint", "likeness"
    )
    match_length = common_prefix_length(
        "text", col("start"), "other", col("other_start")
    )

    results = pairs.withColumns(
        {"n": match_length, "found": compare_texts("text", to="other")}
    )
    for row in collect_records(results):
        left = row["text"] or ""
        right = row["other"] or ""
        substrings = [left[max(row["start"] or 0, 0) :], right[row["other_start"] :]]
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (
            (prefix_len + suffix_len) / max(len(left), len(right))
            if left or right
            else 1
        )
        right_fingerprint, *metrics = row["found"]["to"].values()
        assert (row["n"], *metrics) == (
            len(commonprefix(substrings)),
            prefix_len,
            suffix_len,
            similarity,
        )
        assert (row["found"]["fingerprint"] == right_fingerprint) == (left == right)
