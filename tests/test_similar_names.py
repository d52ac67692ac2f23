"""Tests that the name similarity search finds every pair regardless of how buckets are split."""

import random
from itertools import combinations

import pytest

from placeledger.operators.similar_names import find_similar_siblings
from tests.support import assert_same_rows, make_units_df


def brute_force_similar_pairs(names: list[str], threshold: float) -> list[tuple]:
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    pairs = combinations(sorted(name for name in trigrams if trigrams[name]), 2)
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    return [("region", *pair) for pair in scored_pairs if pair[-1] >= threshold]


@pytest.mark.parametrize(
    ("threshold", "pairs_per_row"), [(0.8, 100), (0.8, 1), (0.6, 2), (1, 1)]
)
def test_similar_pairs_match_brute_force(spark, threshold, pairs_per_row):
    rng = random.Random(5)
    prefixes = ["", "rural district of the north ", "𐌰𐌱𐌲𐌳𐌴𐌵𐌶𐌷𐌸𐌹 "]
    suffixes = ("".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(200))
    names = [rng.choice(prefixes) + suffix for suffix in suffixes]
    unmatched_rows = [
        ("9", "elsewhere", names[0]),
        ("9", None, names[1]),
        ("9", "region", None),
    ]
    units = make_units_df(
        spark, *(("1", "region", name) for name in names), *unmatched_rows
    )

    expected = brute_force_similar_pairs(names, threshold)
    assert expected
    assert_same_rows(find_similar_siblings(units, threshold, pairs_per_row), expected)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        find_similar_siblings(make_units_df(spark), 0)
