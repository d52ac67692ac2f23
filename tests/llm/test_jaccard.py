"""Tests for the n-gram Jaccard similarity join against a brute-force reference."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeledger.llm import gatherings, set_trie
from placeledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from placeledger.llm.queries import TRIGRAM_COMPONENTS_SQL, trigram_components
from placeledger.llm.ragged import Ragged
from placeledger.llm.set_trie import SetTrie
from placeledger.llm.texts import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    run_sql,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    """Compute the expected output of `find_near_duplicate_groups` by comparing all pairs."""

    def get_shingles(text: str | None) -> set[tuple]:
        words = re.findall(WORD_PATTERN, (text or "").translate(LOWER_CASE))
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    sets = [get_shingles(text) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= similarity.ratio * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    min_ids = [
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    return list(zip([doc_id for doc_id, _ in rows], map(len, sets), min_ids, n_links))


def make_near_duplicate_corpus() -> list[tuple]:
    """Build exact duplicates, a large cluster, an edit chain, a shared passage and edge cases."""
    rng = random.Random(6)

    def apply_edits(original: list[str], n_edits: int) -> list[str]:
        edited = list(original)
        for index in rng.choices(range(len(edited) - n_edits), k=n_edits):
            edited[index : index + 1] = generate_words(rng, rng.randint(0, 2))
        return edited

    base_words = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 150)]
    for _ in range(15):
        chain.append(apply_edits(chain[-1], 1))
    long_doc = generate_words(rng, 60_000)
    sequences = [
        *[base_words] * 30,
        *(apply_edits(base_words, rng.randint(1, 5)) for _ in range(90)),
        *chain,
        *(passage + generate_words(rng, rng.randint(0, 40)) for _ in range(40)),
        *(generate_words(rng, rng.randint(1, 80)) for _ in range(30)),
        *(
            long_doc,
            apply_edits(long_doc, 300),
            long_doc[:30_000] + generate_words(rng, 30_000),
        ),
    ]
    texts = [
        *map(" ".join, sequences),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB c",
        "É",
        "é",
        "a b c",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return (
        rows
        + rows[:5]
        + [(None, " ".join(base_words)), (None, "alone"), (7, " ".join(chain[0]))]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 6), min_size=1), st.integers(0, 30)),
        min_size=1,
    ),
    st.sets(st.integers(0, 6), min_size=1),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.data(),
)
def test_trie_reports_each_similar_pair_once(rows, entry_tokens, threshold, data):
    # Expand each number into a range of tokens so that sets span multiple bitset words.
    sets = [
        {30 * number + offset for number in numbers for offset in range(30)}
        for numbers, _ in rows
    ]
    sizes = [len(tokens) + n_unshared for tokens, (_, n_unshared) in zip(sets, rows)]
    entry_tokens = {30 * number for number in entry_tokens} & set().union(*sets) or {
        min(sets[0])
    }
    n_indexed = data.draw(st.integers(1, len(sets)))
    ragged_sets = Ragged.of_rows([np.array(sorted(tokens)) for tokens in sets])
    trie = SetTrie(
        ragged_sets, np.array(sizes), n_indexed, np.array(list(entry_tokens)), threshold
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            set_trie, "_PROBE_TABLE_BITS", data.draw(st.sampled_from([400, 1 << 20]))
        )
        actual = [
            sorted((row, match))
            for row, matches in trie.similar_pairs()
            for match in matches
        ]

    indexed = range(n_indexed)
    probes = range(n_indexed, len(sets))
    expected = [
        [a, b]
        for a, b in (product(indexed, probes) if probes else combinations(indexed, 2))
        if (common := sets[a] & sets[b]) and min(common) in entry_tokens
        if len(common) >= threshold * (sizes[a] + sizes[b] - len(common))
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("session", "similarity", "block_tokens"),
    [
        ("spark", SimilarityConfig(3, 0.9), 500_000),
        ("strained_spark", SimilarityConfig(5, 0.8), 6_000),
        ("spark", SimilarityConfig(1, 0.35), 20_000),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    request, session, similarity, block_tokens
):
    rows = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        make_df(request.getfixturevalue(session), rows), "key", "node", "n_shingles"
    )
    actual = find_near_duplicate_groups(docs, similarity, block_tokens=block_tokens)
    assert_same_rows(actual, brute_force_duplicate_groups(rows, similarity))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    rows = [
        (1, make_text("a", 12)),
        (2, make_text("a", 11)),
        (3, make_text("b", 11)),
        (4, make_text("b", 10)),
    ]
    actual = find_near_duplicate_groups(make_df(spark, rows), SimilarityConfig(3, 0.9))
    assert_same_rows(actual, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 9, 3, 0), (4, 8, 4, 0)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    first, second, third = (" ".join(generate_words(rng, 80)) for _ in range(3))
    retained_rows = [
        (1, first),
        (1, second),
        (None, third),
        (5, None),
        (6, None),
        (7, ""),
    ]
    exact_duplicates = [(1, first), (None, third), (5, None)]
    dropped_rows = [*exact_duplicates, (2, first), (3, f"{first} more"), (None, second)]
    docs = with_conflicting_columns(
        make_df(spark, dropped_rows + retained_rows), "key", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, *["clutter"] * 3) for row in retained_rows]
    )


def test_skipping_connected_sets_preserves_components(spark):
    rows = list(enumerate(text for _, text in make_near_duplicate_corpus()))
    similarity = SimilarityConfig(5, 0.8)
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows), similarity, block_tokens=700
    )
    expected_ids = {
        component
        for _, _, component, _ in brute_force_duplicate_groups(rows, similarity)
    }
    assert_same_rows(deduplicated_df, [rows[doc_id] for doc_id in expected_ids])


def test_dense_cluster_is_connected_without_joining_all_block_pairs(spark, monkeypatch):
    n_sets = 600
    original_join = gatherings._join_in_tries
    input_counts = []

    def join_spy(candidates, threshold):
        input_counts.append(candidates.count())
        return original_join(candidates, threshold)

    monkeypatch.setattr(gatherings, "_join_in_tries", join_spy)
    rng = random.Random(19)
    cluster = [(n, [0, *sorted(rng.sample(range(1, 103), 100))]) for n in range(n_sets)]
    sets_df = make_df(spark, cluster, "node bigint, tokens array<bigint>").selectExpr(
        "*", "1 AS prefix_length", "size(tokens) AS n_shingles", "1L AS copies"
    )
    actual = gatherings.CandidateBuckets(
        sets_df, Fraction(4, 5), block_tokens=5_000
    ).components()
    assert_same_rows(actual, [(n, 0) for n in range(n_sets)])
    assert sum(input_counts) < 6 * n_sets


def test_sample_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(TRIGRAM_COMPONENTS_SQL, sample_dir)
    assert_same_rows(trigram_components(spark, sample_dir), expected)


@pytest.mark.parametrize("arguments", [(0, 0.8), (3, 0), (3, 1.1)])
def test_similarity_config_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(*arguments)
