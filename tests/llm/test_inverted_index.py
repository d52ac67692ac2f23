"""Tests for sparse dot products computed from posting lists and a matrix of frequent terms."""

import tracemalloc

import numpy as np
import pytest

from placeledger.llm import inverted_index
from placeledger.llm.inverted_index import InvertedIndex
from placeledger.llm.ragged import Ragged


@pytest.mark.parametrize("matrix_cells", [0, 500, 1_000_000])
def test_scores_are_independent_of_matrix_size(monkeypatch, matrix_cells):
    monkeypatch.setattr(inverted_index, "_MATRIX_CELLS", matrix_cells)
    monkeypatch.setattr(inverted_index, "_STEP_CELLS", 700)
    monkeypatch.setattr(inverted_index, "_STEP_POSTINGS", 300)
    rng = np.random.default_rng(1)
    rows = [rng.zipf(1.3, size=n % 25) % 400 for n in range(100)]
    terms, counts = Ragged.of_rows(rows).tally()
    vectors = np.array([np.bincount(row, minlength=400) for row in rows])

    index = InvertedIndex(terms, counts, 400)
    weights = terms.holding(counts)
    actual = [
        index.scores(terms.take(block), weights.take(block).values)
        for block in index.steps(100)
    ]
    assert len(actual) == 15 and (np.vstack(actual) == vectors @ vectors.T).all()


def test_query_block_multiplies_only_frequently_queried_matrix_rows():
    rng = np.random.default_rng(3)
    rows = [(rng.zipf(1.3, size=n % 40) + n // 200 * 200) % 400 for n in range(400)]
    terms, counts = Ragged.of_rows(rows).tally()
    vectors = np.array([np.bincount(row, minlength=400) for row in rows])

    index = InvertedIndex(terms, counts, 400, np.full(400, 0.2))
    block = np.arange(200)
    queries = terms.take(block)
    weights = terms.holding(counts).take(block).values
    assert (index.scores(queries, weights) == vectors[block] @ vectors.T).all()
    assert (index.scores(queries) == (vectors[block] > 0) @ vectors.T).all()
    assert 0 < len(index._shared_rows(queries)[0]) < len(index._matrix) / 2


def test_index_build_peak_memory_stays_close_to_postings_size():
    rows = np.random.default_rng(2).integers(9_000, size=(5_000, 400))
    terms, counts = Ragged.of_rows(rows).tally()
    tracemalloc.start()
    try:
        InvertedIndex(terms, counts, 9_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * len(counts)
