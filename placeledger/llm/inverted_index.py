"""Compute all dot products between a batch of sparse queries and indexed sparse documents."""

from itertools import pairwise

import numpy as np

from placeledger.llm.ragged import Ragged, chunk_by_weight

# Number of matrix cells and postings to process per batch.
_STEP_CELLS, _STEP_POSTINGS = 1 << 21, 1 << 16
# Above this relative document frequency, a matrix product is faster than traversing postings.
_COMMON_SHARE = 0.09
# The equivalent threshold when queries are known, as a fraction of all query-document pairs.
_COMMON_PAIRS = 0.003
# Maximum number of cells in the dense matrix. Frequent terms that do not fit keep their postings.
_MATRIX_CELLS = 1 << 23
# Postings lists of at least half a block are zero-padded and read one block at a time.
_BLOCK = 16


class InvertedIndex:
    """Term-weight index over documents, given as their distinct `terms` and matching `weights`.

    Frequent terms are stored as rows of a dense matrix shared by all searches; other terms use
    postings lists. The index is built in batches, so peak memory stays close to its final size.

    `query_freqs` optionally gives the maximum fraction of queries in a batch that contain each
    term. The matrix is then tuned to that workload, and each batch multiplies only the rows used by
    enough of its queries.
    """

    def __init__(
        self,
        terms: Ragged,
        weights: np.ndarray,
        n_terms: int,
        query_freqs: np.ndarray | None = None,
    ):
        n_docs = len(terms)
        lengths = terms.lengths
        doc_freqs = np.zeros(n_terms, np.int64)
        batches = [
            (rows, _value_slice(terms, rows))
            for rows in chunk_by_weight(lengths, _STEP_POSTINGS)
        ]
        for _, value_slice in batches:
            np.add.at(doc_freqs, terms.values[value_slice], 1)
        term_costs = doc_freqs if query_freqs is None else doc_freqs * query_freqs
        threshold = _COMMON_SHARE if query_freqs is None else _COMMON_PAIRS
        dense_terms = np.flatnonzero(term_costs > threshold * n_docs)
        dense_terms = dense_terms[
            np.argsort(-term_costs[dense_terms])[: _MATRIX_CELLS // max(n_docs, 1)]
        ]
        self._matrix_rows = np.full(n_terms, -1, np.int32)
        self._matrix_rows[dense_terms] = np.arange(len(dense_terms))
        self._matrix = np.zeros((len(dense_terms), n_docs), np.float32)

        self._row_shares = None
        if query_freqs is not None:
            # Outside the matrix product, a term costs the lesser of a postings scan and a row add.
            self._row_shares = np.minimum(
                doc_freqs[dense_terms] / max(n_docs, 1), _COMMON_SHARE
            )
            dense_terms = dense_terms[self._row_shares == _COMMON_SHARE]
        doc_freqs[dense_terms] = 0
        self._starts, self._sizes = _compute_postings_layout(doc_freqs)
        n_postings = _pad_to_block_size(self._sizes.sum())
        self._docs = np.zeros(n_postings, np.min_scalar_type(n_docs))
        self._weights = np.zeros(n_postings, np.float32)
        write_offsets = self._starts.copy()
        for rows, value_slice in batches:
            doc_ids = np.repeat(np.arange(rows.start, rows.stop), lengths[rows])
            self._insert(
                terms.values[value_slice], doc_ids, weights[value_slice], write_offsets
            )

    def scores(
        self, queries: Ragged, query_weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Score all documents per query, weighting its distinct terms by `query_weights` or 1."""
        matrix, columns = self._shared_rows(queries)
        n_columns = len(matrix) + 1
        query_matrix = np.zeros((len(queries), n_columns), np.float32)
        # Column -1 maps to the unused last column of the previous row.
        flat_indices = queries.spread(np.arange(len(queries)) * n_columns) + columns
        query_matrix.ravel()[flat_indices] = (
            1 if query_weights is None else query_weights
        )
        scores = query_matrix[:, :-1] @ matrix

        def select_terms(indices: np.ndarray) -> tuple[Ragged, np.ndarray | None]:
            subset = Ragged(
                queries.values[indices], np.searchsorted(indices, queries.offsets)
            )
            return subset, (
                None
                if query_weights is None
                else query_weights[indices].astype(np.float32)
            )

        remaining = np.flatnonzero(columns < 0)
        sizes = self._sizes.take(queries.values[remaining])
        self._add_postings(scores, *select_terms(remaining[sizes >= _BLOCK]), _BLOCK)
        self._add_postings(
            scores, *select_terms(remaining[(sizes > 0) & (sizes < _BLOCK)]), 1
        )
        self._add_rows(scores, *select_terms(remaining[sizes == 0]))
        return scores

    def steps(self, n_queries: int, max_cells: int | None = None) -> list[np.ndarray]:
        """Split query indices into batches that `scores` can process within `max_cells` cells."""
        batch_size = max(1, (max_cells or _STEP_CELLS) // max(1, *self._matrix.shape))
        return np.split(np.arange(n_queries), range(batch_size, n_queries, batch_size))

    def _insert(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        weights: np.ndarray,
        write_offsets: np.ndarray,
    ) -> None:
        """Write each weight to its term's matrix row and/or postings, advancing `write_offsets`."""
        rows = self._matrix_rows.take(terms)
        dense_idx = np.flatnonzero(rows >= 0)
        sparse_idx = np.flatnonzero(self._sizes.take(terms) > 0)
        self._matrix.ravel()[(rows * self._matrix.shape[1] + doc_ids)[dense_idx]] = (
            weights[dense_idx]
        )
        sorted_keys = np.sort(terms[sparse_idx].astype(np.int64) << 32 | sparse_idx)
        terms = sorted_keys >> 32
        sparse_idx = sorted_keys & 0xFFFFFFFF
        runs = Ragged(
            terms, np.append(np.flatnonzero(np.diff(terms, prepend=-1)), len(terms))
        )
        positions = write_offsets[terms] + runs.places
        self._docs[positions], self._weights[positions] = (
            doc_ids[sparse_idx],
            weights[sparse_idx],
        )
        np.add.at(write_offsets, terms, 1)

    def _shared_rows(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the submatrix worth multiplying and each query term's row index in it, or -1."""
        rows = self._matrix_rows.take(queries.values)
        if self._row_shares is None:
            return self._matrix, rows
        query_counts = np.bincount(rows + 1, minlength=len(self._matrix) + 1)[1:]
        selected_rows = np.flatnonzero(
            query_counts * self._row_shares > _COMMON_PAIRS * len(queries)
        )
        positions = np.full(len(self._matrix) + 1, -1)
        positions[selected_rows] = np.arange(len(selected_rows))
        return self._matrix[selected_rows], positions.take(rows)

    def _add_rows(
        self, scores: np.ndarray, queries: Ragged, query_weights: np.ndarray | None
    ) -> None:
        rows = self._matrix_rows[queries.values]
        entries = np.column_stack((np.arange(len(rows)), queries.owners, rows))
        for value_idx, query_idx, row in entries[rows >= 0].tolist():
            query_scores = scores[query_idx]
            weights = self._matrix[row]
            query_scores += (
                weights if query_weights is None else query_weights[value_idx] * weights
            )

    def _add_postings(
        self,
        scores: np.ndarray,
        queries: Ragged,
        query_weights: np.ndarray | None,
        width: int,
    ) -> None:
        sizes = self._sizes[queries.values]
        postings_per_query = queries.sums(sizes)
        n_blocks = sizes // width
        block_offsets = np.append(0, np.cumsum(n_blocks))
        shifts = self._starts[queries.values] // width - block_offsets[:-1]
        for rows in chunk_by_weight(postings_per_query, _STEP_POSTINGS):
            value_slice = _value_slice(queries, rows)
            blocks = np.repeat(shifts[value_slice], n_blocks[value_slice])
            blocks += np.arange(
                block_offsets[value_slice.start], block_offsets[value_slice.stop]
            )
            doc_ids = (
                self._docs.reshape(-1, width)
                .take(blocks, axis=0)
                .ravel()
                .astype(np.intp)
            )
            products = self._weights.reshape(-1, width).take(blocks, axis=0).ravel()
            if query_weights is not None:
                products *= np.repeat(query_weights[value_slice], sizes[value_slice])
            spans = pairwise([0, *np.cumsum(postings_per_query[rows]).tolist()])
            for query_scores, (start, end) in zip(scores[rows], spans):
                if start < end:
                    np.add.at(query_scores, doc_ids[start:end], products[start:end])


def _value_slice(lists: Ragged, rows: slice) -> slice:
    return slice(lists.offsets[rows.start], lists.offsets[rows.stop])


def _pad_to_block_size(sizes: np.ndarray) -> np.ndarray:
    return sizes + -sizes % _BLOCK


def _compute_postings_layout(n_postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each postings list's offset and size. Padded lists come first to stay aligned."""
    is_padded = 2 * n_postings >= _BLOCK
    sizes = np.where(is_padded, _pad_to_block_size(n_postings), n_postings).astype(
        np.int32
    )
    order = np.argsort(~is_padded, kind="stable")
    starts = np.empty_like(n_postings)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return starts, sizes
