"""Exact top-k dot product search over sparse, positive vectors using a block-max inverted index."""

import numpy as np

from placeledger.llm.ragged import Ragged


class BlockMaxIndex:
    """Per-term posting lists split into blocks of consecutive rows, with a max weight per block.

    The max weights give an upper bound on the score of every row in a block. A search scans blocks
    in descending order of upper bound and prunes those that cannot beat the current k-th best row.
    """

    def __init__(
        self, terms: Ragged, weights: np.ndarray, n_terms: int, block_size: int = 32
    ):
        self._block_rows = block_size
        self._n_blocks = len(terms) // block_size + 1
        term_order = np.argsort(terms.values, kind="stable")
        rows = terms.owners[term_order]
        self._weights = weights[term_order]
        keys = (
            terms.values[term_order].astype(np.int64) * self._n_blocks
            + rows // block_size
        )
        keys, starts = np.unique(keys, return_index=True)
        # A cell holds the postings for one (term, block) pair.
        self._cell_rows = Ragged(rows, np.append(starts, len(rows)))
        self._cell_maxima = self._cell_rows.reduce(np.maximum, self._weights)
        cells_per_term = np.bincount(keys // self._n_blocks, minlength=n_terms)
        self._term_blocks = Ragged.of_lengths(keys % self._n_blocks, cells_per_term)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, with_ties: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` rows that share a term with the query, and their scores.

        Results are sorted by descending score, with ties broken by lowest row index. `with_ties`
        also includes all rows tied with the k-th result.
        """
        term_cells = self._term_blocks.positions(terms)
        cells = term_cells.values
        query_weights = term_cells.spread(weights)
        blocks = self._term_blocks.values[cells]
        # Bounds and scores sum their terms in the same order, so rounding cannot violate a bound.
        bounds = np.bincount(
            blocks, query_weights * self._cell_maxima[cells], self._n_blocks
        )
        pending_blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        while pending_blocks.size:
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            cell_mask = block_mask[blocks]
            new_rows, new_scores = self._score(
                cells[cell_mask], query_weights[cell_mask]
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            kth = max(len(scores) - k, 0)
            top_k = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
            top_k = top_k[
                np.lexsort((rows[top_k], -scores[top_k]))[: None if with_ties else k]
            ]
            rows, scores = rows[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) >= k:
                is_earlier = pending_blocks * self._block_rows < rows[-1]
                wins_tie = (bounds[pending_blocks] == scores[-1]) & (
                    with_ties | is_earlier
                )
                pending_blocks = pending_blocks[
                    (bounds[pending_blocks] > scores[-1]) | wins_tie
                ]
        return rows, scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = self._cell_rows.positions(cells)
        products = postings.spread(query_weights) * self._weights[postings.values]
        scores = np.bincount(self._cell_rows.values[postings.values], products)
        rows = np.flatnonzero(scores > 0)
        return rows, scores[rows]
