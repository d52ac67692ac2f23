"""Jaccard similarity join over a bounded number of sets, using a prefix trie.

Each set is an array of tokens sorted in one global order. Sets with a common prefix share a path,
so a probe's overlap with that prefix is computed only once. A subtree is pruned for a probe as soon
as the upper bound on their overlap, given the remaining lengths, cannot reach the threshold. The
traversal is vectorised across probes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from placeledger.llm.ragged import Ragged

# Maximum size, in bits, of the membership table for one batch of probes.
_PROBE_TABLE_BITS = 1 << 27


class _Node(NamedTuple):
    """A trie node: the sets at positions [`first`, `end`), which share a `depth`-token prefix."""

    first: int
    end: int
    depth: int


def _to_sparse_bitset(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted tokens to a sparse bitset, returned as (word indices, 64-bit words)."""
    slots = tokens >> 6
    starts = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1])))
    return slots[starts], np.bitwise_or.reduceat(
        1 << (tokens & 63).astype(np.uint64), starts
    )


class _ProbeBatch:
    """A batch of probe sets, indexed for fast membership tests and remaining-token counts."""

    def __init__(self, sets: Ragged, n_tokens: int):
        self.bits = np.zeros((n_tokens // 64 + 1, len(sets)), np.uint64)
        masks = 1 << (sets.values & 63).astype(np.uint64)
        np.add.at(
            self.bits.ravel(), (sets.values >> 6) * len(sets) + sets.owners, masks
        )
        self._n_tokens = n_tokens
        self._ends = sets.offsets[1:]
        self._keys = sets.owners * n_tokens + sets.values

    def tokens_after(self, probes: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._keys, probes * self._n_tokens + token, side="right"
        )
        return self._ends[probes] - suffix_starts


class SetTrie:
    """A path-compressed trie that indexes the first `n_stored` of the given non-empty sets.

    `sizes` holds the original set sizes, since `sets` may omit tokens that occur in only one set.
    A pair is reported only if its first common token is in `entry_tokens`, so tries with disjoint
    entry tokens never emit duplicate pairs.
    """

    def __init__(
        self,
        sets: Ragged,
        sizes: np.ndarray,
        n_stored: int,
        entry_tokens: np.ndarray,
        threshold: Fraction,
    ):
        vocabulary, ranks = np.unique(sets.values, return_inverse=True)
        self._sets = sets.holding(ranks)
        self._sizes = sizes
        self._threshold = threshold
        self._n_tokens = len(vocabulary)
        self._entry_bits = np.zeros(self._n_tokens // 64 + 1, np.uint64)
        slots, words = _to_sparse_bitset(
            np.searchsorted(vocabulary, np.sort(entry_tokens))
        )
        self._entry_bits[slots] = words
        # The trie is implicit in the lexicographic order and the longest common prefix (LCP) array:
        # each subtree is a contiguous range of sets that branches where the LCP is smallest.
        order = sorted(
            range(n_stored), key=lambda row: self._sets[row].astype(">u4").tobytes()
        )
        self._order = np.array(order)
        self._paths = [self._sets[row] for row in order]
        self._shared = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)]
        )
        self._path_lengths = sets.lengths[order]
        self._path_sizes = sizes[order]

    def similar_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, indices of similar sets), reporting each pair exactly once.

        The sets that are not stored act as probes. If all sets are stored, this is a self-join.
        """
        is_self_join = len(self._order) == len(self._sets)
        probes = (
            self._order[:-1]
            if is_self_join
            else np.arange(len(self._order), len(self._sets))
        )
        # In a self-join a set probes only the positions after its own.
        min_pos = np.arange(1, len(probes) + 1) * is_self_join
        batch_size = max(1, _PROBE_TABLE_BITS // self._n_tokens)
        for i in range(0, len(probes), batch_size):
            yield from self._walk(
                probes[i : i + batch_size], min_pos[i : i + batch_size]
            )

    def _walk(
        self, rows: np.ndarray, min_pos: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        probes = _ProbeBatch(self._sets.take(rows), self._n_tokens)
        sizes = self._sizes[rows]
        all_probes = np.arange(len(rows))
        stack = [(_Node(0, len(self._paths), 0), all_probes, np.zeros_like(all_probes))]
        while stack:
            (first, end, parent_depth), active, overlap = stack.pop()
            n_eligible = np.searchsorted(active, np.searchsorted(min_pos, end))
            if not n_eligible:
                continue
            active, overlap = active[:n_eligible], overlap[:n_eligible]
            path = self._paths[first]
            lcp = self._shared[first : end - 1]
            depth = lcp.min() if lcp.size else len(path)
            if depth > parent_depth:
                active, overlap = self._follow(
                    path[parent_depth:depth], probes, active, overlap
                )
            remaining = self._path_lengths[first:end].max() - depth
            if remaining and depth:
                remaining = np.minimum(
                    remaining, probes.tokens_after(active, path[depth - 1])
                )
            min_size = self._path_sizes[first:end].min()
            is_candidate = self._suffices(overlap + remaining, sizes[active], min_size)
            active, overlap = active[is_candidate], overlap[is_candidate]
            if active.size and not lcp.size:
                yield self._order[first], rows[active]
            elif active.size:
                bounds = [
                    first,
                    *(first + 1 + np.flatnonzero(lcp == depth)).tolist(),
                    end,
                ]
                stack.extend(
                    (_Node(*span, depth), active, overlap) for span in pairwise(bounds)
                )

    def _follow(
        self,
        edge: np.ndarray,
        probes: _ProbeBatch,
        active: np.ndarray,
        overlap: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update overlaps along an edge and drop probes whose first match is not an entry token."""
        slots, words = _to_sparse_bitset(edge)
        common = probes.bits[slots[:, None], active] & words[:, None]
        first_slot = (common != 0).argmax(axis=0)
        first_word = common[first_slot, np.arange(len(active))]
        is_non_entry = (
            first_word & -first_word & ~self._entry_bits[slots[first_slot]]
        ) != 0
        keep_mask = (overlap > 0) | ~is_non_entry
        overlap = overlap + np.bitwise_count(common).sum(axis=0, dtype=np.int64)
        return active[keep_mask], overlap[keep_mask]

    def _suffices(
        self, overlap: np.ndarray, size: np.ndarray, other_size: int
    ) -> np.ndarray:
        union = size + other_size - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
