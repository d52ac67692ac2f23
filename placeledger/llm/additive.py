"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The model is an intercept plus one lookup table per feature and per selected feature pair. Each
boosting step fits a shallow tree to one table's gradient histogram and adds it to that table,
scaled by the learning rate. Round-robin updates spread the signal across correlated features. See
Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(KDD 2013).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from placeledger.llm.examples import logistic

_MAIN_BINS = 256
_PAIR_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class LookupTable:
    """Log-odds contributions for each bin of a feature or each cell of a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    log_odds: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]
    ) -> "LookupTable":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.log_odds.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-row `values` by cell."""
        return np.bincount(cells, values, self.log_odds.size).reshape(
            self.log_odds.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts log-odds as the sum of an intercept and one entry from each lookup table."""

    intercept: float
    tables: tuple[LookupTable, ...]

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each table's log-odds contribution for each feature row."""
        return np.column_stack(
            [table.log_odds.take(table.cells(rows)) for table in self.tables]
        )

    def probabilities(self, contributions: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `contributions`."""
        return logistic(self.intercept + contributions.sum(axis=1))


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_pairs: int,
    cycles: int,
    learning_rate: float
) -> AdditiveModel:
    """Boost the main effects, then the `n_pairs` interactions that best explain the residuals.

    With no training rows, every predicted probability is 0.5.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def build_histograms(
        table: LookupTable, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities = logistic(log_odds)
        gradients = labels - probabilities
        curvatures = probabilities * (1 - probabilities)
        return table.histogram(cells, gradients), table.histogram(cells, curvatures)

    def boost(tables: list[LookupTable], fit_tree: Callable[..., np.ndarray]) -> None:
        tables_with_cells = [(table, table.cells(rows)) for table in tables]
        for table, cells in tables_with_cells * cycles:
            update = learning_rate * fit_tree(*build_histograms(table, cells))
            table.log_odds[...] += update
            log_odds[...] += update.take(cells)

    def interaction_gain(table: LookupTable) -> float:
        return _interaction_split_gains(
            *build_histograms(table, table.cells(rows))
        ).max()

    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(values, n) for values in rows.T] for n in (_MAIN_BINS, _PAIR_BINS)
    )
    main_effects = [LookupTable.blank((feature,), main_edges) for feature in features]
    boost(main_effects, _fit_main_effect_tree)
    candidates = (
        LookupTable.blank(pair, pair_edges) for pair in combinations(features, 2)
    )
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[:n_pairs]
    boost(interactions, _fit_interaction_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bins = (np.cumsum(counts) - counts / 2) * n_bins // max(len(values), 1)
    edge_indices = np.flatnonzero(np.diff(bins))
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + _L2_REGULARIZATION)


def _leaf_value(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Return a single Newton step, broadcast to all the given cells."""
    return np.full(
        gradients.shape, gradients.sum() / (curvatures.sum() + _L2_REGULARIZATION)
    )


def _fit_main_effect_tree(
    gradients: np.ndarray, curvatures: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth and len(gradients) > 1:
        left_sums = np.cumsum((gradients, curvatures), axis=1)
        gains = _gain(*left_sums) + _gain(*(left_sums[:, -1:] - left_sums))
        if gains.max() > gains[-1]:
            split_index = gains.argmax() + 1
            child_slices = (slice(split_index), slice(split_index, None))
            subtrees = [
                _fit_main_effect_tree(gradients[s], curvatures[s], depth - 1)
                for s in child_slices
            ]
            return np.concatenate(subtrees)
    return _leaf_value(gradients, curvatures)


def _interaction_split_gains(
    gradients: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    """Return the gain from splitting both features immediately after each cell."""
    both_low = np.cumsum((gradients, curvatures), axis=1).cumsum(axis=2)
    first_low = both_low[:, :, -1:]
    second_low = both_low[:, -1:]
    total = both_low[:, -1:, -1:]
    both_high = total - first_low - second_low + both_low
    quadrants = (both_low, first_low - both_low, second_low - both_low, both_high)
    return sum(_gain(*quadrant) for quadrant in quadrants)


def _fit_interaction_tree(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return per-cell leaf values."""
    best_split = np.unravel_index(
        _interaction_split_gains(gradients, curvatures).argmax(), gradients.shape
    )
    row_slices, col_slices = (
        (slice(idx + 1), slice(idx + 1, None)) for idx in best_split
    )
    return np.block(
        [
            [_leaf_value(gradients[i, j], curvatures[i, j]) for j in col_slices]
            for i in row_slices
        ]
    )
