"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples.

Abuse is usually a few words in a long text, so over the full vocabulary a text's nearest examples
only share its topic. The feature space therefore has one dimension per discriminative term,
selected using the labels, and one out-of-vocabulary (OOV) dimension for all other terms. TF-IDF
cosine similarities and neighbours are exact in this space. Ties are broken by TF-IDF cosine
similarity over the full vocabulary.

Examples with identical vectors form a group, which is indexed once. Most examples contain no
discriminative term, so one group is very large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, lit, log, min_by, when

from placeledger.llm.block_max import BlockMaxIndex
from placeledger.llm.examples import (
    DEFAULT_MAX_EXAMPLES,
    sample_labelled_docs,
    logistic,
)
from placeledger.llm.inverted_index import InvertedIndex
from placeledger.llm.ragged import Ragged, chunk_by_weight
from placeledger.llm.texts import (
    CHUNK_BYTES,
    alphanumeric_words,
    code_points,
    map_texts,
    record,
    release_memory,
    shingle_hashes,
    text_or_empty,
)
from placeledger.scratch import materialize_and_measure

# Longer words also emit a prefix of this length as a stem, so unseen inflections can match.
STEM_LETTERS = 4
# Feature selection thresholds: a discriminative term needs a minimum number of toxic examples, a
# minimum toxic-to-clean frequency ratio, and a G-test significant at p = 0.0001. For this test, a
# term's count is capped per example.
_MIN_TOXIC_EXAMPLES = 2
_MIN_RATE_RATIO = 3
_MIN_G_STATISTIC = 15.1
_COUNTED_REPEATS = 3
# Fixed IDF of the OOV dimension. A few hundred OOV terms together weigh as much as one
# discriminative term.
_REST_IDF = 0.3
# Added to every cosine distance, so that an identical example has a finite vote weight.
_DISTANCE_FLOOR = 0.05
# Bytes of text per search batch.
_SEARCH_BYTES = 1 << 19
# Members of groups larger than this are ranked with an inverted index instead of one by one.
_CROWD_SIZE = 32
# Batch sizes: (text, example) pairs to rank, and terms to unpack.
_STEP_PAIRS, _STEP_TERMS = 1 << 21, 1 << 15


def _term_counts(texts: pa.StringArray) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and counts of each text's distinct lower-case words and stems."""
    words = alphanumeric_words(code_points(pc.utf8_lower(texts)))
    hashes = np.column_stack((words.hashes().values, words.hashes(STEM_LETTERS).values))
    keep_mask = words.spellings.lengths[:, None] > np.array([0, STEM_LETTERS])
    terms = Ragged(hashes.ravel().view(np.int64), 2 * words.starts.offsets)
    return terms.where(keep_mask.ravel()).tally()


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF feature space: sorted term hashes and the IDF of each dimension."""

    vocabulary: np.ndarray
    idf: np.ndarray

    def weigh(self, terms: Ragged, counts: np.ndarray) -> tuple[Ragged, Ragged]:
        """Return each text's dimensions and L2-normalized sqrt(count) x IDF weights.

        With the square root, a vector depends on term density rather than text length.
        """
        return self._unit_vectors(*self._dimension_counts(terms, counts))

    def vectors(self, texts: pa.StringArray) -> pa.StructArray:
        """Vectorize each text into a struct of `dimensions` and `weights` using `weigh`."""
        dimensions, weights = self.weigh(*_term_counts(texts))
        return record(dimensions=dimensions.to_arrow(), weights=weights.to_arrow())

    def vector(self, text: Column | str) -> Column:
        """Apply `vectors` to a text column."""
        return map_texts(
            self.vectors, "dimensions array<bigint>, weights array<double>", text
        )

    def packed(self, text: Column | str) -> Column:
        """Encode a text's vector as one integer per (dimension, count) pair."""

        def pack(texts: pa.StringArray) -> pa.ListArray:
            dimensions, counts = self._dimension_counts(*_term_counts(texts))
            return dimensions.to_arrow(counts * len(self.idf) + dimensions.values)

        return map_texts(pack, "array<bigint>", text)

    def unpack(self, packed: Ragged) -> tuple[Ragged, np.ndarray]:
        """Decode `packed` vectors into dimensions and float32 weights."""
        values = packed.values.astype(np.int64)
        counts = values // len(self.idf)
        dimensions = packed.holding(values - counts * len(self.idf))
        return dimensions, self._unit_vectors(dimensions, counts)[1].values.astype(
            np.float32
        )

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    def _dimension_counts(
        self, terms: Ragged, counts: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Map `_term_counts` output to dimensions and counts. OOV terms share the last one."""
        indices = self._places.get_indexer(terms.values)
        oov_index = len(self.vocabulary)
        is_known = indices >= 0
        known = terms.holding(indices).where(is_known)
        n_oov = terms.sums(counts * ~is_known)
        has_oov = n_oov > 0
        ends = known.offsets[1:][has_oov]
        lengths = known.lengths + has_oov
        dimensions = Ragged.of_lengths(
            np.insert(known.values, ends, oov_index), lengths
        )
        return dimensions, np.insert(counts[is_known], ends, n_oov[has_oov])

    def _unit_vectors(
        self, dimensions: Ragged, counts: np.ndarray
    ) -> tuple[Ragged, Ragged]:
        weights = np.sqrt(counts) * self.idf[dimensions.values]
        weights /= dimensions.spread(np.sqrt(dimensions.sums(weights**2)))
        return dimensions, dimensions.holding(weights)


class _Hits(NamedTuple):
    """A text's nearest groups, their cosines, and whether their members need tie-breaking."""

    groups: np.ndarray
    cosines: np.ndarray
    is_ranked: np.ndarray


class TieBreaker:
    """Breaks ties between group `members` by cosine similarity over the full example vocabulary.

    A text's OOV terms scale all its cosines by the same factor, so they do not affect the ranking.
    """

    def __init__(
        self, spark: SparkSession, space: TermSpace, packed: Ragged, members: Ragged
    ):
        # Broadcast once for all of a model's columns. Plain arrays unpickle without this package.
        self._arrays = spark.sparkContext.broadcast(
            (space.vocabulary, space.idf, packed.values, packed.offsets)
        )
        self.members = members
        self._is_crowd = members.lengths > _CROWD_SIZE
        self._crowds = members.where(members.spread(self._is_crowd))

    @cached_property
    def _space(self) -> TermSpace:
        return TermSpace(*self._arrays.value[:2])

    @property
    def _packed(self) -> Ragged:
        return Ragged(*self._arrays.value[2:])

    @cached_property
    def _index(self) -> InvertedIndex:
        lengths = self._packed.lengths[self._crowds.values]
        dimensions = Ragged.of_lengths(np.empty(lengths.sum(), np.int32), lengths)
        weights = np.empty(lengths.sum(), np.float32)
        for batch, batch_dims, batch_weights in self._vectors(self._crowds.values):
            span = slice(
                dimensions.offsets[batch.start], dimensions.offsets[batch.stop]
            )
            dimensions.values[span], weights[span] = batch_dims.values, batch_weights
        return InvertedIndex(dimensions, weights, len(self._space.idf))

    def best(
        self, terms: Ragged, counts: np.ndarray, found: list[_Hits], n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's top `n` examples from the groups in `found`, with their cosines."""
        sizes = self.members.lengths
        for batch in chunk_by_weight(
            np.array([sizes[hits.groups].sum() for hits in found]), _STEP_PAIRS
        ):
            texts = np.arange(batch.start, batch.stop)
            batch_term_counts = terms.take(texts), terms.holding(counts).take(texts)
            rows, cosines = self._best_of_step(*batch_term_counts, found[batch], n)
            yield from zip(rows, rows.holding(cosines))

    def _best_of_step(
        self, terms: Ragged, counts: Ragged, found: list[_Hits], n: int
    ) -> tuple[Ragged, np.ndarray]:
        texts = np.repeat(np.arange(len(found)), [len(hits.groups) for hits in found])
        hits = _Hits(*map(np.concatenate, zip(*found)))
        if hits.is_ranked.any():
            is_needed = terms.spread(
                np.isin(np.arange(len(found)), texts[hits.is_ranked])
            )
            vectors = self._space.weigh(
                terms.where(is_needed), counts.values[is_needed]
            )
            hit_indices, rows = self._rank(texts, hits, n, *vectors)
        else:
            first = self._first_members(hits.groups, n)
            order = np.lexsort(
                (first.values, first.spread(-hits.cosines), first.spread(texts))
            )
            hit_indices = first.owners[order]
            rows = first.values[order]
        ranked = Ragged.of_lengths(
            rows, np.bincount(texts[hit_indices], minlength=len(found))
        )
        is_top_n = ranked.places < n
        return ranked.where(is_top_n), hits.cosines[hit_indices[is_top_n]]

    def _first_members(self, groups: np.ndarray, n: int) -> Ragged:
        starts = self.members.offsets[groups]
        rows = Ragged.of_lengths(
            starts, np.minimum(self.members.offsets[groups + 1] - starts, n)
        )
        return rows.holding(self.members.values[rows.spread(starts) + rows.places])

    def _rank(
        self,
        texts: np.ndarray,
        hits: _Hits,
        n: int,
        dimensions: Ragged,
        weights: Ragged,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's hit index and example row, sorted by text and then by rank."""
        # Rounding error depends on the batch, so rescore any candidates it could have reordered.
        # Each term can shift either of two cosines by half a float32 epsilon.
        margins = 1 - (dimensions.lengths + 4) * float(np.finfo(np.float32).eps)
        candidates = self._candidates(texts, hits, n, dimensions, weights, margins)
        hit_indices, rows, scores = map(np.concatenate, zip(*candidates))
        texts = texts[hit_indices]
        cosines = hits.cosines[hit_indices]
        is_final = scores == 0
        while True:
            order = np.lexsort((rows, -scores, -cosines, texts))
            higher, lower = order[:-1], order[1:]
            is_tied = (texts[higher] == texts[lower]) & (
                cosines[higher] == cosines[lower]
            )
            is_close = is_tied & ~(
                scores[lower] < scores[higher] * margins[texts[higher]]
            )
            close = np.union1d(higher[is_close], lower[is_close])
            if not len(close := close[~is_final[close]]):
                return hit_indices[order], rows[order]
            scores[close] = self._exact_cosines(
                dimensions, weights, texts[close], rows[close]
            )
            is_final[close] = True

    def _candidates(
        self,
        texts: np.ndarray,
        hits: _Hits,
        n: int,
        dimensions: Ragged,
        weights: Ragged,
        margins: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the hit indices, example rows and full-vocabulary cosines of top-`n` candidates.

        Cosines have float32 precision. They are NaN if not yet computed, and 0 if not needed.
        """
        is_indexed = hits.is_ranked & self._is_crowd[hits.groups]
        unindexed = np.flatnonzero(~is_indexed)
        indexed = np.flatnonzero(is_indexed)
        rows = self._first_members(hits.groups[unindexed], max(n, _CROWD_SIZE))
        hit_indices = rows.spread(unindexed)
        yield hit_indices, rows.values, np.where(hits.is_ranked[hit_indices], np.nan, 0)
        if not len(all_queries := np.unique(texts[indexed])):
            return
        for batch in self._index.steps(len(all_queries)):
            queries = all_queries[batch]
            approx_scores = self._index.scores(
                dimensions.take(queries), weights.take(queries).values
            )
            batch_hits = indexed[np.isin(texts[indexed], queries)]
            for group in np.unique(hits.groups[batch_hits]):
                group_hits = batch_hits[hits.groups[batch_hits] == group]
                start, end = self._crowds.offsets[group : group + 2]
                scores = approx_scores[:, start:end]
                if len(group_hits) < len(queries):
                    scores = scores[np.searchsorted(queries, texts[group_hits])]
                row_idx, col_idx = _top_n_candidates(
                    scores, n, margins[texts[group_hits]]
                )
                yield group_hits[row_idx], self._crowds[group][col_idx], scores[
                    row_idx, col_idx
                ]

    def _exact_cosines(
        self, dimensions: Ragged, weights: Ragged, texts: np.ndarray, rows: np.ndarray
    ) -> list[float]:
        cosines = []
        dense = np.zeros(len(self._space.idf))
        for batch, batch_dims, batch_weights in self._vectors(rows):
            query_weights = []
            for text, example_dims in zip(texts[batch], batch_dims):
                dense[dimensions[text]] = weights[text]
                query_weights.append(dense[example_dims])
                dense[dimensions[text]] = 0
            cosines.extend(
                batch_dims.sums(np.concatenate(query_weights) * batch_weights)
            )
        return cosines

    def _vectors(self, rows: np.ndarray) -> Iterator[tuple[slice, Ragged, np.ndarray]]:
        """Unpack the examples in `rows` in batches, yielding (slice, dimensions, weights)."""
        for batch in chunk_by_weight(self._packed.lengths[rows], _STEP_TERMS):
            yield batch, *self._space.unpack(self._packed.take(rows[batch]))


def _top_n_candidates(
    scores: np.ndarray, n: int, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices covering each row's top `n` within its margin. Ties at 0 keep the first."""
    # The n-th highest subset maximum is a cheap lower bound on the n-th highest score.
    n_rows, width = scores.shape
    n_subsets = min(width, 16 * n)
    maxima = (
        scores[:, : width - width % n_subsets]
        .reshape(n_rows, -1, n_subsets)
        .max(axis=1)
    )
    thresholds = (np.sort(maxima)[:, -n:][:, 0] * margins).astype(np.float32)
    is_candidate = scores >= np.maximum(thresholds, np.finfo(np.float32).tiny)[:, None]
    is_candidate[thresholds <= 0, :n] = True
    return np.divmod(np.flatnonzero(is_candidate), width)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: examples sorted by id, an index of their groups, and calibration parameters."""

    space: TermSpace
    index: BlockMaxIndex
    tie_breaker: TieBreaker
    example_ids: pa.Array
    id_type: str
    example_labels: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = -np.inf

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the `score`, the raw `vote`, and the neighbours as `evidence`.

        The vote is the toxic fraction of the neighbours, weighted by inverse squared cosine
        distance. The score estimates the probability that the text is toxic. Evidence is sorted
        nearest first, with ties broken by full-vocabulary cosine and then by id. A null or
        wordless text has no neighbours and a vote of 0. A model without examples scores every
        text 0. Texts are never truncated, and identical texts get identical results.
        """
        evidence_type = (
            f"array<struct<doc_id {self.id_type}, label int, cosine double>>"
        )
        schema = f"score double, vote double, evidence {evidence_type}"
        return map_texts(self._assess, schema, text, chunk_bytes=_SEARCH_BYTES)

    def score(self, text: Column | str = "text") -> Column:
        """Return only the score of `assess`, skipping tie-breaking among equal labels."""

        def score_batch(texts: pa.StringArray) -> pa.Array:
            return pa.array(self._scores(self._votes(*self._neighbours(texts, self.k))))

        return map_texts(score_batch, "double", text, chunk_bytes=_SEARCH_BYTES)

    def vote_of_others(self, text: Column | str, doc_id: Column) -> Column:
        """Return the leave-one-out vote, which excludes an example from its own neighbours."""

        def vote_batch(texts: pa.StringArray, ids: pa.Array) -> pa.Array:
            rows, cosines = self._neighbours(texts, self.k + 1)
            is_other = rows.values != rows.spread(
                pc.index_in(ids, self.example_ids).to_numpy()
            )
            rows = rows.where(is_other)
            cosines = cosines[is_other]
            is_top_k = rows.places < self.k
            return pa.array(self._votes(rows.where(is_top_k), cosines[is_top_k]))

        return map_texts(
            vote_batch, "double", text, others=(doc_id,), chunk_bytes=_SEARCH_BYTES
        )

    def _assess(self, texts: pa.StringArray) -> pa.StructArray:
        rows, cosines = self._neighbours(texts, self.k, as_evidence=True)
        votes = self._votes(rows, cosines)
        evidence = record(
            doc_id=self.example_ids.take(rows.values),
            label=self.example_labels[rows.values],
            cosine=cosines,
        )
        return record(
            score=self._scores(votes), vote=votes, evidence=rows.to_arrow(evidence)
        )

    def _neighbours(
        self, texts: pa.StringArray, n: int, as_evidence: bool = False
    ) -> tuple[Ragged, np.ndarray]:
        """Return each text's `n` nearest examples and their cosines.

        Unless `as_evidence` is set, examples with the same cosine and label are interchangeable.
        """
        term_counts = _term_counts(texts)
        hits_cache = {}
        found = []
        for dimensions, weights in zip(*self.space.weigh(*term_counts)):
            cache_key = dimensions.tobytes() + weights.tobytes()
            if cache_key not in hits_cache:
                hits_cache[cache_key] = self._hits(dimensions, weights, n, as_evidence)
            found.append(hits_cache[cache_key])
        rows, cosines = zip(*self.tie_breaker.best(*term_counts, found, n))
        return Ragged.of_rows(rows), np.minimum(np.concatenate(cosines), 1.0)

    def _hits(
        self, dimensions: np.ndarray, weights: np.ndarray, n: int, as_evidence: bool
    ) -> _Hits:
        """Return the groups of the `n` nearest examples, including ties at the cutoff."""
        groups, cosines = self.index.nearest(dimensions, weights, n, with_ties=True)
        ranks = np.searchsorted(-cosines, -cosines)
        n_tied, n_toxic = (
            np.bincount(ranks, counts[groups]) for counts in self._group_counts
        )
        is_top_n = (np.cumsum(n_tied) - n_tied < n)[ranks]
        is_ranked = n_tied > 1 if as_evidence else (n_toxic > 0) & (n_toxic < n_tied)
        return _Hits(groups[is_top_n], cosines[is_top_n], is_ranked[ranks[is_top_n]])

    @cached_property
    def _group_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The total and toxic example counts per group."""
        members = self.tie_breaker.members
        return members.lengths, members.sums(self.example_labels[members.values])

    def _scores(self, votes: np.ndarray) -> np.ndarray:
        return logistic(self.slope * _log_odds(votes) + self.intercept)

    def _votes(self, rows: Ragged, cosines: np.ndarray) -> np.ndarray:
        weights = (1 - cosines + _DISTANCE_FLOOR) ** -2
        toxic = rows.sums(weights * self.example_labels[rows.values])
        total = rows.sums(weights)
        return np.divide(toxic, total, out=np.zeros(len(rows)), where=total > 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int = 25,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a k-NN toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

    Only the terms and weights of at most `max_examples` examples are collected and sent to the
    executors. Document frequencies are computed over all of `docs`. Examples are deduplicated by
    label and set of word trigrams. See `sample_labelled_docs` for how irregular labels and ids are
    handled. Other columns are ignored, and either DataFrame may be empty. Scores are calibrated on
    leave-one-out votes.
    """
    examples, (n_examples,) = materialize_and_measure(
        sample_labelled_docs(docs, labels, max_examples)
        .withColumn("shingle_digest", map_texts(_shingle_digests, "binary", "text"))
        .groupBy("shingle_digest", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text")),
        count("*"),
    )
    terms, is_discriminative = _build_vocabulary(examples)
    full_space = TermSpace(terms, _compute_idf(docs, terms))
    space = TermSpace(
        terms[is_discriminative], full_space.idf[np.append(is_discriminative, True)]
    )
    model = _build_uncalibrated_model(examples, space, full_space, k)
    release_memory()
    if not n_examples:
        return model
    votes = examples.select(
        model.vote_of_others("text", col("doc_id")).alias("vote"), "label"
    )
    votes = votes.toArrow().sort_by([("vote", "ascending"), ("label", "ascending")])
    slope, intercept = _calibrate(votes["vote"].to_numpy(), votes["label"].to_numpy())
    return replace(model, slope=slope, intercept=intercept)


def _build_uncalibrated_model(
    examples: DataFrame, space: TermSpace, full_space: TermSpace, k: int
) -> ToxicityModel:
    """Vectorize and index the examples, returning an uncalibrated model."""
    packed_col = full_space.packed("text").alias("full")
    table = examples.select(
        "doc_id", "label", space.vector("text"), packed_col
    ).toArrow()
    id_order = pc.sort_indices(table["doc_id"])
    ids, labels, vectors = (
        column.take(id_order).combine_chunks() for column in table.columns[:-1]
    )
    dimensions, weights = map(Ragged.from_arrow, vectors.flatten())
    members = _group_identical_vectors(dimensions, weights)
    first_rows = members.values[members.offsets[:-1]]
    index = BlockMaxIndex(
        dimensions.take(first_rows), weights.take(first_rows).values, len(space.idf)
    )
    packed = _reorder_and_downcast(table["full"], id_order.to_numpy())
    del table
    release_memory()
    tie_breaker = TieBreaker(examples.sparkSession, full_space, packed, members)
    id_type = examples.schema["doc_id"].dataType.simpleString()
    return ToxicityModel(space, index, tie_breaker, ids, id_type, labels.to_numpy(), k)


def _reorder_and_downcast(lists: pa.ChunkedArray, order: np.ndarray) -> Ragged:
    """Reorder lists of non-negative integers, copying once into the smallest dtype that fits."""
    chunks = list(map(Ragged.from_arrow, lists.chunks))
    dtype = np.min_scalar_type(
        max((chunk.values.max(initial=0) for chunk in chunks), default=0)
    )
    rows = [row for chunk in chunks for row in chunk]
    lengths = [len(rows[row]) for row in order]
    result = Ragged.of_lengths(np.empty(sum(lengths), dtype), lengths)
    for target, row in zip(result, order):
        target[:] = rows[row]
    return result


def _group_identical_vectors(dimensions: Ragged, weights: Ragged) -> Ragged:
    """Return the row indices of each distinct vector, in ascending order.

    Nearly all vectors end with the OOV dimension. Groups are sorted by its weight, which keeps
    the bounds of the block-max index tight.
    """
    rows_by_vector = {}
    for row, (row_dims, row_weights) in enumerate(zip(dimensions, weights)):
        key = tuple(row_weights[-1:]), row_dims.tobytes(), row_weights.tobytes()
        rows_by_vector.setdefault(key, []).append(row)
    groups = [rows_by_vector[key] for key in sorted(rows_by_vector)]
    rows = np.array([row for group in groups for row in group], np.int64)
    return Ragged.of_lengths(rows, list(map(len, groups)))


def _shingle_digests(texts: pa.StringArray) -> pa.Array:
    """Return a SHA-256 digest of each text's set of word trigrams."""
    shingles = shingle_hashes(
        alphanumeric_words(code_points(pc.utf8_lower(texts))).hashes(), 3
    )
    return pa.array(
        [sha256(row.tobytes()).digest() for row in shingles.tally()[0]], pa.binary()
    )


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted term hashes and a mask of those significantly associated with toxicity."""

    def count_terms(texts: pa.StringArray) -> pa.ListArray:
        terms, counts = _term_counts(texts)
        return terms.to_arrow(
            record(term=terms.values, n=np.minimum(counts, _COUNTED_REPEATS))
        )

    term_counts = inline_outer(
        map_texts(count_terms, "array<struct<term bigint, n bigint>>", "text")
    )
    per_term, (n_toxic, n_clean) = materialize_and_measure(
        examples.select("label", term_counts)
        .groupBy("term")
        .agg(
            F.sum("label").alias("n_toxic_examples"),
            F.sum(col("n") * col("label")).alias("toxic"),
            F.sum(col("n") * (1 - col("label"))).alias("clean"),
        ),
        F.sum("toxic"),
        F.sum("clean"),
    )
    terms = np.sort(per_term.select("term").dropna().toArrow()["term"].to_numpy())
    if not (n_toxic and n_clean):
        return terms, np.zeros(len(terms), bool)

    def log_likelihood(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    discriminative_terms = (
        per_term.where(col("n_toxic_examples") >= _MIN_TOXIC_EXAMPLES)
        .where(toxic / n_toxic >= _MIN_RATE_RATIO * clean / n_clean)
        .where(g_statistic >= _MIN_G_STATISTIC)
        .select("term")
        .toArrow()
    )
    return terms, np.isin(terms, discriminative_terms["term"].to_numpy())


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed corpus IDF: 1 + ln((1 + documents) / (1 + documents with the term))."""
    n_slots = len(vocabulary) + 1

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        vocab_index = pd.Index(vocabulary)
        for batch in batches:
            # The last slot holds the total document count, which avoids a separate pass.
            counts[-1] += len(batch)
            for rows in chunk_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                slots = vocab_index.get_indexer(
                    _term_counts(batch["text"][rows])[0].values
                )
                np.add.at(counts, slots[slots >= 0], 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
        )

    texts = docs.select(text_or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_doc_frequencies, "slot bigint, n_docs bigint"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    counts = np.bincount(
        totals["slot"].to_numpy(), totals["n_docs"].to_numpy(), n_slots
    )
    return np.append(1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), _REST_IDF)


def _log_odds(votes: np.ndarray) -> np.ndarray:
    return np.log((votes + 0.01) / (1.01 - votes))


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on the votes' log odds and return the slope and intercept."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    centre = _log_odds(votes).mean()
    inputs = np.column_stack((_log_odds(votes) - centre, np.ones(len(votes))))
    ridge, coefs = 0.01, np.zeros(2)
    for _ in range(50):
        scores = logistic(inputs @ coefs)
        gradient = inputs.T @ (targets - scores) - ridge * coefs
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1] - coefs[0] * centre)
