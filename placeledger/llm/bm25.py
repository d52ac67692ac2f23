"""Exact BM25 search over token ids: each query runs on every shard, and Spark merges the hits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeledger.llm.inverted_index import InvertedIndex
from placeledger.llm.ragged import Ragged, chunk_by_weight
from placeledger.llm.texts import release_memory
from placeledger.scratch import materialize
from placeledger.session import temporary_setting

# Per-document overhead, in tokens, added to a shard's load to bound the rows per shard.
TOKENS_PER_ROW = 16
# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_CHUNK_BYTES = 1 << 19
# Documents per tier. A query either scores or skips a whole tier.
_TIER_ROWS = 2048
# Keep each chunk of scores small enough for the next chunk to reuse its memory.
_SCORES_PER_CHUNK = 1_000_000
# Target queries per cluster, and the number of most frequent terms used as clustering features.
_GROUP_QUERIES, _GROUPING_TERMS = 512, 384
_KMEANS_ITERATIONS = 4
_MAX_SLOT = (1 << 32) - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class CorpusStatistics:
    """The inverse document frequency of each token id, and the mean tokens per document."""

    idf: np.ndarray
    mean_length: float

    def impacts(self, docs: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each document's distinct terms and their impacts (BM25 score contributions).

        Impacts are rounded to the float32 precision of their document's total. This makes their
        sums order-independent, so rankings do not depend on partitioning.
        """
        terms, counts = _count_terms(docs)
        length_norm = terms.spread(
            _K1 * (1 - _B + _B * docs.lengths / self.mean_length)
        )
        impacts = self.idf[terms.values] * (_K1 + 1) * counts / (counts + length_norm)
        ulp = terms.spread(np.spacing((1.1 * terms.sums(impacts)).astype(np.float32)))
        return terms, (np.rint(impacts / ulp) * ulp).astype(np.float32)


class CorpusSearch:
    """BM25 nearest-neighbour search over `docs`, each with a unique `slot` and its token `ids`."""

    def __init__(
        self,
        docs: DataFrame,
        dtype: np.dtype,
        statistics: CorpusStatistics,
        shard_tokens: int,
    ):
        def compute_impacts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded = batch["ids"].to_pylist()
                for rows in chunk_by_weight(
                    np.array([len(ids) for ids in encoded]), _CHUNK_BYTES
                ):
                    terms, impacts = statistics.impacts(as_ragged(encoded[rows], dtype))
                    yield pa.record_batch(
                        {
                            "slot": batch["slot"][rows],
                            "load": terms.lengths + TOKENS_PER_ROW,
                            "terms": [row.tobytes() for row in terms],
                            "impacts": [
                                row.tobytes() for row in terms.holding(impacts)
                            ],
                        }
                    )

        schema = "slot bigint, load bigint, terms binary, impacts binary"
        self._weighted = materialize(
            docs.select("slot", "ids").mapInArrow(compute_impacts, schema)
        )
        self._dtype = dtype
        self._n_ids = len(statistics.idf)
        self._shard_tokens = shard_tokens

    def nearest(
        self, seeds: list[int], allowed: np.ndarray, k: int
    ) -> dict[int, np.ndarray]:
        """Return the top `k` slots for each seed, restricted to the `allowed` mask.

        The query uses all of the seed's terms. Hits sort by descending score, then ascending slot.
        """
        dtype = self._dtype
        vocab_size = self._n_ids
        shard_tokens = self._shard_tokens
        spark, seeds = self._weighted.sparkSession, sorted(seeds)
        queries = self._queries(seeds)
        allowed_bits = np.packbits(allowed)
        n_tasks = spark.sparkContext.defaultParallelism
        n_blocks = min(n_tasks, len(seeds))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            is_allowed = np.unpackbits(allowed_bits).view(bool)
            top_hits = np.full((len(queries), k), -1)
            filtered = (
                batch.filter(is_allowed[batch["slot"].to_numpy()]) for batch in batches
            )
            for shard in _rebatch_into_shards(filtered, shard_tokens):
                _search_shard(shard, dtype, vocab_size, queries, top_hits)
            for block, hits in enumerate(np.array_split(top_hits, n_blocks)):
                yield pa.record_batch(
                    {"block": np.int32([block]), "hits": [hits.tobytes()]}
                )

        def merge_hits(partial_hits: pa.Table) -> pa.Table:
            task_hits = partial_hits["hits"].to_pylist()
            hits = np.hstack(
                [np.frombuffer(buf, np.int64).reshape(-1, k) for buf in task_hits]
            )
            top_hits = np.sort(_top_n_per_row(hits, k))[:, ::-1]
            slots = [(~row[row >= 0]).astype(np.uint32).tobytes() for row in top_hits]
            block_seeds = np.array_split(seeds, n_blocks)[
                partial_hits["block"][0].as_py()
            ]
            return pa.table({"seed": block_seeds, "hits": slots})

        # Clean up shuffle files after each search so they do not accumulate.
        with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            merged = (
                self._weighted.coalesce(n_tasks)
                .mapInArrow(search_partition, "block int, hits binary")
                .repartitionById(n_blocks, "block")
                .groupBy("block")
                .applyInArrow(merge_hits, "seed bigint, hits binary")
                .toArrow()
                .to_pylist()
            )
        release_memory()
        return {row["seed"]: np.frombuffer(row["hits"], np.uint32) for row in merged}

    def _queries(self, seeds: list[int]) -> Ragged:
        rows = self._weighted.where(f"slot IN ({', '.join(map(str, seeds))})")
        rows = rows.select("slot", "terms").toArrow().sort_by("slot")
        return as_ragged(rows["terms"].to_pylist(), self._dtype)


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about `shard_tokens`, as each shard adds per-query overhead."""
    pending, load = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        load += batch["load"].to_numpy().sum()
        if load > shard_tokens:
            batch = pa.concat_batches(pending)
            *full_chunks, remainder = chunk_by_weight(
                batch["load"].to_numpy(), shard_tokens
            )
            pending = [batch[remainder]]
            load = batch["load"][remainder].to_numpy().sum()
            yield from (batch[rows] for rows in full_chunks)
    if pending:
        yield pa.concat_batches(pending)


def _search_shard(
    shard: pa.RecordBatch,
    dtype: np.dtype,
    vocab_size: int,
    queries: Ragged,
    top_hits: np.ndarray,
) -> None:
    """Search one shard and update each query's row of `top_hits` in place.

    A hit is encoded as the score's bits followed by the inverted slot. The sum of a document's
    impacts is an upper bound on its score. Documents are indexed in tiers by descending bound, and
    a query terminates early once no remaining bound can beat its lowest-ranked hit.
    """
    terms = _as_ragged_view(shard["terms"], dtype)
    impacts = _as_ragged_view(shard["impacts"], np.dtype(np.float32)).values
    inverted_slots = _MAX_SLOT - shard["slot"].to_numpy()
    upper_bounds = _encode_hits(terms.sums(impacts), inverted_slots)
    order = np.argsort(-upper_bounds)
    clusters = _cluster_queries(queries)
    freqs = [
        np.bincount(queries.take(c).values, minlength=vocab_size) / len(c)
        for c in clusters
    ]
    max_query_freqs = np.max(freqs, axis=0)
    thresholds = top_hits.min(axis=1)
    for tier in np.split(order, range(_TIER_ROWS, len(order), _TIER_ROWS)):
        is_active = thresholds < upper_bounds[tier[0]]
        if not is_active.any():
            return
        positions = terms.positions(tier)
        tier_terms = positions.holding(terms.values[positions.values])
        index = InvertedIndex(
            tier_terms, impacts[positions.values], vocab_size, max_query_freqs
        )
        for active in filter(
            len, (cluster[is_active[cluster]] for cluster in clusters)
        ):
            for rows in np.array_split(
                active, len(index.steps(len(active), _SCORES_PER_CHUNK))
            ):
                _update_top_hits(
                    top_hits,
                    thresholds,
                    rows,
                    index.scores(queries.take(rows)),
                    inverted_slots[tier],
                )


def _cluster_queries(queries: Ragged) -> list[np.ndarray]:
    """Cluster queries by vocabulary with k-means and return each cluster's query indices.

    Similar queries need a smaller matrix product than mixed ones. Clustering never affects hits.
    """
    ranks = np.argsort(np.argsort(-np.bincount(queries.values)))
    vectors = np.zeros((len(queries), _GROUPING_TERMS + 1), np.float32)
    vectors[queries.owners, np.minimum(ranks, _GROUPING_TERMS).take(queries.values)] = 1
    centres = vectors[::_GROUP_QUERIES]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (
            vectors @ centres.T / np.linalg.norm(centres, axis=1).clip(1e-9)
        ).argmax(axis=1)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centres = np.array([vectors[cluster].sum(axis=0) for cluster in clusters])
    return clusters


def _encode_hits(scores: np.ndarray, inverted_slots: np.ndarray) -> np.ndarray:
    return scores.view(np.int32).astype(np.int64) << 32 | inverted_slots


def _update_top_hits(
    top_hits: np.ndarray,
    thresholds: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    inverted_slots: np.ndarray,
) -> None:
    """Merge new scores into `rows` of `top_hits`, and store each row's minimum in `thresholds`."""
    k, (n_queries, n_docs), score_bits = (
        top_hits.shape[1],
        scores.shape,
        scores.view(np.int32),
    )
    # A document can only enter the top k if it scores at least as high as the lowest-ranked hit.
    min_score_bits = (thresholds[rows, None] >> 32).astype(np.int32)
    if n_docs > k and min_score_bits.max() < 0:
        min_score_bits = np.partition(score_bits, -k)[:, [-k]]
    indices = np.flatnonzero(score_bits >= min_score_bits)
    offsets = np.arange(n_queries + 1) * n_docs
    new = Ragged(indices, np.searchsorted(indices, offsets))
    encoded = _encode_hits(
        scores.take(indices), inverted_slots[indices - new.spread(offsets[:-1])]
    )
    rows = rows[new.lengths > 0]
    n_new = new.lengths[new.lengths > 0]
    max_new = new.lengths.max()
    hits = np.full((len(rows), k + max_new), -1)
    hits[:, :k] = top_hits[rows]
    hits[:, k:][np.arange(max_new) < n_new[:, None]] = encoded
    top_hits[rows] = _top_n_per_row(hits, k)
    thresholds[rows] = top_hits[rows, 0]


def _top_n_per_row(hits: np.ndarray, n: int) -> np.ndarray:
    """Return the top `n` values per row, with their minimum first. Reorders `hits` in place."""
    hits.partition(-n)
    return hits[:, -n:]


def _count_terms(docs: Ragged) -> tuple[Ragged, np.ndarray]:
    """Run `docs.tally()` on 32-bit ids, which most processors sort faster than narrower types."""
    terms, counts = docs.holding(docs.values.astype(np.uint32)).tally()
    return terms.holding(terms.values.astype(docs.values.dtype)), counts


def _as_ragged_view(encoded: pa.BinaryArray, dtype: np.dtype) -> Ragged:
    """Zero-copy variant of `as_ragged` for an Arrow array without nulls."""
    encoded = encoded.cast(pa.large_binary())
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64, encoded.offset + len(encoded) + 1)[
        encoded.offset :
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return Ragged(values, (offsets - offsets[0]) // dtype.itemsize)


def as_ragged(encoded: list[bytes], dtype: np.dtype) -> Ragged:
    """Decode each byte string into a row of `dtype` values."""
    lengths = [len(ids) // dtype.itemsize for ids in encoded]
    return Ragged.of_lengths(np.frombuffer(b"".join(encoded), dtype), lengths)


def document_frequencies(
    tokenized: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the documents containing each token id, pre-aggregating within each partition."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            encoded = batch["ids"].to_pylist()
            for rows in chunk_by_weight(
                np.array([len(ids) for ids in encoded]), 1 << 20
            ):
                terms, _ = _count_terms(as_ragged(encoded[rows], dtype))
                counts += np.bincount(terms.values, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_docs, "id bigint, n_docs bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n_docs"].to_numpy(), vocab_size)
