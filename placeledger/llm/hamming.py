"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is split into m segments, each with its own hash table. The search probes the tables in turn
at an increasing radius. After s + 1 such steps, any code not yet seen differs in more than s
bits, so a query is done once its k-th verified distance is at most s. See Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).

Rows are indexed in shards of bounded size, which query blocks search in rounds of increasing size.
The k-th distance found so far limits the radius in the next round, so later shards are cheap to
search and return few rows.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from placeledger.llm.ragged import Ragged, chunk_by_weight
from placeledger.scratch import materialize, materialize_and_measure

_SEGMENT_BITS = range(4, 19)
# Number of segment comparisons or table probes per batch.
_BATCH_SIZE = 1 << 20
_ROUND_GROWTH_FACTOR = 8
_NO_LIMIT = 2**31 - 1
_NOT_FOUND = np.iinfo(np.int64).max


class MultiIndex:
    """Per-segment hash tables over binary codes, given as rows of bytes."""

    def __init__(self, codes: np.ndarray):
        self._n_rows = len(codes)
        self._n_bits = 8 * codes.shape[1]
        width = np.clip(self._n_rows.bit_length(), _SEGMENT_BITS[0], _SEGMENT_BITS[-1])
        boundaries = np.linspace(
            0, self._n_bits, ceil(self._n_bits / width) + 1
        ).astype(int)
        self._segments = list(pairwise(boundaries.tolist()))
        self._keys = self._split(codes)
        self._tables = [
            Ragged.of_lengths(
                np.argsort(keys), np.bincount(keys, minlength=1 << (end - start))
            )
            for keys, (start, end) in zip(self._keys, self._segments)
        ]

    def search(
        self, codes: np.ndarray, limits: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's `k` nearest rows within its distance limit.

        Returns arrays of query index, row index and distance. Ties go to the lowest row index.
        """
        keys = self._split(codes)
        # Encode each hit as distance * n_rows + row, so hits sort by distance and then by row.
        top_hits = np.full((len(codes), k), _NOT_FOUND)
        active_queries = np.arange(len(codes))
        for step in range(self._n_bits + 1):
            for queries, rows in self._probe(keys, active_queries, step):
                diffs = np.bitwise_count(keys[:, queries] ^ self._keys[:, rows]).astype(
                    np.int32
                )
                distances = diffs.sum(axis=0, dtype=np.int64)
                hits = distances * self._n_rows + rows
                eligible = np.flatnonzero(
                    (hits < top_hits[queries, -1]) & (distances <= limits[queries])
                )
                probe_steps = (
                    diffs[:, eligible] * len(keys) + np.arange(len(keys))[:, None]
                )
                unseen = eligible[probe_steps.min(axis=0) == step]
                _merge_top_k(top_hits, queries[unseen], hits[unseen])
            radii = np.minimum(
                top_hits[active_queries, -1] // self._n_rows, limits[active_queries]
            )
            active_queries = active_queries[radii > step]
            if not active_queries.size:
                break
        queries, ranks = np.nonzero(top_hits != _NOT_FOUND)
        distances, rows = np.divmod(top_hits[queries, ranks], self._n_rows)
        return queries, rows, distances

    def _split(self, codes: np.ndarray) -> np.ndarray:
        """Split codes into hash keys, with one row per segment and one column per code."""
        keys = np.zeros((len(self._segments), len(codes)), np.int32)
        for segment, (start, end) in zip(keys, self._segments):
            for byte in range(start // 8, (end + 7) // 8):
                segment |= codes[:, byte].astype(np.int32) << 8 * (byte - start // 8)
            segment >>= start % 8
            segment &= (1 << (end - start)) - 1
        return keys

    def _probe(
        self, keys: np.ndarray, queries: np.ndarray, step: int
    ) -> Iterator[tuple]:
        """Yield (queries, rows) batches that differ in this step's segment by exactly its radius."""
        radius, segment = divmod(step, len(keys))
        table = self._tables[segment]
        xor_masks = np.flatnonzero(np.bitwise_count(np.arange(len(table))) == radius)
        costs = table.lengths * len(keys)
        for query_chunk in chunk_by_weight(
            np.full(len(queries), len(xor_masks)), _BATCH_SIZE
        ):
            query_indices = np.repeat(queries[query_chunk], len(xor_masks))
            buckets = (keys[segment, queries[query_chunk], None] ^ xor_masks).ravel()
            for bucket_chunk in chunk_by_weight(costs[buckets], _BATCH_SIZE):
                rows = table.take(buckets[bucket_chunk])
                yield rows.spread(query_indices[bucket_chunk]), rows.values


def _merge_top_k(top_k: np.ndarray, queries: np.ndarray, hits: np.ndarray) -> None:
    """Merge new hits into the sorted rows of `top_k` in place."""
    updated, k = np.unique(queries), top_k.shape[1]
    row_ids = np.concatenate((np.repeat(updated, k), queries))
    values = np.concatenate((top_k[updated].ravel(), hits))
    order = np.lexsort((values, row_ids))
    top_k[updated] = values[order][
        np.searchsorted(row_ids[order], updated)[:, None] + np.arange(k)
    ]


def binary_quantize(vector: Column) -> Column:
    """Pack one bit per component, set if positive and not null or NaN. A null vector stays null."""

    def encode_byte(index: Column) -> Column:
        components = (nanvl(get(vector, 8 * index + bit), lit(0.0)) for bit in range(8))
        value = sum(
            when(x > 0, 128 >> bit).otherwise(0) for bit, x in enumerate(components)
        )
        return lpad(F.hex(value), 2, "0")

    last_byte = shiftright(greatest(size(vector) - 1, lit(0)), 3)
    hex_digits = array_join(transform(sequence(lit(0), last_byte), encode_byte), "")
    return when(vector.isNotNull(), unhex(hex_digits))


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 250_000,
    block_queries: int = 50_000,
) -> DataFrame:
    """Find the `k` nearest `corpus` rows per query; both inputs have an `id` and a binary `code`.

    Returns `query_id`, a one-based `rank`, `neighbour_id` and the Hamming `distance`. Ties go to
    the lowest id, a query that is in the corpus matches itself, and a corpus with fewer than `k`
    rows is returned in full. In both inputs, rows with a null id or code are dropped, and duplicate
    ids keep their minimum code. Codes may have any length; shorter or empty ones are zero-padded.
    The result is empty if either input is. Other columns are ignored.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be positive")
    # Only the k lowest ids per code can ever be returned, however many rows share that code.
    candidates = _top_k_per_key(_deduplicate_codes(corpus), "code", ["id"], k).drop(
        "rank"
    )
    candidates, (n_rows,) = materialize_and_measure(candidates, count("*"))
    queries, (n_queries,) = materialize_and_measure(
        _deduplicate_codes(queries), count("*")
    )
    n_shards = max(1, ceil(n_rows / shard_rows))
    candidates = candidates.withColumn("shard", pmod(xxhash64("id"), n_shards))
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism

    def search(shard_ids: range, bounded_queries: DataFrame) -> DataFrame:
        n_blocks = max(ceil(n_queries / block_queries), ceil(n_cores / len(shard_ids)))
        return _search_round(candidates, shard_ids, bounded_queries, n_blocks, k)

    def keep_top_k(hits: DataFrame) -> DataFrame:
        return _top_k_per_key(hits, "query_id", ["distance", "neighbour_id"], k)

    shard_ids = range(1)
    top_hits = keep_top_k(
        search(shard_ids, queries.withColumn("limit", lit(_NO_LIMIT)))
    )
    while shard_ids := range(
        shard_ids.stop, min(_ROUND_GROWTH_FACTOR * shard_ids.stop, n_shards)
    ):
        top_hits = materialize(top_hits)
        limits = top_hits.where(col("rank") == k).selectExpr(
            "query_id AS id", "distance AS limit"
        )
        bounded_queries = queries.join(limits, "id", "left").fillna(
            {"limit": _NO_LIMIT}
        )
        top_hits = keep_top_k(
            top_hits.drop("rank").unionByName(search(shard_ids, bounded_queries))
        )
    return top_hits.select("query_id", "rank", "neighbour_id", "distance")


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    return (
        df.select("id", "code").dropna().groupBy("id").agg(F.min("code").alias("code"))
    )


def _top_k_per_key(df: DataFrame, key: str, order_by: list[str], k: int) -> DataFrame:
    """Return the first `k` rows per key with their `rank`. Spark prunes rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _search_round(
    corpus: DataFrame, shard_ids: range, queries: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Search each given shard with each query block. Both are shuffled as single packed rows."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("bigint"), lit(values[-1])))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["rows"], batch["queries"]):
                yield _search_shard(shard.values, block.values, k)

    shards = (
        corpus.where(col("shard").between(shard_ids[0], shard_ids[-1]))
        .groupBy("shard")
        .agg(sort_array(collect_list(struct("id", "code"))).alias("rows"))
        .withColumn("block", explode_range(range(n_blocks)))
    )
    blocks = (
        queries.groupBy(pmod(xxhash64("id"), n_blocks).alias("block"))
        .agg(collect_list(struct("id", "code", "limit")).alias("queries"))
        .withColumn("shard", explode_range(shard_ids))
    )
    # Shard-block pairs are small but compute-heavy, so partitions must not be coalesced by size.
    keys = ["shard", "block"]
    n_pairs = len(shard_ids) * n_blocks
    n_tasks = min(n_pairs, 16 * corpus.sparkSession.sparkContext.defaultParallelism)
    pairs = shards.repartition(n_tasks, *keys).join(
        blocks.repartition(n_tasks, *keys), keys
    )
    query_type, corpus_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, corpus)
    )
    schema = f"query_id {query_type}, neighbour_id {corpus_type}, distance int"
    return pairs.mapInArrow(search_partition, schema)


def _search_shard(
    rows: pa.StructArray, queries: pa.StructArray, k: int
) -> pa.RecordBatch:
    codes = rows.field("code").to_pylist() + queries.field("code").to_pylist()
    width = max(1, *map(len, codes))
    padded = np.array(codes, f"S{width}").view(np.uint8).reshape(-1, width)
    index = MultiIndex(padded[: len(rows)])
    limits = queries.field("limit").to_numpy()
    query_indices, row_indices, distances = index.search(padded[len(rows) :], limits, k)
    return pa.record_batch(
        {
            "query_id": queries.field("id").take(query_indices),
            "neighbour_id": rows.field("id").take(row_indices),
            "distance": distances.astype(np.int32),
        }
    )
