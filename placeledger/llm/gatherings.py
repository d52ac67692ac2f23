"""Candidate bucketing for a set similarity join, using prefix filtering and bounded-size tasks.

Two similar sets share a token within a short prefix of each. Every prefix token maps to an anchor,
the lowest node id with that token in its prefix, and each set goes into the buckets of its anchors.
A bucket is split into blocks, and each block pair is compared in one `SetTrie`. A block pair
returns one row per set rather than one per pair of sets.

Within a bucket, sets with `is_host` are compared with all others; the rest only with host sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from placeledger.llm.ragged import Ragged
from placeledger.llm.set_trie import SetTrie
from placeledger.operators.links import label_components
from placeledger.operators.skew import HotKeys, join_narrow, skew_join
from placeledger.scratch import materialize, materialize_and_measure

# Per-set overhead, in tokens, added to a block's load to bound the sets per block.
_TOKENS_PER_SET = 256
# Up to this many blocks, comparing all block pairs shuffles no more data than two passes would.
_FEW_BLOCKS = 4
_LINK_FIELDS = ("node", "hub", "n_links")


class CandidateBuckets:
    """Bucket assignments for `sets`, which link if their Jaccard similarity reaches `threshold`.

    Each row has a `node` id, its `tokens` in the global order, its `prefix_length`, its true
    size `n_shingles`, and the number of `copies` it represents.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, block_tokens: int):
        self._sets = sets
        self._threshold = threshold
        self._block_tokens = block_tokens
        load = (size("tokens") + _TOKENS_PER_SET).alias("load")
        prefix = F.slice("tokens", 1, col("prefix_length").cast("int")).alias("prefix")
        prefixes = sets.select("node", load, prefix).select(
            "node", "load", explode("prefix").alias("token")
        )
        anchors = (
            prefixes.groupBy("token")
            .agg(F.min("node").alias("anchor"), count("*").alias("n_holders"))
            .where("n_holders > 1")
        )
        self._seats, (n_members,) = materialize_and_measure(
            skew_join(prefixes, anchors, ["token"], "inner")
            .groupBy("anchor", "node", "load")
            .agg(collect_list("token").alias("entries")),
            count("*"),
        )
        self._crowded = HotKeys.find(self._seats, ["anchor"], n_members)

    def counted_components(self) -> DataFrame:
        """Return each linked `node` with its `component` and `n_links`, its count of linked copies.

        All pairs in a bucket are compared, so n distinct near-duplicates take O(n^2) time.
        """
        links = self._meet(self._seats.withColumn("is_host", lit(True)))
        return _assign_components(links, F.sum("n_links").alias("n_links"))

    def components(self) -> DataFrame:
        """Return each linked `node` with its exact `component`, matching `counted_components`.

        A large bucket is first compared with one sampled block, which connects most of a cluster.
        Members of the largest component then need no comparison with each other, so only the rest
        are hosts in the second pass. A tight cluster of near-duplicates thus takes linear time.
        """
        sizes = self._seats.groupBy("anchor").agg(
            self._n_blocks(lit(True)).alias("n_blocks")
        )
        large_buckets = sizes.where(col("n_blocks") > _FEW_BLOCKS)
        large_buckets, (n_large,) = materialize_and_measure(large_buckets, count("*"))
        members = join_narrow(self._seats, large_buckets, n_large, "anchor", "left")
        is_sampled = zeroifnull(pmod(xxhash64("anchor", "node"), "n_blocks")) == 0
        first_pass = _assign_components(
            self._meet(members.withColumn("is_host", is_sampled))
        )
        if not n_large:
            return first_pass

        first_pass = materialize(first_pass)
        members = materialize(
            members.where(isnotnull("n_blocks"))
            .join(first_pass, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        loads = members.groupBy("anchor", "component").agg(F.sum("load").alias("load"))
        largest = loads.groupBy("anchor").agg(
            F.max(struct("load", "component")).alias("most")
        )
        not_largest = col("component") != col("most.component")
        members = join_narrow(members, largest, n_large, "anchor").withColumn(
            "is_host", not_largest
        )
        known_links = first_pass.select("node", col("component").alias("hub"))
        return _assign_components(
            known_links.unionByName(self._meet(members).drop("n_links"))
        )

    def _n_blocks(self, condition: Column) -> Column:
        load = F.sum(when(condition, col("load")).otherwise(0))
        return least(count_if(condition), ceil(load / self._block_tokens))

    def _meet(self, members: DataFrame) -> DataFrame:
        """Replicate each set to its block pairs, keyed by (`anchor`, `low`, `high`), and join."""
        is_host, n_host, n_non_host = map(col, ("is_host", "n_hosting", "n_visiting"))
        blocks = members.groupBy("anchor").agg(
            self._n_blocks(is_host).alias("n_hosting"),
            self._n_blocks(~is_host).alias("n_visiting"),
        )
        salt = xxhash64("node")
        block = when(is_host, pmod(salt, n_host)).otherwise(
            n_host + pmod(salt, n_non_host)
        )
        n_pairs = when(is_host, n_host + n_non_host).otherwise(n_host)
        candidates = (
            skew_join(
                members,
                blocks.where(n_host > 0),
                ["anchor"],
                "inner",
                hot=self._crowded,
            )
            .join(self._sets, "node")
            .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
            .select(
                "anchor",
                least(block, "other").alias("low"),
                greatest(block, "other").alias("high"),
                (block > col("other")).alias("is_probe"),
                *("node", "n_shingles", "copies", "tokens", "entries"),
            )
        )
        return _join_in_tries(candidates, self._threshold)


def _join_in_tries(attendees: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `n_links` and `hub`, the lowest connected node, per block pair and linked `node`."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *scalar_cols, tokens, entries = batch.columns
            list_cols = map(Ragged.from_arrow, (tokens, entries))
            yield from zip(*(column.to_pylist() for column in scalar_cols), *list_cols)

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in groupby(
            iter_rows(batches), key=lambda row: row[:3]
        ):
            is_probe, nodes, sizes, copies, tokens, entries = list(zip(*rows))[3:]
            n_indexed = is_probe.count(False)
            if low == high or 0 < n_indexed < len(nodes):
                sets = Ragged.of_rows(tokens)
                entries = np.concatenate(entries)
                trie = SetTrie(sets, np.array(sizes), n_indexed, entries, threshold)
                yield _summarize_links(trie, np.array(nodes), np.array(copies))

    pair_key = ("anchor", "low", "high")
    partitioned = attendees.repartition(*pair_key).sortWithinPartitions(
        *pair_key, "is_probe"
    )
    return partitioned.mapInArrow(
        join_blocks, ", ".join(f"{name} bigint" for name in _LINK_FIELDS)
    )


def _summarize_links(
    trie: SetTrie, nodes: np.ndarray, copies: np.ndarray
) -> pa.RecordBatch:
    roots = nodes.copy()
    n_links = np.zeros_like(copies)
    for row, matches in trie.similar_pairs():
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        other_roots = roots[matches][roots[matches] != roots[row]]
        if other_roots.size:
            roots_to_merge = np.append(other_roots, roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch(
        [array[n_links > 0] for array in (nodes, roots, n_links)], _LINK_FIELDS
    )


def _assign_components(links: DataFrame, *aggs: Column) -> DataFrame:
    """Return each `node` with its `component` (the lowest node connected via hubs) and `aggs`."""
    labelled = label_components(links.withColumn("start", col("node")), "start", "hub")
    return labelled.groupBy("node").agg(F.min("component").alias("component"), *aggs)
