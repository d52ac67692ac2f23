"""Near-duplicate detection by exact Jaccard similarity join and connected components.

1. Group documents with identical word n-gram sets, so exact duplicates are never compared.
2. Prune sets with too many globally unique n-grams to match any other set. Counting n-grams in a
   fixed fraction of the hash range is enough to rule out most sets.
3. Sort the remaining sets' n-grams in one global order, rarest first. Two similar sets must then
   share a token within a short prefix of each (prefix filtering).
4. Use `CandidateBuckets` to bucket the sets by prefix token and join them with prefix trees.

No step drops a true match. N-grams are compared by 56-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    isnull,
    log2,
    monotonically_increasing_id,
    nvl,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from placeledger.llm.gatherings import CandidateBuckets
from placeledger.llm.ragged import Ragged
from placeledger.llm.texts import (
    code_points,
    map_texts,
    record,
    shingle_hashes,
    whitespace_words,
)
from placeledger.operators.skew import join_narrow, skew_join
from placeledger.scratch import materialize, materialize_and_measure

# A token is an n-gram hash with its frequency class in the high bits, so tokens sort rarest first.
_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3
# Fraction of the hash range to sample beyond the fraction by which matching sets may differ.
_ISOLATION_MARGIN = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the minimum Jaccard similarity (`threshold`) of `width`-word n-gram sets.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `width`
    words forms a single n-gram. A null or blank text has no n-grams and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, texts: pa.StringArray) -> Ragged:
        """Return each text's distinct n-gram hashes in ascending order."""
        words = whitespace_words(code_points(pc.ascii_lower(texts))).hashes()
        shingles = shingle_hashes(words, self.width)
        return shingles.holding(
            (shingles.values >> (64 - _HASH_BITS)).view(np.int64)
        ).tally()[0]

    def least_overlap(self) -> Column:
        """Return the minimum number of n-grams a set of size `n_shingles` must share to match."""
        numerator = self.ratio.numerator
        denominator = self.ratio.denominator
        return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_tokens: int = 500_000,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `n_links` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the minimum id in the row's connected component, including its own, and
    `n_links` counts the other rows it matches directly. Rows with duplicate or null ids are separate
    documents; `component_id` is null only if all ids in the component are null. Texts are never
    truncated, other columns are ignored, and empty input returns no rows. Each task holds two
    blocks of about `block_tokens` n-grams at a time.
    """
    return _cluster_rows(
        docs, similarity, block_tokens, CandidateBuckets.counted_components
    ).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_tokens: int = 500_000,
) -> DataFrame:
    """Keep one row, with all its columns, per group defined by `find_near_duplicate_groups`.

    A row with the minimum id is kept, nulls last. Rows with the same id and text are deduplicated
    even if they contain no words. Input column names cannot collide with internal ones, and empty
    input returns no rows. Matches are not counted, so sets already known to be connected are not
    compared.
    """
    duplicate_keys, (n_duplicate_keys, n_repeated_keys) = materialize_and_measure(
        _cluster_rows(docs, similarity, block_tokens, CandidateBuckets.components)
        .groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
        .where("count > 1 OR NOT stays"),
        count("*"),
        count_if("stays"),
    )
    keyed_docs = docs.select(_row_key().alias("key"), struct("*").alias("row"))
    deduplicated = join_narrow(
        keyed_docs, duplicate_keys.select("key"), n_duplicate_keys, "key", "anti"
    )
    if n_repeated_keys:
        repeated_keys = duplicate_keys.where("stays").select("key")
        repeated_docs = join_narrow(
            keyed_docs, repeated_keys, n_repeated_keys, "key", "semi"
        )
        deduplicated = deduplicated.unionByName(repeated_docs.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Build a row key that tolerates duplicate or null ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def _cluster_rows(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_tokens: int,
    find_components: Callable[[CandidateBuckets], DataFrame],
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `keeper`, the minimum key in its component.

    Also includes `copies` and the `find_components` columns for the row's n-gram set. These may be
    null if the set has no matches.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")

    def summarize(texts: pa.StringArray) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        return record(
            digest=pa.array(map(xxh3_128_digest, shingle_sets)),
            n_shingles=shingle_sets.lengths,
        )

    texts = docs.select(_row_key().alias("key"), "text")
    summary = map_texts(summarize, "digest binary, n_shingles bigint", "text")
    doc_digests = materialize(
        texts.select("key", summary.alias("set")).select("key", "set.*")
    )
    nonempty_digests = doc_digests.where("n_shingles > 0")
    distinct_sets, (n_distinct_sets,) = materialize_and_measure(
        nonempty_digests.groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .join(_find_isolated_sets(docs, nonempty_digests, similarity), "digest", "anti")
        .withColumn("node", monotonically_increasing_id()),
        count("*"),
    )
    representatives = join_narrow(
        texts, distinct_sets.select("key", "node"), n_distinct_sets, "key"
    )
    token_sets = _build_ordered_token_sets(representatives, distinct_sets, similarity)
    components = find_components(
        CandidateBuckets(token_sets, similarity.ratio, block_tokens)
    )
    clustered = skew_join(
        doc_digests,
        _with_canonical_keys(distinct_sets.drop("n_shingles"), components),
        ["digest"],
    )
    return clustered.withColumn("keeper", coalesce("keeper", "key"))


def _find_isolated_sets(
    docs: DataFrame, doc_digests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `digest` of each set proven to have too many unshared n-grams to match another."""
    hash_limit = int(
        min(1.0, 1 - similarity.threshold + _ISOLATION_MARGIN) * 2**_HASH_BITS
    )

    def sample_hashes(texts: pa.StringArray) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        return shingle_sets.where(shingle_sets.values < hash_limit).to_arrow()

    hashes = explode_outer(map_texts(sample_hashes, "array<bigint>", "text"))
    unshared_counts = (
        docs.select("doc_id", hashes.alias("hash"))
        .groupBy("hash")
        .agg(count("hash").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_unshared"))
    )
    # Counts are aggregated by id, so they cannot be used to prune rows with duplicate ids.
    unique_id_rows = (
        doc_digests.groupBy("key.doc_id")
        .agg(
            count("*").alias("n_rows"),
            *[F.min(c).alias(c) for c in ("digest", "n_shingles")],
        )
        .where("n_rows = 1")
    )
    max_overlap = col("n_shingles") - col("n_unshared")
    isolated = unique_id_rows.join(unshared_counts, "doc_id").where(
        max_overlap < similarity.least_overlap()
    )
    return isolated.select("digest")


def _build_ordered_token_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shared `tokens` per `node`, rarest first, dropping nodes with too few to match."""
    hashes = map_texts(
        lambda chunk: similarity.sets(chunk).to_arrow(), "array<bigint>", "text"
    )
    shingle_sets = materialize(texts.select("node", hashes.alias("hashes")))
    node_hashes = shingle_sets.select("node", explode("hashes").alias("hash"))
    frequency_class = floor(_CLASSES_PER_DOUBLING * log2("count")).alias(
        "frequency_class"
    )
    shared_hashes = (
        node_hashes.groupBy("hash")
        .count()
        .where("count > 1")
        .select("hash", frequency_class)
    )
    token = shiftleft("frequency_class", _HASH_BITS) + col("hash")
    return materialize(
        skew_join(node_hashes, shared_hashes, ["hash"], "inner")
        .groupBy("node")
        .agg(sort_array(collect_set(token)).alias("tokens"))
        .join(distinct_sets.select("node", "n_shingles", "copies"), "node")
        .withColumn("prefix_length", size("tokens") - similarity.least_overlap() + 1)
        .where("prefix_length > 0")
    )


def _with_canonical_keys(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each set's `key` with `keeper`, the minimum key in its component."""
    labelled = materialize(
        distinct_sets.join(components, "node", "left").withColumn(
            "component", nvl("component", "node")
        )
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("keeper"))
    return skew_join(labelled.drop("key"), canonical_keys, ["component"], "inner")
