"""Find near-duplicate names under the same parent without comparing all sibling pairs.

Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008) with adaptive prefix lengths. Each
name's trigrams are sorted by ascending frequency. Similar names differ in only a few trigrams, so
their first shared trigram must be in a short prefix of both. Each name is assigned to one bucket
per prefix trigram. Oversized buckets, such as those under a parent with millions of children, are
split in the same way on the next shared trigram. Within a bucket, set sizes and a 64-bit bitmap
digest (Sandes et al. 2020) prune nearly all pairs before any text is compared. There are no false
negatives.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    xxhash64,
)

from placeledger.functions.text import jaccard, name_key, trigrams
from placeledger.operators.groups import KeyGroups, apply_per_key
from placeledger.operators.skew import HotKeys
from placeledger.scratch import materialize, materialize_and_measure

# Trigrams are hashed into this many slots, so the frequency table has a fixed size.
_FREQUENCY_SLOTS = 8192
_MAX_SHARED_TRIGRAMS = 6
# Pruning this many pairs costs about as much as assigning a name to one more bucket.
_PAIRS_PER_ROW = 100


def find_similar_siblings(
    rows: DataFrame, min_similarity: float = 0.8, pairs_per_row: int = _PAIRS_PER_ROW
) -> DataFrame:
    """Find pairs of distinct sibling name keys with trigram Jaccard similarity >= `min_similarity`.

    A lower `pairs_per_row` splits buckets sooner. It affects performance only, not the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity))
    keyed = rows.where(isnotnull("par_osm_id") & isnotnull("name"))
    keyed = materialize(
        keyed.select("par_osm_id", name_key("name").alias("key")).distinct()
    )
    names = materialize(
        _add_trigram_signatures(keyed.where(length("key") >= 3), threshold)
    )

    pairs = _candidates(
        _build_candidate_buckets(names, pairs_per_row), threshold, pairs_per_row
    )
    for side in "ab":
        lookup = names.select("name_id", "par_osm_id", "key")
        pairs = pairs.join(
            lookup.toDF(*[f"{c}_{side}" for c in lookup.columns]), f"name_id_{side}"
        )
    similarity = jaccard(trigrams("key_a"), trigrams("key_b"))
    return (
        pairs.where(col("par_osm_id_a") == col("par_osm_id_b"))
        .select(
            col("par_osm_id_a").alias("par_osm_id"),
            least("key_a", "key_b").alias("key_a"),
            greatest("key_a", "key_b").alias("key_b"),
            similarity.alias("similarity"),
        )
        .where(col("similarity") >= min_similarity)
    )


def _add_trigram_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `tokens` (each name's rarest trigrams) and `slack` (how many trigrams a match may lack).

    Each trigram flips one bit of the `digest`, so the Hamming distance between two digests is at
    most the size of the symmetric difference of the two trigram sets.
    """

    def hash_slot(gram: Column) -> Column:
        return pmod(F.hash(gram), lit(_FREQUENCY_SLOTS))

    grams = names.select(explode(trigrams("key")).alias("gram"))
    counts = dict(grams.groupBy(hash_slot(col("gram"))).count().collect())
    log_counts_csv = ",".join(
        str(counts.get(s, 0).bit_length()) for s in range(_FREQUENCY_SLOTS)
    )
    log_counts = split(lit(log_counts_csv), ",").cast("array<bigint>")

    def to_token(gram: Column) -> Column:
        frequency_bits = shiftleft(get(log_counts, hash_slot(gram)), 48)
        return frequency_bits + shiftrightunsigned(xxhash64(gram), 16)

    size = array_size("tokens").cast("bigint")
    slack = floor(size * (1 - threshold).numerator / (1 - threshold).denominator).cast(
        "int"
    )
    digest = expr(
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token % 64)))"
    )
    return names.withColumn(
        "tokens", sort_array(transform(trigrams("key"), to_token))
    ).select(
        monotonically_increasing_id().alias("name_id"),
        "par_osm_id",
        "key",
        size.alias("size"),
        digest.alias("digest"),
        slack.alias("slack"),
        F.slice("tokens", 1, slack + _MAX_SHARED_TRIGRAMS).alias("tokens"),
    )


def _build_candidate_buckets(names: DataFrame, pairs_per_row: int) -> DataFrame:
    """Split buckets while that is cheaper than pairwise comparison, and drop singleton buckets."""

    def add_bucket_stats(members: DataFrame, groups: KeyGroups) -> DataFrame:
        n_branches = col("slack") - col("n_skipped") + 1
        return groups.with_totals(
            members, n_members=count("*"), n_branches=avg(n_branches)
        )

    is_oversized = col("n_members") > pairs_per_row * col("n_branches")
    pending = names.withColumns({"bucket": xxhash64("par_osm_id"), "n_skipped": lit(0)})
    final_buckets = []
    for n_shared in range(_MAX_SHARED_TRIGRAMS):
        members = _explode_next_token(pending, n_shared)
        should_split = is_oversized & lit(n_shared + 1 < _MAX_SHARED_TRIGRAMS)
        with_stats = apply_per_key(
            members, HotKeys.find(members, ["bucket"]), add_bucket_stats
        ).where("n_members > 1")
        with_stats, (n_pending,) = materialize_and_measure(
            with_stats, count_if(should_split)
        )
        final_buckets.append(with_stats.where(~should_split))
        if not n_pending:
            break
        pending = with_stats.where(should_split).join(
            names.select("name_id", "tokens"), "name_id"
        )
    return reduce(DataFrame.unionByName, final_buckets)


def _explode_next_token(members: DataFrame, n_shared: int) -> DataFrame:
    """Emit one row per token that could be the next shared token, given the remaining slack.

    An out-of-range token is null, so names that have run out of tokens share a bucket.
    """
    bucket = xxhash64("bucket", get("tokens", col("n_skipped") + n_shared))
    return members.withColumn(
        "n_skipped", explode(sequence("n_skipped", "slack"))
    ).select(bucket.alias("bucket"), "name_id", "size", "digest", "slack", "n_skipped")


def _candidates(
    members: DataFrame, threshold: Fraction, pairs_per_row: int
) -> DataFrame:
    """Return the pairs in each bucket whose similarity upper bound meets `threshold`.

    Large buckets that could not be split are divided into blocks to spread the work across tasks.
    """
    n_blocks = ceil(col("n_members") / (10 * pairs_per_row))

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        columns = [col(c).alias(f"{c}_{suffix}") for c in ("name_id", "size", "digest")]
        overlap_bound = (col("size") - col("n_skipped")).alias(f"reach_{suffix}")
        return members.select("bucket", block.alias("block"), overlap_bound, *columns)

    left = build_join_side("a", pmod(F.hash("name_id"), n_blocks))
    right = build_join_side("b", explode(sequence(lit(0), n_blocks - 1)))
    total_size = col("size_a") + col("size_b")
    hamming_distance = bit_count(col("digest_a").bitwiseXOR(col("digest_b")))
    max_overlap = least(
        "reach_a", "reach_b", shiftright(total_size - hamming_distance, 1)
    )
    return (
        left.join(right, ["bucket", "block"])
        .where(col("name_id_a") < col("name_id_b"))
        .where(
            max_overlap * threshold.denominator
            >= (total_size - max_overlap) * threshold.numerator
        )
        .select("name_id_a", "name_id_b")
        .distinct()
    )
