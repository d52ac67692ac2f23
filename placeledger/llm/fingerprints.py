"""Text and substring fingerprints based on polynomial prefix hashes.

One pass builds the modular prefix sums of a text. After that, the hash of any span takes constant
time, and the longest common extension of two positions takes a binary search. Three 32-bit primes
give 96-bit hashes, which protects against accidental collisions but not adversarial ones.

Positions are zero-based and, like lengths, measured in code points. Null text is treated as empty,
a null position or length as 0, and spans are clipped to the text. All functions work row by row on
whole texts without a shuffle, so duplicates, extra columns and empty tables need no special care.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform

from placeledger.llm.ragged import Ragged
from placeledger.llm.texts import code_points, map_texts, record

# The three largest primes below 2^32, and an arbitrary base for each. A span's hash is the sum of
# (code point + 1) * base^position.
MODULI = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)
# Number of products of a 21-bit code point and a 32-bit power that can be summed without overflow.
_BLOCK = 2048
_CHUNK_BYTES = 1 << 20

_MODULI = np.array(MODULI, np.uint64)[:, None]


def _powers(exponent: int, count: int) -> np.ndarray:
    """Compute base^(exponent * i) for i in `range(count)`, with one row per modulus."""
    table = np.ones((len(MODULI), 1), np.uint64)
    while (size := table.shape[1]) < count:
        multipliers = [
            [pow(base, exponent * size, modulus)]
            for base, modulus in zip(BASES, MODULI)
        ]
        table = np.hstack((table, table * np.array(multipliers, np.uint64) % _MODULI))
    return table[:, :count]


_RISING = _powers(1, _BLOCK)
_FALLING = _powers(-1, _BLOCK)


class PrefixHashes:
    """Prefix sums over concatenated texts; `starts` and `ends` hold each text's offsets.

    Sums are stored per block and reduced only when read, so building them needs no division.
    """

    def __init__(self, texts: pa.StringArray):
        points = code_points(texts)
        self.starts = points.offsets[:-1]
        self.ends = points.offsets[1:]
        n_blocks = len(points.values) // _BLOCK + 1
        digits = np.zeros((n_blocks, _BLOCK), np.uint64)
        digits.ravel()[: len(points.values)] = points.values + 1
        self._within = np.zeros((len(MODULI), n_blocks, _BLOCK + 1), np.uint64)
        for sums, powers in zip(self._within, _RISING):
            np.cumsum(digits * powers, axis=1, out=sums[:, 1:])
        self._rising = _powers(_BLOCK, n_blocks)
        self._falling = _powers(-_BLOCK, n_blocks)
        totals = self._within[:, :, -1] % _MODULI * self._rising % _MODULI
        self._before = (np.cumsum(totals, axis=1) - totals) % _MODULI

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span, with one row per modulus."""
        blocks, offsets = np.divmod(starts, _BLOCK)
        shift = self._falling[:, blocks] * _FALLING[:, offsets] % _MODULI
        return (
            (self._prefixes(ends) + _MODULI - self._prefixes(starts))
            % _MODULI
            * shift
            % _MODULI
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Encode each span's length and three hashes as 32 hexadecimal digits."""
        words = np.vstack(((ends - starts).astype(np.uint64), self.spans(starts, ends)))
        return pa.array(
            [row.tobytes().hex() for row in words.T.astype(">u4")], pa.string()
        )

    def locate(
        self, positions: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Convert positions within the texts in `rows` to offsets in the concatenated text."""
        starts, ends = self.starts[rows], self.ends[rows]
        return starts + np.clip(positions, 0, ends - starts)

    def _prefixes(self, ends: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(ends, _BLOCK)
        partial_sums = self._within[:, blocks, offsets] % _MODULI
        return (
            self._before[:, blocks] + partial_sums * self._rising[:, blocks]
        ) % _MODULI


def fingerprint(text: Column | str = "text") -> Column:
    """Return a 32-digit hexadecimal fingerprint that is identical for equal texts or spans."""

    def hash_texts(texts: pa.StringArray) -> pa.Array:
        hashes = PrefixHashes(texts)
        return hashes.fingerprints(hashes.starts, hashes.ends)

    return map_texts(hash_texts, "string", text)


def span_fingerprints(text: Column | str, spans: Column) -> Column:
    """Fingerprint each (`start`, `length`) struct in `spans`; a null array gives an empty one.

    Equal fingerprints imply equal spans, so spans from different documents can be compared,
    grouped or joined without shuffling their text.
    """

    def hash_spans(
        texts: pa.StringArray, starts: pa.ListArray, lengths: pa.ListArray
    ) -> pa.Array:
        hashes = PrefixHashes(texts)
        span_starts = Ragged.from_arrow(starts)
        start_offsets = hashes.locate(span_starts.values, span_starts.owners)
        max_lengths = hashes.ends[span_starts.owners] - start_offsets
        end_offsets = start_offsets + np.clip(
            Ragged.from_arrow(lengths).values, 0, max_lengths
        )
        return span_starts.to_arrow(hashes.fingerprints(start_offsets, end_offsets))

    fields = (transform(spans[name], _to_offset) for name in ("start", "length"))
    span_cols = tuple(
        coalesce(field, array().cast("array<bigint>")) for field in fields
    )
    return map_texts(hash_spans, "array<string>", text, others=span_cols)


def common_prefix_length(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Count the matching leading code points of `text[start:]` and `other[other_start:]`."""

    def match(
        texts: pa.Array, others: pa.Array, starts: pa.Array, other_starts: pa.Array
    ):
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        left_pos = left.locate(starts.to_numpy())
        right_pos = right.locate(other_starts.to_numpy())
        return pa.array(_common_prefix_lengths(left, left_pos, right, right_pos))

    positions = (_to_offset(start), _to_offset(other_start))
    return map_texts(
        match, "bigint", text, other, others=positions, chunk_bytes=_CHUNK_BYTES
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Locate the changed region between `text` and each of `others`, hashing every text once.

    Returns a struct with the text's `fingerprint` and, per keyword, a struct with the other text's
    `fingerprint`, the `common_prefix` and non-overlapping `common_suffix` lengths, and `likeness`:
    the fraction of the longer text they cover. It is 1 only for equal texts, including empty ones.
    """
    names = list(others)

    def compare_batch(texts: pa.StringArray, *other_texts: pa.StringArray) -> pa.Array:
        hashes = PrefixHashes(texts)
        results = [
            _compare_hashes(hashes, PrefixHashes(other)) for other in other_texts
        ]
        fingerprints = hashes.fingerprints(hashes.starts, hashes.ends)
        return record(fingerprint=fingerprints, **dict(zip(names, results)))

    ddl = "struct<fingerprint string, common_prefix bigint, common_suffix bigint, likeness double>"
    schema = ", ".join(["fingerprint string", *(f"`{name}` {ddl}" for name in names)])
    return map_texts(
        compare_batch, schema, text, *others.values(), chunk_bytes=_CHUNK_BYTES
    )


def _to_offset(value: Column) -> Column:
    return coalesce(value.cast("bigint"), lit(0))


def _compare_hashes(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    lengths = (left.ends - left.starts, right.ends - right.starts)
    prefix = _common_prefix_lengths(left, left.starts, right, right.starts)
    suffix = _search_match_length(
        np.minimum(*lengths) - prefix,
        lambda n: left.spans(left.ends - n, left.ends)
        == right.spans(right.ends - n, right.ends),
    )
    max_len = np.maximum(*lengths)
    return record(
        fingerprint=right.fingerprints(right.starts, right.ends),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.divide(
            prefix + suffix, max_len, out=np.ones(len(max_len)), where=max_len > 0
        ),
    )


def _common_prefix_lengths(
    left: PrefixHashes, left_pos: np.ndarray, right: PrefixHashes, right_pos: np.ndarray
) -> np.ndarray:
    return _search_match_length(
        np.minimum(left.ends - left_pos, right.ends - right_pos),
        lambda n: left.spans(left_pos, left_pos + n)
        == right.spans(right_pos, right_pos + n),
    )


def _search_match_length(
    high: np.ndarray, matches: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each row's greatest length at which all hashes match, by vectorized binary search."""
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = matches(mid).all(axis=0)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low
