"""Column functions over whole texts, and shared word-hashing utilities.

Texts are processed in chunks of a few hundred kilobytes, so a task's memory usage depends on the
longest text rather than the partition size. Texts are never truncated.
"""

import weakref
from collections.abc import Callable
from types import MethodType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.types import DataType

from placeledger.llm.ragged import Ragged, chunk_by_weight

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 18
MEMO_ENTRIES = 650_000
BATCH_BYTES = 1 << 22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def release_memory() -> None:
    """Return unused memory to the OS, so reused workers do not retain a task's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at `BATCH_BYTES`, unless a size is already configured.

    A task holds several off-heap copies of each batch. Rows larger than the cap are not split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_texts(
    func: Callable[..., pa.Array],
    result_type: DataType | str,
    *texts: Column | str,
    others: tuple[Column, ...] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as a chunked Arrow UDF to `texts` (nulls become empty strings) and `others`."""
    n_texts = len(texts)

    @arrow_udf(result_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        release_memory()
        sizes = sum(pc.binary_length(column).to_numpy() for column in columns[:n_texts])
        chunks = chunk_by_weight(sizes, chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return apply_in_chunks(*map(text_or_empty, texts), *others)


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(texts: pa.StringArray) -> Ragged:
    """Return the Unicode code points of each text."""
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(points, [len(string) for string in strings])


def classify_code_points(
    points: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a per-character function, such as `np.strings.isalnum`, using a lookup table."""
    alphabet = np.arange(int(points.max(initial=0)) + 1, dtype="<u4").view("<U1")
    return func(alphabet).take(points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextSpans(NamedTuple):
    """Word or line spans in a batch of texts.

    `starts` has one row per text, holding its spans' start offsets into the concatenated code
    points of all texts. `spellings` has one row per span, holding its code points.
    """

    starts: Ragged
    spellings: Ragged

    def hashes(self, max_length: int | None = None) -> Ragged:
        """Return, per text, a 64-bit hash of each span or of its first `max_length` characters."""
        chars = self.spellings.values + 1
        lengths = self.spellings.lengths
        factors = splitmix64(np.arange(lengths.max(initial=0), dtype=np.uint64))
        if max_length is None:
            products = factors.take(self.spellings.places)
            products *= chars
            return self.starts.holding(splitmix64(self.spellings.sums(products)))
        sums = np.zeros(len(lengths), np.uint64)
        span_starts = self.spellings.offsets[:-1]
        for pos, factor in enumerate(factors[:max_length]):
            sums += factor * (
                chars[pos:].take(span_starts, mode="clip") * (lengths > pos)
            )
        return self.starts.holding(splitmix64(sums))


def find_spans(points: Ragged, mask: np.ndarray) -> TextSpans:
    """Find the maximal runs of code points selected by `mask`, without crossing text boundaries."""
    prev_in_span = np.concatenate(([False], mask))
    prev_in_span[points.offsets] = False
    is_start = mask & ~prev_in_span[:-1]
    starts = np.flatnonzero(is_start)
    span_points = points.values[mask]
    return TextSpans(
        Ragged(starts, np.searchsorted(starts, points.offsets)),
        Ragged(
            span_points, np.append(np.flatnonzero(is_start[mask]), len(span_points))
        ),
    )


def whitespace_words(points: Ragged) -> TextSpans:
    """Return the word spans matching `WORD_PATTERN`, punctuation included."""
    values = points.values
    return find_spans(points, (values != 0x20) & ((values < 0x09) | (values > 0x0D)))


def alphanumeric_words(points: Ragged) -> TextSpans:
    """Return the spans of consecutive letters and digits, in any script."""
    return find_spans(points, classify_code_points(points.values, np.strings.isalnum))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` word hashes. A shorter non-empty row forms a single shingle."""
    positions = words.places
    words_left = words.spread(words.lengths) - positions
    combined = words.values
    for step in range(1, width):
        shifted = np.roll(words.values, -step) * (words_left > step)
        combined = combined * np.uint64(0xD1342543DE82EF95) + shifted
    return words.holding(splitmix64(combined)).where(
        (words_left >= width) | (positions == 0)
    )


class MethodCache(dict):
    """A cache of a method's results, cleared whenever it reaches `MEMO_ENTRIES` entries.

    The method's instance is weakly referenced, so both are freed as soon as their task ends.
    """

    def __init__(self, method: MethodType):
        self._function = method.__func__
        self._owner = weakref.ref(method.__self__)

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        result = self[key] = self._function(self._owner(), key)
        return result

    def __reduce__(self) -> tuple:
        return type(self), (MethodType(self._function, self._owner()),)
