"""Column expressions for text normalization and fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    try_divide,
    when,
)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def name_key(name: Column | str) -> Column:
    """Normalize a name by lowercasing, trimming and collapsing repeated spaces.

    Accents, Unicode forms and whitespace other than U+0020 are intentionally not normalized.
    """
    trimmed = trim(name)
    collapsed = when(trimmed.contains("  "), regexp_replace(trimmed, " {2,}", " "))
    return lower(collapsed.otherwise(trimmed))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays; null if both are empty."""
    n_common = array_size(array_intersect(left, right))
    return try_divide(n_common, array_size(left) + array_size(right) - n_common)


def edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 - (Levenshtein distance / length of the longer string); null if both are empty."""
    max_length = greatest(length(left), length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)
