"""Detect license texts and notices in documents by patience alignment against templates.

Each template has seed words, and every valid match contains at least one. All words are checked
against the seeds in one vectorized pass, and only the window around a seed is aligned.
Case, punctuation, line breaks and comment markers are ignored.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from placeledger.llm.license_templates import TEMPLATES, Template
from placeledger.llm.patience import align
from placeledger.llm.texts import alphanumeric_words, code_points, map_texts

_MATCH_TYPE = "struct<license string, family string, coverage double, start bigint, length bigint>"
_MATCH_FIELDS = {
    "license": pa.string(),
    "family": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "length": pa.int64(),
}
# The alignment window extends past the template on each side by this many words or this fraction
# of the template's length, whichever is larger.
_EXTRA_WORDS, _EXTRA_SHARE = 3, 0.5


class _Match(NamedTuple):
    """A template match spanning word positions `first` to `last`, inclusive."""

    template: Template
    first: int
    last: int
    n_aligned: int
    n_missing: int

    def precedence(self) -> tuple:
        score = self.n_aligned - self.n_missing
        return -score, self.last - self.first, self.template.license, self.first


def _word_hashes(text: str) -> list[int]:
    return (
        alphanumeric_words(code_points(pc.utf8_lower(pa.array([text]))))
        .hashes()
        .values.tolist()
    )


class _Pattern:
    """A template compiled to word hashes for matching."""

    def __init__(self, template: Template, min_coverage: float):
        self._template = template
        self._words = _word_hashes(template.text)
        self._required = _word_hashes(template.required)
        if not self._words or not set(self._required) <= set(self._words):
            raise ValueError(
                f"a template of {template.license} is empty or lacks a required word"
            )
        self._n_needed = max(1, ceil(min_coverage * len(self._words) - 1e-9))
        self._extra = max(_EXTRA_WORDS, int(_EXTRA_SHARE * len(self._words)))
        if self._required:
            seed_offsets = [
                i for i, word in enumerate(self._words) if word == self._required[0]
            ]
        else:
            # Use one more seed than a match may omit. Prefer long words, which tend to be rare.
            lengths = alphanumeric_words(
                code_points(pa.array([template.text]))
            ).spellings.lengths
            longest_first = np.argsort(-lengths, kind="stable").tolist()
            seed_offsets = longest_first[: len(self._words) - self._n_needed + 1]
        self.seeds: dict[int, list[int]] = {}
        for seed_offset in seed_offsets:
            self.seeds.setdefault(self._words[seed_offset], []).append(seed_offset)

    def matches_at(self, words: list[int], position: int) -> Iterator[_Match]:
        """Yield the valid alignments anchored on the seed word at `position`."""
        for seed_offset in self.seeds[words[position]]:
            start = max(0, position - seed_offset - self._extra)
            window = words[
                start : position - seed_offset + len(self._words) + self._extra
            ]
            if not self._is_covered_by(set(window)):
                continue
            pairs = align(window, self._words, [(position - start, seed_offset)])
            aligned_words = {window[i] for i, _ in pairs}
            if len(pairs) >= self._n_needed and aligned_words.issuperset(
                self._required
            ):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Match(
                    self._template,
                    first,
                    last,
                    len(pairs),
                    len(self._words) - len(pairs),
                )

    def _is_covered_by(self, window_words: set[int]) -> bool:
        """Check for sufficient coverage and all required words, ignoring word order."""
        n_present = sum(map(window_words.__contains__, self._words))
        return n_present >= self._n_needed and window_words.issuperset(self._required)


class LicenseScanner:
    """Match texts against `templates`, requiring `min_coverage` of a template's words to align."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_coverage: float = 0.8
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._patterns_by_seed: dict[int, list[_Pattern]] = {}
        for pattern in (_Pattern(template, min_coverage) for template in templates):
            for seed in pattern.seeds:
                self._patterns_by_seed.setdefault(seed, []).append(pattern)
        self._seeds = pa.array(list(self._patterns_by_seed), pa.uint64())

    def matches(self, text: Column | str = "text") -> Column:
        """Return all license matches in the text, ordered by position. Null or empty text has none.

        Each match is a struct of the `license`, its `family`, the `coverage` of the template's
        words, and the zero-based `start` and `length` in code points. Overlaps are resolved by
        highest score (aligned minus missing words), then shortest span, then lowest identifier.
        Rows are scanned independently, so duplicate rows, other columns and empty input need no
        special handling.
        """
        return map_texts(self.scan_all, f"array<{_MATCH_TYPE}>", text)

    def scan_all(self, texts: pa.StringArray) -> pa.ListArray:
        """Compute `matches` for an Arrow array, which must not contain nulls."""
        codepoints = code_points(pc.utf8_lower(texts))
        tokens = alphanumeric_words(codepoints)
        words = tokens.hashes()
        lengths = tokens.starts.holding(tokens.spellings.lengths)
        is_seed = words.holding(
            pc.is_in(words.values, self._seeds).to_numpy(zero_copy_only=False)
        )
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(words.sums(is_seed.values)):
            starts = tokens.starts[row] - codepoints.offsets[row]
            for match in self._scan(
                words[row].tolist(), np.flatnonzero(is_seed[row]).tolist()
            ):
                start = starts[match.first]
                end = starts[match.last] + lengths[row][match.last]
                coverage = match.n_aligned / (match.n_aligned + match.n_missing)
                template = match.template
                results[row].append(
                    (template.license, template.family, coverage, start, end - start)
                )
        return pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _scan(self, words: list[int], seed_positions: list[int]) -> list[_Match]:
        candidates = {
            match
            for position in seed_positions
            for pattern in self._patterns_by_seed[words[position]]
            for match in pattern.matches_at(words, position)
        }
        is_matched = np.zeros(len(words), bool)
        selected = []
        for match in sorted(candidates, key=lambda match: (match.precedence(), match)):
            span = is_matched[match.first : match.last + 1]
            if not span.any():
                span[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)
