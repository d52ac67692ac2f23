"""Text quality scoring with an additive model over language-agnostic features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from placeledger.llm.additive import AdditiveModel, fit_additive
from placeledger.llm.examples import DEFAULT_MAX_EXAMPLES, sample_labelled_docs
from placeledger.llm.ragged import Ragged
from placeledger.llm.texts import (
    classify_code_points,
    code_points,
    find_spans,
    map_texts,
    record,
    shingle_hashes,
    whitespace_words,
)

FEATURES = (
    "n_chars",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "mean_line_length",
    "finished_line_share",
    "repeated_line_share",
)

# Sentence terminators, and other punctuation common in prose.
_SENTENCE_ENDS = ".!?…。！？"
_OTHER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
_SHORT_WORD_LETTERS = 3
_SYMBOL, _PUNCTUATION, _SENTENCE_END, _SPACE, _DIGIT, _LETTER, _CAPITAL = map(
    np.uint8, range(7)
)


@dataclass(frozen=True)
class QualityModel:
    """Additive model of lookup tables over `FEATURES`. Its size is independent of the corpus."""

    additive: AdditiveModel

    def table_names(self) -> list[str]:
        """Return the name of each lookup table's feature or feature pair."""
        return [
            " x ".join(FEATURES[i] for i in table.features)
            for table in self.additive.tables
        ]

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of `score` and `weakest`, the table with the lowest contribution.

        The score is the estimated probability that the text is high quality. Null is scored as an
        empty text, whose features are all 0. A model trained on no examples scores every text 0.5.
        Texts are never truncated, identical texts get identical results, and ties for `weakest`
        resolve to the first table.
        """
        return map_texts(self._assess, "score double, weakest string", text)

    def score(self, text: Column | str = "text") -> Column:
        """Return only the `score` field of `assess`."""
        return self.assess(text)["score"]

    def _assess(self, texts: pa.StringArray) -> pa.StructArray:
        contributions = self.additive.contributions(
            _as_matrix(_compute_features(texts))
        )
        weakest = pa.array(self.table_names()).take(contributions.argmin(axis=1))
        return record(score=self.additive.probabilities(contributions), weakest=weakest)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    n_pairs: int = 8,
    cycles: int = 40,
    learning_rate: float = 0.05,
) -> QualityModel:
    """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`); 1 means high quality.

    Only features are collected to the driver, for at most `max_examples` documents. See
    `sample_labelled_docs` for how edge cases in labels and ids are handled. Other columns are
    ignored, and either table may be empty.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    featurized = examples.select(
        "doc_id", "label", text_features("text").alias("features")
    )
    featurized = featurized.toArrow().sort_by("doc_id")
    x = _as_matrix(featurized["features"].combine_chunks())
    y = featurized["label"].to_numpy()
    return QualityModel(
        fit_additive(x, y, n_pairs=n_pairs, cycles=cycles, learning_rate=learning_rate)
    )


def text_features(text: Column | str) -> Column:
    """Return a struct of `FEATURES` for the full text. Ratios with a zero denominator are 0."""
    return map_texts(
        _compute_features, ", ".join(f"{name} double" for name in FEATURES), text
    )


def _as_matrix(features: pa.StructArray) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in features.flatten()])


def _compute_features(texts: pa.StringArray) -> pa.StructArray:
    chars = code_points(texts)
    char_classes = classify_code_points(chars.values, _classify_characters)
    features = (
        _character_features(chars.holding(char_classes))
        | _word_features(chars, char_classes)
        | _line_features(chars, char_classes)
    )
    return record(**{name: features[name].astype(float) for name in FEATURES})


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    class_masks = {
        _CAPITAL: np.strings.isupper(alphabet),
        _LETTER: np.strings.isalpha(alphabet),
        _DIGIT: np.strings.isdigit(alphabet),
        _SPACE: np.strings.isspace(alphabet),
        _SENTENCE_END: np.isin(alphabet.view("<u4"), list(map(ord, _SENTENCE_ENDS))),
        _PUNCTUATION: np.isin(alphabet.view("<u4"), list(map(ord, _OTHER_PUNCTUATION))),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(hashes: Ragged) -> np.ndarray:
    return _safe_ratio(hashes.lengths - hashes.tally()[0].lengths, hashes.lengths)


def _character_features(char_classes: Ragged) -> dict[str, np.ndarray]:
    n_chars = char_classes.lengths
    counts = np.array(
        [np.bincount(row, minlength=_CAPITAL + 1) for row in char_classes]
    ).T
    n_letters = counts[_LETTER] + counts[_CAPITAL]
    return {
        "n_chars": n_chars,
        "letter_share": _safe_ratio(n_letters, n_chars),
        "upper_case_share": _safe_ratio(counts[_CAPITAL], n_letters),
        "digit_share": _safe_ratio(counts[_DIGIT], n_chars),
        "space_share": _safe_ratio(counts[_SPACE], n_chars),
        "punctuation_share": _safe_ratio(
            counts[_PUNCTUATION] + counts[_SENTENCE_END], n_chars
        ),
        "symbol_share": _safe_ratio(counts[_SYMBOL], n_chars),
    }


def _word_features(chars: Ragged, char_classes: np.ndarray) -> dict[str, np.ndarray]:
    spans = whitespace_words(chars)
    words = spans.hashes()
    lengths = spans.spellings.lengths
    # Words are separated only by whitespace, so it is safe to sum up to the next word's start.
    n_letters = np.add.reduceat(char_classes >= _LETTER, spans.starts.values)
    is_short = (n_letters > 0) & (n_letters <= _SHORT_WORD_LETTERS)
    repeats_previous = (words.values == np.roll(words.values, 1)) & (words.places > 0)
    distinct, counts = words.tally()
    n_words = words.lengths
    return {
        "n_words": n_words,
        "mean_word_length": _safe_ratio(words.sums(lengths), n_words),
        "longest_word": words.reduce(np.maximum, lengths),
        "short_word_share": _safe_ratio(words.sums(is_short), n_words),
        "letterless_word_share": _safe_ratio(words.sums(n_letters == 0), n_words),
        "distinct_word_share": _safe_ratio(distinct.lengths, n_words),
        "top_word_share": _safe_ratio(distinct.reduce(np.maximum, counts), n_words),
        "stutter_share": _safe_ratio(words.sums(repeats_previous), n_words),
        "repeated_trigram_share": _duplicate_ratio(shingle_hashes(words, 3)),
    }


def _line_features(chars: Ragged, char_classes: np.ndarray) -> dict[str, np.ndarray]:
    spans = find_spans(chars, (chars.values != ord("\n")) & (chars.values != ord("\r")))
    lines = spans.hashes()
    lengths = spans.spellings.lengths
    ends_sentence = char_classes[spans.starts.values + lengths - 1] == _SENTENCE_END
    return {
        "mean_line_length": _safe_ratio(lines.sums(lengths), lines.lengths),
        "finished_line_share": _safe_ratio(lines.sums(ends_sentence), lines.lengths),
        "repeated_line_share": _duplicate_ratio(lines),
    }
