"""Tests for the additive quality model. The clean and corrupted texts are synthetic."""

import random
import zlib

import numpy as np
import pytest

from placeledger.llm.additive import fit_additive
from placeledger.llm.quality import FEATURES, fit_quality, text_features
from placeledger.llm.queries import quality_scores
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_records

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: text[:8] * 40,
]


def make_labeled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and their quality labels, with every fourth document corrupted."""
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randint(40, 200)) for _ in range(240)]
    docs = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    return docs, [(n, int(n % 4 > 0)) for n, _ in docs]


def test_text_features_match_hand_computed_values(spark):
    texts = ["Öl öl öl.\n# 42\n# 42", None, ""]
    actual, null_features, empty_features = evaluate(
        spark, text_features("text"), texts
    )
    expected = {
        "n_chars": 19,
        "letter_share": 6 / 19,
        "upper_case_share": 1 / 6,
        "digit_share": 4 / 19,
        "space_share": 6 / 19,
        "punctuation_share": 1 / 19,
        "symbol_share": 2 / 19,
        "n_words": 7,
        "mean_word_length": 13 / 7,
        "longest_word": 3,
        "short_word_share": 3 / 7,
        "letterless_word_share": 4 / 7,
        "distinct_word_share": 5 / 7,
        "top_word_share": 2 / 7,
        "stutter_share": 0,
        "repeated_trigram_share": 0,
        "mean_line_length": 17 / 3,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert actual == pytest.approx(expected)
    assert null_features == empty_features == dict.fromkeys(FEATURES, 0)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_model(n_pairs: int):
        params = {"n_pairs": n_pairs, "cycles": 30, "learning_rate": 0.1}
        return fit_additive(features[:3000], labels[:3000], **params)

    def compute_accuracy(model) -> float:
        scores = model.probabilities(model.contributions(features[3000:]))
        return np.mean((scores >= 0.5) == labels[3000:])

    pairwise_model = fit_model(1)
    assert pairwise_model.tables[-1].features == (1, 3)
    assert (
        compute_accuracy(fit_model(0)) < 0.6 < 0.95 < compute_accuracy(pairwise_model)
    )


def test_model_learns_non_monotonic_shape_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 3, size=(20_000, 1))
    labels = (
        rng.random(len(features))
        < np.array([0.2, 0.9, 0.4])[features[:, 0].astype(int)]
    )
    model = fit_additive(features, labels, n_pairs=0, cycles=60, learning_rate=0.1)
    actual = model.probabilities(model.contributions(np.array([[0.5], [1.5], [2.5]])))
    assert actual == pytest.approx([0.2, 0.9, 0.4], abs=0.04)


def test_model_detects_corrupted_text_and_scores_edge_cases(spark):
    docs, labels = make_labeled_corpus()
    edge_cases = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        make_df(spark, docs + docs[:5] + edge_cases), "label", "features", "score"
    )
    model = fit_quality(
        docs_df,
        make_df(spark, labels[:160] + [(n, 0) for n, _ in edge_cases], LABEL_SCHEMA),
    )

    scores = evaluate(spark, model.score(), [text for _, text in docs[160:]])
    assert [int(score >= 0.5) for score in scores] == [
        label for _, label in labels[160:]
    ]
    prefix = generate_prose(random.Random(4), 2000)
    body = generate_prose(random.Random(5), 200_000)
    texts = [*EDGE_CASE_TEXTS, prefix + body, prefix + TEXT_CORRUPTIONS[1](body)]
    *edge_results, clean, corrupted = evaluate(spark, model.assess(), texts)
    assert edge_results[0] == edge_results[1] and all(
        0 <= result["score"] <= 1 for result in edge_results
    )
    assert (
        corrupted["score"] < 0.5 < clean["score"]
        and corrupted["weakest"] in model.table_names()
    )


def test_model_fit_on_empty_table_scores_one_half(spark):
    model = fit_quality(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert evaluate(spark, model.score(), ["any text", None]) == [0.5, 0.5]
    assert evaluate(spark, model.score(), []) == []


def test_held_out_sample_documents_are_classified_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = collect_records(quality_scores(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    is_correct = [row["predicted"] == labels[row["doc_id"]] for row in held_out]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    docs, labels = make_labeled_corpus()
    held_out = {n for n, _ in labels if zlib.crc32(str(n).encode()) % 3 == 1}

    def compute_scores(source: str, flipped_ids: set[int]) -> list[dict]:
        data_dir = write_tables(
            tmp_path_factory.mktemp("corpus"),
            documents=[(*doc, source, source) for doc in docs],
            labels=[(n, label ^ (n in flipped_ids)) for n, label in labels],
        )
        return collect_records(
            quality_scores(spark, data_dir).toArrow().sort_by("doc_id")
        )

    baseline = compute_scores("web", set())
    assert baseline == compute_scores("books", held_out)
    assert {row["doc_id"] for row in baseline if row["held_out"]} == held_out
