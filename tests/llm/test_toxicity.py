"""Tests for k-nearest-neighbour toxicity scoring. All texts and insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from copy import copy
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeledger.llm import toxicity
from placeledger.llm.block_max import BlockMaxIndex
from placeledger.llm.examples import sample_labelled_docs
from placeledger.llm.queries import toxicity_scores
from placeledger.llm.ragged import Ragged
from placeledger.llm.texts import alphanumeric_words, code_points
from placeledger.llm.toxicity import STEM_LETTERS, fit_toxicity
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_records

INSULTS = ["zwyxer", "zwyxing", "Qüörch", "vexhulk", "jyrk"]
N_DOCS = 400


def make_labeled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and their labels. Every fifth document is toxic."""
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(N_DOCS)]
    insults = ("! ".join(rng.choices(INSULTS, k=3 * label)) for _, label in labels)
    texts = [
        f"{generate_prose(rng, 60)} {words} {generate_prose(rng, 40)}"
        for words in insults
    ]
    return list(enumerate(texts)), labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labeled_corpus()
    docs_df = with_conflicting_columns(
        make_df(spark, docs), "label", "score", "term", "shingle_digest"
    )
    return fit_toxicity(docs_df, make_df(spark, labels[:300], LABEL_SCHEMA), k=5)


sparse_vectors = st.dictionaries(
    st.integers(0, 7), st.sampled_from([0.25, 0.5, 1.0, 2.0])
)


@given(
    st.lists(sparse_vectors, max_size=60),
    sparse_vectors,
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_index_matches_brute_force_including_ties(rows, query, k, block_rows):
    terms = Ragged.of_lengths(
        np.array([t for row in rows for t in row], int), list(map(len, rows))
    )
    weights = np.array([weight for row in rows for weight in row.values()])
    index = BlockMaxIndex(terms, weights, 8, block_rows)
    top_k = index.nearest(np.array(list(query), int), np.array(list(query.values())), k)

    scores = [
        sum(weight * row.get(term, 0) for term, weight in query.items()) for row in rows
    ]
    ranked = sorted((-score, row) for row, score in enumerate(scores) if score)
    assert list(zip(*top_k)) == [(row, -score) for score, row in ranked[:k]]

    with_ties = index.nearest(
        np.array(list(query), int), np.array(list(query.values())), k, True
    )
    top_scores = {score for score, _ in ranked[:k]}
    assert list(zip(*with_ties)) == [
        (row, -score) for score, row in ranked if score in top_scores
    ]


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    n_rows = 6400
    original_score = BlockMaxIndex._score
    scored_cells = []

    def score_spy(index, cells, factors):
        scored_cells.extend(cells)
        return original_score(index, cells, factors)

    monkeypatch.setattr(BlockMaxIndex, "_score", score_spy)
    terms = Ragged.of_lengths(np.zeros(n_rows, int), [1] * n_rows)
    rows, _ = BlockMaxIndex(terms, 1.0 + np.arange(n_rows), 1).nearest(
        np.array([0]), np.ones(1), 2
    )
    assert rows.tolist() == [n_rows - 1, n_rows - 2] and len(scored_cells) == 2


def test_evidence_matches_nearest_examples_by_tf_idf_cosine(spark, model):
    docs, labels = make_labeled_corpus()

    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        terms = words + [
            word[:STEM_LETTERS] for word in words if len(word) > STEM_LETTERS
        ]
        hashes = (
            alphanumeric_words(code_points(pa.array(terms)))
            .hashes()
            .values.view(np.int64)
        )
        vocab_mask = np.isin(hashes, model.space.vocabulary)
        return Counter(
            term if in_vocab else None for term, in_vocab in zip(terms, vocab_mask)
        )

    counts = [count_terms(text) for _, text in docs]
    doc_freqs = Counter(term for row in counts for term in row)
    idf = {term: 1 + math.log((1 + N_DOCS) / (1 + n)) for term, n in doc_freqs.items()}
    idf[None] = model.space.idf[-1]
    vectors = np.array(
        [[idf[term] * math.sqrt(row[term]) for term in idf] for row in counts]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    example_ids = model.example_ids.to_pylist()

    assessments = evaluate(spark, model.assess(), [text for _, text in docs])
    for cosines, result in zip(vectors @ vectors.T, assessments):
        evidence = result["evidence"]
        expected_cosines = pytest.approx(sorted(cosines[example_ids], reverse=True)[:5])
        assert [e["cosine"] for e in evidence] == expected_cosines
        assert [cosines[e["doc_id"]] for e in evidence] == expected_cosines
        assert all((e["doc_id"], e["label"]) in labels[:300] for e in evidence)
        weights = [(1.05 - e["cosine"]) ** -2 for e in evidence]
        expected_vote = np.average([e["label"] for e in evidence], weights=weights)
        assert result["vote"] == pytest.approx(expected_vote)

    scores = np.array([result["score"] for result in assessments[300:]])
    assert list(scores >= 0.5) == [label for _, label in labels[300:]]
    assert scores.mean() == pytest.approx(0.2, abs=0.02)


def test_ties_are_broken_by_cosine_over_all_terms(spark):
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(300)) for _ in range(40)) for _ in range(60)]
    labels_df = make_df(spark, [(doc_id, 0) for doc_id in range(50)], LABEL_SCHEMA)
    fitted_model = fit_toxicity(make_df(spark, enumerate(texts)), labels_df, k=5)

    counts = np.array(
        [[text.split().count(str(n)) for n in range(300)] for text in texts]
    )
    vectors = np.sqrt(counts) * (1 + np.log(61 / (1 + (counts > 0).sum(axis=0))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assessments = evaluate(spark, fitted_model.assess(), texts)
    for cosines, result in zip(vectors @ vectors[:50].T, assessments, strict=True):
        assert [e["doc_id"] for e in result["evidence"]] == np.argsort(-cosines)[
            :5
        ].tolist()


def test_examples_with_identical_vectors_are_indexed_once(model):
    oov_terms = np.array([len(model.space.vocabulary)])
    (group,), _ = model.index.nearest(oov_terms, np.ones(1), 1, with_ties=True)
    assert model.tie_breaker.members[group].tolist() == [n for n in range(300) if n % 5]


def test_broadcast_vectors_use_at_most_four_bytes_per_term(model):
    vocabulary, idf, *vectors = model.tie_breaker._arrays.value
    terms, _ = toxicity._term_counts(
        pa.array([text for _, text in make_labeled_corpus()[0][:300]])
    )
    assert len(idf) == len(vocabulary) + 1
    assert (
        sum(array.nbytes for array in vectors)
        <= 4 * len(terms.values) + terms.offsets.nbytes
    )


def test_batched_ranking_matches_per_text_results(model, monkeypatch):
    model = replace(model, tie_breaker=copy(model.tie_breaker))
    texts = pa.array(
        ["", "unheard", *(text for _, text in make_labeled_corpus()[0][250:350])]
    )
    expected = [model._assess(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    original_rank = toxicity.TieBreaker._rank
    calls = []

    def rank_spy(*args):
        calls.append(args)
        return original_rank(*args)

    monkeypatch.setattr(toxicity.TieBreaker, "_rank", rank_spy)
    assert model._assess(texts).to_pylist() == expected and len(calls) == 1
    monkeypatch.setattr(toxicity, "_STEP_PAIRS", 1_000)
    monkeypatch.setattr(toxicity, "_STEP_TERMS", 100)
    assert model._assess(texts).to_pylist() == expected


def test_score_skips_loading_full_vectors_when_tied_labels_agree(
    spark, model, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, *(text for _, text in make_labeled_corpus()[0])]
    expected = [result["score"] for result in evaluate(spark, model.assess(), texts)]
    monkeypatch.setattr(model.tie_breaker, "_arrays", None)
    assert evaluate(spark, model.score(), texts) == expected


@pytest.mark.parametrize(("n_examples", "k"), [(20, 5), (300, 5), (40, 50)])
def test_score_breaks_ties_between_examples_with_mixed_labels(spark, n_examples, k):
    rng = np.random.default_rng(6)
    token_ids = rng.zipf(1.2, size=(n_examples + 20, 30)) % 2_000
    texts = [" ".join(map(str, row)) for row in token_ids]
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(n_examples)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(make_df(spark, enumerate(texts)), labels_df, k=k)

    counts = np.array([np.bincount(row, minlength=2_000) for row in token_ids])
    vectors = np.sqrt(counts) * (
        1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assessments = evaluate(spark, fitted_model.assess(), texts)
    for cosines, result in zip(
        vectors @ vectors[:n_examples].T, assessments, strict=True
    ):
        assert [e["doc_id"] for e in result["evidence"]] == np.argsort(-cosines)[
            :k
        ].tolist()
    assert evaluate(spark, fitted_model.score(), texts) == [
        result["score"] for result in assessments
    ]


def test_vocabulary_includes_every_significant_term(spark):
    rng = random.Random(4)
    labels = [(doc_id, doc_id % 2) for doc_id in range(12)]
    words_by_label = [
        [f"{n:04}" for n in range(start, start + 2_100)] * 3 for start in (0, 5_000)
    ]
    docs = [
        (doc_id, " ".join(rng.sample(words_by_label[label], 6_300)))
        for doc_id, label in labels
    ]
    fitted_model = fit_toxicity(
        make_df(spark, docs), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert len(fitted_model.space.vocabulary) == 2_100


def test_fit_deduplicates_examples_but_keeps_partial_overlaps(spark):
    rng = random.Random(5)
    passage = generate_prose(rng, 50)
    texts = [f"{passage} {generate_prose(rng, 50)}" for _ in range(30)]
    passage = generate_prose(rng, 50)
    texts += [f"{generate_prose(rng, 50)} {passage}" for _ in range(30)]
    docs = list(enumerate([*texts, texts[0], texts[1].upper()]))
    labels_df = make_df(spark, [(doc_id, 0) for doc_id, _ in docs], LABEL_SCHEMA)
    assert fit_toxicity(
        make_df(spark, docs), labels_df
    ).example_ids.to_pylist() == list(range(60))


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = generate_prose(random.Random(2), 200_000)
    toxic_text = f"{long_text} {' '.join(INSULTS * 500)}"
    *clean, toxic = evaluate(
        spark, model.assess(), [*EDGE_CASE_TEXTS, long_text, toxic_text]
    )
    assert all(0 <= result["score"] < 0.5 for result in clean) and toxic["score"] > 0.5
    assert [(result["vote"], result["evidence"]) for result in clean[:3]] == [
        (0, [])
    ] * 3


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path_factory):
    docs, labels = make_labeled_corpus()
    held_out_ids = {
        doc_id for doc_id, _ in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }

    def compute_scores(source: str, flipped_ids: set[int]) -> list[dict]:
        data_dir = write_tables(
            tmp_path_factory.mktemp("corpus"),
            documents=[(*doc, source, source) for doc in docs],
            labels=[
                (doc_id, None, label ^ (doc_id in flipped_ids))
                for doc_id, label in labels
            ],
        )
        return collect_records(
            toxicity_scores(spark, data_dir).toArrow().sort_by("doc_id")
        )

    baseline = compute_scores("web", set())
    assert baseline == compute_scores("books", held_out_ids)
    assert {row["doc_id"] for row in baseline if row["held_out"]} == held_out_ids
    assert [(row["doc_id"], row["predicted"]) for row in baseline] == labels


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_empty_or_single_class_training_gives_constant_prediction(
    spark, labels, is_toxic
):
    docs_df = make_df(spark, [(1, "one text")] * len(labels))
    fitted_model = fit_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    scores = evaluate(spark, fitted_model.score(), ["other", None])
    assert [score >= 0.5 for score in scores] == [is_toxic] * 2
    assert evaluate(spark, fitted_model.assess(), []) == []


def test_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs_df = make_df(
        spark, [(1, "b"), (1, "a"), (2, "x"), (3, "x"), (4, None), (None, "x")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (None, 1),
    ]
    sample_df = sample_labelled_docs(docs_df, make_df(spark, labels, LABEL_SCHEMA), 10)
    assert_same_rows(sample_df, [(1, 1, "a"), (4, 0, None)])

    large_df = spark.range(2000).selectExpr("id AS doc_id", "'x' AS text", "1 AS label")
    sampled_rows = sample_labelled_docs(large_df, large_df, 20).toArrow()
    assert len(sampled_rows) == 20
    assert_same_rows(
        sample_labelled_docs(large_df.repartition(3), large_df, 20), sampled_rows
    )
