"""Tests for token counts against the unigram model of the `tokenizers` library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from placeledger.llm.queries import unigram_token_counts
from placeledger.llm.recipe import COUNTING_VOCABULARY, tokenizer_path
from placeledger.llm.token_counts import UnigramCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["unknown", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def counter() -> UnigramCounter:
    return UnigramCounter.from_sentencepiece(tokenizer_path(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def count_by_library():
    """Return a reference token counter that tokenizes the full text with the same vocabulary."""
    processor = SentencePieceProcessor(model_file=tokenizer_path(COUNTING_VOCABULARY))
    ids = range(processor.piece_to_id("<0xFF>") + 1, processor.get_piece_size())
    model = unigram_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in ids}, True
    )
    return lambda text: len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("aabbé梦", max_size=25), min_size=1, max_size=4),
    st.booleans(),
)
def test_tie_breaking_and_unknown_tokens_match_reference(scores, texts, byte_fallback):
    actual = UnigramCounter(scores, byte_fallback=byte_fallback).count_all(
        pa.array(texts)
    )
    model = unigram_model(scores, byte_fallback)
    assert actual.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_tie_breaking_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -2.0, "d": -2.0}
    assert UnigramCounter(scores).count_all(pa.array(["abcd"])).to_pylist() == [3]


def test_counts_edge_case_and_long_texts_in_spark(spark, counter, count_by_library):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two   spaces ",
        "<s>",
        generate_prose(random.Random(17), 100_000),
        "a" * 50_000,
    ]
    assert evaluate(spark, counter.token_count(), texts) == list(
        map(count_by_library, texts)
    )
    assert evaluate(spark, counter.token_count(), []) == []
    duplicates_df = with_conflicting_columns(
        make_df(spark, [(None, "a")] * 2), "n_tokens"
    )
    assert_same_rows(duplicates_df.select(counter.token_count()), [(1,), (1,)])


def test_sample_token_counts_match_reference(spark, sample_dir, count_by_library):
    docs = read_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], doc["source"], count_by_library(doc["text"])) for doc in docs
    ]
    assert_same_rows(unigram_token_counts(spark, sample_dir), expected)
