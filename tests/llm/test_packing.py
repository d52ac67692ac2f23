"""Tests for sequence packing based on lexical retrieval and for its token encoder."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placeledger.llm import tokenizing
from placeledger.llm.bm25 import CorpusStatistics, _rebatch_into_shards
from placeledger.llm.inverted_index import InvertedIndex
from placeledger.llm.packing import pack_documents
from placeledger.llm.queries import packing_layout
from placeledger.llm.ragged import Ragged
from placeledger.llm.recipe import PACKING_TOKENIZER, tokenizer_path
from placeledger.llm.tokenizing import Encoder
from placeledger.scratch import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_row_counts,
)

FRAGMENTS = [
    *"aZéßİΣ'.,!<|>1 \n\t\x0b\x1c\x85\u00a0\u0301梦",
    "'s",
    "'LL",
    "<|endoftext|>",
    "Word",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_path(PACKING_TOKENIZER), end_id=2)


@pytest.fixture(scope="module")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the end token."""
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def group_contiguous_pieces(
    pieces: list[dict], key: Callable, offset_col: str
) -> list[list[dict]]:
    """Group pieces by document or sequence and assert that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[key(piece)].append(piece)
    for group in groups.values():
        ends = list(accumulate(piece["length"] for piece in group))
        assert [piece[offset_col] for piece in group] == [0, *ends[:-1]]
    return list(groups.values())


def group_by_sequence(pieces: list[dict]) -> list[list[dict]]:
    return group_contiguous_pieces(pieces, itemgetter("sequence_id"), "offset")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode_all(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert encoder.by_word
    for ids, text in zip(encoded, texts, strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == ids_of(text)


def test_token_ids_are_correct_after_cache_eviction(monkeypatch, encoder, ids_of):
    monkeypatch.setattr(tokenizing, "MEMO_ENTRIES", 60)
    rng = random.Random(20)
    for text in [generate_prose(rng, 40) for _ in range(10)] * 2:
        (ids,) = encoder.encode_all(pa.array([text])).to_pylist()
        assert np.frombuffer(ids, encoder.dtype).tolist() == ids_of(text)
        assert len(encoder._known) < 60 + 2 * len(text.split())


def test_cached_word_lookup_avoids_python_object_allocation(encoder):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(20_000)]
    texts = pa.array([" ".join(words)])
    first_result = encoder.encode_all(texts)
    tracemalloc.start()
    try:
        cached_result = encoder.encode_all(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert cached_result == first_result and peak < 32 * len(words)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  words.\n"
    bpe_encoder = Encoder(path, end_id=70_000)
    (encoded,) = bpe_encoder.encode_all(pa.array([text])).to_pylist()
    expected = [*Tokenizer.from_file(path).encode(text).ids, 70_000]
    assert (
        not bpe_encoder.by_word
        and np.frombuffer(encoded, bpe_encoder.dtype).tolist() == expected
    )


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(2)
    docs = [rng.integers(12, size=rng.integers(1, 30)) for _ in range(20)]
    idf = rng.random(12)
    terms, impacts = CorpusStatistics(idf, 10.0).impacts(Ragged.of_rows(docs))
    index = InvertedIndex(terms, impacts, 12)

    def compute_bm25(doc: np.ndarray) -> float:
        counts = Counter(doc)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 10)
        return sum(
            idf[t] * counts[t] * 2.2 / (counts[t] + length_norm) for t in set(docs[3])
        )

    assert index.scores(terms)[3] == pytest.approx(
        list(map(compute_bm25, docs)), rel=1e-5
    )


def test_rare_and_common_term_scores_sum_without_rounding_error():
    rng = np.random.default_rng(3)
    docs = Ragged.of_rows([rng.zipf(1.3, size=60) % 500 for _ in range(200)])
    terms, impacts = CorpusStatistics(rng.random(500), 60.0).impacts(docs)
    matrix = np.zeros((200, 500))
    matrix[terms.owners, terms.values] = impacts
    assert (
        InvertedIndex(terms, impacts, 500).scores(terms) == (matrix > 0) @ matrix.T
    ).all()


def test_every_token_is_packed_exactly_once(any_spark, encoder, ids_of):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, rng.randint(10, 300)) for _ in range(80)),
    ]
    rows = [
        *enumerate(texts),
        *[(500, texts[-1])] * 40,
        (None, "no id"),
        (3, "id taken twice"),
    ]
    docs = with_conflicting_columns(
        make_df(any_spark, rows), "ids", "shard", "row", "copy", "length"
    )
    pieces = collect_records(
        pack_documents(docs, encoder, window=256, shard_tokens=20_000)
    )

    reconstructed = [
        (
            group[0]["doc_id"],
            *(n for p in group for n in np.frombuffer(p["token_ids"], "<u4")),
        )
        for group in group_contiguous_pieces(
            pieces, itemgetter("doc_id", "copy"), "start"
        )
    ]
    assert Counter(reconstructed) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in rows
    )
    sizes = [sum(p["length"] for p in group) for group in group_by_sequence(pieces)]
    n_shards = len({piece["sequence_id"] >> 32 for piece in pieces})
    assert max(sizes) == 256 and sum(size < 256 for size in sizes) <= n_shards > 3

    reordered_df = make_df(any_spark, reversed(rows)).repartition(2)
    repacked_df = pack_documents(reordered_df, encoder, window=256, shard_tokens=20_000)
    assert_same_rows(repacked_df, [tuple(piece.values()) for piece in pieces])


def test_single_shuffle_distributes_shards_round_robin(spark, encoder):
    docs = make_df(spark, [(n, "one two three") for n in range(800)])
    pieces = pack_documents(docs, encoder, window=64, shard_tokens=1_000)
    assignments = pieces.selectExpr(
        "spark_partition_id() AS task", "sequence_id >> 32 AS shard"
    )
    assert get_physical_plan(pieces).count("Exchange") == 1
    assert Counter(
        task for task, _ in collect_row_counts(assignments)
    ) == dict.fromkeys(range(8), 2)


def test_only_packed_pieces_remain_on_disk_during_shuffle(spark, encoder):
    scratch_dir = Path(get_shared_folder(spark))
    existing_paths = set(scratch_dir.glob("interim-*"))
    pieces = pack_documents(
        make_df(spark, [(n, f"text {n}") for n in range(30)]), encoder, window=16
    )
    (pieces_path,) = set(scratch_dir.glob("interim-*")) - existing_paths
    assert spark.read.parquet(str(pieces_path)).columns == pieces.columns
    assert {piece["doc_id"] for piece in collect_records(pieces)} == set(range(30))


def test_stored_pieces_compress_better_than_with_default_codec(
    spark, encoder, tmp_path
):
    rng = random.Random(19)
    scratch_dir = Path(get_shared_folder(spark))
    existing_paths = set(scratch_dir.glob("interim-*"))
    pack_documents(
        make_df(spark, [(n, generate_prose(rng, 5_000)) for n in range(12)]), encoder
    )
    (pieces_path,) = set(scratch_dir.glob("interim-*")) - existing_paths
    spark.read.parquet(str(pieces_path)).write.parquet(str(tmp_path / "plain"))

    def get_size_bytes(table_path: Path) -> int:
        return sum(part.stat().st_size for part in table_path.glob("*.parquet"))

    assert get_size_bytes(pieces_path) < 0.8 * get_size_bytes(tmp_path / "plain")


def test_small_batches_are_rebatched_into_full_shards():
    rows = pa.record_batch({"slot": range(25), "load": [10] * 25})
    batches = [
        rows[:0],
        *(rows[start : start + 3] for start in range(0, 25, 3)),
        rows[:0],
    ]
    shards = [
        shard["slot"].to_pylist() for shard in _rebatch_into_shards(iter(batches), 100)
    ]
    assert shards == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    assert not list(_rebatch_into_shards(iter(batches[:1]), 100))


def test_each_window_has_one_topic_and_no_duplicates(spark, encoder):
    rng = random.Random(15)
    topics = [
        "cat dog horse cow pig",
        "red blue green pink gold",
        "sun moon star sky rain",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=15))) for n in range(48)]
    pieces = collect_records(
        pack_documents(make_df(spark, rows + rows[:12]), encoder, window=64)
    )
    for group in group_by_sequence(pieces):
        ids = {piece["doc_id"] for piece in group}
        assert len(ids) == 4 and len({doc_id % 3 for doc_id in ids}) == 1


def test_related_documents_are_packed_together_regardless_of_shard_count(
    spark, encoder
):
    rng = random.Random(16)
    topics = ["cat dog", "horse cow", "red blue", "green pink", "sun moon", "star sky"]
    rows = [(n, " ".join(rng.choices(topics[n % 6].split(), k=15))) for n in range(24)]

    def get_window_doc_ids(**options: int) -> list[list[int]]:
        pieces = collect_records(
            pack_documents(make_df(spark, rows), encoder, window=64, **options)
        )
        return sorted(
            [piece["doc_id"] for piece in group] for group in group_by_sequence(pieces)
        )

    sharded = get_window_doc_ids(shard_tokens=100)
    assert [sorted(ids) for ids in sharded] == [
        list(range(topic, 24, 6)) for topic in range(6)
    ]
    assert sharded == get_window_doc_ids()
    assert sharded == get_window_doc_ids(shard_tokens=100, block_seeds=1, block_hits=2)


def test_lowest_weight_seed_term_retrieves_neighbour(spark, encoder, ids_of):
    seed_text = generate_prose(random.Random(17), 200)
    rows = [(0, f"{seed_text} {seed_text} horse"), (1, "yellow"), (2, "horse")]
    assert len(set(ids_of(seed_text))) > 100
    (window,) = group_by_sequence(
        collect_records(pack_documents(make_df(spark, rows), encoder))
    )
    assert [piece["doc_id"] for piece in window] == [0, 2, 1]


def test_sample_packing_has_valid_checksums_and_minimal_window_count(
    spark, sample_dir, ids_of
):
    ids = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in read_rows(sample_dir, "documents")
    }
    pieces = collect_records(packing_layout(spark, sample_dir))
    for piece in pieces:
        token_ids = np.array(ids[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    n_tokens = sum(map(len, ids.values()))
    assert len(group_contiguous_pieces(pieces, itemgetter("doc_id"), "start")) == len(
        ids
    )
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert len(group_by_sequence(pieces)) == math.ceil(n_tokens / 4096)
