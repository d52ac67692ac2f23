"""Sequence packing that groups lexically related documents into the same context window.

Each window starts with a seed document and is filled with the seed's top BM25 matches among all
unused documents in the corpus. A document that overflows the window is split. Its remainder stays
unused and gets priority as a seed, so only the last window needs padding.

Seeds are queried in blocks. A window that exhausts its hits stays open and is queried again in the
next block, so it never takes a lower-ranked document while a higher-ranked one is unused.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from placeledger.llm.bm25 import (
    TOKENS_PER_ROW,
    CorpusSearch,
    CorpusStatistics,
    as_ragged,
    document_frequencies,
)
from placeledger.llm.running_totals import with_running_total
from placeledger.llm.tokenizing import Encoder
from placeledger.operators.skew import join_narrow
from placeledger.scratch import (
    interim_scope,
    materialize,
    materialize_and_measure,
    materialize_result,
    new_scratch_path,
)
from placeledger.session import shuffle_partitions, temporary_setting
from placeledger.sources.storage import Storage

_PIECE_FIELDS = ("slot", "sequence", "offset", "start", "length")
_PIECES_PER_WRITE = 200_000
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    *,
    window: int = 4096,
    shard_tokens: int = 4_000_000,
    block_seeds: int = 4096,
    block_hits: int = 1 << 21,
) -> DataFrame:
    """Split `docs` (`doc_id`, `text`) into pieces packed into sequences of up to `window` tokens.

    Returns one row per piece: `doc_id`, `copy` (0-based index among rows with the same id),
    `doc_tokens`, `sequence_id`, the `offset` within the sequence, the `start` and `length` within
    the document, and `token_ids` as little-endian unsigned 32-bit integers.

    Every token belongs to exactly one piece, regardless of document length. A null or empty text
    yields only the end-of-document token, and an empty input yields no pieces. Rows with duplicate
    or null ids are treated as separate documents. Relevance ties are broken by the lowest id, and
    identical texts share a window only when no other text remains. Other columns and the input row
    order are ignored.

    Each task searches or returns `shard_tokens` tokens at a time, counting only each text's
    distinct tokens when searching. This does not affect which documents share a window. Each search
    returns about `block_hits` hits in total for at most `block_seeds` seeds. Unused texts are
    pruned only if they provably cannot be among a seed's hits, so runtime is quadratic in corpus
    size.
    """
    if min(window, shard_tokens, block_seeds, block_hits) < 1:
        raise ValueError("window, shard_tokens and the block sizes must be positive")
    spark, dtype = docs.sparkSession, encoder.dtype
    sizes = window, shard_tokens, block_seeds, block_hits
    # Intermediate tables store every token, and Spark's default codec compresses token ids poorly.
    with temporary_setting(spark, _CODEC_SETTING, "zstd"):
        pieces = materialize_result(
            spark, lambda: _split_into_pieces(docs, encoder, *sizes)
        )
    shard_id = shiftright("sequence_id", 32).cast("int")
    (n_shards,) = pieces.select(zeroifnull(F.max(shard_id)) + 1).first()

    def finalize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        tokens = as_ragged(shard["token_ids"].to_pylist(), dtype)
        uint32_ids = pa.array([ids.astype("<u4").tobytes() for ids in tokens])
        return shard.drop_columns(["shard", "token_ids"]).append_column(
            "token_ids", uint32_ids
        )

    return (
        pieces.withColumn("shard", shard_id)
        # Hash partitioning would assign several shards to some tasks and none to others.
        .repartitionById(min(n_shards, shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(finalize_shard, pieces.schema)
    )


def _split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    window: int,
    shard_tokens: int,
    block_seeds: int,
    block_hits: int,
) -> DataFrame:
    """Return the pieces unordered, with token ids still in the encoder's dtype."""
    spark, dtype = docs.sparkSession, encoder.dtype
    tokenized, (n_docs, n_tokens) = materialize_and_measure(
        docs.select("doc_id", encoder.token_ids("text").alias("ids")).withColumns(
            {
                "row": monotonically_increasing_id(),
                "content": xxhash64("ids"),
                "doc_tokens": expr(f"length(ids) DIV {dtype.itemsize}"),
            }
        ),
        count("*"),
        zeroifnull(F.sum("doc_tokens")),
    )
    frequencies = document_frequencies(tokenized, dtype, encoder.n_ids)
    idf = np.log1p((n_docs - frequencies + 0.5) / (frequencies + 0.5))
    statistics = CorpusStatistics(idf, n_tokens / max(n_docs, 1))

    slots = materialize(_assign_slots(tokenized, n_docs))
    unique_texts = slots.where("copies > 0")
    with interim_scope(spark):
        unique_docs = join_narrow(
            tokenized, unique_texts.select("row", "slot"), n_docs, "row"
        )
        search = CorpusSearch(unique_docs, dtype, statistics, shard_tokens)
        text_sizes = unique_texts.select("slot", "doc_tokens", "copies")
        packer = _SequencePacker(text_sizes.toArrow(), n_docs, window)
        layout = _write_temp_table(
            spark, packer.pieces(search, block_seeds, block_hits)
        )

    placement = struct(*_PIECE_FIELDS[1:])
    placements = layout.groupBy("slot").agg(collect_list(placement).alias("places"))
    placements = slots.join(placements, "slot").select("row", "copy", "places")
    n_shards = max(1, ceil((n_tokens + TOKENS_PER_ROW * n_docs) / shard_tokens))
    return (
        join_narrow(tokenized, placements, n_docs, "row")
        .select("doc_id", "copy", "doc_tokens", "ids", inline("places"))
        .selectExpr(
            *("doc_id", "copy", "doc_tokens"),
            f"shiftleft(sequence % {n_shards}, 32) + sequence DIV {n_shards} AS sequence_id",
            *("offset", "start", "length"),
            f"substring(ids, 1 + start * {dtype.itemsize}, length * {dtype.itemsize}) AS token_ids",
        )
    )


def _with_copy_numbers(tokenized: DataFrame) -> DataFrame:
    """Number each id's rows in content hash order. No tokens are shuffled if ids are unique."""
    keys = tokenized.select(struct("doc_id").alias("key"), "content", "row")
    dup_ids = keys.groupBy("key").count().where("count > 1")
    dup_ids, (n_ids, n_rows) = materialize_and_measure(
        dup_ids, count("*"), F.sum("count")
    )
    if not n_ids:
        return tokenized.withColumn("copy", lit(0).cast("bigint"))
    dup_rows = join_narrow(keys, dup_ids, n_ids, "key", "semi")
    numbered = with_running_total(
        dup_rows, "nth", lit(1), ["content", "row"], within=["key"]
    )
    extra_copies = numbered.where("nth > 1").selectExpr("row", "nth - 1 AS copy")
    return join_narrow(tokenized, extra_copies, n_rows - n_ids, "row", "left").fillna(
        {"copy": 0}
    )


def _assign_slots(tokenized: DataFrame, n_docs: int) -> DataFrame:
    """Assign each row a 0-based `slot`, ordering texts by lowest id with duplicates adjacent.

    `copies` is the text's row count on its first row and 0 on the others.
    """
    keys = _with_copy_numbers(tokenized).select(
        *("row", "copy", "doc_tokens"),
        struct("doc_id", "copy").alias("name"),
        struct("content", "doc_tokens").alias("text"),
    )
    texts = keys.groupBy("text").agg(
        F.min("name").alias("least"), count("*").alias("copies")
    )
    joined = materialize(join_narrow(keys, texts, n_docs, "text"))
    return with_running_total(joined, "nth", lit(1), ["least", "name"]).selectExpr(
        "row",
        "copy",
        "doc_tokens",
        "nth - 1 AS slot",
        "if(name = least, copies, 0) AS copies",
    )


def _write_temp_table(
    spark: SparkSession, pieces: Iterator[tuple[int, ...]]
) -> DataFrame:
    """Write the pieces in batches to a temporary table that is deleted on application exit."""
    path = new_scratch_path(spark, "layout")
    n_written = _PIECES_PER_WRITE
    while n_written == _PIECES_PER_WRITE:
        rows = np.fromiter(
            islice(pieces, _PIECES_PER_WRITE), (np.int64, len(_PIECE_FIELDS))
        )
        spark.createDataFrame(pa.table(list(rows.T), _PIECE_FIELDS)).write.parquet(
            path, "append"
        )
        n_written = len(rows)
    Storage(spark, path).discard_at_exit(path)
    return spark.read.parquet(path)


@dataclass
class _PackingWindow:
    sequence: int
    seed: int
    size: int
    offset: int = 0
    texts: set[int] = field(default_factory=set)


class _SequencePacker:
    """Tracks open windows and each text's unused tokens. A text's id is its first slot."""

    def __init__(self, texts: pa.Table, n_docs: int, window: int):
        slots, lengths, copies = (column.to_numpy() for column in texts.columns)
        self._lengths, self._copies, self._n_used, self._starts = np.zeros(
            (4, n_docs), np.uint32
        )
        self._lengths[slots], self._copies[slots] = lengths, copies
        self._unused = self._copies > 0
        self._window, self._n_windows = window, 0
        # Number of tokens for which no window capacity has been allocated yet.
        self._n_spare = int(lengths @ copies)
        self._open: list[_PackingWindow] = []

    def pieces(
        self, search: CorpusSearch, block_seeds: int, block_hits: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield the `_PIECE_FIELDS` of each piece."""
        n_seeds = block_seeds
        while n_unused := int(np.count_nonzero(self._unused)):
            seeds = self._next_seeds(n_seeds)
            # The oldest open window needs hits beyond duplicates of the texts it already contains.
            n_packed = len(self._open[0].texts) if self._open else 1
            top_k = min(n_unused, ceil(block_hits / len(seeds)) + n_packed)
            hits = search.nearest(seeds, self._unused, top_k)
            is_exhaustive = top_k == n_unused
            pending_windows, self._open = self._open, []
            for window in pending_windows:
                yield from self._fill_chain(window, hits, is_exhaustive)
            for seed in seeds:
                while (
                    self._n_spare
                    and self._unused[seed]
                    and self._unused[hits[seed]].any()
                ):
                    n_open = len(self._open)
                    yield from self._fill_chain(
                        self._new_window(seed), hits, is_exhaustive
                    )
                    if len(self._open) > n_open:
                        break
            # When seeds compete for the same documents, use fewer seeds with more hits per seed.
            pending_seeds = {window.seed for window in self._open}
            n_done = sum(
                not self._unused[seed] and seed not in pending_seeds for seed in seeds
            )
            n_seeds = min(block_seeds, max(ceil(n_seeds / 2), 2 * n_done))

    def _next_seeds(self, n: int) -> list[int]:
        """Return up to `n` seeds: open windows' seeds, split texts, then unused texts by slot."""
        pending = [window.seed for window in self._open]
        split, unused = (
            np.flatnonzero(mask)[:n].tolist() for mask in (self._starts, self._unused)
        )
        return list(
            dict.fromkeys(pending + split + unused if self._n_spare else pending)
        )[:n]

    def _new_window(self, seed: int) -> _PackingWindow:
        window = _PackingWindow(self._n_windows, seed, min(self._window, self._n_spare))
        self._n_windows += 1
        self._n_spare -= window.size
        return window

    def _fill_chain(
        self, window: _PackingWindow, hits: dict[int, np.ndarray], is_exhaustive: bool
    ) -> Iterator[tuple[int, ...]]:
        """Fill a window, then any seeded by split documents' remainders, until hits run out."""
        while True:
            for text_id in self._candidates(
                window, hits.get(window.seed), is_exhaustive
            ):
                yield self._take(text_id, window)
                if window.offset == window.size:
                    break
            else:
                self._open.append(window)
                return
            fills_window = (
                self._lengths[text_id] - self._starts[text_id] >= self._window
            )
            if not (
                self._n_spare
                and self._starts[text_id]
                and (fills_window or text_id in hits)
            ):
                return
            window = self._new_window(text_id)

    def _candidates(
        self, window: _PackingWindow, hits: np.ndarray | None, is_exhaustive: bool
    ) -> Iterator[int]:
        """Yield the seed, its unused hits and, if the search was exhaustive, their duplicates."""
        if not window.offset:
            yield window.seed
        if hits is None:
            return
        yield from (
            hit for hit in map(int, hits[self._unused[hits]]) if hit not in window.texts
        )
        while is_exhaustive and len(hits := hits[self._unused[hits]]):
            yield from hits.tolist()

    def _take(self, text_id: int, window: _PackingWindow) -> tuple[int, ...]:
        """Pack as much of the text's next copy as fits into the window, and return the piece."""
        start = int(self._starts[text_id])
        end = int(self._lengths[text_id])
        length = min(end - start, window.size - window.offset)
        piece = (
            text_id + int(self._n_used[text_id]),
            window.sequence,
            window.offset,
            start,
            length,
        )
        window.offset += length
        window.texts.add(text_id)
        self._starts[text_id] = (start + length) % end
        self._n_used[text_id] += start + length == end
        self._unused[text_id] = self._n_used[text_id] < self._copies[text_id]
        return piece
