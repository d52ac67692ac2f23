"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text, and a Viterbi pass stores only the
best score and its piece count at each position, so no lattice or backtracking is needed. Texts are
first split into segments at boundaries that no piece can span, and the count for each distinct
segment is cached per task.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from placeledger.llm.ragged import Ragged
from placeledger.llm.texts import MethodCache, code_points, map_texts

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0
_PAIR_SLOTS = 1 << 20
_CHUNK_BYTES = 1 << 20


class UnigramCounter:
    """A token counter that follows the unigram model of the `tokenizers` library.

    The segmentation with the highest total score is selected. Ties are broken by the longest last
    piece, then the longest piece before it, and so on. A character with no single-character piece
    may be treated as unknown. With `byte_fallback` it then counts as one token per UTF-8 byte;
    otherwise consecutive unknowns count as one token. Scores are summed in double precision.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        *,
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        if not scores or "" in scores:
            raise ValueError("the vocabulary needs pieces, and none may be empty")
        self._normalize = normalize
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {
            piece: score for piece, score in scores.items() if len(piece) == 1
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        pairs = {
            (ord(left), ord(right))
            for piece in scores
            for left, right in pairwise(piece)
        }
        self._inside_piece = np.zeros(_PAIR_SLOTS, bool)
        self._inside_piece[
            _pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)
        ] = True
        self._stretches = MethodCache(self._count_stretch)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load pieces, scores and normalisation from a SentencePiece model, reading it only once.

        Unigram segmentation is always used. For other model types, the counts match a unigram
        tokenizer with the same vocabulary rather than the model's own algorithm.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in reserved_checks))
        return cls(
            {model.id_to_piece(i): model.get_score(i) for i in normal_ids},
            byte_fallback=any(map(model.is_byte, ids)),
            normalize=lambda text: model.normalize(text),
        )

    def token_count(self, text: Column | str = "text") -> Column:
        """Count the tokens in the full text, excluding special tokens; 0 if null or empty.

        Rows are counted independently, so duplicate rows, extra columns and empty tables need no
        special handling.
        """
        return map_texts(self.count_all, "bigint", text, chunk_bytes=_CHUNK_BYTES)

    def count_all(self, texts: pa.StringArray) -> pa.Int64Array:
        """Compute `token_count` for an Arrow array without nulls."""
        normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        points = code_points(normalized)
        splits = self._safe_cuts(points)
        buffers = [
            None,
            pa.py_buffer(splits * points.values.itemsize),
            pa.py_buffer(points.values),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._stretches.__getitem__, distinct_segments), np.int64
        )
        segments = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(splits, points.offsets)
        )
        return pa.array(segments.sums(counts[segments.values]))

    def _safe_cuts(self, points: Ragged) -> np.ndarray:
        """Return split offsets: text boundaries and positions no piece or unknown run can span."""
        values = points.values
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece.take(
            _pair_slots(values[:-1], values[1:])
        )
        if not self._byte_fallback:
            is_known = np.isin(values, list(map(ord, self._characters)))
            is_boundary[1:-1] &= is_known[:-1] | is_known[1:]
        is_boundary[points.offsets] = True
        return np.flatnonzero(is_boundary)

    def _count_stretch(self, segment_bytes: bytes) -> int:
        """Count one segment's tokens with a Viterbi pass. Matches are ordered by end position."""
        text = segment_bytes.decode("utf-32-le")
        matches = self._automaton.iter(text) if len(self._automaton) else iter(())
        no_match = (-1, None)
        match_end, piece = next(matches, no_match)
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for position, char_score in enumerate(map(self._characters.get, text)):
            best_score = scores[-1] + (
                self._unknown_score if char_score is None else char_score
            )
            best_length = 1
            while match_end == position:
                length, score = piece
                score += scores[-length]
                if score > best_score or (score == best_score and length > best_length):
                    best_score, best_length = score, length
                match_end, piece = next(matches, no_match)
            if char_score is not None or best_length > 1:
                n_added, prev_is_unknown = 1, False
            elif self._byte_fallback:
                n_added = len(text[position].encode())
            else:
                n_added = int(not prev_is_unknown)
                prev_is_unknown = True
            counts.append(counts[-best_length] + n_added)
            scores.append(best_score)
        return counts[-1]


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair of code points to a table slot. Collisions only produce longer segments."""
    return (left * np.uint32(1031) + right) & np.uint32(_PAIR_SLOTS - 1)
