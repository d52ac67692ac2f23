"""Encode texts as token ids with a `tokenizers` file, caching the ids of each distinct word."""

import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from placeledger.llm.texts import MEMO_ENTRIES, map_texts

# Latin-1 letters, and the punctuation that can follow a Latin-1 word without changing its tokens.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = '!"#$%&()*+,-./:;=?@[]^_{}~'
_PLAIN_WORD = f"^[{_LETTERS}]+$"
_PROBE = (
    f" The  cat's 12 toys,\tand\n\nthe{_MARKS} {_LETTERS}. {' '.join(_LETTERS)} end \n"
)
_CHUNK_BYTES = 1 << 22


class Encoder:
    """Encodes text as `tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    Tokenizers that discard whitespace encode each word independently, so ids are cached per word
    and concatenated. A probe text detects this behaviour; other tokenizers fall back to encoding
    whole texts. `path` is read once on the driver and need not exist on the executors.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.n_ids <= 1 << 16 else np.uint32)
        self._end = self._as_bytes([end_id])
        self._spellings = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self._known = self._encode_new(pa.array([], pa.string()))
        probe_ids = self._encode_words(pa.array(_PROBE.split()))
        self.by_word = b"".join(probe_ids.to_pylist()) == self._encode(_PROBE)

    def token_ids(self, text: Column | str) -> Column:
        """Return the full text's ids as the bytes of a `dtype` array. Null is treated as empty."""
        return map_texts(self.encode_all, "binary", text, chunk_bytes=_CHUNK_BYTES)

    def encode_all(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Compute `token_ids` for an Arrow array without nulls."""
        if not self.by_word:
            return pa.array(
                [self._encode(text) + self._end for text in texts.to_pylist()]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary.cast(pa.string()))
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join_element_wise(
            pc.binary_join(ids_per_text, b""), self._end, b""
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's ids. Trailing punctuation on a Latin-1 word is encoded separately."""
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _MARKS), "")
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _MARKS), words)
        parts = pa.concat_arrays(
            [stems, pc.if_else(is_plain, suffixes, "")]
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up the ids of distinct words in the cache, encoding and caching any misses."""
        if len(self._known) >= MEMO_ENTRIES:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = self._known[: MEMO_ENTRIES // 2]
        matches = pc.index_in(self._known["word"], words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encode_new(words.take(misses))]
        )
        return self._known["ids"].take(indices)

    def _encode_new(self, words: pa.StringArray) -> pa.RecordBatch:
        """Tokenize the words and return a record batch with `word` and `ids` columns."""
        strings = words.to_numpy(zero_copy_only=False)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        # Plain words bypass the normalizer and pre-tokenizer, which cost several times more than
        # the model itself.
        strings[is_plain] = (
            "\0".join(strings[is_plain]).translate(self._spellings).split("\0")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, use_fast_path in zip(strings.tolist(), is_plain.tolist()):
            if use_fast_path:
                ids += [token.id for token in tokenize(word)]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        bufs = np.int32(offsets) * self.dtype.itemsize, self._as_bytes(ids)
        encoded = pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, bufs)]
        )
        return pa.record_batch({"word": words, "ids": encoded})

    def _encode(self, text: str) -> bytes:
        return self._as_bytes(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _as_model_input(self, letter: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _as_bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()
