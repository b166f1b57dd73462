"""Text encoding for tokenizers that discard whitespace, such as BPE with end-of-word markers.

These tokenizers process each word independently, so each distinct word is encoded once and cached.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quintrel.llm.documents import iter_slices, sanitise_text

_BYTES_PER_BATCH = 8 * 2**20
_WORDS_PER_BATCH = 4096
_MAX_CACHE_BYTES = 32 * 2**20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))


class WordTokenizer:
    """A tokenizer loaded on the driver from a `tokenizers` JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        combined, first, second = tokenizer.encode_batch(
            [" one \n two", "one", "two"], add_special_tokens=False
        )
        if combined.ids != first.ids + second.ids:
            raise ValueError(
                f"{path} encodes white space, so its words cannot be encoded separately"
            )
        self.size = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        # Workers reuse a broadcast value across tasks, so the word cache stored in it is reused too.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, text: Column, end_id: int) -> Column:
        """Return all token ids followed by `end_id`, as the bytes of an `id_type` array. Null text is treated as empty."""
        state, id_type = self._state, self.id_type
        end_bytes = np.array([end_id], id_type).tobytes()

        def encode_slice(texts: pa.Array) -> pa.Array:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            encoded = (
                state.value["memory"]
                .ids(dict_array.dictionary)
                .take(dict_array.indices)
            )
            end_offsets = encoded.offsets.take(words.offsets[1:-1]).to_numpy()
            return pa.array(
                [
                    ids.tobytes() + end_bytes
                    for ids in np.split(encoded.values.to_numpy(), end_offsets)
                ]
            )

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if "memory" not in state.value:
                state.value["memory"] = _WordCache(state.value["definition"], id_type)
            for batch in batches:
                for texts in iter_slices(batch, _BYTES_PER_BATCH):
                    ids = encode_slice(texts)
                    # Arrow retains freed memory (many times the input size), which a worker would carry into later jobs.
                    pa.default_memory_pool().release_unused()
                    yield ids

        return encode(sanitise_text(text))


class _WordEncoder:
    """Encodes single words. Simple words skip normalisation and pre-tokenization, which cost more than the BPE merges.

    A simple word is a run of Latin letters with at most one trailing punctuation mark. The tokenizer is probed to find
    which letters it keeps together, how it normalises them, and which punctuation marks it always splits off.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._merge = tokenizer.model.tokenize

        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            ]

        char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
        letters = [
            char
            for char in char_map
            if pre_tokenize(f"a{char}a")
            == [char_map["a"] + char_map[char] + char_map["a"]]
        ]
        punctuation = [
            mark
            for mark in ".,;:!?"
            if pre_tokenize(f"a{mark}") == pre_tokenize("a") + pre_tokenize(mark)
        ]
        self._spelling, self._mark_ids = str.maketrans(char_map), {
            mark: self._in_full(mark) for mark in ["", *punctuation]
        }
        self._as_plain = re.compile(
            f"([{''.join(letters)}]+)({'|'.join(map(re.escape, self._mark_ids))})"
        ).fullmatch

    def __call__(self, word: str) -> list[int]:
        if match := self._as_plain(word):
            return [
                token.id for token in self._merge(match[1].translate(self._spelling))
            ] + self._mark_ids[match[2]]
        return self._in_full(word)

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordCache:
    """Caches token ids per word up to a fixed byte limit. There is no eviction, as frequent words tend to appear early."""

    def __init__(self, definition: str, id_type: np.dtype):
        self.encode = _WordEncoder(definition)
        self.words = pa.array([], pa.string())
        self.encoded = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding any cache misses. `words` must be distinct."""
        positions = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_PER_BATCH].to_numpy(False)
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        encoded_batches = [
            pa.array(map(self.encode, batch), self.encoded.type) for batch in batches
        ]
        encoded = pa.concat_arrays([self.encoded, *encoded_batches])
        if self.words.nbytes + self.encoded.nbytes < _MAX_CACHE_BYTES:
            self.words, self.encoded = (
                pa.concat_arrays([self.words, misses.cast(pa.string())]),
                encoded,
            )
        return encoded.take(cache_indices)
