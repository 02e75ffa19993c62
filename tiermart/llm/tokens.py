"""Encode Arrow batches of text as token ids."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiermart.llm.batches import iter_text_slices

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Words are tokenised in batches, joined by a separator character that rarely occurs in text.
_WORDS_PER_CALL = 200
_SEPARATOR = " \x7f "
_LENGTH_CLASSES = 8


class Encoder:
    """A tokenizer loaded from a JSON `definition`, single-threaded as each task has one core."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def by_text(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text as packed bytes."""
        return (self._ids(text.as_py()).tobytes() for text in texts)

    def by_word(self, texts: pa.Array) -> Iterator[bytes]:
        """Like `by_text`, but encode each distinct word once. The tokenizer must drop whitespace."""
        slices = list(map(_dictionary_encode_words, iter_text_slices(texts)))
        unique_words, indices = _deduplicate_words(
            pa.concat_arrays([words.dictionary for _, words in slices])
        )
        pa.default_memory_pool().release_unused()
        batch_starts = range(0, len(unique_words), _WORDS_PER_CALL)
        batches = (unique_words.slice(start, _WORDS_PER_CALL) for start in batch_starts)
        encoded_words = pa.concat_arrays(list(map(self._together, batches)))
        for text_offsets, words in slices:
            _, offsets, data = encoded_words.take(
                indices[words.indices.to_numpy()]
            ).buffers()
            yield from _binary_array_from_offsets(
                np.frombuffer(offsets, np.int64)[text_offsets], data
            ).to_pylist()
            indices = indices[len(words.dictionary) :]

    def _together(self, words: pa.Array) -> pa.Array:
        ids = self._ids(_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""]))
        word_ends = np.flatnonzero(ids == self._divider[0])
        if len(self._divider) > 1 or len(word_ends) != len(words):
            return pa.array(self.by_text(words), pa.large_binary())
        offsets = np.append(0, word_ends - np.arange(len(word_ends))) * ID_TYPE.itemsize
        return _binary_array_from_offsets(
            offsets, pa.py_buffer(np.delete(ids, word_ends))
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on whitespace and return the per-text offsets and the dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.offsets.to_numpy(), word_lists.flatten().dictionary_encode()


def _deduplicate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return distinct words and inverse indices, bucketing by length to keep hash tables small."""
    buckets = pc.binary_length(words).to_numpy() % _LENGTH_CLASSES
    dictionaries = []
    indices = np.empty(len(words), np.int32)
    for mask in (buckets == bucket for bucket in range(_LENGTH_CLASSES)):
        encoded = words.filter(mask).dictionary_encode()
        indices[mask] = encoded.indices.to_numpy() + sum(map(len, dictionaries))
        dictionaries.append(encoded.dictionary)
    return pa.concat_arrays(dictionaries), indices


def _binary_array_from_offsets(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
