"""Encode texts as token IDs using a Hugging Face ``tokenizers`` vocabulary file.

Many tokenizers encode each word independently of the whitespace, comma or period that follows it.
For those tokenizers, each worker encodes a word once and caches the result, which is several
times faster and produces the same IDs.
"""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
MAX_CACHED_WORDS = 1_200_000
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped with Spark tasks, and its end-of-document token ID."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text counts, with ``end_id`` appended to each text."""
        encoded = _get_encoder(self.definition).encode(texts)
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), self.end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), lengths + 1


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each sequence as little-endian uint32 bytes."""
    offsets = np.append(0, np.cumsum(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    data = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._ids, texts.to_pylist()), TOKEN_ID_LIST_TYPE, size=len(texts)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """An encoder with a bounded cache of token IDs per word."""

    # Delimits the words in a batch so that the resulting token IDs can be split by word.
    SEPARATOR = "\x01"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._separator_ids = self._ids(self.SEPARATOR)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], TOKEN_ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts.cast(pa.string()))
        )
        words = word_lists.flatten().dictionary_encode()
        word_ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(word_lists.offsets), word_ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        misses = new_words.to_numpy(zero_copy_only=False)
        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, batches)])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        cache_size = (
            len(word_ids) if len(word_ids) <= MAX_CACHED_WORDS else len(word_ids) // 2
        )
        self._words = pa.concat_arrays([self._words, new_words])[:cache_size]
        self._word_ids = word_ids[:cache_size]
        return word_ids.take(indices)

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        ids = np.array(self._ids(f" {self.SEPARATOR} ".join(words)), np.uint32)
        is_separator = ids == self._separator_ids[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words) - 1:
            return pa.array([self._ids(word) for word in words], TOKEN_ID_LIST_TYPE)
        offsets = np.concatenate(
            [[0], ends - np.arange(len(ends)), [len(ids) - len(ends)]]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space before each comma or period that follows a lowercase ASCII letter."""
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    offsets = offsets - offsets[0]
    offsets += np.searchsorted(positions, offsets)
    spaced = np.insert(data, positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    # Spark already runs one task per core, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if _supports_word_encoding(tokenizer)
        else TextEncoder(tokenizer)
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that ASCII whitespace only delimits words and is optional before a comma or period."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = [
        "The",
        "in",
        "side",
        "it",
        "'s",
        "1",
        "2",
        ".",
        ".",
        "é",
        WordEncoder.SEPARATOR,
    ]
    expected_ids = [token_id for word in words for token_id in encode(word)]
    probe_texts = (
        space.join(["", *words, ""]) for space in [*" \t\n\v\f\r", " \r\n\n "]
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        len(encode(WordEncoder.SEPARATOR)) == 1
        and all(encode(text) == expected_ids for text in probe_texts)
        and encode("it's, e.g., etc...") == encode("it's , e .g ., etc ...")
        and not any(re.search(r"[\s,.]", token) for token in added_tokens)
    )
