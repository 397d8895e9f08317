"""Tokenizers for use in Spark tasks. Vocabulary files are read on the driver."""

from __future__ import annotations

import base64
import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from floodpulse.errors import MissingInputError
from floodpulse.llm.word_memory import WordTokenCache
from floodpulse.llm.words import lengths_to_offsets, concat_ranges, split_words
from floodpulse.operators.workers import once_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")

# The concatenated token ids of several texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]

# The pre-tokenization pattern that byte-level BPE rank files expect.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A much longer run of one character class would overflow tiktoken's regex engine.
_MAX_RUN_LENGTH = 4096
_LONG_RUN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)

_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 1000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,;:!?)"%*#$&'
_PROBE_TEXT = f"  It's a\tProbe:\n\n12 wörds ,\r\nno\x0bmore\x0c! {_LATIN_LETTERS}{_TRAILING_PUNCTUATION} "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes batches of texts with a ``tokenizers`` definition, adding no special tokens.

    A tokenizer that ignores whitespace and case, and splits letters from punctuation, encodes each
    word independently. In that case words are encoded once and cached, which is several times
    faster. Any other tokenizer receives the full texts unchanged.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordTokenCache(
            max(self._tokenizer.get_vocab().values()), _WORD_CACHE_SIZE
        )
        parts = _split_for_cache(
            pa.array(_PROBE_TEXT.split(), pa.large_string())
        ).to_pylist()
        self._by_word = np.array_equal(
            self._encode_each(parts)[0], self._encode_each([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            ids, counts = self._encode_each(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        words = split_words(texts)
        parts = _split_for_cache(words.vocabulary).dictionary_encode()
        ids, offsets, indices = self._recall(parts.dictionary)
        ids, offsets = _gather(ids, offsets, indices[parts.indices.to_numpy()])
        ids, offsets = _gather(ids, offsets[::2], words.codes)
        return ids, offsets[words.bounds]

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode words via the cache, returning token ids, offsets and each word's slice index."""
        is_cached, *cached = self._memory.recall(words)
        misses = words.filter(~is_cached)
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids, new_counts = _concat_encoded(
            [self._encode_words(batch) for batch in batches]
        )
        self._memory.learn(misses, new_ids, lengths_to_offsets(new_counts))
        ids, counts = _concat_encoded([(new_ids, new_counts), cached])
        indices = (
            np.where(is_cached, len(misses) + is_cached.cumsum(), (~is_cached).cumsum())
            - 1
        )
        return ids, lengths_to_offsets(counts), indices

    def _encode_each(self, texts: list[str]) -> _Encoded:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return _concat_encoded(
            [(np.array(ids, TOKEN_ID_DTYPE), np.array([len(ids)])) for ids in encoded]
        )

    def _encode_words(self, words: list[str]) -> _Encoded:
        """Encode the words as one string for speed, then split the ids by character offset."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.array([start for start, _ in encoded.offsets])
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        if not np.isin(word_starts[:-1], token_starts).all():
            return self._encode_each(words)
        return np.array(encoded.ids, TOKEN_ID_DTYPE), np.diff(
            np.searchsorted(token_starts, word_starts)
        )


class ByteCodec:
    """A byte-level BPE codec built from a rank file. Encoding and decoding round-trip exactly."""

    def __init__(self, rank_file: bytes) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self._ranks.values()) + 1
        self._encoding = self._splitting_at(_RANK_FILE_PATTERN)

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a text, all below ``size``."""
        if len(text) <= _MAX_RUN_LENGTH or not _LONG_RUN.search(text):
            return self._encoding.encode_ordinary(text)
        # Pre-tokenize outside tiktoken with the same pattern, so the token ids are identical.
        pieces = regex.findall(_RANK_FILE_PATTERN, text)
        return [
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._splitting_at(r"(?s).+")

    def _splitting_at(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._encoding.decode(ids.tolist())


def broadcast_text_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a ``tokenizers`` file so that each worker builds its encoder once."""
    definition = Path(path).read_text(encoding="utf-8")
    return once_per_worker(spark, lambda: TextEncoder(definition))


def broadcast_byte_codec(spark: SparkSession, path: str) -> Callable[[], ByteCodec]:
    """Broadcast a rank file so that each worker builds its codec once."""
    rank_file = Path(path).read_bytes()
    return once_per_worker(spark, lambda: ByteCodec(rank_file))


def _split_for_cache(words: pa.Array) -> pa.Array:
    """Split each word in two so that case and punctuation variants share cache entries.

    A word of Latin letters is split into its lowercased letters and any trailing punctuation.
    Any other word is left unchanged, with an empty second part.
    """
    is_simple = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    letters = pc.if_else(
        is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), words
    )
    punctuation = pc.if_else(is_simple, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
    interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    return pa.concat_arrays([letters, punctuation]).take(interleaved_indices)


def _gather(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate the token id slices at ``indices`` and return them with their new offsets."""
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _concat_encoded(encoded: list[_Encoded]) -> _Encoded:
    empty = np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(empty, *encoded)))
