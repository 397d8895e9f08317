"""Fixed-size, array-backed cache of the token ids of previously encoded words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from floodpulse.llm.words import utf8_bytes
from floodpulse.operators.hashing import splitmix64

_MAX_WORD_BYTES = 24
_MAX_IDS_PER_WORD = 12


class WordTokenCache:
    """Direct-mapped cache for words of up to 24 bytes and 12 token ids.

    Words must not contain spaces. Each word hashes to one slot and evicts any existing entry.
    Slots store the full key, so a hash collision can cause a miss but never a false hit.
    """

    def __init__(self, max_token_id: int, slots: int) -> None:
        self._words = np.zeros((slots, _MAX_WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (slots, _MAX_IDS_PER_WORD), np.min_scalar_type(max_token_id)
        )
        self._counts = np.zeros(slots, np.uint8)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the hits' flattened token ids and the token count per hit."""
        keys, slots, key_fits = self._locate(words)
        is_hit = key_fits & (self._words.take(slots, axis=0) == keys).all(axis=1)
        rows = self._ids.take(slots[is_hit], axis=0)
        counts = self._counts[slots[is_hit]]
        return is_hit, rows[_length_mask(counts, _MAX_IDS_PER_WORD)], counts

    def learn(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache ``ids[offsets[i]:offsets[i + 1]]`` for each word ``i`` that fits in a slot."""
        keys, slots, key_fits = self._locate(words)
        cacheable = np.flatnonzero(key_fits & (np.diff(offsets) <= _MAX_IDS_PER_WORD))
        slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._words[slots] = keys[cacheable[first_idx]]
        self._ids[slots] = _to_padded_rows(ids, offsets, _MAX_IDS_PER_WORD)[
            cacheable[first_idx]
        ]
        self._counts[slots] = np.diff(offsets)[cacheable[first_idx]]

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(words)
        # XOR maps the space to zero. Words have no spaces, so zero padding is unambiguous.
        keys = _to_padded_rows(data ^ ord(" "), offsets, _MAX_WORD_BYTES).view(
            np.uint64
        )
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = splitmix64(hashes ^ key_part)
        return (
            keys,
            (hashes % len(self._words)).view(np.int64),
            np.diff(offsets) <= _MAX_WORD_BYTES,
        )


def _to_padded_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Convert each segment of values to a row, truncated or zero-padded to ``width``."""
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        offsets[:-1]
    ]
    return rows * _length_mask(np.diff(offsets), width)


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a ``width``-column mask selecting the first ``lengths[i]`` entries of row ``i``."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0, mode="clip")
