"""Estimate a token's likelihood as an ordinary identifier, such as a variable name, path or slug.

An identifier is a sequence of segments of five types: lowercase word, capitalized word, uppercase
word, number and separator. Words are modelled as a mixture of a letter bigram model fitted on the
corpus and a uniform letter distribution that covers abbreviations and foreign words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodpulse.llm.frames import sanitize_text
from floodpulse.llm.words import iter_text_blocks, utf8_bytes

_SEGMENT_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+|.")
_NUM_SEGMENT_TYPES = 5
_SPECIAL_CHARS = "+/-_"
_FOREIGN_SHARE = 0.25
# Per-character stop probabilities for foreign words and numbers, respectively.
_WORD_ENDS, _NUMBER_ENDS = 0.2, 0.5

# Map A to Z, in either case, to codes 1 to 26. Any other byte maps to 0, a word boundary.
_LETTER_CODES = np.array(
    [byte % 32 * bytes([byte]).isalpha() for byte in range(256)], np.uint8
)
_ALPHABET_SIZE = 27
_CHUNK_BYTES = 1 << 20


class SpellingModel:
    """A model of identifiers. ``bigram_counts[a, b]`` is how often code ``b`` follows ``a``."""

    def __init__(self, bigram_counts: np.ndarray | int = 0) -> None:
        counts = np.ones((_ALPHABET_SIZE, _ALPHABET_SIZE)) + bigram_counts
        # Consecutive boundaries do not form a word.
        counts[0, 0] = 1
        self._steps = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()

    def log_chance(self, token: str) -> float:
        """Return the natural log probability that an identifier starts with this ASCII token."""
        return sum(
            self._piece(seg) - math.log(_NUM_SEGMENT_TYPES)
            for seg in _SEGMENT_PATTERN.findall(token)
        )

    def _piece(self, segment: str) -> float:
        if segment.isdigit():
            return _uniform_run_log_prob(len(segment), 10, _NUMBER_ENDS)
        if not segment.isalpha():
            return -math.log(len(_SPECIAL_CHARS))
        codes = [0, *(ord(letter) % 32 for letter in segment), 0]
        bigram_log_prob = sum(self._steps[prev][curr] for prev, curr in pairwise(codes))
        return np.logaddexp(
            math.log(1 - _FOREIGN_SHARE) + bigram_log_prob,
            math.log(_FOREIGN_SHARE)
            + _uniform_run_log_prob(len(segment), _ALPHABET_SIZE - 1, _WORD_ENDS),
        )


def count_letter_bigrams(documents: DataFrame) -> np.ndarray:
    """Count letter bigrams over the full text of all documents. Each task emits 27 x 27 counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET_SIZE**2, np.int64)
        for block in iter_text_blocks(batches):
            data, offsets = utf8_bytes(block["text"])
            codes = np.insert(_LETTER_CODES[data], offsets, 0)
            for start in range(0, len(codes), _CHUNK_BYTES):
                chunk = codes[start : start + _CHUNK_BYTES + 1].astype(np.uint16)
                counts += np.bincount(
                    chunk[:-1] * _ALPHABET_SIZE + chunk[1:], minlength=len(counts)
                )
        yield pa.record_batch({"pair": np.arange(len(counts)), "count": counts})

    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_partition, "pair long, count long"
    )
    totals = np.zeros((_ALPHABET_SIZE, _ALPHABET_SIZE), np.int64)
    for bigram, total in partial_counts.groupBy("pair").sum("count").collect():
        totals.flat[bigram] = total
    return totals


def _uniform_run_log_prob(length: int, n_symbols: int, p_stop: float) -> float:
    return (
        math.log(p_stop)
        + (length - 1) * math.log(1 - p_stop)
        - length * math.log(n_symbols)
    )
