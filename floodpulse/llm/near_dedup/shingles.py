"""Similarity settings and shingle set construction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodpulse.errors import InputError
from floodpulse.llm.words import (
    lengths_to_offsets,
    hash_spans,
    hash_strings,
    concat_ranges,
    split_words,
    sum_segments,
    iter_text_blocks,
)
from floodpulse.operators.hashing import splitmix64


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose word shingles have at least ``percent`` Jaccard similarity.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold collides in no LSH
    table. Each table key consists of two half keys of ``hashes_per_half`` minhashes each.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes_per_half) < 1:
            raise InputError("shingle_words and hashes_per_half must be at least 1")
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise InputError("percent must be in (0, 100] and miss_rate in (0, 1)")

    @property
    def collection_size(self) -> int:
        """Number of half keys needed in each of the two collections. A pair must match in both."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array plus offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a single
    shingle, or none if it has no words.
    """
    words = split_words(texts)
    hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    shingles = splitmix64(hash_spans(hashes, starts, ends))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(sum_segments(is_first, offsets))


def rows_with_sets(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each row without its ``text`` column, paired with its shingle set."""
    for block in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(block["text"], shingle_words)
        yield from zip(
            block.drop_columns("text").to_pylist(), np.split(shingles, offsets[1:-1])
        )
