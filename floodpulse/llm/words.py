"""Vectorized array views of text blocks, so that tasks avoid per-word Python loops.

Unless other separators are specified, words are delimited by ASCII whitespace (the space and
control characters 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BLOCK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks exceeding ``size`` bytes by at most one text."""
    for batch in batches:
        if batch.num_rows:
            block_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
            split_points = np.flatnonzero(np.diff(block_ids)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Rechunk batches on row boundaries into tables of about ``size`` bytes."""
    blocks, buffered_bytes = [], 0
    for block in iter_text_blocks(batches, size=min(size, _BLOCK_BYTES)):
        blocks.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(blocks)
            blocks, buffered_bytes = [], 0
    if blocks:
        yield pa.Table.from_batches(blocks)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index. Segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over rows as Arrow scalars to avoid converting large rows to Python objects."""
    return chain.from_iterable(batch.to_struct_array() for batch in batches)


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit rolling hash of each ``hashes[start:end]`` in O(1)."""
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, inverse))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block of texts, in order and with their byte offsets.

    Text ``i`` spans the words ``bounds[i]:bounds[i + 1]`` and the bytes
    ``byte_bounds[i]:byte_bounds[i + 1]`` of ``data``. Word ``j`` is ``vocabulary[codes[j]]``,
    located at ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    data, byte_offsets = utf8_bytes(texts)
    return _words_from_mask(data, byte_offsets, (data != 32) & (data - np.uint8(9) > 4))


@dataclass(frozen=True)
class EncodedWords:
    """Encoded words without byte offsets. Segment ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def dictionary_encode_words(
    chunk: pa.Table, separators: bytes, breaks: bytes = b""
) -> EncodedWords:
    """Lowercase ASCII letters, split texts on ASCII separators and dictionary-encode the words.

    Each text is one segment, split further by ``breaks``, which end both a word and a segment. The
    table must be non-empty. It is processed in small blocks, retaining only their encoded words.
    """
    vocabularies, codes, lengths = [], [], []
    for block in iter_text_blocks(chunk.to_batches()):
        data, byte_offsets = utf8_bytes(pc.ascii_lower(block["text"]))
        words = _words_from_mask(
            data, byte_offsets, ~_is_any_of(data, separators + breaks)
        )
        offsets = words.bounds
        if breaks:
            break_offsets = np.searchsorted(
                words.starts, np.flatnonzero(_is_any_of(data, breaks))
            )
            offsets = np.sort(np.append(offsets, break_offsets))
        vocabularies.append(words.vocabulary)
        codes.append(words.codes)
        lengths.append(np.diff(offsets))
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
    )
    return EncodedWords(
        merged.dictionary,
        np.concatenate(
            [code_map[block_codes] for code_map, block_codes in zip(code_maps, codes)]
        ),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    lookup_table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _words_from_mask(
    data: np.ndarray, byte_offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    # same_word[i] is true if bytes i - 1 and i belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[:-1] & in_word[1:]
    same_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[in_word]
    )
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        data,
        byte_offsets,
        offsets,
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
