"""Deduplicate passages by hashing lines, paragraphs or sentences.

Each text is split into units, and each unit's normalised words are hashed. Occurrences are grouped
by digest across the corpus; the one with the lowest rank is kept and the rest are removed. A short
unit is not evidence of copying, so it is hashed together with enough adjacent units to reach a
minimum word count. Whole lines of any length can optionally be hashed individually as well.

Duplicate passages often occur inside a longer line. The finest unit therefore also splits on
sentence boundaries, and splits long sentences by content-defined chunking: boundaries are chosen
by word hash, so they are the same in every copy.

Each task processes its texts in rank order and resolves local duplicates itself. Digests are
therefore shuffled once, a hot digest (even one in a third of the corpus) is emitted about once per
task, and a retried task emits the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from floodpulse.errors import InputError
from floodpulse.llm.frames import merge_spans, replace_spans, sanitize_text
from floodpulse.llm.words import (
    Words,
    lengths_to_offsets,
    hash_spans,
    segment_indices,
    split_words,
    iter_text_blocks,
)
from floodpulse.operators.hashing import splitmix64

# Minimum number of line breaks between two words that ends each type of unit.
_BREAKS = {"sentence": 1, "line": 1, "paragraph": 2}
_SENTENCE_ENDS = list(b".!?")
_LONGEST_SENTENCE_PART = 12

_ORDER_COLUMNS = ("rank", "doc_id", "version")

# Maximum number of duplicate digests that a task caches across blocks.
_HOT_DIGESTS = 50_000

_OCCURRENCE_SCHEMA = (
    "rank long, doc_id long, version int, high long, low long, is_repeat boolean, start int,"
    " size int"
)
# A digest is two independent 64-bit hashes, since a single one would collide in a large corpus.
_DIGEST_TYPE = pa.binary(16)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_duplicate_passages(
    documents: DataFrame,
    unit: str = "sentence",
    min_words: int = 25,
    rank: str = "doc_id",
    whole_lines: bool = False,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    A passage is one ``unit`` (``paragraph``, ``line`` or ``sentence``) or a sequence of short ones.
    Words are compared after Unicode NFKD normalisation and lowercasing, ignoring the whitespace
    between them. With the defaults, a duplicate passage of over 50 words is always detected, though
    a few words remain where it starts or ends mid-sentence. With ``whole_lines``, duplicate lines
    of any length are also removed.

    Occurrences are ordered by the integer column ``rank``, then by id, then by offset. Duplicate
    rows count as one document. Different texts with the same id count as separate documents,
    ordered deterministically by hash.

    For each row, returns ``doc_id``, the remaining ``text``, the ``removed`` spans (``start`` and
    exclusive ``end`` in code points of the original text) and their total length ``removed_chars``.
    Spans include trailing whitespace. Null texts stay null, and rows with a null id or rank are
    left unchanged. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    if unit not in _BREAKS or min_words < 1:
        raise InputError(
            f"unit must be one of {', '.join(_BREAKS)}, and min_words at least 1"
        )
    # The version hash distinguishes rows that share a doc_id.
    versioned_docs = documents.select(
        col("doc_id").cast("long"),
        F.hash(rank, "text").alias("version"),
        col(rank).cast("long").alias("rank"),
        "text",
    )

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_digests = pa.array([], _DIGEST_TYPE)
        for block in _drop_consecutive_duplicates(iter_text_blocks(batches)):
            occurrences, duplicate_digests = _find_occurrences(
                block, unit, min_words, whole_lines, hot_digests
            )
            hot_digests = pa.concat_arrays([hot_digests, duplicate_digests])[
                -_HOT_DIGESTS:
            ]
            yield occurrences

    is_later_occurrence = (
        F.rank().over(Window.partitionBy("high", "low").orderBy(*_ORDER_COLUMNS)) > 1
    )
    duplicate_spans = (
        versioned_docs.dropna(subset=["doc_id", "rank"])
        .withColumn("text", sanitize_text())
        .sortWithinPartitions(*_ORDER_COLUMNS)
        .mapInArrow(hash_passages, _OCCURRENCE_SCHEMA)
        .withColumn("is_repeat", col("is_repeat") | is_later_occurrence)
        .where("is_repeat")
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("start", "size")).alias("spans"))
    )

    @arrow_udf(f"struct<text: string, removed: {_SPANS_TYPE}>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), spans.values)
                for text, spans in zip(texts, span_lists)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    # Only send texts with spans to remove to the Python worker.
    removal_result = remove_spans_udf(
        when(col("spans").isNotNull(), sanitize_text()), "spans"
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        versioned_docs.join(duplicate_spans, ["doc_id", "version"], "left")
        .withColumn("cut", removal_result)
        .select("doc_id", coalesce("cut.text", "text").alias("text"), "cut.removed")
        .withColumn("removed_chars", removed_chars)
    )


def _remove_spans(
    text: str | None, spans: pa.StructArray | None
) -> tuple[str | None, list]:
    if spans is None:
        return None, []
    starts, sizes = (field.to_numpy() for field in spans.flatten())
    merged_spans = merge_spans(zip(starts.tolist(), (starts + sizes).tolist()))
    return replace_spans(text, merged_spans, ""), merged_spans


def _drop_consecutive_duplicates(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted rows by dropping those with the same sort key as the previous row."""
    last_key = None
    for block in blocks:
        keys = list(zip(*block.select(_ORDER_COLUMNS).to_pydict().values()))
        yield block.filter(
            [key != prev_key for prev_key, key in zip([last_key, *keys], keys)]
        )
        last_key = keys[-1]


def _find_occurrences(
    block: pa.RecordBatch,
    unit: str,
    min_words: int,
    whole_lines: bool,
    hot_digests: pa.Array,
) -> tuple[pa.RecordBatch, pa.Array]:
    """Return a block's hashed passages with duplicates flagged, and the duplicates' digests."""
    words = split_words(block["text"])
    normalised_vocab = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    vocab_digests = b"".join(
        map(
            xxhash.xxh3_128_digest, normalised_vocab.cast(pa.large_binary()).to_pylist()
        )
    )
    word_hashes = [
        half[words.codes]
        for half in np.frombuffer(vocab_digests, np.uint64).reshape(-1, 2).T
    ]
    word_to_row = segment_indices(words.bounds)
    word_starts, word_ends = _find_passages(
        words, word_to_row, word_hashes[0], unit, min_words, whole_lines
    )
    digest_halves = np.column_stack(
        [hash_spans(half, word_starts, word_ends) for half in word_hashes]
    )
    row_indices = word_to_row[word_starts]
    digests = pa.Array.from_buffers(
        _DIGEST_TYPE, len(digest_halves), [None, pa.py_buffer(digest_halves.tobytes())]
    )

    # Codes are assigned in order of appearance, so each first occurrence raises the running maximum.
    digest_codes = digests.dictionary_encode().indices.to_numpy()
    is_repeat = np.diff(np.maximum.accumulate(digest_codes), prepend=-1) == 0
    # Trim duplicates that overlap their first occurrence so that it stays intact.
    word_starts = np.where(
        is_repeat,
        np.maximum(word_starts, word_ends[~is_repeat][digest_codes]),
        word_starts,
    )
    is_repeat |= pc.is_in(digests, hot_digests).to_numpy(zero_copy_only=False)

    # Known duplicates need no comparison, so give each a synthetic key to avoid shuffle skew.
    synthetic_keys = splitmix64(
        splitmix64(block["doc_id"].to_numpy())[row_indices]
        + word_starts.astype(np.uint64)
    )
    high, low = digest_halves.view(np.int64).T
    start, size = _offsets(words, row_indices, word_starts, word_ends)
    occurrences = (
        block.select(_ORDER_COLUMNS)
        .take(row_indices)
        .append_column(
            "high", pa.array(np.where(is_repeat, synthetic_keys.view(np.int64), high))
        )
        .append_column("low", pa.array(np.where(is_repeat, 0, low)))
        .append_column("is_repeat", pa.array(is_repeat))
        .append_column("start", pa.array(start, pa.int32()))
        .append_column("size", pa.array(size, pa.int32()))
    )
    return occurrences, pc.unique(digests.filter(is_repeat))


def _offsets(
    words: Words,
    row_indices: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word range's start and size in code points, including trailing whitespace."""
    # UTF-8 continuation bytes do not count as code points.
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    next_word_offsets = np.append(words.starts, len(words.data))[word_ends]
    start = to_code_points(words.starts[word_starts])
    end = to_code_points(
        np.minimum(next_word_offsets, words.byte_bounds[row_indices + 1])
    )
    return start - to_code_points(words.byte_bounds)[row_indices], end - start


def _find_passages(
    words: Words,
    word_to_row: np.ndarray,
    word_hashes: np.ndarray,
    unit: str,
    min_words: int,
    whole_lines: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of the passages to hash, in sorted order.

    Each passage is the shortest sequence of units with at least ``min_words`` words. One starts at
    each unit, and one ends at each sentence, line or paragraph boundary.
    """
    is_boundary = _mark_unit_boundaries(words, unit)
    boundaries = np.flatnonzero(
        _split_long_units(is_boundary, word_hashes)
        if unit == "sentence"
        else is_boundary
    )
    unit_starts = boundaries[boundaries + min_words <= len(word_hashes)]
    unit_ends = np.flatnonzero(is_boundary[min_words:]) + min_words
    word_starts = np.append(
        unit_starts,
        boundaries[np.searchsorted(boundaries, unit_ends - min_words, "right") - 1],
    )
    word_ends = np.append(
        boundaries[np.searchsorted(boundaries, unit_starts + min_words)], unit_ends
    )
    if whole_lines:
        line_boundaries = np.flatnonzero(_mark_unit_boundaries(words, "line"))
        word_starts = np.append(word_starts, line_boundaries[:-1])
        word_ends = np.append(word_ends, line_boundaries[1:])
    in_same_row = word_to_row[word_starts] == word_to_row[word_ends - 1]
    packed_ranges = np.sort(word_starts[in_same_row] << 32 | word_ends[in_same_row])
    packed_ranges = packed_ranges[np.diff(packed_ranges, prepend=-1) > 0]
    return packed_ranges >> 32, packed_ranges & 0xFFFFFFFF


def _mark_unit_boundaries(words: Words, unit: str) -> np.ndarray:
    """Return a mask marking the first word of each unit and the position after the last word."""
    words_before_breaks = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    is_boundary = (
        np.bincount(words_before_breaks, minlength=len(words.codes) + 1)
        >= _BREAKS[unit]
    )
    is_boundary[words.bounds] = True
    if unit == "sentence":
        is_boundary[1:] |= np.isin(words.data[words.ends - 1], _SENTENCE_ENDS)
    return is_boundary


def _split_long_units(is_boundary: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Add a boundary before the word with the smallest hash in each sliding window that has none."""
    window_size = _LONGEST_SENTENCE_PART
    if len(word_hashes) < window_size:
        return is_boundary
    cumulative_counts = lengths_to_offsets(is_boundary[:-1])
    unsplit_starts = np.flatnonzero(
        cumulative_counts[window_size:] == cumulative_counts[:-window_size]
    )
    windows = np.lib.stride_tricks.sliding_window_view(word_hashes, window_size)[
        unsplit_starts
    ]
    is_boundary = is_boundary.copy()
    is_boundary[unsplit_starts + windows.argmin(axis=1)] = True
    return is_boundary
