"""Inverted index stored as one row per corpus segment, with the posting lists of all its terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floodpulse import storage
from floodpulse.llm.frames import select_texts_with_id
from floodpulse.llm.lexical_search.evaluation import ScoredList
from floodpulse.llm.words import (
    to_single_row_list,
    lengths_to_offsets,
    dictionary_encode_words,
    segment_indices,
    concat_ranges,
    sum_segments,
    iter_text_chunks,
)

# A term is a sequence of ASCII letters, ASCII digits or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Term ``i`` has ``holders[i]`` postings (its document frequency). ``places`` stores their documents
# as ascending positions in ``doc_ids``, and ``counts`` stores the term frequencies. Both are packed
# as unsigned integers of the smallest width that fits the segment's largest value.
SEGMENT_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths array<long>,"
    " terms array<string>, holders array<long>, places binary, counts binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` that
    occurs ``tf`` times in a document of length ``n`` contributes
    ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))``,
    where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 100 - b_percent + b_percent * n * N // L``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def damping(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return ``k1_tenths * m`` for each length. The intermediate product can exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * documents // terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = 16 << 20
) -> DataFrame:
    """Build a full-text index in one pass and write it to ``path`` or to scratch storage.

    Every term is indexed, and only A to Z are lowercased. Segments are self-contained, so the union
    of two indexes is the index of all their documents. Each segment is written to its own file, so
    a task decodes one at a time regardless of how many it is assigned.

    Rows with a null id, null or empty text, or no terms are skipped. Duplicate rows count as
    separate documents. Other columns are ignored, and empty input gives an empty index.
    """
    path = path or storage.scratch_path(documents.sparkSession, "index")
    segments = build_index_segments(documents, segment_bytes)
    return storage.save_table(segments, path, bulky=True, rows_per_file=1)


def build_index_segments(documents: DataFrame, segment_bytes: int) -> DataFrame:
    """Build one segment per chunk of about ``segment_bytes`` of text, without a shuffle."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, iter_text_chunks(batches, segment_bytes))

    return (
        select_texts_with_id(documents)
        .mapInArrow(index_partition, SEGMENT_SCHEMA)
        .where("n_terms > 0")
    )


def remove_documents(
    segment: pa.StructScalar, ids_to_remove: np.ndarray
) -> pa.RecordBatch:
    """Return the segment as if the documents in ``ids_to_remove`` had never been indexed."""
    doc_ids, doc_lengths, doc_freqs = (
        segment[name].values.to_numpy() for name in ("doc_ids", "lengths", "holders")
    )
    positions, term_freqs = _unpack_postings(segment)
    is_live_doc = ~np.isin(doc_ids, ids_to_remove)
    is_live_posting = is_live_doc[positions]
    doc_freqs = sum_segments(is_live_posting, lengths_to_offsets(doc_freqs))
    return _to_segment_batch(
        doc_ids[is_live_doc],
        doc_lengths[is_live_doc],
        segment["terms"].values.filter(doc_freqs > 0),
        doc_freqs[doc_freqs > 0],
        lengths_to_offsets(is_live_doc)[positions[is_live_posting]],
        term_freqs[is_live_posting],
    )


def _build_segment(chunk: pa.Table) -> pa.RecordBatch:
    words = dictionary_encode_words(chunk, _SEPARATORS)
    occurrences = words.codes.astype(np.int64) << 32 | segment_indices(words.bounds)
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    doc_ids = chunk["doc_id"].to_numpy()
    doc_lengths = np.diff(words.bounds)
    doc_freqs = np.bincount(postings >> 32)
    positions = postings & 0xFFFFFFFF
    return _to_segment_batch(
        doc_ids, doc_lengths, words.vocabulary, doc_freqs, positions, term_freqs
    )


def _to_segment_batch(
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    terms: pa.Array,
    doc_freqs: np.ndarray,
    positions: np.ndarray,
    term_freqs: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "n_documents": [np.count_nonzero(doc_lengths)],
            "n_terms": [doc_lengths.sum()],
            "doc_ids": to_single_row_list(doc_ids),
            "lengths": to_single_row_list(doc_lengths),
            "terms": to_single_row_list(terms.cast(pa.string())),
            "holders": to_single_row_list(doc_freqs),
            "places": [_pack_integers(positions)],
            "counts": [_pack_integers(term_freqs)],
        }
    )


def _pack_integers(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes()


def _unpack_postings(segment: pa.StructScalar) -> list[np.ndarray]:
    n_postings = int(segment["holders"].values.to_numpy().sum())
    buffers = (segment[name].as_buffer() for name in ("places", "counts"))
    return [
        np.frombuffer(buffer, f"<u{buffer.size // n_postings if n_postings else 1}")
        for buffer in buffers
    ]


def build_scored_lists(
    segment: pa.StructScalar,
    query_terms: pa.Array,
    weights: np.ndarray,
    scoring: Bm25,
    documents: int,
    terms: int,
) -> list[ScoredList | None]:
    """Return each query term's scored posting list, or None if absent. Duplicates share a list."""
    term_ids = (
        pc.index_in(query_terms, segment["terms"].values).fill_null(-1).to_numpy()
    )
    matched_ids, first_indices = np.unique(term_ids[term_ids >= 0], return_index=True)
    doc_freqs = segment["holders"].values.to_numpy()
    posting_indices = concat_ranges(
        lengths_to_offsets(doc_freqs)[matched_ids], doc_freqs[matched_ids]
    )
    offsets = lengths_to_offsets(doc_freqs[matched_ids])
    positions, term_freqs = (
        values[posting_indices].astype(np.int64) for values in _unpack_postings(segment)
    )
    length_norms = scoring.damping(
        segment["lengths"].values.to_numpy(), documents, terms
    )
    scores = 10**9 * term_freqs // (1000 * term_freqs + length_norms[positions])
    scores *= np.repeat(weights[term_ids >= 0][first_indices], doc_freqs[matched_ids])
    max_scores = np.maximum.reduceat(scores, offsets[:-1]).tolist()
    postings_by_term = {
        term_id: ScoredList(positions[start:end], scores[start:end], max_score)
        for term_id, (start, end), max_score in zip(
            matched_ids.tolist(), pairwise(offsets.tolist()), max_scores
        )
    }
    return list(map(postings_by_term.get, term_ids.tolist()))
