"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are hashed and randomly projected to a low-dimensional space. A Hilbert
curve maps that space to a sort key that largely preserves locality. Documents are range-sorted by
this key, concatenated and split every ``seq_length`` tokens, so only the last sequence can be
partial. The sort shuffles only ids and lengths; tokens are encoded once and materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from floodpulse.errors import InputError
from floodpulse.llm.frames import sanitize_text
from floodpulse.llm.tokenization import TOKEN_ID_DTYPE, broadcast_text_encoder
from floodpulse.llm.words import (
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    iter_text_blocks,
    utf8_bytes,
)
from floodpulse.operators.hashing import splitmix64
from floodpulse.operators.joins import attach
from floodpulse.operators.ordering import with_running_total
from floodpulse.storage import materialize

_PROJECTION_DIMENSIONS = 6
_BITS_PER_DIMENSION = 10


def pack_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int, seq_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into sequences.

    Returns one row per document segment: ``doc_id``; ``start``, the segment's token offset in the
    document; its ``length``; ``doc_tokens``; the zero-based ``sequence_id``; the ``offset`` in that
    sequence; and the token ``ids`` as little-endian unsigned 32-bit integers. Every token belongs
    to exactly one segment, and every sequence but the last is full.

    Null or empty text produces only the EOS token, and long text spans as many sequences as needed.
    Ties on the sort key are broken by id. Duplicate rows and rows with a null id are all packed.
    Other columns are ignored, and empty input produces no segments.
    """
    if seq_length < 1:
        raise InputError("a sequence must hold at least one token")
    encoded = _encode(documents, tokenizer_file, eos_id)
    # Materialize the row ids with the tokens so that they are stable across later reads.
    materialized = materialize(
        encoded.withColumn("row", monotonically_increasing_id()), bulky=True
    )
    sort_keys = ["curve_key", "doc_id", "checksum", "row"]
    end_offsets = with_running_total(
        materialized.drop("ids"), [], sort_keys, "doc_tokens", "end"
    )
    with_offsets = attach(materialized, end_offsets.select("row", "end"), ["row"])

    doc_end = col("end")
    doc_start = doc_end - col("doc_tokens")
    sequence_ids = expr(
        f"sequence((end - doc_tokens) div {seq_length}, (end - 1) div {seq_length})"
    )
    sequence_start = col("sequence_id") * seq_length
    segment_start = greatest(doc_start, sequence_start)
    segment_length = least(doc_end, sequence_start + seq_length) - segment_start
    byte_start, byte_size = (
        TOKEN_ID_DTYPE.itemsize * tokens
        for tokens in (segment_start - doc_start, segment_length)
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        segment_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring("ids", (byte_start + 1).cast("int"), byte_size.cast("int")).alias(
            "ids"
        ),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, seq_length: int = 2048
) -> DataFrame:
    """Concatenate document segments into one row per training sequence.

    Returns ``sequence_id``, the ordered ``doc_ids`` and ``lengths`` of its segments, and
    ``input_ids``. The ids are padded to ``seq_length`` with ``pad_id``, unless the token count is a
    power of two. A sequence has at most ``seq_length`` segments, which bounds the group size.
    """

    @arrow_udf("array<int>")
    def pad_sequences(encoded: pa.Array) -> pa.Array:
        data, byte_offsets = utf8_bytes(encoded)
        token_counts = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
        offsets = lengths_to_offsets(
            np.where(token_counts & (token_counts - 1), seq_length, token_counts)
        )
        input_ids = np.full(offsets[-1], pad_id, np.int32)
        input_ids[concat_ranges(offsets[:-1], token_counts)] = data.view(TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(offsets, input_ids)

    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            pad_sequences(concatenated_ids).alias("input_ids"),
        )
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid point.

    See Skilling, "Programming the Hilbert curve" (2004). A point is a row of ``bits``-bit integers.
    """
    axes = points.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    # The interleaved bits form the Gray code of the index; decode it while interleaving.
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def project_to_grid(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Project each document, which must have at least one token, onto a low-dimensional grid.

    A document's vector contains the square roots of its relative token frequencies, so it has unit
    norm. The bytes of a token's hash form that token's row of the random projection matrix.
    """
    doc_token_pairs, counts = np.unique(
        segment_indices(offsets) << 32 | token_ids, return_counts=True
    )
    doc_idx = doc_token_pairs >> 32
    projection = (
        splitmix64(doc_token_pairs & 0xFFFFFFFF)
        .astype("<u8")
        .view(np.int8)
        .reshape(-1, 8)
    )
    weights = np.sqrt(counts / np.diff(offsets)[doc_idx]) / 128
    axes = [
        np.bincount(doc_idx, weights * projection[:, axis])
        for axis in range(_PROJECTION_DIMENSIONS)
    ]
    return (
        ((np.tanh(np.stack(axes, axis=1)) + 1) / 2 * ((1 << _BITS_PER_DIMENSION) - 1))
        .round()
        .astype(np.int64)
    )


def _encode(documents: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    get_encoder = broadcast_text_encoder(documents.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            # Release unused Arrow memory, since the worker also keeps the encoder's words in memory.
            pa.default_memory_pool().release_unused()
            token_ids, offsets = get_encoder().encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "curve_key": hilbert_keys(
                        project_to_grid(token_ids, offsets), _BITS_PER_DIMENSION
                    ),
                    "doc_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), block.num_rows, buffers),
                }
            )

    schema = StructType([documents.schema["doc_id"]])
    schema.add("curve_key", "long").add("doc_tokens", "long").add("ids", "binary")
    encoded = documents.select("doc_id", sanitize_text()).mapInArrow(
        encode_partition, schema
    )
    return encoded.withColumn("checksum", crc32("ids"))
