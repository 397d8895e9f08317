"""Parallel reader for the elements of large JSON arrays.

A task cannot determine from its own split whether it starts inside a string, or at what nesting
depth. The first pass therefore counts each split's quotes and computes its depth delta for both
cases (starting inside or outside a string). Prefix sums over these summaries give each split's
initial parser state. In the second pass, each split emits the elements that follow its top-level
delimiters, reading past the split boundary to finish the last one.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from itertools import chain, repeat
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from floodpulse.sources.ranged import open_file

SPLIT_BYTES = 16 << 20
_READ_AHEAD_BYTES = 1 << 16

_SPLIT_SUMMARY_SCHEMA = (
    "file string, start long, quotes long, climb long, climb_if_in_string long"
)

_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))


def read_array_elements(
    files_df: DataFrame, num_tasks: int, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return each array element's JSON text as ``value``, given rows of ``file`` URI and ``size``.

    Files must be UTF-8. A file containing a single object yields that object. The read fails with
    the file name if an array is truncated or has a missing element, or if a file has other content.
    """
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes))

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["file"]) as stream:
                summary = _summarize_split(stream, split["start"], split_bytes)
            yield pa.RecordBatch.from_pylist([split | summary])

    def extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file := split.pop("file")) as stream:
                try:
                    elements = list(
                        _iter_split_elements(stream, size=split_bytes, **split)
                    )
                    yield pa.record_batch({"value": pa.array(elements, pa.string())})
                except ValueError as error:
                    raise ValueError(
                        f"{file} is no whole JSON array: {error}"
                    ) from error

    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depth_delta = when(col("in_string"), col("climb_if_in_string")).otherwise(
        col("climb")
    )
    return (
        files_df.select("file", explode(offsets).alias("start"))
        .repartition(num_tasks)
        .mapInArrow(summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .withColumn(
            "in_string", zeroifnull(F.sum("quotes").over(preceding_splits)) % 2 == 1
        )
        .withColumn("depth", zeroifnull(F.sum(depth_delta).over(preceding_splits)))
        .select("file", "start", "in_string", "depth")
        .repartition(num_tasks)
        .mapInArrow(extract_elements, "value string")
    )


def _scan_structural_bytes(
    stream: BinaryIO, start: int, size: int
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a byte range and the offsets and bytes of its brackets, commas and unescaped quotes."""
    prefix = b"\\" * _is_escaped(stream, start)
    stream.seek(start)
    data = stream.read(size)
    masked = (
        (prefix + data).replace(rb"\\", b"__").replace(rb"\"", b"__")[len(prefix) :]
    )
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool))
    return data, offsets, np.frombuffer(masked, np.uint8)[offsets]


def _is_escaped(stream: BinaryIO, offset: int) -> bool:
    """Return whether ``offset`` is preceded by an odd number of backslashes."""
    end = offset
    while end:
        start = stream.seek(max(0, end - _READ_AHEAD_BYTES))
        end = start + len(stream.read(end - start).rstrip(b"\\"))
        if end > start:
            break
    return (offset - end) % 2 == 1


def _compute_depth_deltas(
    tokens: np.ndarray, in_string: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the tokens outside strings and each token's change in nesting depth."""
    outside_string = np.cumsum(tokens == ord('"')) % 2 == in_string
    deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(tokens, list(b"]}"))
    return outside_string, deltas * outside_string


def _summarize_split(stream: BinaryIO, start: int, size: int) -> dict[str, int]:
    *_, tokens = _scan_structural_bytes(stream, start, size)
    return {
        "quotes": np.count_nonzero(tokens == ord('"')),
        "climb": int(_compute_depth_deltas(tokens, False)[1].sum()),
        "climb_if_in_string": int(_compute_depth_deltas(tokens, True)[1].sum()),
    }


def _iter_split_elements(
    stream: BinaryIO, start: int, size: int, in_string: bool, depth: int
) -> Iterator[bytes]:
    """Yield each element whose preceding delimiter (``[`` or ``,``) falls within the split."""
    first_byte = _read_first_content_byte(stream)
    if first_byte not in (b"[", b"{", b""):
        raise ValueError(f"it begins with {first_byte!r}")
    if first_byte == b"{":
        if start == stream.seek(0):
            yield stream.read().removeprefix(codecs.BOM_UTF8)
        return

    # Start as if the array had ended, since this split owns no element before its first delimiter.
    end, chunks, delimiter = start + size, [], "]"
    for length in chain([size], repeat(_READ_AHEAD_BYTES)):
        data, offsets, tokens = _scan_structural_bytes(stream, start, length)
        if not data:
            raise ValueError("it is cut off")
        outside_string, deltas = _compute_depth_deltas(tokens, in_string)
        depths = depth + np.cumsum(deltas)
        is_delimiter = (
            outside_string
            & (tokens != ord('"'))
            & (np.maximum(depths, depths - deltas) == 1)
        )
        consumed = 0
        for offset in offsets[is_delimiter].tolist():
            element = b"".join([*chunks, data[consumed:offset]])
            if delimiter in "[," and element.strip():
                yield element
            elif delimiter in "[," and delimiter + chr(data[offset]) != "[]":
                raise ValueError(f"an element is missing before byte {start + offset}")
            if start + offset >= end:
                return
            chunks = []
            consumed = offset + 1
            delimiter = chr(data[offset])
        if delimiter not in "[,":
            return
        chunks.append(data[consumed:])
        in_string ^= bool(np.count_nonzero(tokens == ord('"')) % 2)
        start = start + length
        depth = depth + int(deltas.sum())


def _read_first_content_byte(stream: BinaryIO) -> bytes:
    """Return the first byte that is neither whitespace nor part of a byte-order mark, if any."""
    stream.seek(0)
    while data := stream.read(_READ_AHEAD_BYTES):
        if first_byte := data.removeprefix(codecs.BOM_UTF8).lstrip()[:1]:
            return first_byte
    return b""
