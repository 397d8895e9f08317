"""Extract text members from ZIP archives on the executors, without writing to local disk.

An archive stored in a table row is extracted by the task that reads the row. For an archive stored
as a file, only the central directory is read up front. Its members are then balanced across tasks
by size, and each task reads only the byte ranges of its own members.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, struct, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from floodpulse.operators.balancing import deal_evenly
from floodpulse.operators.joins import attach
from floodpulse.sources.lines import LATIN_1, split_lines
from floodpulse.sources.ranged import can_open, open_file, choose_task_count
from floodpulse.storage import materialize

FOUND = "found"
MISSING = "missing"
UNREADABLE = "unreadable"

# Exceptions raised for corrupt or encrypted archives and unsupported compression methods.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

_CHUNK_SCHEMA = pa.schema(
    {
        "target": pa.string(),
        "status": pa.string(),
        "member": pa.string(),
        "lines_before": pa.int64(),
        "text": pa.string(),
    }
)
_MEMBER_SCHEMA = pa.schema({"_target": pa.string(), "_member_bytes": pa.int64()})

# Columns that can supply an archive's content: its raw bytes or its file URI.
_BYTES, _FILE = "zip_bytes", "_zip_file"

# Target chunk size. Each chunk is extended to the next line boundary.
CHUNK_BYTES = 1 << 20
# Flush extracted text to the JVM once this many characters are buffered.
_FLUSH_CHARACTERS = 16 << 20


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP files partitioned as ``archive_kind=<kind>/release_month=<date>/<name>.zip``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )
    if all(map(can_open, files.inputFiles()[:1])):
        files = files.withColumn(_FILE, col("_metadata.file_path"))
    return (
        files.withColumn("archive_id", xxhash64("path"))
        .withColumnRenamed("content", "zip_bytes")
        .drop("modificationTime", "length")
    )


def choose_content_column(archives: DataFrame) -> str:
    """Return the name of the file URI column if present, otherwise the raw bytes column."""
    return _FILE if _FILE in archives.columns else _BYTES


def unpack_members(
    archives: DataFrame,
    targets: Sequence[str],
    match_suffix: bool,
    encoding: str = LATIN_1,
    has_header: bool = False,
) -> DataFrame:
    """Extract the target members of each archive as chunks of text.

    Replaces the content with ``target``, ``status``, ``member``, ``lines_before`` and ``text``.

    An exact name match takes precedence. Otherwise the first case-insensitive match is used, or
    with ``match_suffix`` the first member whose name ends with the target, in any directory.
    The status is ``found``, ``missing`` or ``unreadable``; a bad archive does not fail the others.

    Members are streamed as one row per line-aligned chunk rather than loaded whole, and every
    target has exactly one row whose ``lines_before`` is 0. With ``has_header``, the first non-empty
    line is prepended to every chunk, and only the lines after it are counted.
    """
    unpacker = _Unpacker(tuple(targets), match_suffix, encoding, has_header)
    if choose_content_column(archives) == _BYTES:
        return _flat_map_rows(archives, [_BYTES], unpacker.archive_rows, _CHUNK_SCHEMA)

    files = archives.drop(_BYTES).withColumn("_archive", col(_FILE))
    members = materialize(
        _flat_map_rows(files, [_FILE], unpacker.directory_rows, _MEMBER_SCHEMA)
    )
    member_count, total_bytes = (
        members.agg(count("*"), F.sum("_member_bytes")).fillna(0).first()
    )
    balanced = deal_evenly(
        members.withColumn(_FILE, col("_archive")),
        struct("_archive", "_target"),
        col("_member_bytes") + 1,
        choose_task_count(archives.sparkSession, member_count, total_bytes),
    )
    chunks = materialize(
        _flat_map_rows(
            balanced, [_FILE, "_target"], unpacker.member_rows, _CHUNK_SCHEMA
        )
    )
    # Corruption may only be detected at the end of a member, and invalidates the whole archive.
    unreadable_archives = (
        chunks.where(col("status") == UNREADABLE).select("_archive").distinct()
    )
    error_columns = {
        "target": col("_target"),
        "status": lit(UNREADABLE),
        "lines_before": lit(0),
    }
    error_rows = attach(members, unreadable_archives, ["_archive"], "semi").withColumns(
        error_columns
    )
    return (
        attach(chunks, unreadable_archives, ["_archive"], "anti")
        .unionByName(error_rows, allowMissingColumns=True)
        .drop("_archive", *_MEMBER_SCHEMA.names)
    )


@dataclass(frozen=True)
class _Unpacker:
    targets: tuple[str, ...]
    match_suffix: bool
    encoding: str
    has_header: bool

    def archive_rows(self, content: bytes | None) -> Iterator[tuple]:
        """Extract every target from an in-memory archive."""
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            # Read all targets before yielding, as corruption may only be detected at a member's end.
            for target in self.targets:
                deque(self._pieces(archive, target), maxlen=0)
        except _ARCHIVE_ERRORS:
            yield from ((target, UNREADABLE, None, 0, None) for target in self.targets)
            return
        for target in self.targets:
            yield from self._pieces(archive, target)

    def directory_rows(self, uri: str) -> Iterator[tuple]:
        """Yield each target with its compressed size from the central directory, or 0 if absent."""
        try:
            with open_file(uri) as stream:
                archive = zipfile.ZipFile(stream)
                file_size = stream.seek(0, io.SEEK_END)
                members = [self._choose(archive, target) for target in self.targets]
        except _ARCHIVE_ERRORS:
            members = [None] * len(self.targets)
        for target, member in zip(self.targets, members):
            yield target, min(member.compress_size, file_size) if member else 0

    def member_rows(self, uri: str, target: str) -> Iterator[tuple]:
        """Extract one target from a file, yielding a final ``unreadable`` row on failure."""
        try:
            with open_file(uri) as stream:
                yield from self._pieces(zipfile.ZipFile(stream), target)
        except _ARCHIVE_ERRORS:
            yield target, UNREADABLE, None, 0, None

    def _choose(self, archive: zipfile.ZipFile, target: str) -> zipfile.ZipInfo | None:
        members = archive.infolist()
        is_match = str.endswith if self.match_suffix else str.__eq__
        exact = (member for member in members if member.filename == target)
        fallback = (
            member
            for member in members
            if is_match(member.filename.lower(), target.lower())
        )
        return next(exact, None) or next(fallback, None)

    def _pieces(self, archive: zipfile.ZipFile, target: str) -> Iterator[tuple]:
        if not (member := self._choose(archive, target)):
            yield target, MISSING, None, 0, None
            return
        with archive.open(member) as stream:
            non_empty_lines = (line for line in stream if line not in (b"\n", b"\r\n"))
            header, lines_before = (
                next(non_empty_lines, b"") if self.has_header else b""
            ), 0
            while True:
                chunk = stream.read(CHUNK_BYTES) + stream.readline()
                text = (header + chunk).decode(self.encoding)
                yield target, FOUND, member.filename, lines_before, text
                lines_before += chunk.count(b"\n")
                if not stream.peek():
                    return


def _flat_map_rows(
    df: DataFrame,
    input_columns: list[str],
    func: Callable[..., Iterator[tuple]],
    output_schema: pa.Schema,
) -> DataFrame:
    """Flat-map ``func`` over ``input_columns``, replacing them with ``output_schema`` columns."""
    passthrough_schema = df.drop(*input_columns).schema

    def build_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*rows)
        passthrough_arrays = (
            batch.select(passthrough_schema.names).take(list(row_indices)).columns
        )
        output_arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, output_schema)
        ]
        return pa.record_batch(
            passthrough_arrays + output_arrays,
            names=[*passthrough_schema.names, *output_schema.names],
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_chars = [], 0
            for row_index, values in enumerate(
                zip(*batch.select(input_columns).columns)
            ):
                for row in func(*(value.as_py() for value in values)):
                    rows.append((row_index, *row))
                    buffered_chars += sum(
                        len(value) for value in row if isinstance(value, str)
                    )
                    if buffered_chars >= _FLUSH_CHARACTERS:
                        yield build_batch(batch, rows)
                        rows, buffered_chars = [], 0
            if rows:
                yield build_batch(batch, rows)

    return df.mapInArrow(
        map_batches,
        StructType([*passthrough_schema, *from_arrow_schema(output_schema)]),
    )


def explode_member_lines(members: DataFrame) -> DataFrame:
    """Explode extracted members into one row per line, with 1-based ``line_no`` and ``raw_line``."""
    passthrough_columns = [
        name
        for name in members.columns
        if name not in ("status", "lines_before", "text")
    ]
    exploded_lines = posexplode(split_lines("text")).alias("place", "raw_line")
    line_no = (col("lines_before") + col("place") + 1).alias("line_no")
    return members.select(*passthrough_columns, "lines_before", exploded_lines).select(
        *passthrough_columns, line_no, "raw_line"
    )
