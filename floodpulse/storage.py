"""Utilities for Hadoop-compatible file systems and scratch tables in the shared directory."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from floodpulse.errors import InputError
from floodpulse.operators.shaping import quoted

_SCRATCH_NAME = f"floodpulse-{uuid.uuid4().hex}"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LARGE_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

# The scratch paths allocated in the innermost scope, and the path of each materialized table.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so readers treat it as a literal path."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def hash_file_metadata(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of every file in ``paths``, recursively."""
    if not paths:
        return None
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return ``None`` if it is missing or only partially written."""
    try:
        return json.loads(read_text_file(spark, path) or "")
    except json.JSONDecodeError:
        return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_table(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    bulky: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite a Parquet table.

    With ``keep_other_partitions``, only the partitions present in ``table`` are overwritten.
    Set ``bulky`` for large data such as long text, to use stronger compression and row groups that
    fit small tasks. Writers and readers buffer by row count regardless of row size, so
    megabyte-sized rows also need ``rows_per_file``.
    """
    (
        table.write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**(_LARGE_TABLE_OPTIONS if bulky else {}))
        .options(**({"maxRecordsPerFile": rows_per_file} if rows_per_file else {}))
        .partitionBy(*partition_by)
        .parquet(path)
    )


def save_table(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    bulky: bool = False,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a table with :func:`write_table` and read it back with the same columns."""
    write_table(table, path, partition_by, keep_other_partitions, bulky, rows_per_file)
    saved_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return saved_df.select(*map(quoted, table.columns)) if partition_by else saved_df


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach: the one in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floodpulse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, which is deleted on exit."""
    scratch_dir = f"{shared_folder(spark).rstrip('/')}/{_SCRATCH_NAME}"
    fs, hadoop_path = _locate(spark, scratch_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    path = f"{scratch_dir}/{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_paths.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _delete_scratch(spark, path)


def _delete_scratch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def materialize(table: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize a table in the shared directory and return a scan of it.

    Unlike a cache, the copy survives executor loss, truncates the lineage of iterative jobs and
    gives the planner actual size statistics.
    """
    path = scratch_path(table.sparkSession, "table")
    materialized_df = save_table(table, path, bulky=bulky)
    _table_paths[materialized_df] = path
    return materialized_df


def with_shuffle_reuse(table: DataFrame) -> DataFrame:
    """Reuse shuffle output across actions on a table, so each reruns only the final stage.

    Unlike :func:`materialize`, this writes no copy and preserves partition and row order.
    """
    spark, jdf = table.sparkSession, table._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_iteration(
    table: DataFrame, step: Callable[[DataFrame], DataFrame], bulky: bool = False
) -> DataFrame:
    """Materialize ``step(table)``, then delete the previous iteration's materialized table.

    Scratch tables created by ``step`` are also deleted, so long loops do not accumulate files.
    """
    spark = table.sparkSession
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        materialized_df = save_table(step(table), path, bulky=bulky)
    _table_paths[materialized_df] = path
    _delete_scratch(spark, _table_paths.pop(table))
    return materialized_df
