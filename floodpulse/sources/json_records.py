"""UTF-8 JSON readers and writers for exchanging prompts and model results with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    parse_json,
    replace,
    struct,
    url_decode,
)

from floodpulse.operators.joins import estimate_size_bytes
from floodpulse.schemas import META, PROMPT_CONFIG, RESULT_RECORD
from floodpulse.sources.json_arrays import SPLIT_BYTES, read_array_elements
from floodpulse.sources.ranged import can_open, choose_task_count

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)\z"

# Gzip is not splittable, so keep each file small enough for a single task.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 50_000}


def write_jsonl(
    table: DataFrame, path: str, keep_nulls: bool = True, gzip: bool = False
) -> None:
    """Overwrite a directory with JSON Lines files. Non-ASCII characters are not escaped."""
    writer = table.write.mode("overwrite").options(**(_GZIP_OPTIONS if gzip else {}))
    writer.json(path, ignoreNullFields=not keep_nulls)


def write_prompt_records(prompts_df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write flat prompt rows as records of ``id``, ``meta``, ``prompt`` and ``config``."""
    meta = struct(*META.names)
    config = struct(*PROMPT_CONFIG.names)
    records_df = prompts_df.select(
        "id", meta.alias("meta"), "prompt", config.alias("config")
    )
    write_jsonl(records_df, path, gzip=gzip)


def write_results(parsed_df: DataFrame, path: str) -> None:
    """Write parsed responses as records of ``id``, ``meta`` and ``response`` or ``response_raw``."""
    records_df = parsed_df.select(
        "id",
        struct(*META.names).alias("meta"),
        parse_json("response_json").alias("response"),
        "response_raw",
    )
    write_jsonl(records_df, path, keep_nulls=False)


def read_results(
    spark: SparkSession,
    path: str,
    array_files: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read result records from JSON Lines files and files containing a single JSON array.

    ``array_files`` is a regex matching the names of the array files. These are read in splits of
    ``split_bytes``, or with one task per file if compressed or inaccessible to Arrow. The read
    fails on a multiline array whose file name does not match.
    """
    jsonl_df = spark.read.schema(RESULT_RECORD).json(path, mode="FAILFAST")
    if array_files is None:
        return jsonl_df
    # Spark pushes file name filters down to the file listing, so only one scan opens each file.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    is_array = file_name.rlike(array_files)
    all_files = jsonl_df.inputFiles()
    total_bytes = estimate_size_bytes(jsonl_df)
    is_splittable = (
        is_array
        & ~file_name.rlike(_COMPRESSED_SUFFIX_PATTERN)
        & all(map(can_open, all_files[:1]))
    )
    num_tasks = choose_task_count(
        spark, len(all_files) + total_bytes // split_bytes, total_bytes
    )

    multiline_df = spark.read.schema(RESULT_RECORD).json(
        path, mode="FAILFAST", multiLine=True
    )
    listing_df = spark.read.load(path, format="binaryFile").where(is_splittable)
    files_df = listing_df.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    record = from_json("value", RESULT_RECORD, {"mode": "FAILFAST"})
    split_df = read_array_elements(files_df, num_tasks, split_bytes).select(
        inline(array(record))
    )
    unsplit_df = jsonl_df.where(~is_array).unionByName(
        multiline_df.where(is_array & ~is_splittable)
    )
    return unsplit_df.select(*RESULT_RECORD.names).unionByName(split_df)
