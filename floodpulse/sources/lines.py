"""Split and number lines from text files of any size or from string columns."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    input_file_block_start,
    input_file_name,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring,
    when,
)

from floodpulse.functions import ColumnOrName, as_column
from floodpulse.functions.text import clean_code
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, ignoring one trailing newline. Empty text yields an empty array."""
    lines = split(replace(as_column(text), lit("\r\n"), lit("\n")), "\n")
    is_last_empty = as_column(text).endswith("\n") | (as_column(text) == "")
    return F.slice(lines, 1, size(lines) - is_last_empty.cast("int"))


def scan_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read text files by input split, so that no task has to load an entire file.

    Returns ``raw_line`` and its ``position``: a struct of ``file``, ``block`` and ``row`` that
    sorts in file order, with ``row`` consecutive within a block. Block boundaries depend on the
    number of executors, so materialize the scan before reusing its positions.
    """
    if encoding == UTF_8:
        line = make_valid_utf8("value")
    else:
        line = decode(col("value").cast("binary"), encoding)
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return spark.read.text(path, lineSep="\n").select(
        struct(
            input_file_name().alias("file"),
            input_file_block_start().alias("block"),
            monotonically_increasing_id().alias("row"),
        ).alias("position"),
        line_without_cr.alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read text files as ``line_no`` and ``raw_line``, numbering across files in name order."""
    lines_df = materialize(
        scan_lines(spark, path, encoding).select("position.*", "raw_line")
    )
    # This unpartitioned window sees one row per split, no more than the scan already has to list.
    file_order_window = Window.orderBy("file", "block")
    lines_before = F.sum("lines").over(file_order_window) - col("lines")
    offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.min("row").alias("first_row"))
        .select("file", "block", (lines_before + 1 - col("first_row")).alias("shift"))
    )
    return attach(lines_df, offsets_df, ["file", "block"]).select(
        (col("row") + col("shift")).alias("line_no"), "raw_line"
    )


def parse_fixed_width(lines_df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Replace ``raw_line`` with its leading fields, trimmed. Blank and missing fields are null."""
    starts = accumulate(widths.values(), initial=1)
    fields = {
        name: clean_code(rtrim(substring("raw_line", start, width)))
        for (name, width), start in zip(widths.items(), starts)
    }
    return lines_df.withColumns(fields).drop("raw_line")


def read_fixed_width(
    spark: SparkSession, path: str, widths: Mapping[str, int], encoding: str = LATIN_1
) -> DataFrame:
    """Read headerless fixed-width files as ``line_no`` and one string column per field."""
    return parse_fixed_width(read_lines(spark, path, encoding), widths)
