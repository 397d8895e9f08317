"""The diagnosis and procedure dictionaries, parsed from numbered fixed-width lines."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, rpad, struct, upper

from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import drop_null_rows, segment, union_extracts
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.lines import parse_fixed_width
from floodpulse.storage import materialize


@dataclass(frozen=True)
class CodeFileLayout:
    """Fixed-width layout of a code file: a code, a description and ignored trailing fields.

    Attributes:
        keep: Which line to keep when a code is duplicated.
    """

    name: str
    code_width: int
    description_width: int
    ignore_case: bool
    keep: Literal["first", "last"]


# The two code files of the national procedure table release.
DIAGNOSIS_FILE = CodeFileLayout("tb_cid.txt", 4, 100, ignore_case=True, keep="first")
PROCEDURE_FILE = CodeFileLayout(
    "tb_procedimento.txt", 10, 250, ignore_case=False, keep="last"
)
CODE_FILES = (DIAGNOSIS_FILE, PROCEDURE_FILE)


def parse_code_entries(
    lines: DataFrame, layout: CodeFileLayout, *passthrough_columns: str
) -> DataFrame:
    """Parse lines into ``code`` and ``description`` (null if blank), dropping any with no code."""
    widths = {"code": layout.code_width, "description": layout.description_width}
    entries_df = parse_fixed_width(
        lines.select(*passthrough_columns, "line_no", "raw_line"), widths
    )
    valid_df = drop_null_rows(entries_df, ["code"])
    return (
        valid_df.withColumn("code", upper("code")) if layout.ignore_case else valid_df
    )


def _dictionary(
    lines: DataFrame, layout: CodeFileLayout, *group_columns: str
) -> DataFrame:
    entries_df = parse_code_entries(lines, layout, *group_columns)
    return dedupe_by_key(
        entries_df, [*group_columns, "code"], ["line_no"], layout.keep
    ).drop("line_no")


def diagnosis_dictionary(lines: DataFrame) -> DataFrame:
    """Return one description per diagnosis code, keeping the first occurrence."""
    return _dictionary(lines, DIAGNOSIS_FILE).toDF("diag_princ", "desc_diag")


def procedure_dictionary(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one name per marker procedure, keeping the last occurrence."""
    markers_df = _dictionary(lines, PROCEDURE_FILE).where(
        col("code").isin(*settings.markers)
    )
    return markers_df.toDF("proc_id", "no_procedimento")


def rebuild_code_lines(
    description_history: DataFrame,
    existing_lines: DataFrame | None,
    layout: CodeFileLayout,
) -> DataFrame:
    """Rebuild a code file's lines from current descriptions, falling back to ``existing_lines``."""
    entries_df = segment(
        description_history, target=layout.name, is_current=True
    ).select("code", "description")
    if existing_lines is not None:
        entries_df = entries_df.unionByName(
            _dictionary(existing_lines, layout).join(entries_df, "code", "anti")
        )
    raw_line = concat_ws("", rpad("code", layout.code_width, " "), "description")
    # Each code has exactly one line, so line order does not matter.
    return entries_df.select(
        lit(1).cast("long").alias("line_no"), raw_line.alias("raw_line")
    )


def build_description_history(archive_lines: DataFrame) -> DataFrame:
    """List each code's descriptions across releases and flag the current one."""
    source_columns = ("target", "archive_id", "release_month")
    entries_df = union_extracts(
        [
            _dictionary(
                segment(archive_lines, target=layout.name), layout, *source_columns
            )
            for layout in CODE_FILES
        ]
    )
    descriptions_df = materialize(
        drop_null_rows(entries_df, ["description"])
        .groupBy("target", "code", "description")
        .agg(
            count("*").alias("archives"),
            F.min("release_month").alias("first_release"),
            F.max("release_month").alias("last_release"),
            F.max(struct("release_month", "archive_id")).alias("last_archive"),
        )
    )
    latest_archives_df = descriptions_df.groupBy("target", "code").agg(
        F.max("last_archive").alias("newest_archive")
    )
    return (
        attach(descriptions_df, latest_archives_df, ["target", "code"])
        .withColumn("is_current", col("last_archive") == col("newest_archive"))
        .drop("last_archive", "newest_archive")
    )
