"""Parse and validate delivered files: outpatient CSV batches and ZIP archives of lookup files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from floodpulse.functions.csv_fields import split_fields
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import segment, union_extracts
from floodpulse.plans.dictionaries import CODE_FILES
from floodpulse.plans.dimensions import clean_municipalities
from floodpulse.schemas import PRODUCTION_FIELDS, RAW_TABLES, RawTableSpec
from floodpulse.sources.archives import (
    FOUND,
    MISSING,
    UNREADABLE,
    choose_content_column,
    unpack_members,
)
from floodpulse.sources.delimited import parse_csv_records, split_csv_texts

TERRITORY_FILE = "tb_municip.csv"
_TERRITORY_SEPARATOR = ";"


def _missing_columns(spec: RawTableSpec) -> Column:
    """List required columns missing from the header, reporting alternatives by their first name."""
    required_groups = [(name,) for name in spec.required] + (
        [spec.one_of] if spec.one_of else []
    )
    uppercase_groups = [[name.upper() for name in group] for group in required_groups]
    missing_names = [
        when(~arrays_overlap("header", lit(names)), names[0])
        for names in uppercase_groups
    ]
    return array_compact(array(*missing_names))


def production_records(files: DataFrame) -> DataFrame:
    """Parse the records of all loaded outpatient files that have the required columns."""
    accepted_df = files.where(size(_missing_columns(RAW_TABLES["production"])) == 0)
    return parse_csv_records(accepted_df, ["file_id"], PRODUCTION_FIELDS)


def find_rejected_production_files(files: DataFrame) -> DataFrame:
    """List the loaded outpatient files that lack required columns, with the missing names."""
    missing_columns = _missing_columns(RAW_TABLES["production"]).alias(
        "missing_columns"
    )
    checked_df = files.select("file_id", "file_name", missing_columns)
    return checked_df.where(size("missing_columns") > 0).distinct()


def validate_production_files(files: DataFrame) -> DataFrame:
    """Validate each loaded outpatient file's header and count its total and ragged records."""
    ragged_lines = F.filter(
        "lines", lambda line: size(split_fields(line, ",")) != size("header")
    )
    counts_df = files.groupBy("file_id", "header").agg(
        F.sum(size("lines")).alias("records"),
        F.sum(size(ragged_lines)).alias("ragged_records"),
    )
    missing_columns = _missing_columns(RAW_TABLES["production"])
    expected_columns = [name.upper() for name in PRODUCTION_FIELDS]
    return counts_df.select(
        "file_id",
        (size(missing_columns) == 0).alias("accepted"),
        missing_columns.alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(expected_columns)).alias(
            "extra_columns"
        ),
        "records",
        "ragged_records",
    )


def unpack_code_files(archives: DataFrame) -> DataFrame:
    """Extract the diagnosis and procedure files from each code archive."""
    releases_df = segment(archives, archive_kind="codes")
    target_files = [layout.name for layout in CODE_FILES]
    contents_df = releases_df.select(
        "archive_id", "release_month", choose_content_column(archives)
    )
    return unpack_members(contents_df, target_files, match_suffix=True)


def validate_code_archives(members: DataFrame) -> DataFrame:
    """List archives that are unreadable or lack a code file, marking those with none as failed."""
    status = col("status")
    return (
        members.where(status != FOUND)
        .groupBy("archive_id")
        .agg(
            bool_or(status == UNREADABLE).alias("is_unreadable"),
            sort_array(collect_list(when(status == MISSING, col("target")))).alias(
                "missing_targets"
            ),
            (count("*") == len(CODE_FILES)).alias("has_failed"),
        )
    )


def unpack_territory_files(archives: DataFrame) -> DataFrame:
    """Extract each territory archive's root-level municipality file as a header and lines."""
    releases_df = segment(archives, archive_kind="territory")
    contents_df = releases_df.select("archive_id", choose_content_column(archives))
    members_df = unpack_members(
        contents_df, [TERRITORY_FILE], match_suffix=False, has_header=True
    )
    return split_csv_texts(members_df, "text", _TERRITORY_SEPARATOR)


def validate_territory_archives(files: DataFrame) -> DataFrame:
    """List archives that are unreadable, lack the municipality file, or lack one of its columns."""
    missing_columns = _missing_columns(RAW_TABLES["municipalities"])
    return (
        segment(files, lines_before=0)
        .where(size(missing_columns) > 0)
        .select(
            "archive_id",
            "status",
            when(col("status") == FOUND, missing_columns).alias("missing_columns"),
        )
    )


def archived_municipalities(files: DataFrame) -> DataFrame:
    """Parse unpacked territory files into municipality rows, each with its ``archive_id``."""
    required_columns = RAW_TABLES["municipalities"].required
    records_df = parse_csv_records(
        files, ["archive_id"], required_columns, _TERRITORY_SEPARATOR
    )
    return clean_municipalities(records_df, "archive_id")


def resolve_current_municipalities(
    archived_rows: DataFrame, archives: DataFrame, existing_rows: DataFrame | None
) -> DataFrame:
    """Return each code's names from the latest archive that names it, in the raw schema.

    Codes that no archive names fall back to ``existing_rows``.
    """
    release_key = struct("release_month", "archive_id")
    releases_df = archives.select("archive_id", release_key.alias("release"))
    names_df = attach(
        archived_rows.where(col("no_municipio") != ""), releases_df, ["archive_id"]
    )
    latest_releases_df = names_df.groupBy("codufmun").agg(
        F.max("release").alias("release")
    )
    current_dfs = [
        attach(names_df, latest_releases_df, ["codufmun", "release"], "semi")
    ]
    if existing_rows is not None:
        current_dfs.append(
            clean_municipalities(existing_rows).join(
                latest_releases_df, "codufmun", "anti"
            )
        )
    return (
        union_extracts(current_dfs)
        .select("codufmun", "no_municipio")
        .toDF("co_municip", "ds_nome")
    )
