"""Large prompt outputs are gzipped and contain the same records as uncompressed outputs."""

from dataclasses import replace

from floodpulse.jobs import briefing, refresh, scoring
from tests.support import (
    make_admission,
    read_gzipped_json_lines,
    read_json_lines,
    make_single_facility_lookups,
    procedure,
    rows_of,
)


def test_scoring_reads_prompts_compressed_by_full_refresh(spark, raw_folder, settings):
    production = [procedure(dt_atend="202501"), procedure()]
    folder = raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission()],
        production=production,
    )
    settings = replace(settings, max_plain_prompts=1, use_stored=True)
    assert ("build_prompts", 2, 1) in rows_of(
        refresh.full_refresh(spark, folder, settings)
    )
    records = read_gzipped_json_lines(f"{settings.output_dir}/final/prompts")
    prompts = rows_of(
        scoring.read_prompts(spark, folder, settings), "line_no", "prompt"
    )
    assert prompts == [(1, records[0]["prompt"]), (2, records[1]["prompt"])]


def test_compression_preserves_prompt_content_and_order(sample, settings, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    briefing.build_prompts(
        sample.spark, sample.folder, replace(settings, max_plain_prompts=0)
    )
    uncompressed = read_json_lines(f"{sample.settings.output_dir}/final/prompts")
    assert (
        read_gzipped_json_lines(f"{settings.output_dir}/final/prompts") == uncompressed
    )


def test_anomaly_prompt_compression_depends_on_anomaly_count(
    spark, raw_folder, settings
):
    production = [
        procedure(
            dt_atend=f"2025{month:02}", qt_aprov="1" if month in (8, 9) else "100"
        )
        for month in range(1, 13)
    ]
    folder = raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission()],
        production=production,
    )
    output_path = f"{settings.output_dir}/final/anomaly_prompts"

    briefing.anomaly_triggered_prompts(
        spark, folder, replace(settings, max_plain_prompts=2)
    )
    uncompressed = read_json_lines(output_path)
    assert [record["meta"]["competence"] for record in uncompressed] == [
        "2025-08",
        "2025-09",
    ]

    briefing.anomaly_triggered_prompts(
        spark, folder, replace(settings, max_plain_prompts=1)
    )
    assert read_gzipped_json_lines(output_path) == uncompressed
