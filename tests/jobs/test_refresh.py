from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from floodpulse.errors import InputError, MissingInputError
from floodpulse.jobs.refresh import full_refresh
from floodpulse.plans import facts
from tests.support import make_admission, make_single_facility_lookups, procedure


@pytest.fixture
def folder(raw_folder) -> str:
    return raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission()] * 3,
        production=[procedure()] * 4
    )


def runs(checkpoints_df) -> list[int]:
    return [row.completed_in_run for row in checkpoints_df.collect()]


def test_refresh_resumes_after_failure_and_reprocesses_changed_inputs(
    spark, folder, raw_folder, settings, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stopped"
    ):
        patch.setattr(
            facts, "month_of_care", lambda: raise_error("stopped").cast("string")
        )
        full_refresh(spark, folder, settings)

    checkpoints_df = full_refresh(spark, folder, settings)
    assert runs(checkpoints_df) == [1, 1, 1, 1, 1, 2, 2, 2]
    assert [row.row_count for row in checkpoints_df.collect()] == [
        1,
        1,
        5,
        2,
        3,
        4,
        1,
        1,
    ]

    raw_folder(beds=[])
    assert runs(full_refresh(spark, folder, settings)) == [1, 3, 1, 1, 1, 2, 3, 3]


def test_stage_reruns_on_relevant_settings_change_or_corrupt_checkpoint(
    spark, folder, settings
):
    def run_refresh(job_settings) -> list[int]:
        return runs(full_refresh(spark, folder, job_settings, ["build_facilities"]))

    state_settings = replace(settings, state_prefix="15")
    unrelated_settings = replace(settings, waterborne_prefix="A")
    assert [
        run_refresh(settings),
        run_refresh(unrelated_settings),
        run_refresh(state_settings),
    ] == [[1], [1], [3]]

    stage_dir = Path(settings.output_dir, "cleaned", "facilities")
    (stage_dir / "_receipt.json").write_text('{"fingerprint": ')
    (stage_dir / "._receipt.json.crc").unlink()
    assert run_refresh(state_settings) == [4]


def test_inputs_are_validated_before_any_stage_writes(spark, raw_folder, settings):
    folder = raw_folder(**make_single_facility_lookups(), admissions=[make_admission()])
    with pytest.raises(MissingInputError, match="production"):
        full_refresh(spark, folder, settings)
    with pytest.raises(MissingInputError, match="final/monitoring has not been built"):
        full_refresh(spark, folder, settings, ["build_prompts"])
    with pytest.raises(InputError, match="unknown stages: everything"):
        full_refresh(spark, folder, settings, ["everything"])
    assert not Path(settings.output_dir).exists()


def test_refresh_fails_when_production_has_no_markers(spark, raw_folder, settings):
    folder = raw_folder(
        **make_single_facility_lookups(), production=[procedure(proc_id="0000000001")]
    )
    with pytest.raises(
        InputError, match="stored nothing, so the production fact is missing"
    ):
        full_refresh(
            spark, folder, settings, ["procedure_dictionary", "build_production"]
        )
