"""Tests for default values, input validation and logging in the cleaning jobs."""

import logging
from dataclasses import replace

import pytest

from floodpulse.errors import MissingColumnError
from floodpulse.jobs import cleaning
from tests.support import make_admission, make_df, procedure, rows_of


def test_missing_column_fails_before_writing_output(spark, tmp_path, settings):
    make_df(spark, "co_municip string", []).write.parquet(
        str(tmp_path / "municipalities.parquet")
    )
    with pytest.raises(MissingColumnError, match="ds_nome"):
        cleaning.build_municipalities(spark, str(tmp_path), settings)
    assert not (tmp_path / "out").exists()


def test_facilities_allow_missing_names_and_respect_settings(
    spark, raw_folder, settings, caplog
):
    registry = [
        {"cnes": "1", "codufmun": "130260"},
        {"cnes": "2", "codufmun": "15", "tp_unid": "32"},
    ]
    folder = raw_folder(facility_registry=registry, beds=[])
    other_state_settings = replace(
        settings, state_prefix="15", river_unit_types=("32", "73")
    )
    facilities_df = cleaning.build_facilities(spark, folder, other_state_settings)
    assert rows_of(
        facilities_df, "cnes", "no_estabelecimento", "is_ubs_fluvial", "qt_sus"
    ) == [("0000002", None, True, 0)]
    assert "no facility_names" in caplog.text


def test_facts_use_default_names_without_lookup_tables(spark, raw_folder):
    folder = raw_folder(admissions=[make_admission()], production=[procedure()])
    admissions_df = cleaning.build_admissions(spark, folder)
    assert rows_of(admissions_df, "desc_diag") == [("Diagnóstico não identificado",)]
    production_df = cleaning.build_production(spark, folder)
    assert rows_of(production_df, "no_procedimento") == [("Unknown Procedure",)]


def test_admissions_keep_extra_columns_and_log_filter_counts(
    spark, raw_folder, tmp_path, caplog
):
    rows = [
        make_admission(),
        make_admission(munic_res="150140"),
        make_admission(dt_inter="20250230"),
    ]
    raw_df = spark.read.parquet(f"{raw_folder(admissions=rows)}/admissions.parquet")
    raw_df.selectExpr("*", "'41' AS `IDADE.ANOS`").write.parquet(
        f"{tmp_path}/admissions.parquet"
    )
    with caplog.at_level(logging.INFO, "floodpulse"):
        assert (
            cleaning.build_admissions(spark, str(tmp_path)).first()["idade.anos"]
            == "41"
        )
    assert (
        "after_state_filter=2, after_date_check=1, Cheia=1, Vazante=0, mean_stay=2.0, "
        "commonest_codes={'J18': 1}"
    ) in caplog.text


def test_input_without_markers_does_not_overwrite_fact_table(
    spark, raw_folder, settings, caplog
):
    cleaning.build_production(spark, raw_folder(production=[procedure()]), settings)
    no_markers_folder = raw_folder(production=[procedure(proc_id="0000000001")])
    assert cleaning.build_production(spark, no_markers_folder, settings).isEmpty()
    assert spark.read.parquet(f"{settings.output_dir}/cleaned/production").count() == 1
    assert "no marker procedure" in caplog.text
