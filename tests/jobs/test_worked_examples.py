"""End-to-end job tests on raw tables small enough to verify by hand. Model replies are synthetic."""

import json
from datetime import date

import pytest

from floodpulse.jobs import alerts, quality, seasonal, surveillance
from floodpulse.plans.quality import nowcast_records
from floodpulse.settings import CHRONIC_CARE_MARKERS
from floodpulse.settings import PRIMARY_CARE_MARKERS as MARKERS
from floodpulse.storage import materialize
from tests.support import (
    make_admission,
    assert_same_rows,
    data_dir,
    make_single_facility_lookups,
    procedure,
    rows_of,
    make_stored_reply,
)


def make_monthly_production(quantities: dict[int, float], **overrides) -> list[dict]:
    """Return one outpatient record for each given month of 2025."""
    return [
        procedure(dt_atend=f"2025{month:02d}", qt_aprov=str(quantity), **overrides)
        for month, quantity in quantities.items()
    ]


def make_monthly_admissions(counts: dict[int, int], **overrides) -> list[dict]:
    """Return the requested number of admission records for each given month of 2025."""
    admission_dates = (
        f"2025{month:02d}10" for month, count in counts.items() for _ in range(count)
    )
    return [make_admission(dt_inter=day, **overrides) for day in admission_dates]


def make_chronic_care_check(
    patient: str | None, year: int, month: int, **overrides
) -> dict:
    """Return a chronic-care check record with no reporting delay."""
    date_fields = {
        "dt_atend": f"{year}{month:02d}",
        "extract_month": date(year, month, 1),
    }
    return (
        procedure(proc_id=CHRONIC_CARE_MARKERS[0], cns_pac=patient, **date_fields)
        | overrides
    )


def test_pressure_streaks_end_at_gap_or_rate_equal_to_threshold(spark, raw_folder):
    admissions = make_monthly_admissions({1: 9, 2: 16, 3: 15, 4: 8, 5: 9, 7: 20})
    raw_dir = raw_folder(
        **make_single_facility_lookups(), admissions=admissions, production=[]
    )
    assert rows_of(surveillance.pressure_spells(spark, raw_dir).drop("cnes")) == [
        ("2025-01", "2025-03", 3, 1, 40, 1.6, False),
        ("2025-05", "2025-05", 1, 0, 9, 0.9, False),
        ("2025-07", "2025-07", 1, 1, 20, 2.0, True),
    ]


def test_zero_volume_month_is_not_a_reporting_gap(spark, raw_folder):
    tables = make_single_facility_lookups()
    tables["facility_registry"].append(
        {"cnes": "2", "codufmun": "130260", "tp_unid": "73"}
    )
    tables["facility_names"].append({"cnes": "2", "fantasia": "Barco"})
    production = make_monthly_production(
        {1: 5, 2: 0, 3: 7, 12: 1}
    ) + make_monthly_production({9: 4}, coduni="2")
    raw_dir = raw_folder(**tables, admissions=[], production=production)
    assert rows_of(surveillance.silent_spells(spark, raw_dir)) == [
        ("0000001", "2025-04", "2025-11", 8, 5, 7, True, False),
        ("0000002", "2025-10", "2025-12", 3, 2, 4, False, True),
    ]


def test_marker_collapse_requires_baseline_above_50_and_volume_below_half(
    spark, raw_folder
):
    boundary_records = make_monthly_production({1: 100, 2: 20, 3: 30, 4: 0})
    declining_records = make_monthly_production({1: 200, 2: 40}, proc_id=MARKERS[1])
    raw_dir = raw_folder(
        **make_single_facility_lookups(),
        production=boundary_records + declining_records,
    )
    assert rows_of(surveillance.marker_collapses(spark, raw_dir).drop("codufmun")) == [
        (MARKERS[1], "2025-02", 40, 100, 60, False),
        (MARKERS[1], "2025-03", 0, 120, 100, True),
    ]


def test_marker_average_includes_months_without_the_marker(spark, raw_folder):
    production = make_monthly_production({1: 60, 7: 10}) + make_monthly_production(
        {7: 8}, proc_id=MARKERS[1]
    )
    raw_dir = raw_folder(
        **make_single_facility_lookups(),
        admissions=make_monthly_admissions({2: 1, 12: 1}),
        production=production,
    )
    assert rows_of(seasonal.marker_seasonality(spark, raw_dir)) == [
        (MARKERS[0], False, 20, 10, 50),
        (MARKERS[1], False, 0, 8, None),
    ]


def test_admissions_after_drops_are_counted_by_patient_residence(spark, raw_folder):
    admissions = make_monthly_admissions({7: 2, 8: 1}) + make_monthly_admissions(
        {8: 2}, cnes=None, diag_princ="A09"
    )
    production = make_monthly_production({6: 100, 7: 49, 8: 100})
    raw_dir = raw_folder(
        **make_single_facility_lookups(), admissions=admissions, production=production
    )
    assert rows_of(surveillance.admissions_after_drops(spark, raw_dir)) == [
        ("Cheia", False, 1, 0, 2, 0, None),
        ("Vazante", True, 1, 2, 3, 2, 1.5),
    ]


def test_volume_equal_to_iqr_bound_is_not_an_outlier(spark, raw_folder):
    flood_volumes = [7, 10, 11, 12, 16]
    low_water_volumes = [6, 10, 11, 12, 15]
    production = make_monthly_production(
        dict(enumerate(flood_volumes, 1)) | dict(enumerate(low_water_volumes, 7))
    )
    raw_dir = raw_folder(
        **make_single_facility_lookups(), admissions=[], production=production
    )
    assert rows_of(seasonal.production_outliers(spark, raw_dir).drop("cnes")) == [
        ("2025-05", "Cheia", 16, True, 15),
        ("2025-07", "Vazante", 6, False, 7),
    ]


def test_alert_mix_counts_latest_parsed_reply_per_prompt(spark, raw_folder):
    def make_alert_json(level: str) -> str:
        return json.dumps({"nivel_alerta": level})

    replies = [
        make_stored_reply(1, "a", make_alert_json("Médio")),
        make_stored_reply(2, "a", make_alert_json("Alto")),
        make_stored_reply(3, "a", "sem JSON", minute=5),
        make_stored_reply(4, None, make_alert_json("Alto")),
        make_stored_reply(5, "b", make_alert_json("alto"), minute=1),
        make_stored_reply(6, "b", make_alert_json("Alto")),
        make_stored_reply(7, "c", make_alert_json("Baixo")),
        make_stored_reply(8, "d", make_alert_json("Baixo")),
    ]
    assert rows_of(alerts.alert_mix(spark, raw_folder(model_replies=replies))) == [
        ("Unknown", "N/A", "Alto", "Padrão", 1, 0, 0.25),
        ("Unknown", "N/A", "Baixo", "Padrão", 3, 1, 0.75),
    ]


def test_loss_to_follow_up_is_null_for_incomplete_low_water_season(spark, raw_folder):
    production = [
        make_chronic_care_check(patient, year, 6)
        for patient in "ab"
        for year in (2023, 2024, 2025)
    ]
    production += [
        make_chronic_care_check("a", 2023, month) for month in range(7, 12)
    ] + [make_chronic_care_check("a", 2024, 7)]
    follow_up_df = surveillance.low_water_follow_up(
        spark, raw_folder(production=production)
    )
    assert rows_of(follow_up_df.drop("ufmun")) == [
        (2023, 2, 1, 5, 0.5),
        (2024, 2, 1, 1, None),
        (2025, 2, 0, 0, None),
    ]


def test_nowcast_ignores_months_before_first_extract(spark, raw_folder):
    production = [
        procedure(
            dt_atend=f"2025{month:02d}", extract_month=date(2025, month + delay, 1)
        )
        for month in range(1, 7)
        for delay, record_count in enumerate([5, 3, 2])
        for _ in range(record_count * (3 <= month + delay <= 6))
    ]
    estimates_df = quality.nowcast_records(
        spark, raw_folder(admissions=[], production=production)
    )
    expected = [
        ("2025-03", 10, None),
        ("2025-04", 10, 10),
        ("2025-05", 8, 10),
        ("2025-06", 5, 10),
    ]
    assert_same_rows(
        rows_of(estimates_df, "competencia", "records", "expected_records"), expected
    )


def test_nowcast_backtest_is_within_two_percent_of_final_counts(spark):
    all_delays_df = quality.reporting_delay(spark, data_dir("sf0.1"))
    delays_df = materialize(all_delays_df.where("source = 'production'"))
    final_counts = dict(rows_of(delays_df.groupBy("competencia").sum("records")))
    for cutoff in ("2023-12", "2024-06"):
        as_of_df = delays_df.where(
            f"add_months(competencia || '-01', delay_months) <= '{cutoff}-01'"
        )
        recent_df = nowcast_records(as_of_df).where("age_months < 6")
        estimates = dict(rows_of(recent_df, "competencia", "expected_records"))
        assert len(estimates) == 6
        assert estimates == pytest.approx(
            {month: final_counts[month] for month in estimates}, rel=0.02
        )


def test_readmission_window_is_1_to_30_days_after_discharge(spark, raw_folder):
    stays = {
        "first": ("p", "20250101", "20250105"),
        "transfer": ("p", "20250105", "20250110"),
        "day 30": ("p", "20250209", "20250210"),
        "day 31": ("p", "20250313", "20250301"),
        "no discharge before": ("p", "20250320", "20250630"),
        "day 1": ("p", "20250701", None),
        "blank": (" ", "20250801", "20250802"),
        "blank again": (" ", "20250805", "20250806"),
    }
    admissions = [
        make_admission(n_aih=stay_id, dt_inter=start, dt_saida=end)
        for stay_id, (_, start, end) in stays.items()
    ]
    patient_links = [
        {"n_aih": stay_id, "cns_pac": patient}
        for stay_id, (patient, *_) in stays.items()
    ]
    raw_dir = raw_folder(
        admissions=[*admissions * 2, make_admission(n_aih=None)],
        admission_patients=[*patient_links * 2, {"n_aih": "day 1", "cns_pac": "q"}],
    )
    assert rows_of(surveillance.readmissions(spark, raw_dir)) == [
        ("Cheia", 5, 5, 1, 0.2),
        ("Vazante", 3, 1, 1, 1),
    ]


def test_missed_care_risk_counts_admissions_from_december_to_june(spark, raw_folder):
    production = [
        make_chronic_care_check(patient, 2024, 6)
        for patient in ("seen", "lost", "well", " ")
    ]
    production += [
        make_chronic_care_check("seen", 2024, 11),
        make_chronic_care_check("lost", 2024, 8, ufmun="150140"),
    ]
    production += [
        make_chronic_care_check("lost", 2024, 12),
        make_chronic_care_check("next year", 2025, 6),
    ]
    admission_dates = ("20240701", "20241130", "20241201", "20250630", "20250701")
    raw_dir = raw_folder(
        production=production,
        admissions=[
            make_admission(
                n_aih=day,
                dt_inter=day,
                extract_month=date.fromisoformat(day[:6] + "01"),
            )
            for day in admission_dates
        ],
        admission_patients=[
            {"n_aih": day, "cns_pac": "lost"} for day in admission_dates
        ],
    )
    assert rows_of(surveillance.missed_care_admission_risk(spark, raw_dir)) == [
        (2024, False, 1, 0, 0, 0),
        (2024, True, 2, 1, 2, 0.5),
    ]
