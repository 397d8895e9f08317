"""Check audit and territory jobs against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from floodpulse.cli import get_available_jobs
from tests.support import (
    make_admission,
    assert_same_rows,
    numbered,
    make_single_facility_lookups,
    procedure,
    write_tables,
)

CAPITAL, TOWN = "130260", "130010"
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


def make_hospital_stay(
    admission_id: str,
    cnes: str,
    residence: str,
    diagnosis: str,
    start_day: str,
    end_day: str,
    **overrides,
) -> dict:
    dates = {"dt_inter": f"2025{start_day}", "dt_saida": f"2025{end_day}"}
    return make_admission(
        n_aih=admission_id,
        cnes=cnes,
        munic_res=residence,
        diag_princ=diagnosis,
        **dates,
        **overrides,
    )


# Facility 1 has two beds, 2 has no name, 3 is in another state, 4 has an unknown municipality
# and 9 is not in the registry.
TABLES = make_single_facility_lookups() | {
    "facility_registry": [
        {"cnes": cnes, "codufmun": municipality}
        for cnes, municipality in zip("1234", (CAPITAL, TOWN, "150000", "139999"))
    ],
    "facility_names": [
        {"cnes": cnes, "fantasia": name}
        for cnes, name in (
            ("1", "Um"),
            ("01", "Um "),
            ("001", "Uma"),
            ("3", "Três"),
            ("4", "Boa"),
        )
    ],
    "beds": [{"cnes": "1", "qt_exist": "2", "qt_sus": "2"}],
    "diagnosis_lines": numbered(["J18 Pneumonia", "j18 Pneumonia", "A00 Cólera"]),
    "admissions": [
        make_hospital_stay("a", "1", CAPITAL, "J18", "0330", "0401"),
        make_hospital_stay(
            "a", "1", CAPITAL, "J18", "0330", "0403", extract_month=APRIL
        ),
        make_hospital_stay("b", "1", TOWN, "A00", "0312", "0313"),
        make_hospital_stay("c", "2", TOWN, "a00.9", "0326", "0326"),
        make_hospital_stay("c", "2", TOWN, "a00.9", "0326", "0326"),
        make_hospital_stay("d", "9", TOWN, "J18", "0301", "0302"),
        make_hospital_stay("e", "9", TOWN, "A00.9", "0804", "0805"),
    ],
    "production": [
        procedure(coduni=cnes, dt_atend=f"20250{month}", qt_aprov=str(quantity))
        for cnes, month, quantity in (
            ("1", 1, 200),
            ("1", 3, 90),
            ("1", 7, 10),
            ("3", 2, 5),
            ("4", 2, 6),
            ("9", 3, 7),
        )
    ],
}

EXPECTED = {
    "dimension_key_check": [
        ("diagnosis_lines", "J18", 2, 1),
        ("facility_names", "0000001", 3, 2),
    ],
    "unidentified_facilities": [
        ("0000002", "no_name", 1, "2025-03", 2, 0.0),
        ("0000003", "other_state", 1, "2025-02", 0, 5.0),
        ("0000004", "no_municipality", 1, "2025-02", 0, 6.0),
        ("0000009", "unregistered", 2, "2025-08", 2, 7.0),
    ],
    "unmatched_diagnoses": [("A00.9", 3, 2, date(2025, 3, 26), date(2025, 8, 4), True)],
    "repeated_admission_numbers": [
        ("a", 2, 2, MARCH, APRIL, date(2025, 3, 30), date(2025, 4, 3)),
        ("c", 2, 1, MARCH, MARCH, date(2025, 3, 26), date(2025, 3, 26)),
    ],
    "territory_rollup": [
        (municipality, *metrics)
        for municipality in (CAPITAL, "ALL")
        for metrics in (
            ("2025-01", 1, 1, 0, 0, 200.0, 0, 0.0),
            ("2025-03", 1, 1, 3, 1, 90.0, 1, 1.5),
            ("2025-07", 1, 1, 0, 0, 10.0, 0, 0.0),
            ("ALL", 1, 3, 3, 1, 300.0, 1, 0.5),
        )
    ],
    "waterborne_seasonality": [(CAPITAL, 0, 0, 2, 0, None), (TOWN, 1, 1, 4, 3, 4 / 3)],
    "ninety_day_drops": [
        ("0000001", "2025-01", 0, None, False, False),
        ("0000001", "2025-03", 1, 200.0, True, True),
        ("0000001", "2025-07", 0, None, False, True),
    ],
    "watchlist_cases": [
        (TOWN, "A00", date(2025, 3, 10), "Cólera", 1, 1, None),
        (TOWN, "A00", date(2025, 3, 24), "Cólera", 2, 1, 2),
        (TOWN, "A00", date(2025, 8, 4), "Cólera", 1, 1, 19),
    ],
    "patient_flows": [
        (CAPITAL, CAPITAL, "Cheia", 2, 3.0, True, 1.0),
        (TOWN, CAPITAL, "Cheia", 1, 1.0, False, 1 / 3),
        (TOWN, TOWN, "Cheia", 2, 0.0, True, 2 / 3),
    ],
    "bed_day_occupancy": [
        ("0000001", "2025-03", 5, 2, 5 / (2 * 31)),
        ("0000001", "2025-04", 2, 1, 2 / (2 * 30)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, folder, check_concurrently, name):
    def check(name: str) -> None:
        assert_same_rows(
            get_available_jobs()[name](spark, folder).collect(), EXPECTED[name]
        )

    check_concurrently(check)
