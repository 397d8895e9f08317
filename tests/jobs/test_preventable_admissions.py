import pytest

from floodpulse import Settings
from floodpulse.errors import InputError
from floodpulse.functions.rules import has_condition
from floodpulse.jobs.surveillance import preventable_admissions
from floodpulse.settings import PREVENTABLE_CONDITIONS
from tests.support import make_admission, assert_cases, rows_of


def test_stays_are_deduplicated_keeping_first_row(spark, raw_folder):
    folder = raw_folder(
        admissions=[
            *[make_admission(n_aih="1", diag_princ="j45.9")] * 2,
            make_admission(n_aih="1", diag_princ=None),
            make_admission(
                n_aih="1", munic_res="130001", dt_inter="20250401", dt_saida="20250409"
            ),
            make_admission(n_aih="2", diag_princ="A09", dt_saida="20250301"),
            make_admission(n_aih="3", diag_princ="J18"),
            make_admission(n_aih="4", diag_princ=None),
            make_admission(n_aih="5", dt_inter="20250801"),
            make_admission(n_aih=None, diag_princ="A09"),
        ]
    )
    assert rows_of(preventable_admissions(spark, folder)) == [
        ("130260", "2025-03", "Cheia", 4, 2, 0.5, 30),
        ("130260", "2025-08", "Vazante", 1, 0, 0, 0),
    ]
    pneumonia_df = preventable_admissions(
        spark, folder, Settings(preventable_conditions=("J18",))
    )
    assert rows_of(pneumonia_df, "preventable_stays", "preventable_days") == [
        (1, 0),
        (1, 2),
    ]


def test_code_ranges_are_inclusive_and_match_only_digits(spark):
    cases = [
        ("E50", True),
        ("E649", True),
        ("E65", False),
        ("E5X", False),
        ("J15", False),
        ("J15.3", True),
        ("J155", False),
        ("G00", False),
        ("", False),
        (None, False),
    ]
    assert_cases(
        spark, has_condition("code", PREVENTABLE_CONDITIONS), "code string", cases
    )
    for condition in ("A10-B12", "A12-A10", "A1-A10", "asthma"):
        with pytest.raises(InputError, match=condition):
            has_condition("code", [condition])
