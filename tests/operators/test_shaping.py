import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floodpulse.errors import MissingColumnError
from floodpulse.operators import shaping
from floodpulse.schemas import RAW_TABLES
from tests.support import make_df, rows_of


def test_normalize_strips_only_leading_prefix_and_coalesces_duplicate_columns(spark):
    df = make_df(
        spark,
        "PA_CMP string, CMP string, ETAPA_X string, `Nome.Social` string",
        [("1", None, "a", "b"), (None, "2", "c", "d")],
    )
    normalized_df = shaping.normalize_columns(df, "PA_", {"nome.social": "nome"})
    assert normalized_df.columns == ["cmp", "etapa_x", "nome"]
    assert rows_of(normalized_df) == [("1", "a", "b"), ("2", "c", "d")]


def test_conform_reorders_casts_and_fills_columns(spark):
    df = make_df(
        spark,
        "extra int, qt_sus int, cnes string, qt_exist string",
        [(9, 4, "07", "5")],
    )
    beds_df = shaping.conform_to_schema(df, RAW_TABLES["beds"], "beds")
    assert beds_df.columns == ["cnes", "codleito", "qt_exist", "qt_sus", "extra"]
    assert rows_of(beds_df) == [("07", None, "5", "4", 9)]


def test_conform_error_lists_missing_columns(spark):
    with pytest.raises(
        MissingColumnError, match="beds lacks required columns: qt_exist, qt_sus"
    ):
        shaping.conform_to_schema(
            make_df(spark, "cnes string", []), RAW_TABLES["beds"], "beds"
        )
    no_date_df = make_df(spark, "coduni string, proc_id string, qt_aprov string", [])
    with pytest.raises(MissingColumnError, match="one of: dt_atend, cmp"):
        shaping.conform_to_schema(no_date_df, RAW_TABLES["production"], "production")


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "c int, a int", [(3, 4)])
    union_df = shaping.union_extracts([first_df, first_df, second_df])
    assert rows_of(union_df) == [(1, 2, None), (1, 2, None), (4, None, 3)]


def test_region_and_marker_filters_trim_whitespace_from_codes(spark):
    codes_df = make_df(
        spark, "code string", [(" 1302\t",), ("1302",), ("1513",), (None,)]
    )
    assert rows_of(shaping.filter_region(codes_df, "code", "13")) == [
        ("1302",),
        ("1302",),
    ]
    assert rows_of(shaping.filter_markers(codes_df, "code", ["1302"])) == [
        ("1302",),
        ("1302",),
    ]


def test_evaluate_once_prevents_inlining_expression_into_filters(spark):
    hashed_df = shaping.evaluate_once(
        spark.range(3), "digest", when(col("id") > 0, F.hash("id"))
    )
    plan = (
        hashed_df.where("digest != 5 OR digest IS NULL")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("hash(") == 1
    assert hashed_df.count() == 3
