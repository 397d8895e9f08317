from pyspark.sql.functions import lit

from floodpulse.functions import text
from tests.support import WHITE_SPACE, assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = [
        (f"{WHITE_SPACE}a b{WHITE_SPACE}", "a b"),
        ("a\xa0", "a"),
        ("\ta", "a"),
        ("é", "é"),
        ("~~", "~~"),
        ("\x01a\x01", "\x01a\x01"),
        (" ", ""),
        ("", ""),
        (None, None),
    ]
    assert_cases(spark, text.strip("raw"), "raw string", cases)


def test_clean_code_uppercases_and_converts_blanks_to_null(spark):
    cases = [(" a09 ", "A09"), ("A00.9", "A00.9"), ("\xa0", None), (None, None)]
    assert_cases(spark, text.clean_code("raw", upper=True), "raw string", cases)


def test_pad_id_zero_pads_without_truncating(spark):
    cases = [
        (" 123 ", "0000123"),
        ("    123", "0000123"),
        ("0000123", "0000123"),
        ("12345678", "12345678"),
        ("12345678 ", "12345678"),
        ("       ", None),
        (None, None),
    ]
    assert_cases(spark, text.pad_id("raw"), "raw string", cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = [
        ("12", 12.0),
        ("+3", 3.0),
        ("\xa0-1.5 ", -1.5),
        ("1e1", 10.0),
        (".5", 0.5),
        ("4.", 4.0),
        ("100000000000000000000", 1e20),
    ]
    invalid = [
        "x",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        "1 2",
        ".",
        "1e",
        None,
    ]
    cases = valid_cases + [(raw, None) for raw in invalid]
    assert_cases(spark, text.parse_number("raw"), "raw string", cases)


def test_number_or_zero_defaults_invalid_values_to_zero(spark):
    assert_cases(
        spark, text.number_or_zero("raw"), "raw string", [("2", 2), ("x", 0), (None, 0)]
    )


def test_parse_boolean_treats_null_as_false(spark):
    assert_cases(
        spark,
        text.parse_boolean("raw"),
        "raw double",
        [(1, True), (0, False), (None, False)],
    )


def test_format_integer_truncates_without_scientific_notation(spark):
    cases = [
        (68.9, "68"),
        (-0.5, "0"),
        (-7.9, "-7"),
        (2e7, "20000000"),
        (1e20, "1" + "0" * 20),
    ]
    assert_cases(spark, text.format_integer("amount"), "amount double", cases)


def test_missing_to_null_matches_tokens_exactly(spark):
    cases = [
        ("N/A", None),
        ("", None),
        ("None", None),
        (" N/A", " N/A"),
        ("none", "none"),
    ]
    assert_cases(spark, text.missing_to_null("raw"), "raw string", cases)


def test_fill_template_inserts_values_verbatim(spark):
    rendered = text.fill_template("{{{name}}} 100% {size}", size=lit(3))
    cases = [("{size} %s $1", "{{size} %s $1} 100% 3"), (None, "{N/A} 100% 3")]
    assert_cases(spark, rendered, "name string", cases)
