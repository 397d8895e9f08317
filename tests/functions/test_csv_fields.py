import csv
import io
from random import Random

from pyspark.sql.functions import transform

from floodpulse.functions.csv_fields import split_fields, unquote
from tests.support import assert_cases


def format_csv_line(
    fields: list[str], separator: str, quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=separator, lineterminator="", quoting=quoting
    ).writerow(fields)
    return buffer.getvalue()


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(3)
    records = [
        [
            "".join(rng.choices('a",;| \\é', k=rng.randint(0, 4)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 6), k=400)
    ]
    for separator in ",;|":
        cases = [
            (format_csv_line(fields, separator, quoting), fields)
            for fields in records
            for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ]
        fields = transform(split_fields("line", separator), unquote)
        assert_cases(spark, fields, "line string", cases)


def test_long_quoted_field_is_not_truncated(spark):
    record = ['x", ' * 100_000, "end"]
    fields = transform(split_fields("line", ","), unquote)
    assert_cases(spark, fields, "line string", [(format_csv_line(record, ","), record)])
