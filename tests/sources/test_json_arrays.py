"""Tests for reading JSON result arrays. All inputs, including malformed ones, are synthetic."""

import gzip
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id, to_json

from floodpulse.sources import json_arrays, json_records
from floodpulse.sources.json_records import read_results
from tests.support import rows_of

SPECIAL_CHAR_TEXTS = st.text('"\\,[]{}é🌊 a')
JSON_VALUES = st.recursive(
    SPECIAL_CHAR_TEXTS | st.integers(),
    lambda children: st.lists(children) | st.dictionaries(SPECIAL_CHAR_TEXTS, children),
    max_leaves=12,
)


def parse_splits_sequentially(data: bytes, split_size: int) -> list:
    """Parse the splits sequentially, mirroring the reader's two parallel passes."""
    stream = io.BytesIO(data)
    elements = []
    in_string = False
    depth = 0
    for start in range(0, len(data), split_size):
        elements += json_arrays._iter_split_elements(
            stream, start, split_size, in_string, depth
        )
        summary = json_arrays._summarize_split(stream, start, split_size)
        depth += summary["climb_if_in_string" if in_string else "climb"]
        in_string ^= summary["quotes"] % 2 == 1
    return list(map(json.loads, elements))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(JSON_VALUES, max_size=6),
    st.integers(1, 40),
    st.sampled_from([None, 2]),
    st.booleans(),
)
def test_parses_all_elements_for_any_split_size(values, split_size, indent, ascii_only):
    text = json.dumps(values, indent=indent, ensure_ascii=ascii_only)
    assert parse_splits_sequentially(text.encode(), split_size) == values


@pytest.mark.parametrize(
    "text", ['[{"a": 1}, {"a"', '["a', "[1,", "[1,,2]", "[1,]", "[,1]", "no"]
)
@pytest.mark.parametrize("size", [1, 3, 100])
def test_rejects_malformed_array(text, size):
    with pytest.raises(ValueError):
        parse_splits_sequentially(text.encode(), size)


def test_parallel_read_of_large_array_matches_unsplit_read(
    spark, tmp_path, monkeypatch
):
    def load_results():
        results_df = read_results(spark, str(tmp_path), "", split_bytes=4096)
        return results_df.withColumn("response", to_json("response"))

    records = [
        {
            "id": str(n),
            "meta": {"cnes": "7"},
            "response": {"a": ['}, {"id": "é\\', [n]]},
        }
        for n in range(2000)
    ]
    records.insert(900, {"id": "long", "response_raw": "\\" * 100_000})
    (tmp_path / "all 1%.json").write_text(json.dumps(records, indent=2), "utf-8-sig")
    assert load_results().select(spark_partition_id()).distinct().count() > 2

    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(json.dumps(records[:2]).encode())
    )
    (tmp_path / "object.json").write_text(json.dumps(records[900], indent=2))
    (tmp_path / "empty.json").write_text("[\n]")
    split_rows = rows_of(load_results())
    monkeypatch.setattr(json_records, "can_open", lambda uri: False)
    assert len(split_rows) == 2004 and split_rows == rows_of(load_results())


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"id": "a"},\n{"id": "b"}')
    with pytest.raises(PythonException, match="cut.json is no whole JSON array"):
        read_results(spark, str(tmp_path), "cut").collect()
