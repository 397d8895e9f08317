"""Tests for the corpus pipeline. The password in this file is fake test data."""

import pytest

import corpus_pipeline
from floodpulse.storage import materialize
from tests.llm.brute_force import near_duplicate_groups, compute_text_metrics
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    replace_random_words,
    make_edge_case_texts,
    make_prose,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, rows_of

SYLLABLES = {
    language: [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    for language, consonants in {"en": "bdklmn", "es": "prstvz"}.items()
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels_df = make_df(
        spark, "doc_id long, quality int", [(n, 1) for n in range(0, 200, 3)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def run_stages(spark, documents_df, input_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, input_dir))
        results.append(documents_df)
    return results


def test_sample_output_has_no_low_quality_or_duplicate_documents(spark):
    packed_df = corpus_pipeline.run(spark, data_dir("sf0.001"))
    texts = read_sample_texts()
    packed_texts = {doc_id: texts[doc_id] for (doc_id,) in rows_of(packed_df, "doc_id")}
    assert len(packed_texts) > len(texts) / 4
    assert not any(compute_text_metrics(text)[-1] for text in packed_texts.values())
    assert all(
        doc_id == root_id
        for doc_id, root_id in near_duplicate_groups(packed_texts, 5, 80).items()
    )


def test_each_stage_transforms_previous_stage_output(spark, folder):
    languages = ["en", "es"] * 100
    clean_rows = [
        (n, make_prose(120, n, SYLLABLES[lang]), lang, "web")
        for n, lang in enumerate(languages)
    ]
    base_text = make_prose(120, 500, SYLLABLES["en"])
    injected_rows = [
        (300, replace_random_words(clean_rows[0][1], 1, 0), "en", "web"),
        (301, f"{base_text} password: hunter2000", "en", None),
        (None, make_prose(120, 501), None, None),
        clean_rows[2],
    ]
    edge_case_rows = [
        (400 + n, text, None, None) for n, text in enumerate(make_edge_case_texts())
    ]
    documents_df = with_clashing_columns(
        documents_from_rows(spark, clean_rows + injected_rows + edge_case_rows)
    )
    *stage_dfs, packed_df = run_stages(spark, documents_df, folder)

    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        dict(rows_of(df, "doc_id", "text")) for df in stage_dfs
    )
    assert filtered.keys() == {*range(200), 300, 301, None, edge_case_rows[-1][0]}
    assert deduplicated.keys() == filtered.keys() - {300}
    assert redacted == deduplicated | {301: f"{base_text} password: [REDACTED]"}
    assert mixed.items() < redacted.items()
    assert rows_of(packed_df.where("start = 0"), "doc_id") == rows_of(
        stage_dfs[-1], "doc_id"
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[1:]))
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder, name):
    texts = make_edge_case_texts()
    rows = [(n, text, "en" if n % 2 else None, None) for n, text in enumerate(texts)]
    documents_df = with_clashing_columns(
        documents_from_rows(spark, [*rows, rows[4], (None, *rows[4][1:])])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, folder)
    if name == "packing":
        assert rows_of(result_df.where("start = 0"), "doc_id") == rows_of(
            documents_df, "doc_id"
        )
        return
    assert result_df.dtypes == documents_df.dtypes
    input_rows, output_rows = (
        rows_of(df, "doc_id", "text") for df in (documents_df, result_df)
    )
    if name == "near_dedup":
        # The two variants of "two words" are duplicates, and the repeated row is kept once.
        assert output_rows == [
            (None, texts[4]),
            *(row for row in enumerate(texts) if row[0] != 6),
        ]
    else:
        # A single language needs no rebalancing, so mixing drops only the row with a null id.
        assert output_rows == input_rows[name == "mixing" :]


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, documents_from_texts(spark, []), folder)
    )
