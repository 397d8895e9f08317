from random import Random

import pytest

from floodpulse.errors import InputError
from floodpulse.llm import queries
from floodpulse.llm.line_dedup import remove_duplicate_passages
from tests.llm.brute_force import remove_repeated_passages
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    make_edge_case_texts,
    make_prose,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, rows_of


def normalise_text(text: str) -> str:
    return " ".join(text.lower().split())


def remaining(df) -> list[str | None]:
    return [text for _, text in rows_of(df, "doc_id", "text")]


def test_sample_duplicates_are_removed_and_offsets_restore_original_text(spark):
    texts, seen = read_sample_texts("sf0.01"), set()
    result = rows_of(queries.deduplicate_corpus_passages(spark, data_dir("sf0.01")))
    assert len(result) == len(texts)
    for doc_id, text, removed_spans, removed_chars in result:
        original = texts[doc_id]
        assert removed_chars == len(original) - len(text)
        if original in seen and len(original.split()) >= 25:
            assert text == ""
        for start, end in removed_spans:
            text = text[:start] + original[start:end] + text[start:]
        assert text == original
        seen.add(original)


def test_sample_matches_brute_force(spark):
    texts = [text for _, text in sorted(read_sample_texts("sf0.01").items())]
    result = queries.deduplicate_corpus_passages(spark, data_dir("sf0.01"))
    assert remaining(result) == remove_repeated_passages(texts, whole_lines=False)
    whole_lines_result = remove_duplicate_passages(
        documents_from_texts(spark, texts), whole_lines=True
    )
    assert remaining(whole_lines_result) == remove_repeated_passages(
        texts, whole_lines=True
    )


def test_line_dedup_matches_brute_force(spark):
    rng = Random(3)
    line_pool = [
        "Ação à vista",
        "ação  À VISTA",
        "🌊",
        "a b",
        "b a",
        *(make_prose(4, n) for n in range(60)),
    ]
    texts = [
        "".join(line + "\n" for line in rng.choices(line_pool, k=5)) for _ in range(30)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            expected[-1] += "" if normalise_text(line) in seen else line
            seen.add(normalise_text(line))
    assert (
        remaining(
            remove_duplicate_passages(
                documents_from_texts(spark, texts), "line", min_words=1
            )
        )
        == expected
    )


def test_inline_duplicate_passage_is_kept_only_in_first_document(spark):
    passages = [make_prose(51, 1000 + n).replace(".", "." * (n % 2)) for n in range(20)]
    texts_with_passages = [
        f"{make_prose(13 + n, n)} {passages[n % 20]} {make_prose(17, 100 + n)}"
        for n in range(60)
    ]
    clean_texts = [f"Short shared line.\n{make_prose(200, 200 + n)}" for n in range(20)]
    result = rows_of(
        remove_duplicate_passages(
            documents_from_texts(spark, texts_with_passages + clean_texts)
        )
    )

    assert [row[1] for row in result[:20] + result[60:]] == texts_with_passages[
        :20
    ] + clean_texts
    for doc_id, _, [(start, end)], _ in result[20:60]:
        removed_text = texts_with_passages[doc_id][start:end].strip()
        assert removed_text in passages[doc_id % 20]
        assert len(removed_text.split()) >= 51 - 2 * 12


def test_frequent_line_is_kept_only_in_first_document_regardless_of_row_order(
    spark, set_option
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rows = [
        (n, f"own {n}\nthe same line", None, None)
        for n in Random(1).sample(range(200), 200)
    ]
    result = remove_duplicate_passages(
        documents_from_rows(spark, rows).coalesce(3), "line", min_words=1
    )
    assert remaining(result) == [
        "own 0\nthe same line",
        *(f"own {n}\n" for n in range(1, 200)),
    ]


def test_paragraph_dedup_with_custom_rank_handles_ties_and_nulls(spark):
    rows = [
        (1, "x\n\na\nb\n\ny", 9),
        (2, "A b", 5),
        (3, "a b", 5),
        (4, "a b", None),
        (5, "a", 9),
    ]
    documents = make_df(spark, "doc_id long, text string, year int", rows)
    result = remove_duplicate_passages(documents, "paragraph", min_words=1, rank="year")
    assert remaining(result) == ["x\n\ny", "A b", "", "a b", "a"]


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_texts()
    repeated_text = make_prose(30, 1)
    unique_text = make_prose(30, 2)
    rows = [
        (None, repeated_text),
        *enumerate(texts),
        (50, repeated_text),
        (50, repeated_text),
        (51, repeated_text),
        (51, unique_text),
    ]
    rows += [(52, "x " * 200)]
    documents = with_clashing_columns(
        documents_from_rows(spark, [(*row, None, None) for row in rows])
    )
    assert remaining(remove_duplicate_passages(documents)) == [
        repeated_text,
        *texts,
        repeated_text,
        repeated_text,
        "",
        unique_text,
        "x " * 25,
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_passages(documents_from_texts(spark, [])).isEmpty()
    assert rows_of(remove_duplicate_passages(documents_from_texts(spark, [None]))) == [
        (0, None, [], 0)
    ]
    with pytest.raises(InputError):
        remove_duplicate_passages(documents_from_texts(spark, []), "page")
