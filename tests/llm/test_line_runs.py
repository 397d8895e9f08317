import pytest

from floodpulse.errors import InputError
from floodpulse.llm import line_runs
from floodpulse.llm.line_runs import (
    LineRuns,
    drop_lines,
    hash_lines,
    remove_common_lines,
)
from floodpulse.sources.versioned import AppendTable
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_texts, with_clashing_columns
from tests.support import assert_same_rows, make_df, rows_of

DOCUMENT_SCHEMA = "doc_id long, text string"


def make_hashed_lines(spark, *documents: tuple):
    return hash_lines(make_df(spark, DOCUMENT_SCHEMA, list(documents)), min_chars=1)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_case_line_removal_matches_brute_force(spark, request, batches):
    variants = ["Água do Rio", " Água do rio\r", "\tÁGUA DO RIO\x0b\x0c"]
    variants += ["água do rio", "Água do rio\xa0"]
    documents = [
        (
            n,
            f"own line {n}\n{variants[n % 5]}\n\n🌊🌊🌊🌊🌊\nin a group {n // 3}\nin pair {n // 2}\n",
        )
        for n in range(40)
    ]
    documents += [
        *enumerate(make_edge_case_texts() * 3, 100),
        documents[0],
        (1, "Água do rio"),
        (-5, "🌊" * 6),
    ]
    documents += [
        (None, "Água do rio"),
        (7, "🌊" * 6),
        (2**62 + 1, "🌊🌊🌊🌊🌊🌊\n" * 2),
    ]
    documents += [(50, "same line\nonly here\n" * 50_000)]
    if batches > 1:
        request.getfixturevalue("no_broadcasts")
    documents_df = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, documents))
    result = remove_common_lines(
        documents_df, min_chars=6, min_documents=3, batches=batches
    )
    assert_same_rows(
        result.collect(), brute_force.without_common_lines(documents, 6, 3)
    )


def test_handles_empty_input_and_short_lines(spark):
    assert rows_of(remove_common_lines(make_df(spark, DOCUMENT_SCHEMA, []))) == []
    short_lines_df = make_df(spark, DOCUMENT_SCHEMA, [(1, None), (2, "a\n")])
    assert rows_of(remove_common_lines(short_lines_df)) == [
        (1, "", 1, []),
        (2, "a\n", 2, []),
    ]
    with pytest.raises(InputError):
        remove_common_lines(short_lines_df, min_documents=1)


def test_runs_are_compacted_into_levels_and_reopened(spark, tmp_path):
    store_dir = str(tmp_path / "it's here")
    layouts = []
    documents = [(n, f"always\nnew {n}\nnew {n - 1}") for n in range(5)]
    for document in documents:
        store = LineRuns(spark, store_dir, ratio=2)
        duplicates = store.add(make_hashed_lines(spark, document))
        assert rows_of(duplicates, "line_no") == ([(0,), (2,)] if document[0] else [])
        layouts.append([(run.level, run.batches) for run in store.runs()])
    assert layouts[1:] == [
        [(0, 1), (0, 1)],
        [(1, 2), (0, 1)],
        [(1, 2), (0, 1), (0, 1)],
        [(2, 4), (0, 1)],
    ]
    stored_hashes = spark.read.parquet(
        *(f"{store_dir}/runs/{run.name}" for run in store.runs())
    )
    assert (
        stored_hashes.count()
        == stored_hashes.select("high", "low").distinct().count()
        == 7
    )

    result = drop_lines(
        make_df(spark, DOCUMENT_SCHEMA, documents), store.common_repeats(5)
    )
    assert rows_of(result, "doc_id", "dropped_lines") == [
        (0, []),
        *((n, [0]) for n in range(1, 5)),
    ]
    assert spark.catalog.listTables() == []


def test_bucket_count_grows_with_run_size(spark, tmp_path):
    long_text = "\n".join(f"line {n}" for n in range(5000))
    store = LineRuns(spark, str(tmp_path), bucket_bytes=16_000)
    bucket_counts = []
    for doc_id, text, expected_duplicates in (
        (1, long_text, 0),
        (2, f"new\n{long_text}", 5000),
        (3, "new\nline 7", 2),
    ):
        assert (
            store.add(make_hashed_lines(spark, (doc_id, text))).count()
            == expected_duplicates
        )
        (bucket_count,) = {run.buckets for run in store.runs()}
        bucket_counts.append(bucket_count)
    assert 2 * bucket_counts[0] <= bucket_counts[1] == bucket_counts[2]
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob(f"runs/{store.runs()[0].name}/*")
    )
    assert 4000 < max_file_bytes <= 16_000


def test_failed_or_replayed_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch):
    def fail_commit(*args):
        raise OSError("stopped")

    store = LineRuns(spark, str(tmp_path))
    second_batch = make_hashed_lines(spark, (2, "a\nb"))
    store.add(make_hashed_lines(spark, (1, "a")), batch=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "commit", fail_commit)
        store.add(second_batch, batch=1)
    for _ in range(2):
        assert rows_of(store.add(second_batch, batch=1), "doc_id", "line_no") == [
            (2, 0)
        ]
    assert len(store.runs()) == 2


def test_batch_uses_sort_merge_joins_without_shuffling_runs(
    spark, tmp_path, monkeypatch
):
    plans, original_save = [], line_runs.save_bucketed

    def capture_plan_and_save(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(df, *args)

    monkeypatch.setattr(line_runs, "save_bucketed", capture_plan_and_save)
    store = LineRuns(spark, str(tmp_path))
    for doc_id in range(3):
        store.add(make_hashed_lines(spark, (doc_id, f"line {doc_id}")))
    assert plans[2].count("SortMergeJoin") == plans[2].count("LeftAnti") == 2
    assert plans[2].count("Exchange") == plans[0].count("Exchange")


def test_changed_since_returns_only_affected_documents(spark, tmp_path):
    store = LineRuns(spark, str(tmp_path))
    store.add(
        make_hashed_lines(
            spark, (1, "menu"), (2, "menu\nfooter"), (3, "menu\nfooter\nrare")
        )
    )
    before = rows_of(store.common_repeats(3))
    store.add(make_hashed_lines(spark, (4, "rare\nfooter"), (5, "menu"), (6, None)))
    changed = rows_of(store.changed_since(1, min_documents=3))
    assert changed == [
        row for row in rows_of(store.common_repeats(3)) if row not in before
    ]
    assert [(row[0], row[2]) for row in changed] == [(2, [0, 1]), (4, [1]), (5, [0])]
    assert store.changed_since(2, min_documents=3).isEmpty()
