import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.errors import InputError
from floodpulse.llm.lexical_search import Bm25, IndexStore, build_index, search
from floodpulse.llm.lexical_search.evaluation import (
    TopKCollector,
    ScoredList,
    collect_top_k,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_texts,
    make_skewed_text,
    with_clashing_columns,
)
from tests.support import make_df, rows_of

DOCUMENTS = "doc_id long, text string"
QUERIES = "query_id long, text string"


def make_scored_list(positions, scores) -> ScoredList:
    return ScoredList(np.asarray(positions), np.asarray(scores), int(max(scores)))


def test_bm25_score_matches_manual_calculation(spark):
    index = build_index(
        make_df(spark, DOCUMENTS, [(1, "Rio rio-seco"), (2, "cheio"), (3, "...")])
    )
    # With 2 indexed documents and 4 terms, IDF = floor(1000 ln 2) = 693 and the
    # length norm = 10 + 90 * 3 * 2 // 4 = 145.
    assert rows_of(search(index, make_df(spark, QUERIES, [(7, "RIO, rio?")]))) == [
        (7, 1, 1, 693 * (2 * 10**9 // (2000 + 8 * 145)))
    ]


@pytest.mark.parametrize(
    "spread", [False, True], ids=["one segment", "segments and blocks"]
)
def test_edge_case_ranking_matches_brute_force(spark, request, spread):
    texts = [
        make_skewed_text(5 + seed % 90, seed) for seed in range(600)
    ] + make_edge_case_texts()
    documents = [
        *enumerate(texts),
        *((900 - n, texts[7]) for n in range(30)),
        (3, texts[3]),
    ]
    documents += [(None, texts[3]), (4, "same id w399"), (-1, "ÉCOLE École w1_w2")]
    queries = [(n, make_skewed_text(n, seed=n)) for n in range(25)] + [
        (50, texts[7]),
        (51, texts[3]),
    ]
    queries += [
        *enumerate(make_edge_case_texts(), 60),
        (None, "w1"),
        (3, "same"),
        (90, "École"),
        (91, "new"),
    ]
    if spread:
        request.getfixturevalue("no_broadcasts")
    index = build_index(
        with_clashing_columns(make_df(spark, DOCUMENTS, documents)).repartition(
            3 if spread else 1
        ),
        segment_bytes=8000 if spread else 1 << 24,
    )
    queries_df = with_clashing_columns(make_df(spark, QUERIES, queries))
    result = search(index, queries_df, block_terms=20_000 if spread else 1 << 20)
    assert index.count() > 10 if spread else index.count() == 1
    assert rows_of(result) == brute_force.rank_documents(documents, queries, 10)


def test_searches_across_multiple_stored_indexes(spark, tmp_path):
    documents = [(n, make_skewed_text(30, n)) for n in range(40)]
    for name, shard in (("old", documents[:25]), ("new", documents[25:])):
        build_index(make_df(spark, DOCUMENTS, shard), str(tmp_path / name))
    index = spark.read.parquet(str(tmp_path / "old"), str(tmp_path / "new"))
    queries = [(1, "w0 w17 w30")]
    result = search(index, make_df(spark, QUERIES, queries), k=3)
    assert rows_of(result) == brute_force.rank_documents(documents, queries, 3)


def test_ranking_reflects_index_upserts_and_deletes(spark, tmp_path):
    def update_index(
        documents: list[tuple], deleted_ids: list, batch: int
    ) -> set[tuple]:
        store = IndexStore(spark, str(tmp_path), segment_bytes=1000)
        batch_df = with_clashing_columns(make_df(spark, DOCUMENTS, documents)).coalesce(
            1
        )
        store.update(
            batch_df, make_df(spark, "doc_id long", [(n,) for n in deleted_ids]), batch
        )
        return set(rows_of(store.read(), "segment"))

    initial_rows = [(n, make_skewed_text(30, n)) for n in range(60)] + [
        (20, "twice w1"),
        (61, None),
    ]
    upserts = [(20, "renewed w0"), (21, None), (None, "w0"), (70, "w17")]
    deleted_ids = range(15)
    segments_before = update_index(initial_rows, [], batch=0)
    segments_after = update_index(upserts, [*deleted_ids, 20, 999, None], batch=1)
    assert 0 < len(segments_before - segments_after) < len(segments_before)
    assert update_index(initial_rows, [], batch=1) == segments_after

    current_rows = [
        row for row in initial_rows if row[0] not in (*deleted_ids, 20, 21)
    ] + upserts
    queries = [
        (1, "w0 w17 w30"),
        (2, "twice renewed"),
        (3, initial_rows[3][1]),
        (4, initial_rows[22][1]),
    ]
    result = search(
        IndexStore(spark, str(tmp_path)).read(), make_df(spark, QUERIES, queries)
    )
    assert rows_of(result) == brute_force.rank_documents(current_rows, queries, 10)


def test_index_files_hold_at_most_one_segment(spark, tmp_path):
    documents = make_df(
        spark, DOCUMENTS, [(n, make_skewed_text(30, n)) for n in range(60)]
    ).coalesce(1)
    store = IndexStore(spark, str(tmp_path), segment_bytes=1000)
    store.update(documents)
    for index in (build_index(documents, segment_bytes=1000), store.read()):
        assert len(index.inputFiles()) >= index.count() > 3


def test_postings_use_smallest_integer_width(spark):
    documents = [(1, "rio " * 70_000), (2, "rio " * 300 + "seco"), (3, "cheio")]
    index = build_index(make_df(spark, DOCUMENTS, documents).coalesce(1))
    assert rows_of(index.selectExpr("length(places)", "length(counts)")) == [(4, 16)]
    queries = [(1, "rio seco")]
    result = search(index, make_df(spark, QUERIES, queries))
    assert rows_of(result) == brute_force.rank_documents(documents, queries, 10)


def test_term_with_zero_idf_returns_no_matches(spark):
    index = build_index(spark.range(600).selectExpr("id AS doc_id", "'always' AS text"))
    assert search(index, make_df(spark, QUERIES, [(1, "always")])).isEmpty()


def test_empty_inputs_return_no_rows(spark):
    for documents, queries in (
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
    ):
        index = build_index(make_df(spark, DOCUMENTS, documents))
        assert rows_of(search(index, make_df(spark, QUERIES, queries))) == []
    with pytest.raises(InputError):
        search(index, make_df(spark, QUERIES, []), k=0)


def test_length_normalisation_is_exact_for_large_corpus():
    length_norms = Bm25().damping(np.array([10**9]), documents=10**11, terms=10**14)
    assert length_norms.tolist() == [8 * (10 + 90 * 10**6)]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(1, 5000),
    st.integers(1, 12),
    st.sampled_from([2, 1000]),
)
def test_top_k_matches_exhaustive_scoring(seed, size, k, max_score):
    rng = np.random.default_rng(seed)
    collector = TopKCollector(k)
    expected = []
    for doc_ids in rng.permutation(2 * size).reshape(2, size):
        posting_lists, totals = [], np.zeros(size, np.int64)
        for density in rng.random(rng.integers(0, 9)) ** 4:
            positions = np.sort(
                rng.choice(size, max(1, int(density * size)), replace=False)
            )
            posting_lists.append(
                make_scored_list(
                    positions, rng.integers(0, max_score + 1, len(positions))
                )
            )
            totals[positions] += posting_lists[-1].scores
        collect_top_k(posting_lists, doc_ids, collector)
        expected += [
            (-total, doc_id) for total, doc_id in zip(totals, doc_ids) if total
        ]
    assert list(zip(-collector.scores, collector.doc_ids)) == sorted(expected)[:k]


def test_long_posting_list_is_probed_only_for_candidates():
    probed_positions = []

    class ScoredListSpy(ScoredList):
        def skip_to(self, positions):
            probed_positions.extend(positions)
            return super().skip_to(positions)

    dense_list = ScoredListSpy(np.arange(100_000), np.ones(100_000, np.int64), 1)
    sparse_lists = [
        make_scored_list([5, 70_000, 99_000], [50, 60, 10]),
        make_scored_list([5, 800], [40, 10]),
    ]
    collector = TopKCollector(2)
    collect_top_k([dense_list, *sparse_lists], np.arange(100_000), collector)
    assert (collector.doc_ids.tolist(), collector.scores.tolist()) == (
        [5, 70_000],
        [91, 61],
    )
    assert probed_positions == [5, 70_000]
