import math
from random import Random

import pytest

from floodpulse.errors import InputError
from floodpulse.llm import queries, top_k
from floodpulse.llm.top_k import exact_top_k, quantize
from tests.llm.brute_force import find_top_k_matches
from tests.llm.corpus import read_sample_rows, with_clashing_columns
from tests.support import data_dir, make_df, rows_of


def make_quantized_vectors(spark, rows: list[tuple]):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_clashing_columns(df.withColumn("vector", quantize("embedding", 4)))


def test_sample_embeddings_match_brute_force(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_sample_rows("embeddings")
    }
    expected = find_top_k_matches(vectors, range(0, max(vectors) + 1, 50), 5, 256)
    assert rows_of(queries.nearest_embeddings(spark, data_dir("sf0.001"))) == expected


def test_multilevel_tile_merge_handles_ties_and_edge_case_vectors(spark):
    rng = Random(0)
    vectors = {
        n: [rng.choice([-0.3, 0, 0.3]) for _ in range(3)] for n in range(-20, 100)
    }
    edge_cases = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [],
        [9.0],
        [0.0] * 5 + [1.0],
    ]
    vectors |= dict(enumerate(edge_cases, 100))
    df = make_quantized_vectors(spark, [*vectors.items(), (None, [9.0])])
    result_df = exact_top_k(df, df, 4, block_rows=40, shard_rows=10, fan_in=3)
    assert rows_of(result_df) == find_top_k_matches(vectors, vectors, 4, 4)


def test_scores_beyond_double_precision_are_exact_and_large_k_returns_all_candidates(
    spark,
):
    vectors = {
        1: [2.0**28 + 0.25, 0.25],
        2: [2.0**28 + 0.75, 0.5],
        3: [2.0**28 + 0.75, 0.75],
    }
    df = make_quantized_vectors(spark, list(vectors.items()))
    assert rows_of(exact_top_k(df, df, 5)) == find_top_k_matches(vectors, vectors, 5, 4)


def test_large_magnitudes_are_ranked_and_overflow_raises_only_within_top_k(spark):
    vectors = {
        1: [1.0, 1.0],
        2: [0.5],
        3: [2e15],
        4: [1e30, -1e30],
        5: [-1e30],
        6: [-0.1],
    }
    df = make_quantized_vectors(spark, list(vectors.items()))
    query_df = df.where("vec_id = 1")
    assert rows_of(exact_top_k(query_df, df, 4)) == find_top_k_matches(
        vectors, [1], 4, 4
    )
    with pytest.raises(Exception, match="the score of 5 for query 1 overflows"):
        exact_top_k(query_df, df, 5).collect()


def test_deduplicates_queries_but_not_candidates(spark):
    df = make_quantized_vectors(spark, [(1, [1.0]), (1, [1.0]), (2, [2.0])])
    assert rows_of(exact_top_k(df, df, 5)) == [
        (1, 1, 2, 32),
        (2, 1, 1, 32),
        (2, 2, 1, 32),
    ]


def test_rows_with_same_id_are_distributed_across_shards(spark, monkeypatch):
    original_search = top_k._search_shard

    def search_with_size_limit(block, shard, k):
        if shard.num_rows > 60:
            raise MemoryError(f"{shard.num_rows} candidates in one shard")
        return original_search(block, shard, k)

    monkeypatch.setattr(top_k, "_search_shard", search_with_size_limit)
    rows = [(1, [-1.0])] * 300 + [(1, [float(n)]) for n in range(300)]
    query_df = make_quantized_vectors(spark, [(2, [0.25]), (3, [-0.25])])
    result_df = exact_top_k(
        query_df, make_quantized_vectors(spark, rows), 3, shard_rows=20
    )
    assert (
        rows_of(result_df, "query_id", "score")
        == [(2, 1188), (2, 1192), (2, 1196)] + [(3, 4)] * 3
    )


def test_empty_input_or_single_vector_returns_no_rows_and_zero_k_raises(spark):
    single_df = make_quantized_vectors(spark, [(1, [1.0])])
    empty_df = make_quantized_vectors(spark, [])
    assert all(
        exact_top_k(a, b, 3).isEmpty()
        for a, b in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )
    with pytest.raises(InputError):
        exact_top_k(single_df, single_df, 0)
