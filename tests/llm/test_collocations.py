from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from floodpulse.errors import InputError
from floodpulse.llm.collocations import count_phrases, mine_collocations, score_phrases
from floodpulse.llm.collocations.tiles import Tiling, count_addresses
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_texts,
    make_skewed_text,
    with_clashing_columns,
)
from tests.support import make_df, rows_of

DOCUMENT_SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "lang string, phrase string, words int, count long, lang_words long"
RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)


def make_edge_case_documents() -> list[tuple]:
    repeated_text = "Rio  Negro\tsobe, rio negro\ndesce; É tarde é tarde! a b c d e f g?🌊 水 z é z\x0bz"
    documents = [
        (("pt", "es", None)[n % 3], make_skewed_text(200, n, vocabulary=30))
        for n in range(60)
    ]
    documents += [("pt", repeated_text)] * 6 + [
        ("und", "w0 w0 " * 5),
        ("", "x y. " * 6),
        ("rare", "x y"),
    ]
    return (
        documents
        + [("odd", text) for text in make_edge_case_texts()]
        + [("silent", None)]
    )


def test_counts_match_brute_force_across_blocks_and_stripes(spark, no_broadcasts):
    documents = make_edge_case_documents()
    documents_df = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, documents))
    counts_df = count_phrases(documents_df, 5, 5, block_bytes=5000, stripe_counts=3000)
    expected = [
        (lang, " ".join(phrase), len(phrase), count, total_words)
        for lang, counts in brute_force.phrase_counts(documents, 5).items()
        for total_words in [
            sum(count for phrase, count in counts.items() if len(phrase) == 1)
        ]
        for phrase, count in counts.items()
        if count >= 5
    ]
    assert {row[2] for row in expected} == {1, 2, 3, 4, 5}
    assert rows_of(counts_df) == sorted(expected)


@pytest.mark.parametrize(("percent", "limit"), [(100, 2000), (40, 7)])
def test_ranking_matches_brute_force(spark, percent, limit):
    documents = make_edge_case_documents()
    documents_df = make_df(spark, DOCUMENT_SCHEMA, documents)
    collocations_df = mine_collocations(
        documents_df, 5, absorbing_percent=percent, limit=limit
    )
    assert rows_of(collocations_df, *RANKED_COLUMNS) == brute_force.collocations(
        documents, 5, percent, limit
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    left_count = 7 * 10**12 + 3
    right_count = 9 * 10**12 + 7
    total_words = 10**15 + 37
    counts = [
        ("x", "p", 1, left_count, total_words),
        ("x", "q", 1, right_count, total_words),
        ("x", "p q", 2, phrase_count, total_words),
    ]
    scored_df = score_phrases(make_df(spark, COUNTS_SCHEMA, counts))
    assert rows_of(scored_df, "phrase", "score") == [
        ("p q", 1000 * phrase_count * total_words // (left_count * right_count))
    ]


def test_returns_no_rows_without_frequent_phrases(spark):
    for documents in ([], [("x", "alone. " * 9)]):
        assert (
            rows_of(
                mine_collocations(
                    make_df(spark, DOCUMENT_SCHEMA, documents), min_count=2
                )
            )
            == []
        )
    with pytest.raises(InputError):
        mine_collocations(make_df(spark, DOCUMENT_SCHEMA, []), min_count=0)


@pytest.mark.parametrize("size", [0, 50, 100_000])
def test_dense_and_sparse_tiles_count_every_pair(spark, size):
    left, right = np.minimum(np.random.default_rng(0).zipf(1.2, (2, size)), 10**6)
    left[::2] += 10**10
    tiling = Tiling(10**6)
    addresses, counts = count_addresses(
        tiling.left_offsets(left) + tiling.right_offsets(right)
    )
    addresses_df = spark.createDataFrame(pa.table({"address": addresses}))
    pairs = list(
        zip(
            *addresses_df.select(*tiling.pair_at(addresses_df.address))
            .toArrow()
            .to_pydict()
            .values()
        )
    )
    assert tiling.right_ids(addresses).tolist() == [right_id for _, right_id in pairs]
    assert len(set(pairs)) == len(pairs)
    assert dict(zip(pairs, counts)) == Counter(zip(left, right))
    assert tiling.has_room_for(10**12) and not tiling.has_room_for(10**13)
