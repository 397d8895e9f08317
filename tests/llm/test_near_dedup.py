from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.llm import queries
from floodpulse.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    verification,
)
from floodpulse.llm.near_dedup.banding import half_keys
from floodpulse.llm.near_dedup.crowds import split_oversized_groups
from floodpulse.llm.near_dedup.shingles import shingle_sets
from floodpulse.llm.near_dedup.verification import similar_roots
from tests.llm.brute_force import near_duplicate_groups, build_shingle_set
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    replace_random_words,
    make_edge_case_texts,
    make_prose,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import data_dir, rows_of

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def expected_rows(texts: dict[int, str | None], similarity: Similarity) -> list[tuple]:
    shingle_size = similarity.shingle_words
    groups = near_duplicate_groups(texts, shingle_size, similarity.percent)
    return [
        (n, len(build_shingle_set(texts[n], shingle_size)), root, n == root)
        for n, root in groups.items()
    ]


def test_sample_matches_brute_force(spark):
    result = queries.near_duplicates(spark, data_dir("sf0.01"))
    assert rows_of(result) == expected_rows(
        read_sample_texts("sf0.01"), STRICT_SIMILARITY
    )


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = make_prose(400, 1).split()
    at_threshold = [
        " ".join(make_prose(22, seed).split()[:n_words])
        for seed, n_words in [(2, 22), (2, 19)]
    ]
    below_threshold = [
        " ".join(make_prose(22, seed).split()[:n_words])
        for seed, n_words in [(3, 22), (3, 18)]
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *make_edge_case_texts(),
        None,
        " ",
        "ONE",
        "É É",
        "é é",
    ]
    texts.append(replace_random_words(make_edge_case_texts()[-1], 50, 1))
    result = rows_of(
        find_near_duplicates(
            with_clashing_columns(documents_from_texts(spark, texts)), STRICT_SIMILARITY
        )
    )
    assert result == expected_rows(dict(enumerate(texts)), STRICT_SIMILARITY)
    assert [row[2] for row in result[:64]] == [0, 0, 2, 3] + [4] * 60


@pytest.mark.usefixtures("no_broadcasts")
def test_oversized_groups_preserve_all_matches(spark):
    base_text = make_prose(120, 1)
    passage = make_prose(70, 2)
    texts = [replace_random_words(base_text, 2, seed) for seed in range(150)] + [
        make_prose(50, 3)
    ] * 100
    texts += [f"{passage} {make_prose(25, 10 + n // 2)} {n}" for n in range(120)]
    Random(0).shuffle(texts)
    result = rows_of(
        find_near_duplicates(
            documents_from_texts(spark, texts), STRICT_SIMILARITY, block_bytes=60_000
        )
    )
    assert result == expected_rows(dict(enumerate(texts)), STRICT_SIMILARITY)


def test_rows_with_same_id_are_split_across_tiles(spark, monkeypatch):
    def similar_roots_with_size_limit(sets, percent):
        if len(sets) > 80:
            raise MemoryError(f"{len(sets)} texts in one tile")
        return similar_roots(sets, percent)

    monkeypatch.setattr(verification, "similar_roots", similar_roots_with_size_limit)
    text = make_prose(120)
    rows = [(1, text)] * 150 + [(1, make_prose(120, seed)) for seed in range(1, 150)]
    rows += [
        (2, replace_random_words(text, 1, 0)),
        (3, replace_random_words(make_prose(120, 77), 1, 0)),
        (4, make_prose(120, 500)),
    ]
    documents = documents_from_rows(spark, [(*row, None, None) for row in rows])
    result = find_near_duplicates(documents, STRICT_SIMILARITY, block_bytes=60_000)
    assert rows_of(result, "doc_id", "component_id") == [(1, 1)] * 299 + [
        (2, 1),
        (3, 1),
        (4, 4),
    ]


def test_oversized_group_is_split_despite_shared_passage(spark):
    texts = [f"{make_prose(70, 0)} {make_prose(25, 1 + n // 2)} {n}" for n in range(40)]
    texts += [f"{make_prose(70, 0)} {make_prose(25, 100 + n)}" for n in range(40)]
    groups = split_oversized_groups(documents_from_texts(spark, texts), 5, Similarity())
    assert rows_of(groups) == [(n, n - n % 2) for n in range(40)]


def test_lsh_keys_collide_for_threshold_pairs_but_not_unrelated_pairs():
    similarity = Similarity(shingle_words=1)
    assert similarity.collection_size == 24

    def compute_keys(first_word: int) -> np.ndarray:
        word_ids = range(first_word, first_word + 90)
        texts = [" ".join(f"{pair}-{n}" for n in word_ids) for pair in range(1000)]
        shingles, offsets = shingle_sets(pa.array(texts), 1)
        return half_keys(shingles, offsets[:-1], similarity)

    def is_candidate_pair(key_matches: np.ndarray) -> np.ndarray:
        return key_matches[:, 0::2].any(axis=1) & key_matches[:, 1::2].any(axis=1)

    key_matches = compute_keys(0) == compute_keys(10)
    assert key_matches.mean() == pytest.approx(0.8**4, abs=0.015)
    assert is_candidate_pair(key_matches).all()
    assert not is_candidate_pair(compute_keys(0) == compute_keys(80)).any()


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1), st.integers(1, 100)
)
def test_tile_components_match_brute_force(sets, percent):
    texts = {n: " ".join(map(str, shingles)) for n, shingles in enumerate(sets)}
    roots = similar_roots(
        [np.array(sorted(shingles), np.uint64) for shingles in sets], percent
    )
    assert dict(enumerate(roots)) == near_duplicate_groups(texts, 1, percent)


def test_dedup_keeps_one_row_of_lowest_id_and_preserves_null_ids(spark):
    text = make_prose(200)
    rows = [
        (7, text),
        (7, text),
        (8, replace_random_words(text, 1, 0)),
        (8, make_prose(50, 1)),
        (9, make_prose(50, 1)),
    ]
    rows += [(None, text), (10, None), (11, None)]
    documents = with_clashing_columns(
        documents_from_rows(spark, [(*row, None, None) for row in rows])
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df, "doc_id") == [(None,), (7,), (10,), (11,)]


def test_handles_empty_input_and_empty_text(spark):
    assert find_near_duplicates(documents_from_texts(spark, [])).isEmpty()
    assert rows_of(find_near_duplicates(documents_from_texts(spark, [""]))) == [
        (0, 0, 0, True)
    ]
