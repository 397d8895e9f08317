from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from floodpulse.llm.near_dedup import Similarity, find_near_duplicates
from floodpulse.llm.near_dedup.traits import refine_groups, compute_signatures
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.corpus import documents_from_texts, make_templated_text, make_prose
from tests.support import rows_of

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)
SMALL_BLOCKS = 60_000


def tiles_by_text(
    spark, texts: list[str], similarity: Similarity, max_connected_id: int = 0
) -> dict[int, set]:
    """Refine a single group and return the tiles assigned to each document.

    Documents with IDs up to ``max_connected_id`` start in the same connected component.
    """
    members_df = documents_from_texts(spark, texts).selectExpr(
        "*",
        "doc_id AS row",
        "0L AS group",
        f"greatest(doc_id, {max_connected_id}) AS component",
    )
    refined_df = refine_groups(
        compute_signatures(members_df, 3, similarity, SMALL_BLOCKS), similarity.percent
    )
    tiles = defaultdict(set)
    for doc_id, *tile in refined_df.selectExpr(
        "doc_id", "group", "explode(tiles)"
    ).collect():
        tiles[doc_id].add(tuple(tile))
    return tiles


def test_templated_text_groups_match_brute_force(spark):
    texts = [make_templated_text(make_prose(70), 6, 7, seed) for seed in range(400)]
    texts += [text.rsplit(" ", 1 + n % 12)[0] for n, text in enumerate(texts[:40])]
    texts += [
        f"{text} {make_prose(8 + n % 6, n)}" for n, text in enumerate(texts[40:60], 1)
    ]
    result_df = find_near_duplicates(
        documents_from_texts(spark, texts), STRICT_SIMILARITY, SMALL_BLOCKS
    )
    expected = near_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert 300 < len(set(expected.values())) < 420
    assert dict(rows_of(result_df, "doc_id", "component_id")) == expected


@pytest.mark.parametrize("percent", [70, 90])
def test_similar_pairs_share_a_tile_regardless_of_set_size(spark, percent):
    rng, max_connected_id = Random(percent), 150
    weights = [1 / rank for rank in range(1, 31)]
    sets = [
        set(rng.choices(range(30), weights, k=rng.randint(1, 14))) for _ in range(1200)
    ]
    texts = [" ".join(map(str, tokens)) for tokens in sets]
    tiles = tiles_by_text(spark, texts, Similarity(1, percent), max_connected_id)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if b > max_connected_id
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 300 and all(
        tiles[a] & tiles[b] for a, b in similar_pairs
    )
    assert len({group for doc_tiles in tiles.values() for group, _ in doc_tiles}) > 30


def test_tile_fan_out_and_size_stay_bounded_as_templated_corpus_grows(spark):
    template = make_prose(70)
    for num_docs in (500, 8000):
        texts = [make_templated_text(template, 6, 20, seed) for seed in range(num_docs)]
        tiles = tiles_by_text(spark, texts, STRICT_SIMILARITY)
        tile_sizes = Counter(tile for doc_tiles in tiles.values() for tile in doc_tiles)
        assert tile_sizes.total() <= 4 * num_docs and max(tile_sizes.values()) <= 60
