"""Tests for WordTokenCache. All words are synthetic test data."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.llm.word_memory import WordTokenCache
from floodpulse.llm.words import lengths_to_offsets

WORDS = st.builds(
    str.__add__, st.sampled_from(["", "a" * 22]), st.text("a\x00é", max_size=4)
)


def learn(cache: WordTokenCache, ids_by_word: dict[str, list[int]]) -> None:
    ids = np.array(
        [token_id for word_ids in ids_by_word.values() for token_id in word_ids],
        np.uint32,
    )
    offsets = lengths_to_offsets([len(word_ids) for word_ids in ids_by_word.values()])
    cache.learn(pa.array(list(ids_by_word), pa.string()), ids, offsets)


def lookup_cached_ids(cache: WordTokenCache, words: list[str]) -> dict[str, list[int]]:
    is_cached, ids, counts = cache.recall(pa.array(words, pa.string()))
    cached_words = (word for word, is_hit in zip(words, is_cached) if is_hit)
    return {
        word: word_ids.tolist()
        for word, word_ids in zip(
            cached_words, np.split(ids, lengths_to_offsets(counts)[1:])
        )
    }


def test_caches_only_entries_that_fit_in_a_slot():
    cache = WordTokenCache(70_000, slots=10_000)
    cacheable = {"a": [70_000], "a\x00": [0, 2], "b" * 24: list(range(12))}
    ids_by_word = cacheable | {"b" * 25: [1], "c": list(range(13))}
    learn(cache, ids_by_word)
    assert lookup_cached_ids(cache, [*ids_by_word, "unseen"]) == cacheable


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(WORDS.filter(bool), st.lists(st.integers(0, 300), max_size=14))
    ),
    st.lists(WORDS.filter(bool)),
)
def test_slot_collisions_never_return_wrong_token_ids(batches, query_words):
    cache, ids_by_word = WordTokenCache(300, slots=3), {}
    for batch in batches:
        ids_by_word = batch | ids_by_word
        learn(cache, {word: ids_by_word[word] for word in batch})
    assert all(
        ids_by_word[word] == ids
        for word, ids in lookup_cached_ids(cache, [*ids_by_word, *query_words]).items()
    )
