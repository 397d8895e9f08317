from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.llm.frames import merge_spans, replace_spans
from floodpulse.llm.words import hash_spans, split_words, iter_text_blocks
from tests.llm.brute_force import tokenize_words

TEXTS = st.lists(
    st.text("ab É水🌊\n\t\r\x0b\x0c\x1c\x85\xa0\x00\x08\x0e", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_on_sliced_array_matches_per_text_tokenization(texts):
    words = split_words(pa.array(["before", *texts, "after"]).slice(1, len(texts)))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[start:end] for start, end in pairwise(words.bounds)] == [
        tokenize_words(text) for text in texts
    ]


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["x" * size for size in (0, 3, 40, 1, 1, 9, 0)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, size=10)]
    assert sum(blocks, []) == texts
    assert len(blocks) == 3


def test_span_hash_is_position_independent_and_order_sensitive():
    values = np.array([7, 8, 9, 7, 8, 8, 7], np.uint64)
    first_hash, duplicate_hash, reversed_hash = hash_spans(
        values, np.array([0, 3, 5]), np.array([2, 5, 7])
    )
    assert first_hash == duplicate_hash != reversed_hash


def test_overlapping_and_adjacent_spans_are_replaced_once():
    spans = [(6, 7), (0, 2), (1, 3), (3, 4)]
    assert merge_spans(spans) == [(0, 4), (6, 7)]
    assert replace_spans("abcdefgh", spans, "_") == "_ef_h"
