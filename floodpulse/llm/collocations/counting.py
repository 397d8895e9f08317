"""Exact counts of frequent phrases (n-grams), computed in one pass per phrase length.

The texts are read once and dictionary-encoded into blocks. Frequent words are ranked, and each block
counts its adjacent rank pairs using :mod:`.tiles`. Frequent pairs are then ranked and replace the
words, so the next pass counts (phrase, word) pairs. An n-gram is only counted if both of its
(n-1)-grams are frequent (Apriori pruning), so the blocks shrink quickly.

Blocks are bucketed to avoid reshuffling them. Only counts and ranks are shuffled, via
:mod:`.stripes`, and no task needs the global vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
)

from floodpulse import storage
from floodpulse.errors import InputError
from floodpulse.llm.buckets import save_bucketed, get_default_buckets
from floodpulse.llm.collocations.stripes import rank_frequent_keys
from floodpulse.llm.collocations.tiles import Tiling, count_addresses
from floodpulse.llm.frames import sanitize_text
from floodpulse.llm.words import (
    to_single_row_list,
    dictionary_encode_words,
    iter_arrow_rows,
    iter_text_chunks,
)
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import union_extracts

UNKNOWN_LANGUAGE = "und"

_SPACES = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Sentinel code and address for a position with no frequent phrase. Ranks start at 1.
_GAP = 0

# Keys have the form "<word> <lang>". Code ``i`` maps to ``keys[i - 1]``.
_WORD_BLOCK_SCHEMA = (
    "lang string, n_words long, keys array<string>, counts array<long>, codes binary"
)
# Code ``i`` maps to the phrase with rank ``ranks[i - 1]``, whose last word has rank ``lasts[i - 1]``.
_PHRASE_BLOCK_SCHEMA = "block long, codes binary, ranks array<long>, lasts array<long>"

# Locates frequent keys in a block: (block, keys, ranks) -> (new codes, last-word ranks).
_Locator = Callable[
    [pa.StructScalar, pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def count_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int = 16 << 20,
    stripe_counts: int = 3_000_000,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span a line
    break or any of ``.,;:!?``. Overlapping occurrences are all counted. Returns ``lang``, the
    single-spaced ``phrase``, its length in ``words``, its ``count``, and the language's total word
    count as ``lang_words``. A task holds about ``block_bytes`` of text or ``stripe_counts`` counts
    in memory at once.

    A null language becomes ``und``, null text is treated as empty, and texts are never truncated.
    Rows are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise InputError("min_count and max_words must be at least 1")
    spark = documents.sparkSession
    path = storage.scratch_path(spark, "phrases")
    with storage.scratch_scope(spark):
        blocks = _build_word_blocks(documents, block_bytes)
        ngrams_by_length = _iter_frequent_phrases(blocks, min_count, stripe_counts)
        phrases = union_extracts(
            [
                ngrams.select("lang", "phrase", lit(num_words).alias("words"), "count")
                for num_words, ngrams in zip(range(1, max_words + 1), ngrams_by_length)
            ]
        )
        lang_totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
        return storage.save_table(attach(phrases, lang_totals, ["lang"], "inner"), path)


def _iter_frequent_phrases(
    blocks: DataFrame, min_count: int, stripe_counts: int
) -> Iterator[DataFrame]:
    """Yield the ranked frequent n-grams for n = 1, 2, ... until none remain."""
    num_stripes = math.ceil(
        (blocks.agg(F.sum("n_words")).first()[0] or 1) / stripe_counts
    )
    vocabularies = blocks.drop("codes")
    frequent, rank_lookups = rank_frequent_keys(
        vocabularies, _word_counts, "string", num_stripes, min_count
    )
    word, lang = (split("key", " ", 2)[i] for i in (0, 1))
    phrases = words = storage.materialize(
        frequent.select(lang.alias("lang"), word.alias("phrase"), "rank", "count")
    )
    yield words

    tiling, locate_fn = None, _locate_words
    while True:
        max_rank, occurrences = phrases.agg(F.max("rank"), F.sum("count")).first()
        if not occurrences:
            return
        tiling = tiling or Tiling(max_rank)
        if not tiling.has_room_for(max_rank):
            raise InputError(
                f"too many phrases occur {min_count} times; raise min_count"
            )
        blocks = _reencode_blocks(blocks, rank_lookups, locate_fn)
        num_stripes = math.ceil(occurrences / stripe_counts)
        count_fn = partial(_pair_counts, tiling)
        locate_fn = partial(_locate_pairs, tiling)
        frequent, rank_lookups = rank_frequent_keys(
            blocks, count_fn, "long", num_stripes, min_count
        )
        phrases = storage.materialize(_decode_phrases(frequent, tiling, phrases, words))
        yield phrases


def _build_word_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Encode and save the texts as single-language blocks, each with its own ID and vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, block_bytes):
            for lang in pc.unique(chunk["lang"]).to_pylist():
                yield _encode_word_block(
                    chunk.filter(pc.equal(chunk["lang"], lang)), lang
                )

    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    blocks = documents.select(lang.alias("lang"), sanitize_text()).mapInArrow(
        encode, _WORD_BLOCK_SCHEMA
    )
    # IDs may change on task retry. This is safe because they are only used after being persisted.
    return _save_blocks(blocks.withColumn("block", monotonically_increasing_id()))


def _encode_word_block(texts: pa.Table, lang: str) -> pa.RecordBatch:
    words = dictionary_encode_words(texts, _SPACES, _PHRASE_DELIMITERS)
    keys = pc.binary_join_element_wise(words.vocabulary.cast(pa.string()), lang, " ")
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [len(words.codes)],
            "keys": to_single_row_list(keys),
            "counts": to_single_row_list(np.bincount(words.codes)),
            "codes": [_pack_codes(np.insert(words.codes + 1, words.bounds, _GAP))],
        }
    )


def _save_blocks(blocks: DataFrame) -> DataFrame:
    spark = blocks.sparkSession
    path = storage.scratch_path(spark, "blocks")
    return save_bucketed(blocks, path, ["block"], get_default_buckets(spark))


def _decode_phrases(
    pairs: DataFrame, tiling: Tiling, prefixes: DataFrame, words: DataFrame
) -> DataFrame:
    """Decode ranked pair addresses into their language and phrase text."""
    prefix_lookup = prefixes.select(
        col("rank").alias("prefix"), "lang", col("phrase").alias("start")
    )
    word_lookup = words.select(col("rank").alias("last"), col("phrase").alias("end"))
    rank_pairs = pairs.withColumns(
        dict(zip(("prefix", "last"), tiling.pair_at(col("key"))))
    )
    joined = attach(
        attach(rank_pairs, prefix_lookup, ["prefix"], "inner"),
        word_lookup,
        ["last"],
        "inner",
    )
    return joined.select(
        "lang", concat_ws(" ", "start", "end").alias("phrase"), "rank", "count"
    )


def _reencode_blocks(
    blocks: DataFrame, rank_lookups: DataFrame, locate_fn: _Locator
) -> DataFrame:
    """Re-encode each block using the frequent phrases in its rank lookup."""

    def reencode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_arrow_rows(batches):
            keys, ranks = block["legend"].values.flatten()
            codes, last_word_ranks = locate_fn(block, keys, ranks.to_numpy())
            yield pa.record_batch(
                {
                    "block": [block["block"].as_py()],
                    "codes": [_pack_codes(codes)],
                    "ranks": to_single_row_list(ranks),
                    "lasts": to_single_row_list(last_word_ranks),
                }
            )

    joined = blocks.drop("counts").join(rank_lookups.hint("merge"), "block")
    return _save_blocks(joined.mapInArrow(reencode, _PHRASE_BLOCK_SCHEMA))


def _word_counts(block: pa.StructScalar) -> tuple[pa.Array, np.ndarray]:
    return block["keys"].values, block["counts"].values.to_numpy()


def _pair_counts(tiling: Tiling, block: pa.StructScalar) -> tuple[pa.Array, np.ndarray]:
    pairs = _pair_addresses(tiling, block)
    addresses, counts = count_addresses(pairs[pairs != _GAP])
    return pa.array(addresses), counts


def _locate_words(
    block: pa.StructScalar, keys: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.append(_GAP, _lookup_codes(block["keys"].values, keys))[
            _unpack_codes(block)
        ],
        ranks,
    )


def _locate_pairs(
    tiling: Tiling, block: pa.StructScalar, keys: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _lookup_codes(_pair_addresses(tiling, block), keys), tiling.right_ids(
        keys.to_numpy()
    )


def _lookup_codes(values: pa.Array | np.ndarray, keys: pa.Array) -> np.ndarray:
    return pc.index_in(values, keys).fill_null(_GAP - 1).to_numpy() + 1


def _unpack_codes(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["codes"].as_buffer(), "<i4")


def _pack_codes(codes: np.ndarray) -> bytes:
    """Serialize runs of two or more codes, each followed by one gap. Isolated codes are dropped."""
    has_code = np.pad(codes != _GAP, 1)
    is_paired = has_code[1:-1] & (has_code[:-2] | has_code[2:])
    keep_mask = is_paired | np.append(False, is_paired)[:-1]
    return (codes * is_paired)[keep_mask].astype("<i4").tobytes()


def _pair_addresses(tiling: Tiling, block: pa.StructScalar) -> np.ndarray:
    """Return the (phrase, next word) address at each position, or ``_GAP`` if there is no pair."""
    codes = _unpack_codes(block)
    left = tiling.left_offsets(np.append(0, block["ranks"].values.to_numpy()))
    right = tiling.right_offsets(np.append(0, block["lasts"].values.to_numpy()))
    addresses = left[codes[:-1]] + right[codes[1:]]
    addresses[(codes[:-1] == _GAP) | (codes[1:] == _GAP)] = _GAP
    return addresses
