"""Aggregate key counts across blocks and build a per-block rank lookup of frequent keys.

Each block hash-partitions its counts by key into stripes, emitting one packed row per stripe. This
avoids skew: a hot tile is spread across stripes, and a block emits each key only once. One task
aggregates and ranks each stripe. Every stripe is a uniform sample of the keys, so interleaving the
per-stripe ranks approximates frequency order well enough for tiling, without a global sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    isnotnull,
    isnull,
)

from floodpulse.llm.words import lengths_to_offsets, iter_arrow_rows, hash_strings
from floodpulse.operators.hashing import splitmix64
from floodpulse.storage import materialize


def rank_frequent_keys(
    blocks: DataFrame,
    count_fn: Callable[[pa.StructScalar], tuple[pa.Array, np.ndarray]],
    key_type: str,
    num_stripes: int,
    min_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Sum the per-block counts from ``count_fn`` and rank the keys that reach ``min_count``.

    Returns two DataFrames: each frequent ``key`` with its 1-based ``rank`` and ``count``, and each
    ``block`` with a rank lookup (``legend``) of the frequent keys it contains.
    """

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_stripe(row["block"], *count_fn(row), num_stripes)
            for row in iter_arrow_rows(batches)
        )

    def merge_stripe(stripe: pa.Table) -> pa.Table:
        return _merged(stripe, num_stripes, min_count)

    counts_schema = (
        f"block long, stripe long, keys array<{key_type}>, counts array<int>"
    )
    ranks_schema = f"block long, legend array<struct<key: {key_type}, rank: long>>, totals array<long>"
    merged = materialize(
        blocks.mapInArrow(partition_counts, counts_schema)
        .groupBy("stripe")
        .applyInArrow(merge_stripe, ranks_schema),
        bulky=True,
    )
    frequent = (
        merged.where(isnull("block"))
        .select(inline(arrays_zip("legend", "totals")))
        .select("legend.*", col("totals").alias("count"))
    )
    rank_lookup = flatten(collect_list("legend")).alias("legend")
    return frequent, merged.where(isnotnull("block")).groupBy("block").agg(rank_lookup)


def _partition_by_stripe(
    block_id: pa.Scalar, keys: pa.Array, counts: np.ndarray, num_stripes: int
) -> pa.RecordBatch:
    hashes = (
        splitmix64(keys.to_numpy())
        if pa.types.is_integer(keys.type)
        else hash_strings(keys)
    )
    stripe_ids = (hashes % num_stripes).astype(np.min_scalar_type(num_stripes))
    order = np.argsort(stripe_ids, kind="stable")
    nonempty_stripes, sizes = np.unique(stripe_ids, return_counts=True)
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(nonempty_stripes)),
            "stripe": nonempty_stripes.astype(np.int64),
            "keys": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), keys.take(order)
            ),
            "counts": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), counts[order].astype(np.int32)
            ),
        }
    )


def _merged(stripe: pa.Table, num_stripes: int, min_count: int) -> pa.Table:
    """Aggregate one stripe and return a rank lookup for each block that has frequent keys.

    A final row with a null ``block`` holds all of the stripe's frequent keys and their totals.
    """
    encoded = pc.list_flatten(stripe["keys"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    totals = np.bincount(codes, pc.list_flatten(stripe["counts"]).to_numpy()).astype(
        np.int64
    )
    frequent = np.flatnonzero(totals >= min_count)
    frequent = frequent[np.argsort(-totals[frequent])]
    ranks = np.zeros(len(totals), np.int64)
    ranks[frequent] = (
        np.arange(len(frequent)) * num_stripes + stripe["stripe"][0].as_py() + 1
    )

    frequent_positions = np.flatnonzero(ranks[codes])
    input_offsets = lengths_to_offsets(pc.list_value_length(stripe["keys"]).to_numpy())
    output_codes = np.append(codes[frequent_positions], frequent)
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(output_codes), pa.array(ranks[output_codes])],
        ["key", "rank"],
    )
    output_offsets = np.append(
        np.searchsorted(frequent_positions, input_offsets), len(output_codes)
    )
    result = pa.table(
        {
            "block": pa.array([*stripe["block"].to_pylist(), None], pa.int64()),
            "legend": pa.ListArray.from_arrays(output_offsets, entries),
            "totals": pa.array(
                [None] * stripe.num_rows + [totals[frequent]], pa.list_(pa.int64())
            ),
        }
    )
    return result.filter(np.diff(output_offsets) > 0)
