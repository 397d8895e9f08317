"""Split oversized candidate groups by their rarest shingles, without losing any similar pair.

Documents that share a long passage collide in the MinHash tables although few of them are similar.
If each set is sorted by ascending document frequency, two sets of similarity ``t`` share a shingle
within the first ``1 - t`` of each (prefix filtering; Chaudhuri et al., 2006). Shingles from a
common passage sort last, so they no longer link the whole group.

Shingle counts are exact. Each block of documents pre-aggregates its counts and shuffles them to
shards as arrays, so a shingle that occurs in every document is sent only once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from floodpulse.llm.near_dedup.linking import (
    BUCKETS,
    combine_buckets,
    group_by_shared_buckets,
)
from floodpulse.llm.near_dedup.shingles import Similarity, rows_with_sets
from floodpulse.llm.words import (
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    sum_segments,
)
from floodpulse.operators.hashing import splitmix64

# Equal-length arrays of 64-bit integers: ``shingles``, their ``counts``, and optionally ``marks``.
NamedArrays = dict[str, np.ndarray]


def split_oversized_groups(
    docs_df: DataFrame, num_blocks: int, similarity: Similarity, key: str = "doc_id"
) -> DataFrame:
    """Regroup documents by prefix filtering, keeping similar documents in the same group.

    Rows are hash-partitioned into ``num_blocks`` blocks on the unique column ``key``. A document
    with no candidate match is not assigned to a group.
    """

    def build_prefix_buckets(
        block: pa.Table, offsets: np.ndarray, stats: NamedArrays
    ) -> pa.Table:
        doc_indices = segment_indices(offsets)
        set_sizes = np.diff(offsets)
        # The sort is stable and sets are in hash order, so all documents break ties the same way.
        rarest_first = np.lexsort((stats["counts"], doc_indices))
        prefix_sizes = set_sizes * (100 - similarity.percent) // 100 + (set_sizes > 0)
        prefix = rarest_first[concat_ranges(offsets[:-1], prefix_sizes)]
        prefix = prefix[stats["counts"][prefix] > 1]
        doc_ids = block["doc_id"].to_numpy()
        return pa.table(
            combine_buckets(doc_ids, doc_indices[prefix], stats["shingles"][prefix])
        )

    input_df = docs_df.select(*dict.fromkeys(["doc_id", key, "text"]))
    return group_by_shared_buckets(
        map_with_shingle_totals(
            input_df, num_blocks, similarity, key, build_prefix_buckets, BUCKETS
        )
    )


def map_with_shingle_totals(
    docs_df: DataFrame,
    num_blocks: int,
    similarity: Similarity,
    key: str,
    map_func: Callable[[pa.Table, np.ndarray, NamedArrays], pa.Table],
    schema: str,
    marked: bool = False,
) -> DataFrame:
    """Call ``map_func`` with each block, its shingle set offsets, and the global shingle totals.

    ``counts`` is a shingle's document frequency. If ``marked`` is set, ``marks`` is a hash of the
    set of documents containing it. Both are 0 for a shingle that occurs in only one document.
    """
    array_columns = (
        ["shingles", "counts", "marks"] if marked else ["shingles", "counts"]
    )
    packet_schema = "block long, " + ", ".join(
        f"{name} array<long>" for name in array_columns
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        all_shingles, offsets = _build_shingle_sets(block, similarity)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        stats = {"shingles": shingles, "counts": counts}
        if marked:
            doc_hashes = splitmix64(block[key].to_numpy())[
                segment_indices(offsets)[np.argsort(all_shingles)]
            ]
            stats["marks"] = np.add.reduceat(
                doc_hashes, lengths_to_offsets(counts)[:-1]
            )
        # The hashes are sorted, so each shard gets a contiguous range.
        shards, starts = np.unique(
            (shingles >> 32) * num_blocks >> 32, return_index=True
        )
        block_ids = pa.repeat(block["block"][0], len(shards))
        packets = _pack_arrays(block_ids, np.append(starts, len(shingles)), stats)
        return packets.append_column("shard", pa.array(shards.view(np.int64)))

    def map_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(block, similarity)
        return map_func(
            block, offsets, _lookup_shingle_totals(shingles, _unpack_arrays(packets))
        )

    blocked_df = docs_df.withColumn("block", pmod(xxhash64(key), lit(num_blocks)))
    totals_df = (
        blocked_df.groupBy("block")
        .applyInArrow(count_block_shingles, f"{packet_schema}, shard long")
        .groupBy("shard")
        .applyInArrow(_add_up, packet_schema)
    )
    return (
        blocked_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _add_up(packets: pa.Table) -> pa.Table:
    """Return, for each block, the global totals of its shingles found in multiple documents."""
    stats = _unpack_arrays(packets)
    unique_shingles, inverse = np.unique(stats["shingles"], return_inverse=True)
    for name in stats.keys() - {"shingles"}:
        totals = np.zeros(len(unique_shingles), np.int64)
        np.add.at(totals, inverse, stats[name])
        stats[name] = totals[inverse]
    is_shared = stats["counts"] > 1
    offsets = lengths_to_offsets(
        sum_segments(
            is_shared, lengths_to_offsets(pc.list_value_length(packets["shingles"]))
        )
    )
    return _pack_arrays(
        packets["block"],
        offsets,
        {name: values[is_shared] for name, values in stats.items()},
    )


def _lookup_shingle_totals(
    shingles: np.ndarray, shared_stats: NamedArrays
) -> NamedArrays:
    unique_shingles, inverse = np.unique(shingles, return_inverse=True)
    shared_indices = np.searchsorted(
        unique_shingles, shared_stats["shingles"].view(np.uint64)
    )
    stats = {"shingles": shingles}
    for name in shared_stats.keys() - {"shingles"}:
        totals = np.zeros(len(unique_shingles), np.int64)
        totals[shared_indices] = shared_stats[name]
        stats[name] = totals[inverse]
    return stats


def _build_shingle_sets(
    block: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    sets = [
        shingles
        for _, shingles in rows_with_sets(block.to_batches(), similarity.shingle_words)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _pack_arrays(block_ids, offsets: np.ndarray, arrays: NamedArrays) -> pa.Table:
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.view(np.int64))
        for values in arrays.values()
    )
    return pa.table([block_ids, *list_arrays], ["block", *arrays])


def _unpack_arrays(packets: pa.Table) -> NamedArrays:
    array_columns = (
        name for name in packets.column_names if name not in ("block", "shard")
    )
    return {name: pc.list_flatten(packets[name]).to_numpy() for name in array_columns}
