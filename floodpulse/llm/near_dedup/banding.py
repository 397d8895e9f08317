"""LSH candidate generation with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each text gets two
collections of ``m`` half keys, and each of the ``m * m`` left/right pairs is one table's key. The
number of minhashes therefore grows with the square root of the number of tables (Andoni and Indyk,
2006; Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019). At a threshold of 0.8, 576
tables need 192 minhashes instead of 4,608.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from floodpulse.llm.near_dedup.linking import (
    BUCKETS,
    combine_buckets,
    group_by_shared_buckets,
)
from floodpulse.llm.near_dedup.shingles import Similarity, shingle_sets
from floodpulse.llm.words import lengths_to_offsets, concat_ranges, iter_text_blocks
from floodpulse.operators.hashing import splitmix64
from floodpulse.operators.joins import attach

_DOCUMENTS_PER_BATCH = 2000


def sketch_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each text with its ``n_shingles``, shingle set ``fingerprint`` and ``half_keys``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], similarity.shingle_words)
            sizes = np.diff(offsets)
            keys = half_keys(shingles, offsets[:-1][sizes > 0], similarity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles[start:end].tobytes())
                        for start, end in pairwise(offsets)
                    ],
                    "half_keys": pa.ListArray.from_arrays(
                        lengths_to_offsets((sizes > 0) * keys.shape[1]),
                        keys.ravel().view(np.int64),
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, half_keys array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def half_keys(
    shingles: np.ndarray, starts: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a row of half keys per non-empty set. The lowest bit identifies the collection."""
    half_indices = np.arange(2 * similarity.collection_size, dtype=np.uint64)
    seeds = (
        splitmix64(np.arange(len(half_indices) * similarity.hashes_per_half)).astype(
            np.uint32
        )
        | 1
    )
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    minhashes = np.empty((len(seeds), len(starts)), np.uint32)
    for seed, row in zip(seeds, minhashes):
        np.minimum.reduceat(np.multiply(values, seed, out=permuted), starts, out=row)

    keys = splitmix64(half_indices)[:, None]
    for chunk in np.split(minhashes, similarity.hashes_per_half):
        keys = splitmix64(keys ^ chunk)
    return (keys << 1 | half_indices[:, None] & 1).T


def find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Group documents connected, directly or transitively, by a collision in any LSH table.

    Table keys match only if both halves do. Half keys unique to one document are therefore filtered
    out first, so most documents generate no table keys.
    """
    # The version separates texts with the same id, whose half keys would otherwise land in one row.
    version = F.hash("fingerprint").alias("version")
    halves = sketches.select("doc_id", version, explode("half_keys").alias("half"))
    shared_halves = halves.groupBy("half").count().where(col("count") > 1).drop("count")
    return group_by_shared_buckets(
        attach(halves, shared_halves, ["half"], "semi")
        .groupBy("doc_id", "version")
        .agg(collect_set("half").alias("halves"))
        .mapInArrow(_table_keys, BUCKETS)
    )


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            chunk = batch.slice(start, _DOCUMENTS_PER_BATCH)
            halves = pc.list_flatten(chunk["halves"]).to_numpy().view(np.uint64)
            doc_indices = np.repeat(
                np.arange(chunk.num_rows), pc.list_value_length(chunk["halves"])
            )
            is_right = halves & 1 == 1
            right_counts = np.bincount(doc_indices[is_right], minlength=chunk.num_rows)

            left_doc_indices = doc_indices[~is_right]
            pair_counts = right_counts[left_doc_indices]
            left = np.repeat(splitmix64(halves[~is_right]), pair_counts)
            right = halves[is_right][
                concat_ranges(
                    lengths_to_offsets(right_counts)[left_doc_indices], pair_counts
                )
            ]
            doc_ids = chunk["doc_id"].to_numpy()
            yield combine_buckets(
                doc_ids, np.repeat(left_doc_indices, pair_counts), left + right
            )
