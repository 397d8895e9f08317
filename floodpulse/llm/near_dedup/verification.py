"""Verify near-duplicate candidates on their full shingle sets, one bounded tile at a time.

Each tile computes its intersections as one matrix product and emits at most one link per document.
Most groups fit in a single tile. Larger groups are partitioned into blocks, and each block is
compared with the first, which connects most of a duplicate cluster in linear time. Only documents
still outside the group's largest component are then compared with all other blocks. If there are
many, :mod:`.traits` first splits them into subgroups, and signatures are shuffled instead of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    when,
)

from floodpulse.llm.near_dedup.crowds import split_oversized_groups
from floodpulse.llm.near_dedup.linking import LINK_SCHEMA, components, find_local_roots
from floodpulse.llm.near_dedup.shingles import Similarity, rows_with_sets
from floodpulse.llm.near_dedup.tiles import (
    BLOCKS_PER_TILE,
    assign_block,
    outer_blocks_exceed_tile,
    assign_tiles,
    plan_tiles,
    block_weight,
)
from floodpulse.llm.near_dedup.traits import (
    SIGNATURE_COLUMNS,
    refine_groups,
    rows_with_traits,
    compute_signatures,
)
from floodpulse.operators.hashing import splitmix64
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

_COLUMNS_PER_BATCH = 2048
_LINKS_PER_BATCH = 10_000


def find_verified_links(
    texts: DataFrame, groups: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return verified links with the same connected components as all similar in-group pairs."""
    weighted = texts.withColumn(
        "weight", block_weight(octet_length("text"), block_bytes)
    )
    grouped = attach(weighted, groups, ["doc_id"], "inner")
    # Blocks are assigned by a materialized row id, which also spreads out rows with the same doc_id.
    members = materialize(
        grouped.withColumn("row", monotonically_increasing_id()), bulky=True
    )
    oversized_groups = _find_oversized_groups(members)
    num_blocks = oversized_groups.agg(F.sum("blocks")).first()[0]
    if not num_blocks:
        return _compare(members, array(lit(0)), similarity)

    oversized_members = attach(members, oversized_groups, ["group"], "semi").drop(
        "group"
    )
    subgroups = split_oversized_groups(
        oversized_members, num_blocks, similarity, key="row"
    )
    regrouped = materialize(
        attach(oversized_members, subgroups, ["doc_id"], "inner"), bulky=True
    )
    still_oversized = _find_oversized_groups(regrouped)
    members = attach(members, oversized_groups, ["group"], "anti").unionByName(
        regrouped
    )
    links = _compare_with_first_block(
        attach(members, still_oversized, ["group"]), similarity
    )
    if still_oversized.isEmpty():
        return links

    component_links = components(links).withColumnRenamed("group", "to")
    with_components = attach(
        attach(regrouped, still_oversized, ["group"], "semi"),
        component_links,
        ["doc_id"],
    )
    with_components = with_components.withColumn("component", coalesce("to", "doc_id"))
    return component_links.unionByName(
        _compare_outside_largest_component(with_components, similarity, block_bytes)
    )


def similar_roots(
    sets: Sequence[np.ndarray],
    percent: int,
    sizes: Sequence[int] | None = None,
    element_weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Return, for each set, the index of the first set in its component of the similarity graph.

    For trait sets, ``sizes`` is the shingle count per set and ``element_weights`` the shingle count
    per trait.
    """
    lengths = [len(elements) for elements in sets]
    sizes = np.array(sizes or lengths)
    set_idx = np.repeat(np.arange(len(sets)), lengths)
    _, shingle_idx, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Collapse shingles that occur in exactly the same sets into one weighted matrix column.
    membership_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(membership_hashes, shingle_idx, splitmix64(set_idx))
    shared = np.flatnonzero(doc_freqs > 1)
    _, first_idx, inverse = np.unique(
        membership_hashes[shared], return_index=True, return_inverse=True
    )
    shingle_weights = np.empty(len(doc_freqs))
    shingle_weights[shingle_idx] = element_weights
    column_weights = np.bincount(inverse, shingle_weights[shared])
    column_idx = np.full(len(doc_freqs), -1)
    column_idx[shared[first_idx]] = np.arange(len(column_weights))
    column_idx = column_idx[shingle_idx]

    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(column_weights), _COLUMNS_PER_BATCH):
        batch_weights = column_weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (column_idx >= start) & (column_idx < start + len(batch_weights))
        matrix = np.zeros((len(sets), len(batch_weights)))
        matrix[set_idx[in_batch], column_idx[in_batch] - start] = 1
        overlaps += (matrix * batch_weights) @ matrix.T
    # Jaccard threshold, equivalent to 100 * intersection >= percent * union.
    overlaps *= 100 + percent
    return find_local_roots(
        len(sets), *np.nonzero(overlaps >= percent * np.add.outer(sizes, sizes))
    )


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    """Return the groups that exceed one tile, with their size in ``blocks``."""
    sizes = members.groupBy("group").agg(ceil(F.sum("weight")).alias("blocks"))
    return materialize(sizes.where(col("blocks") > BLOCKS_PER_TILE))


def _compare_with_first_block(members: DataFrame, similarity: Similarity) -> DataFrame:
    num_blocks = coalesce("blocks", lit(BLOCKS_PER_TILE))
    tiles = when(assign_block(num_blocks) == 0, sequence(lit(1), num_blocks - 1))
    return _compare(
        members, tiles.otherwise(array(assign_block(num_blocks))), similarity
    )


def _compare_outside_largest_component(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Compare documents outside each group's largest ``component`` with all their candidates."""
    any_size = lit(0)
    layout = plan_tiles(members, ["group"], any_size)
    unskewed_members = attach(
        members, layout.where(~outer_blocks_exceed_tile()), ["group"], "inner"
    )
    links = _compare(unskewed_members, assign_tiles(any_size), similarity)

    skewed_layout = layout.where(outer_blocks_exceed_tile())
    num_blocks = skewed_layout.agg(
        F.sum(col("outer_blocks") + col("core_blocks"))
    ).first()[0]
    if not num_blocks:
        return links
    skewed_members = attach(members, skewed_layout.select("group"), ["group"], "semi")
    signatures = compute_signatures(skewed_members, num_blocks, similarity, block_bytes)
    return links.unionByName(_compare_signatures(signatures, similarity.percent))


def _compare(members: DataFrame, tiles: Column, similarity: Similarity) -> DataFrame:
    """Replicate each document to its ``tiles`` and link similar documents within each tile."""
    return _link_in_tiles(
        members.select("group", explode(tiles).alias("tile"), "doc_id", "text"),
        lambda batches: rows_with_sets(batches, similarity.shingle_words),
        lambda rows, sets: similar_roots(sets, similarity.percent),
    )


def _compare_signatures(signatures: DataFrame, percent: int) -> DataFrame:
    def find_roots(rows: Sequence[dict], traits: Sequence[np.ndarray]) -> np.ndarray:
        weights = np.concatenate([row["weights"] for row in rows])
        return similar_roots(traits, percent, [row["size"] for row in rows], weights)

    tile = explode("tiles").alias("tile")
    tiled = refine_groups(signatures, percent).select(
        "group", tile, "doc_id", *SIGNATURE_COLUMNS
    )
    return _link_in_tiles(tiled, rows_with_traits, find_roots)


def _link_in_tiles(
    tiled: DataFrame, read_sets: Callable, find_roots: Callable
) -> DataFrame:
    """Repartition by ``group`` and ``tile``, and link each document to its root within the tile."""

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, tile in groupby(
            read_sets(batches), lambda item: (item[0]["group"], item[0]["tile"])
        ):
            rows, sets = zip(*tile)
            doc_ids = [row["doc_id"] for row in rows]
            for doc_id, root in zip(doc_ids, find_roots(rows, sets)):
                if doc_id != doc_ids[root]:
                    yield {"doc_id": doc_id, "to": doc_ids[root]}

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = iter_links(batches)
        while rows := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    partitioned = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return partitioned.mapInArrow(compare_partition, LINK_SCHEMA)
