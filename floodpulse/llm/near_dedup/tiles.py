"""Assign the documents of a candidate group to tiles for pairwise comparison.

A group is hash-partitioned into blocks of bounded weight, and a tile is a pair of blocks. The
group's core is a set of documents that need not be compared with one another. Every outer
(non-core) block is paired with all blocks, so the cost is linear as long as there are few outer
blocks. A group whose outer blocks exceed one tile is considered skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from floodpulse.storage import materialize

BLOCKS_PER_TILE = 2

# Fixed per-document overhead in bytes, which bounds the number of documents in a block.
_DOCUMENT_BYTES = 4096


def block_weight(payload_bytes: Column, block_bytes: int) -> Column:
    """Return the fraction of a block that a document occupies."""
    return (payload_bytes + _DOCUMENT_BYTES) / block_bytes


def assign_block(num_blocks: Column) -> Column:
    """Hash the materialized ``row`` id to one of ``num_blocks`` blocks."""
    return pmod(xxhash64("row"), greatest(num_blocks, lit(1)))


def plan_tiles(members: DataFrame, key: Sequence[str], host_size: Column) -> DataFrame:
    """Compute the tile layout of each group in which two ``component`` values may still be linked.

    Members with a ``host_size`` are hosts. The rest (``guests``) are probe-only and can only match
    a host. The core is the largest component by weight, or all probe-only members if their total
    weight is greater, in which case ``core`` is null. ``cost`` is the total weight of the group's
    tiles.
    """
    component_stats = members.groupBy(*key, "component").agg(
        F.sum("weight").alias("weight"),
        F.sum(when(host_size.isNull(), col("weight"))).alias("guests"),
        F.min(host_size).alias("host_size"),
    )
    total_weight = F.sum("weight")
    largest = F.max(struct("weight", "component"))
    is_tiled = total_weight > BLOCKS_PER_TILE
    core_weight = when(
        is_tiled, greatest(largest["weight"], F.sum("guests"))
    ).otherwise(0)
    outer_blocks = when(is_tiled, ceil(total_weight - core_weight)).otherwise(1)
    layout = component_stats.groupBy(*key).agg(
        count("*").alias("components"),
        F.min("host_size").alias("smallest_host"),
        when(core_weight == largest["weight"], largest["component"]).alias("core"),
        outer_blocks.alias("outer_blocks"),
        ceil(core_weight).alias("core_blocks"),
        (
            total_weight * outer_blocks
            + (total_weight - core_weight) * ceil(core_weight)
        ).alias("cost"),
    )
    return materialize(
        layout.where((col("components") > 1) & isnotnull("smallest_host"))
    )


def outer_blocks_exceed_tile() -> Column:
    """Return whether a layout has more outer blocks than fit in one tile."""
    return col("outer_blocks") > BLOCKS_PER_TILE


def assign_tiles(host_size: Column) -> Column:
    """Return the tile ids for a member that has been joined to its group's layout."""
    num_outer = col("outer_blocks")
    num_core = col("core_blocks")
    in_core = (num_core > 0) & coalesce(
        col("component") == col("core"), host_size.isNull()
    )
    block = when(in_core, num_outer + assign_block(num_core)).otherwise(
        assign_block(num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, num_outer).otherwise(num_outer + num_core) - 1
    )
    return transform(
        paired_blocks,
        lambda other: least(block, other) + greatest(block, other) * num_outer,
    )
