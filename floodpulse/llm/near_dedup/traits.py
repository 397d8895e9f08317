"""Split skewed groups of documents that overlap but rarely match, such as templated text.

A trait is an equivalence class of shingles that occur in exactly the same documents: a template is
one trait, and so is each value of a field. A document's traits, in ascending document frequency,
form a compact signature from which exact intersection sizes can be computed.

Splitting uses recursive prefix filtering. Two similar documents can differ in only a few shingles,
so their first shared trait appears early in both signatures, their second soon after it, and so on.
A skewed group is therefore split by first shared trait, and subgroups that are still skewed by the
second. A document is replicated to several subgroups, and every similar pair shares at least one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from floodpulse.llm.near_dedup.crowds import NamedArrays, map_with_shingle_totals
from floodpulse.llm.near_dedup.shingles import Similarity
from floodpulse.llm.near_dedup.tiles import (
    outer_blocks_exceed_tile,
    assign_tiles,
    plan_tiles,
    block_weight,
)
from floodpulse.llm.words import lengths_to_offsets, segment_indices
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import union_extracts
from floodpulse.storage import materialize

# ``remaining[i]`` is a suffix sum: the number of shingles in trait ``i`` and all later traits.
SIGNATURE_COLUMNS = ("size", "traits", "remaining")

_PASSTHROUGH_COLUMNS = ["row", "doc_id", "group", "component"]
_TRAIT_BYTES = 16
# Split only if the subgroups cost less than this fraction of the group, to bound the iterations.
_MAX_SPLIT_COST_RATIO = 0.9


def compute_signatures(
    members: DataFrame, num_blocks: int, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Replace each member's text with its signature and the signature's ``weight``."""
    passthrough_ddl = ", ".join(f"{name} long" for name in _PASSTHROUGH_COLUMNS)
    schema = f"{passthrough_ddl}, size long, traits array<long>, remaining array<long>"
    texts = members.select(*_PASSTHROUGH_COLUMNS, "text")
    signatures = map_with_shingle_totals(
        texts,
        num_blocks,
        similarity,
        "row",
        _compute_block_signatures,
        schema,
        marked=True,
    )
    weight = block_weight(F.size("traits").cast("long") * _TRAIT_BYTES, block_bytes)
    return materialize(signatures.withColumn("weight", weight), bulky=True)


def refine_groups(signatures: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per signature and refined ``group``, with its assigned ``tiles``.

    Any two similar documents in the same group but different components share a tile.
    """
    group_keys = ["parent", "group"]
    host_size = col("host_size")
    initial_columns = {"parent": col("group"), "host_size": col("size")}
    members = signatures.withColumns(
        initial_columns | {"next": lit(0), "matched": lit(0)}
    )
    layout = plan_tiles(members, group_keys, host_size)
    with_layout, finalized = attach(members, layout, group_keys, "inner"), []
    while not (skewed_layout := layout.where(outer_blocks_exceed_tile())).isEmpty():
        members = _split_by_next_trait(
            with_layout.where(outer_blocks_exceed_tile()), threshold_percent
        )
        subgroup_layout = plan_tiles(members, group_keys, host_size)
        groups_to_split = materialize(
            _select_groups_to_split(skewed_layout, subgroup_layout)
        )
        if groups_to_split.isEmpty():
            break
        finalized.append(attach(with_layout, groups_to_split, ["group"], "anti"))
        layout = attach(
            subgroup_layout, groups_to_split.toDF("parent"), ["parent"], "semi"
        )
        active_members = materialize(attach(members, layout, group_keys, "inner"))
        with_layout = attach(
            active_members,
            signatures.select("row", "doc_id", *SIGNATURE_COLUMNS),
            ["row"],
            "inner",
        )
    columns = (
        "group",
        "doc_id",
        *SIGNATURE_COLUMNS,
        assign_tiles(host_size).alias("tiles"),
    )
    return union_extracts([df.select(*columns) for df in (*finalized, with_layout)])


def rows_with_traits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield ``(row, traits)`` pairs, adding each trait's shingle count to the row as ``weights``."""
    for batch in batches:
        split_points = lengths_to_offsets(pc.list_value_length(batch["traits"]))[1:-1]
        traits, remaining = (
            np.split(pc.list_flatten(batch[name]).to_numpy(), split_points)
            for name in SIGNATURE_COLUMNS[1:]
        )
        rows = batch.drop_columns(list(SIGNATURE_COLUMNS[1:])).to_pylist()
        for row, row_traits, row_remaining in zip(rows, traits, remaining):
            yield row | {"weights": -np.diff(row_remaining, append=0)}, row_traits


def _compute_block_signatures(
    block: pa.Table, bounds: np.ndarray, held: NamedArrays
) -> pa.Table:
    is_shared = held["counts"] > 1
    doc_idx = segment_indices(bounds)[is_shared]
    trait_hashes = held["marks"][is_shared]
    trait_hashes = trait_hashes[
        np.lexsort((trait_hashes, held["counts"][is_shared], doc_idx))
    ]
    trait_starts = np.flatnonzero(
        np.diff(doc_idx, prepend=-1) | np.diff(trait_hashes, prepend=0)
    )
    doc_range = np.arange(block.num_rows + 1)
    remaining = (
        np.searchsorted(doc_idx, doc_range)[doc_idx[trait_starts] + 1] - trait_starts
    )
    offsets = np.searchsorted(doc_idx[trait_starts], doc_range)
    return (
        block.select(_PASSTHROUGH_COLUMNS)
        .append_column("size", pa.array(np.diff(bounds)))
        .append_column(
            "traits", pa.ListArray.from_arrays(offsets, trait_hashes[trait_starts])
        )
        .append_column("remaining", pa.ListArray.from_arrays(offsets, remaining))
    )


def _split_by_next_trait(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Explode each member into one subgroup per trait that could be the next shared with a match.

    ``matched`` counts the shingles in the traits that define the member's group. The position after
    the last trait means that no further trait is shared. The smaller document of a similar pair is
    always a host (has a non-null ``host_size``).
    """
    size = col("size")
    matched = col("matched")
    num_traits = F.size("traits")

    def max_overlap(pos: Column) -> Column:
        """Return the largest possible intersection if unmatched traits before ``pos`` are skipped."""
        return matched + coalesce(get("remaining", pos), lit(0))

    def can_meet_threshold(pos: Column, other_size: Column) -> Column:
        return (100 + threshold_percent) * max_overlap(pos) >= threshold_percent * (
            size + other_size
        )

    def is_candidate(pos: Column) -> Column:
        return can_meet_threshold(pos, col("smallest_host")) & (
            100 * max_overlap(pos) >= threshold_percent * size
        )

    def build_subgroup(pos: Column) -> Column:
        return struct(
            xxhash64("group", get("traits", pos)).alias("group"),
            least(pos + 1, num_traits).alias("next"),
            (matched + max_overlap(pos) - max_overlap(pos + 1)).alias("matched"),
            when(can_meet_threshold(pos, size), size).alias("host_size"),
        )

    subgroups = transform(
        F.filter(sequence("next", num_traits), is_candidate), build_subgroup
    )
    parent = col("group").alias("parent")
    return members.select(parent, "row", "component", "weight", inline(subgroups))


def _select_groups_to_split(
    skewed_layout: DataFrame, subgroup_layout: DataFrame
) -> DataFrame:
    split_costs = (
        subgroup_layout.groupBy("parent").agg(F.sum("cost")).toDF("group", "split_cost")
    )
    should_split = zeroifnull("split_cost") < _MAX_SPLIT_COST_RATIO * col("cost")
    return (
        skewed_layout.join(split_costs, "group", "left")
        .where(should_split)
        .select("group")
    )
