"""Connected components over links and shared buckets, with per-task contraction before shuffling.

A links table is an edge list with columns ``doc_id`` and ``to``. A groups table has a row for every
linked document, with its ``doc_id`` and ``group``, the smallest id in its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floodpulse.operators.graph import find_connected_components
from floodpulse.operators.hashing import splitmix64
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

LINK_SCHEMA = "doc_id long, to long"
BUCKETS = "bucket long, doc_id long"

_LINKS_PER_TASK = 1 << 20


def components(links: DataFrame) -> DataFrame:
    """Compute the connected components of ``links`` as a groups table."""
    edges = materialize(links.select("doc_id", "to"))
    num_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    roots = find_connected_components(
        edges.coalesce(num_partitions).mapInArrow(_contract_links, LINK_SCHEMA),
        "doc_id",
        "to",
    )
    root_self_links = roots.select("root").distinct().select("root", "root")
    return roots.union(root_self_links).toDF("doc_id", "group")


def group_by_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Group documents that share a bucket, by linking each to its bucket's smallest id."""
    buckets = materialize(buckets)
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("to"), F.max("doc_id").alias("last"))
        .where(col("to") < col("last"))
        .drop("last")
    )
    links = attach(buckets, shared_buckets, ["bucket"], "inner").where(
        col("doc_id") != col("to")
    )
    return components(links.drop("bucket").distinct())


def combine_buckets(
    doc_ids: np.ndarray, doc_indices: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Combine bucket memberships map-side into one row per input bucket.

    Document ``doc_ids[doc_indices[i]]`` belongs to ``buckets[i]``. Locally connected documents are
    added to a synthetic bucket, and one of them represents the rest in the original buckets. Even a
    hot bucket containing a third of the corpus therefore gets only one row from each task.
    """
    distinct, first_indices, inverse = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    roots = find_local_roots(
        len(doc_ids), doc_indices, doc_indices[first_indices][inverse]
    )
    linked_indices = np.flatnonzero(
        np.bincount(roots, minlength=len(doc_ids))[roots] > 1
    )
    return pa.record_batch(
        {
            "bucket": np.append(
                distinct, splitmix64(doc_ids[roots[linked_indices]])
            ).view(np.int64),
            "doc_id": np.append(
                doc_ids[roots[doc_indices[first_indices]]], doc_ids[linked_indices]
            ),
        }
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of links into star graphs with the same connectivity."""
    buffer, num_links = [], 0
    for batch in batches:
        if num_links >= _LINKS_PER_TASK:
            yield _build_star_links(buffer)
            buffer, num_links = [], 0
        buffer.append(np.stack([batch["doc_id"], batch["to"]]))
        num_links += batch.num_rows
    if buffer:
        yield _build_star_links(buffer)


def _build_star_links(links: list[np.ndarray]) -> pa.RecordBatch:
    doc_ids, nodes = np.unique(np.hstack(links).ravel(), return_inverse=True)
    roots = find_local_roots(len(doc_ids), *nodes.reshape(2, -1))
    return pa.record_batch({"doc_id": doc_ids, "to": doc_ids[roots]})
