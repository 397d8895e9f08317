"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

1. :mod:`.banding` hashes each text once. Exact duplicates are handled separately, and documents
   that collide in any LSH table form candidate groups. No candidate pairs are generated.
2. :mod:`.crowds` splits groups that are too large for one task, without losing any links.
3. :mod:`.verification` compares full shingle sets within each group, one bounded tile at a time.
   :mod:`.traits` avoids quadratic cost on groups of templated texts.
4. :mod:`.linking` computes connected components from buckets and links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, min_by, to_json, xxhash64

from floodpulse.llm.frames import join_lookup, select_texts_with_id
from floodpulse.llm.near_dedup.banding import find_candidate_groups, sketch_texts
from floodpulse.llm.near_dedup.linking import components
from floodpulse.llm.near_dedup.shingles import Similarity
from floodpulse.llm.near_dedup.verification import find_verified_links
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize_iteration, materialize

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept`` (true for that id). Every link is verified on the full sets of 64-bit
    shingle hashes, and the threshold is inclusive. Each task processes at most about two blocks of
    ``block_bytes`` of text.

    A text that is null, empty or has no words has no shingles and matches nothing. Rows that share
    an id are all returned, and the id gets the links of all their texts. Rows with a null id are
    dropped. Texts are never truncated, other columns are ignored, and empty input gives an empty
    result.
    """
    texts = select_texts_with_id(documents)
    sketches = materialize(sketch_texts(texts, similarity))
    return materialize_iteration(
        sketches, lambda df: _assign_components(texts, df, similarity, block_bytes)
    )


def _assign_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    non_empty = sketches.where(col("n_shingles") > 0)
    distinct_sketches = materialize(
        non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            first("half_keys").alias("half_keys"),
            count("*").alias("copies"),
        )
    )
    duplicated = distinct_sketches.where(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("to")
    )
    exact_links = attach(
        non_empty.select("fingerprint", "doc_id"), duplicated, ["fingerprint"], "inner"
    )

    near_links = find_verified_links(
        texts, find_candidate_groups(distinct_sketches), similarity, block_bytes
    )
    groups = components(near_links.unionByName(exact_links.drop("fingerprint")))
    component_id = coalesce("group", "doc_id")
    return attach(sketches.select("doc_id", "n_shingles"), groups, ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, a row hash breaks the tie. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(id_counts.where(~col("kept") | (col("count") > 1)))
    join_key = col("doc_id").cast("long")
    unaffected_rows = join_lookup(documents, affected_ids, "anti", doc_id=join_key)
    if affected_ids.where("kept").isEmpty():
        return unaffected_rows.select("row.*")
    duplicate_id_rows = join_lookup(
        documents, affected_ids.where("kept"), "semi", doc_id=join_key
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unaffected_rows.unionByName(
        duplicate_id_rows.groupBy("doc_id").agg(canonical_row)
    ).select("row.*")
