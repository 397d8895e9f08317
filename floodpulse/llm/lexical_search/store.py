"""Maintain an index incrementally as documents are inserted, updated or deleted.

New documents go into new segments. A segment containing an updated or deleted document is rewritten
without that document's postings, and ``replaces`` records the superseded segment. No text is
re-read. Search derives all its statistics from the segments, so scores match a full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
)

from floodpulse.llm.lexical_search.segments import (
    SEGMENT_SCHEMA,
    build_index_segments,
    remove_documents,
)
from floodpulse.llm.words import iter_arrow_rows
from floodpulse.operators.joins import attach
from floodpulse.sources.versioned import AppendTable
from floodpulse.storage import materialize, scratch_scope


class IndexStore:
    """Store the index segments of a changing corpus in a folder that persists across sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, segment_bytes: int = 16 << 20
    ) -> None:
        self._segments = AppendTable(spark, folder, rows_per_file=1)
        self._segment_bytes = segment_bytes

    def update(
        self,
        documents: DataFrame,
        deletions: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``documents`` and remove ``deletions``, both keyed by ``doc_id``.

        An id in both tables is reindexed, and null or unknown ids delete nothing. Rows are handled
        as in :func:`build_index`. Updates are atomic, so an interrupted one has no effect. Batches
        are numbered from 0, and replaying a batch number is a no-op.
        """
        version = self._segments.next_version()
        if batch is not None and batch < version:
            return
        new_segments = build_index_segments(documents, self._segment_bytes)
        new_segments = new_segments.withColumn("replaces", lit(None).cast("string"))
        with scratch_scope(self._segments.spark):
            if version:
                doc_id = col("doc_id").cast("long")
                ids_to_remove = documents.select(doc_id)
                if deletions is not None:
                    ids_to_remove = ids_to_remove.union(deletions.select(doc_id))
                new_segments = new_segments.unionByName(
                    self._without(ids_to_remove.distinct())
                )
            version = batch or version
            # Segment ids are only used after the commit, so a task retry can safely change them.
            segment_id = concat_ws("-", lit(version), monotonically_increasing_id())
            self._segments.commit(
                new_segments.withColumn("segment", segment_id), version
            )

    def read(self) -> DataFrame:
        """Return the current segments as an index for :func:`search`."""
        all_segments = self._segments.read()
        replaced_ids = materialize(
            all_segments.select(col("replaces").alias("segment")).dropna()
        )
        return attach(
            all_segments.where("n_terms > 0").drop("replaces"),
            replaced_ids,
            ["segment"],
            "anti",
        )

    def _without(self, ids_to_remove: DataFrame) -> DataFrame:
        """Rewrite segments whose ``doc_ids`` overlap ``ids_to_remove``, dropping those documents."""

        def rewrite_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in iter_arrow_rows(batches):
                rewritten = remove_documents(segment, segment["gone"].values.to_numpy())
                yield rewritten.append_column(
                    "replaces", pa.repeat(segment["segment"], 1)
                )

        segments = self.read()
        segment_docs = segments.select("segment", explode("doc_ids").alias("doc_id"))
        matched_docs = attach(segment_docs, ids_to_remove, ["doc_id"], "semi")
        deletions_by_segment = materialize(
            matched_docs.groupBy("segment").agg(collect_set("doc_id").alias("gone"))
        )
        affected_segments = attach(segments, deletions_by_segment, ["segment"], "inner")
        return affected_segments.mapInArrow(
            rewrite_segments, f"{SEGMENT_SCHEMA}, replaces string"
        )
