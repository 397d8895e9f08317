"""Ranked lexical search with integer BM25 scores.

:func:`build_index` builds one inverted index segment per chunk of documents, within each partition.
:func:`search` joins blocks of queries to those segments, using corpus-wide term weights, and merges
each query's partial top-k results. Texts and postings are not shuffled unless the queries are too
large to broadcast. :mod:`.evaluation` describes how a query is evaluated against a segment.
An :class:`IndexStore` updates the segments incrementally as the corpus changes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
)

from floodpulse.errors import InputError
from floodpulse.llm.frames import top_n_per_group, sanitize_text
from floodpulse.llm.lexical_search.evaluation import TopKCollector, collect_top_k
from floodpulse.llm.lexical_search.segments import (
    TERM_PATTERN,
    Bm25,
    build_index,
    build_scored_lists,
)
from floodpulse.llm.lexical_search.store import IndexStore
from floodpulse.llm.words import iter_arrow_rows
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

__all__ = ["Bm25", "IndexStore", "build_index", "search"]


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 1 << 16,
) -> DataFrame:
    """Return the exact top ``k`` documents for each query, given as ``query_id`` and ``text``.

    Returns ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``, for positive scores only.
    Ties go to the smaller ``doc_id``. Each distinct term counts once regardless of query length,
    and rows that share an id form one query. Queries with a null id or no indexed terms return no
    rows. Other columns are ignored, and an empty index or query table gives an empty result.
    """
    if k < 1 or block_terms < 1:
        raise InputError("k and block_terms must be at least 1")
    n_documents, n_terms = (
        index.agg(F.sum("n_documents"), F.sum("n_terms")).fillna(0).first()
    )
    weighted_terms = materialize(_weight_query_terms(index, queries, n_documents))
    max_block_id = max(math.ceil(weighted_terms.count() / block_terms) - 1, 0)
    block_id = pmod(F.hash("query_id"), lit(max_block_id + 1)).alias("block")
    entry = struct("query_id", "term", "weight")
    query_blocks = weighted_terms.groupBy(block_id).agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segments in groupby(
            iter_arrow_rows(batches), lambda row: row["block"].as_py()
        ):
            yield _search_segments(segments, k, scoring, n_documents, n_terms)

    segment_block_pairs = index.withColumn(
        "block", explode(sequence(lit(0), lit(max_block_id)))
    )
    candidates = attach(
        segment_block_pairs, query_blocks, ["block"], "inner"
    ).mapInArrow(search_partition, "query_id long, doc_id long, score long")
    top_k = top_n_per_group(candidates, "query_id", [desc("score"), "doc_id"], k)
    return top_k.select("query_id", "rank", "doc_id", "score")


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, n_documents: int
) -> DataFrame:
    """Return each query's distinct indexed terms that have a positive IDF ``weight``."""
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = explode(regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    query_terms = materialize(
        queries.select(col("query_id").cast("long"), term).dropna().distinct()
    )
    doc_freqs = index.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    idf_ratio = lit(2.0 * n_documents + 2) / (2 * F.sum("holders") + 1)
    weights = (
        attach(doc_freqs, query_terms.select("term").distinct(), ["term"], "semi")
        .groupBy("term")
        .agg(floor(1000 * log(idf_ratio)).alias("weight"))
    )
    return attach(query_terms, weights.where(col("weight") > 0), ["term"], "inner")


def _search_segments(
    segments: Iterator[pa.StructScalar],
    k: int,
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
) -> pa.RecordBatch:
    """Evaluate one query block, carrying each query's score threshold across the segments."""
    collectors: list[TopKCollector] = []
    for segment in segments:
        # All rows have the same queries, but caching the first row's would retain its whole batch.
        query_ids, query_terms, weights = segment["entries"].values.flatten()
        unique_ids, starts = np.unique(query_ids.to_numpy(), return_index=True)
        collectors = collectors or [TopKCollector(k) for _ in unique_ids]
        posting_lists = build_scored_lists(
            segment, query_terms, weights.to_numpy(), scoring, n_documents, n_terms
        )
        doc_ids = segment["doc_ids"].values.to_numpy()
        for collector, (start, end) in zip(
            collectors, pairwise([*starts, len(query_terms)])
        ):
            collect_top_k(
                list(filter(None, posting_lists[start:end])), doc_ids, collector
            )
    return pa.record_batch(
        {
            "query_id": np.repeat(
                unique_ids, [len(collector.doc_ids) for collector in collectors]
            ),
            "doc_id": np.concatenate([collector.doc_ids for collector in collectors]),
            "score": np.concatenate([collector.scores for collector in collectors]),
        }
    )
