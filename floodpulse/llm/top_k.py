"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is
scored by matrix multiplication in one task, which keeps only the top ``k`` per query. The partial
results are merged by tree aggregation, so no task holds more than a block, a shard or a few top-k
lists per query. Nothing is broadcast, so both sides can be arbitrarily large.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    least,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from floodpulse.errors import InputError
from floodpulse.llm.words import lengths_to_offsets, concat_ranges
from floodpulse.operators.shaping import evaluate_once

# Number of scores a task holds in memory at a time.
_TILE_CELLS = 1 << 21
# The loss is the negated score, so that the best entry sorts first.
_TOP_K_SCHEMA = "query_id long, shard int, best array<struct<loss: long, vec_id: long>>"
# Scores beyond 64 bits are clamped to plus or minus this value and raise if they reach the top k.
_OVERFLOW = 2**63 - 1


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``.

    Values remain doubles, which represent them exactly at any magnitude. The result is null if the
    vector is null or has a null or non-finite component.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return (
            when(F.abs(scaled) < 2.0**52, floor(scaled))
            .when(F.abs(scaled) < math.inf, scaled)
            .otherwise(
                raise_error(f"a component of {vector_col} overflows when it is scaled")
            )
        )

    # A null component makes this null, and NaN compares as larger than any number.
    return when(
        forall(vector_col, lambda x: F.abs(x) < math.inf),
        transform(vector_col, quantize_component),
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16384,
    shard_rows: int = 16384,
    fan_in: int = 32,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``vector``, an integer-valued array as from :func:`quantize`.
    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and
    a query with fewer than ``k`` candidates gets all of them.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the smallest vector. Other columns are ignored, and the result is empty if either input is.
    Vectors may be arbitrarily large; only a returned score that overflows 64 bits raises an error.
    """
    if k < 1 or fan_in < 2:
        raise InputError("k must be at least 1 and fan_in at least 2")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(3 * n_cores / n_blocks)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_col,
                pmod(xxhash64("vec_id", "vector"), lit(n_buckets)).cast("int"),
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    top_k_lists = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            bucket_and_replicate(
                _limit_duplicates(candidates, k), "shard", n_shards, "block", n_blocks
            )
        )
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
    parent_shard = floor(col("shard") / fan_in).alias("shard")
    last_shard = max(n_shards - 1, 1)
    while last_shard:
        top_k_lists = top_k_lists.groupBy("query_id", parent_shard).agg(
            merged.alias("best")
        )
        last_shard //= fan_in

    score = -col("col.loss")
    error_msg = format_string(
        "the score of %d for query %d overflows", "col.vec_id", "query_id"
    )
    return top_k_lists.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        when(F.abs(score) < _OVERFLOW, score)
        .otherwise(raise_error(error_msg))
        .alias("score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    rows = df.select(col("vec_id").cast("long"), "vector")
    vectors = evaluate_once(rows, "vector", col("vector"))
    return vectors.dropna().where(forall("vector", lambda x: x.isNotNull()))


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Cap identical rows at ``k``. Extra copies cannot rank and would all hash to one shard."""
    counts = candidates.groupBy("vec_id", "vector").count()
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    return counts.select("vec_id", explode(copies).alias("vector"))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top candidates within one shard."""
    if not block.num_rows or not shard.num_rows:
        return pa.table({})
    pairs = product(
        _split_by_magnitude(block), _split_by_magnitude(shard.sort_by("vec_id"))
    )
    return pa.concat_tables(_search_magnitude_group(*pair, k) for pair in pairs)


def _split_by_magnitude(rows: pa.Table) -> list[pa.Table]:
    """Bucket vectors by norm so that a few large ones do not force a slower dtype on the rest."""
    buckets = np.digitize(_norms(_stack_vectors(rows["vector"])), [2**26, 2**31])
    return [rows.filter(buckets == bucket) for bucket in np.unique(buckets)]


def _search_magnitude_group(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    left, right = _to_exact_matrices(block["vector"], shard["vector"])

    step = max(1, _TILE_CELLS // len(ids))
    tiles = (
        _select_top_k(
            left[start : start + step] @ right.T,
            query_ids[start : start + step],
            ids,
            k,
        )
        for start in range(0, len(left), step)
    )
    counts, scores, top_ids = map(np.concatenate, zip(*tiles))
    entries = pa.StructArray.from_arrays(
        [-scores.astype(np.int64), top_ids], ["loss", "vec_id"]
    )
    top_k_lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), entries)
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "best": top_k_lists}
    )


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the count, scores and ids of each row's top ``k`` matches, excluding self-matches.

    Only scores at or above a row's ``k``-th highest are sorted. The sort is stable, so ties go to
    the lower column index.
    """
    if scores.dtype == object:
        scores = scores.clip(-_OVERFLOW, _OVERFLOW).astype(np.int64)
    sentinel = np.iinfo(np.int64).min
    k = min(k, len(ids))
    scores[query_ids[:, None] == ids] = sentinel
    kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero((scores >= kth_scores) & (scores > sentinel))
    counts = np.bincount(rows, minlength=len(scores))
    order = np.lexsort((-scores[rows, columns], rows))
    top_idx = order[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]
    return (
        np.minimum(counts, k),
        scores[rows[top_idx], columns[top_idx]],
        ids[columns[top_idx]],
    )


def _to_exact_matrices(*operands: pa.ChunkedArray) -> list[np.ndarray]:
    """Stack vectors into matrices of the fastest dtype that keeps their inner products exact."""
    matrices = list(map(_stack_vectors, operands))
    score_bound = math.prod(
        max(float(_norms(matrix).max()), 1.0) for matrix in matrices
    )
    width = min(matrix.shape[1] for matrix in matrices)
    if score_bound >= 2**62:
        return [np.frompyfunc(int, 1, 1)(matrix[:, :width]) for matrix in matrices]
    dtype = np.float64 if score_bound < 2**52 else np.int64
    return [matrix[:, :width].astype(dtype) for matrix in matrices]


def _stack_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, clipping components at 2**63 so that their squares stay finite."""
    return np.linalg.norm(matrix.astype(np.float64).clip(-(2.0**63), 2.0**63), axis=1)
