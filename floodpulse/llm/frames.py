"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from floodpulse.functions import ColumnOrName
from floodpulse.operators.joins import attach

# Number of salt buckets per group in the first top-N pass.
_TOP_N_SALT_BUCKETS = 256


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text`` from rows with a non-null ID."""
    return documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, how: str, **join_keys: Column
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``join_keys``, which maps lookup columns to expressions on ``df``.

    The columns of ``df`` are nested in a ``row`` struct to avoid name collisions.
    """
    keyed = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in join_keys.items())
    )
    return attach(keyed, lookup, list(join_keys), how)


def sample_by_key_hash(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Return all rows for the ``num_keys`` distinct keys with the smallest hashes.

    The sample is deterministic regardless of row order. Only the key column is scanned to find the
    hash threshold.
    """
    key_hash = xxhash64(key)
    smallest_hashes = (
        df.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(num_keys)
    )
    return df.where(key_hash <= lit(smallest_hashes.agg(F.max("draw")).first()[0]))


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Groups are salted to avoid skew: only the top rows of each salt bucket reach the final ranking.
    """
    salt = pmod(xxhash64(*df.columns), lit(_TOP_N_SALT_BUCKETS))
    for partition_cols in ([group_col, salt], [group_col]):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("rank", rank).where(col("rank") <= limit)
    return df


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ``(start, end)`` spans and merge overlapping or adjacent ones."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge overlapping or adjacent spans of ``text`` and replace each with ``replacement``."""
    segments, position = [], 0
    for start, end in merge_spans(spans):
        segments.append(text[position:start])
        position = end
    return replacement.join([*segments, text[position:]])
