"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from floodpulse.operators.shaping import quoted
from floodpulse.storage import materialize

BROADCAST_LIMIT_OPTION = "spark.floodpulse.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

# A sorted key can compress to under a byte on disk but needs dozens in a hash table, so assume a
# minimum size per row. The row count is skipped only for tables under this fraction of the limit.
_MIN_ROW_BYTES = 8
_SKIP_COUNT_FRACTION = 1 / 32

# Keys are counted in this many hash buckets, which bounds the cost of hot key detection.
_KEY_BUCKETS = 1 << 16

_UNHASHABLE = re.compile("map<|variant")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame fits the broadcast limit, by estimated size and row count."""
    size = estimate_size_bytes(df)
    limit = _broadcast_limit(df)
    if size > limit:
        return False
    return size <= limit * _SKIP_COUNT_FRACTION or df.count() * _MIN_ROW_BYTES <= limit


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_OPTION, str(_DEFAULT_BROADCAST_LIMIT))
    )


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup estimated to exceed the broadcast limit, so its actual size is known.

    The optimizer overestimates the size of aggregates and joins, often by orders of magnitude.
    """
    return (
        lookup
        if estimate_size_bytes(lookup) <= _broadcast_limit(lookup)
        else materialize(lookup)
    )


def attach(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with possibly skewed join keys to a lookup with few rows per key.

    A lookup within the size limit is broadcast. Otherwise both sides are shuffled and the hot keys
    are salted. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    lookup = materialize_if_large(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting keys that have more rows than an average partition.

    Only the lookup rows of those keys are replicated. A fact row's salt is a hash of its values and
    input partition ID. This spreads both duplicate rows and keys concentrated in few partitions,
    and is deterministic across task retries.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*on), lit(_KEY_BUCKETS))
    bucket_counts = facts.groupBy(bucket.alias("_slot")).count()
    rows_per_partition = bucket_counts.agg(F.sum("count")).scalar() / num_partitions
    # There are always fewer hot buckets than partitions, which bounds the size of this broadcast.
    hot_buckets = broadcast(
        materialize(
            bucket_counts.where(col("count") > rows_per_partition).select(
                "_slot", ceil(4 * col("count") / rows_per_partition).alias("_ways")
            )
        )
    )
    num_salts = coalesce("_ways", lit(1))

    def with_salt(df: DataFrame, salt) -> DataFrame:
        bucketed = df.withColumn("_slot", bucket).join(hot_buckets, "_slot", "left")
        return bucketed.withColumn("_salt", salt).drop("_slot", "_ways")

    hashable = (
        quoted(name) for name, dtype in facts.dtypes if not _UNHASHABLE.search(dtype)
    )
    salted_facts = with_salt(
        facts, pmod(xxhash64(spark_partition_id(), *hashable), num_salts)
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_asof_forward(
    requests: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_id: str,
    slice_width: int,
) -> DataFrame:
    """Forward as-of join each request to the first event with its key at or after its time.

    Both inputs need ``key`` and a numeric ``time`` column. Ties between events are broken by
    ``event_id``. Adds the struct ``next_event`` with ``time`` and ``event_id``, null if unmatched.

    To avoid a range join, requests and events are unioned into one timeline per key, then split
    into time slices of ``slice_width`` so that a hot key spreads over many tasks. A request with
    no match in its own slice falls back to the first event of a later one.
    """
    timeline = (
        events.select(key, time, event_id)
        .unionByName(requests.select(key, time), allowMissingColumns=True)
        .where(col(key).isNotNull())
        .groupBy(key, time)
        .agg(F.min(event_id).alias(event_id))
        .select(
            key,
            time,
            floor(col(time) / slice_width).alias("slice"),
            when(col(event_id).isNotNull(), struct(time, event_id)).alias("event"),
        )
    )
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_events = (
        timeline.groupBy(key, "slice")
        .agg(F.min("event").alias("event"))
        .select(key, "slice", F.min("event").over(later_slices_window).alias("carried"))
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(desc(time))
    next_events = (
        timeline.withColumn("event", F.min("event").over(slice_window))
        .join(fallback_events, [key, "slice"])
        .select(key, time, coalesce("event", "carried").alias("next_event"))
    )
    return attach(requests, next_events, [key, time])
