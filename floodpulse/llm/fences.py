"""Outlier thresholds (fences) per language and source, fitted from mergeable quantile sketches.

Values are counted in logarithmic buckets, giving a sketch with a fixed relative error that merges
by addition (Masson et al., "DDSketch", 2019). A group's spread is the larger of its interquartile
range and its tail width. To keep outliers from inflating the tail, it is estimated by forward search
(Hadi, 1992), which starts at the median and expands using only the current inliers. Fences depend
on quantiles rather than absolute counts, so rare outliers do not widen them at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnotnull,
    isnull,
    log1p,
    map_from_entries,
    struct,
    when,
)

from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

# Bucket widths grow geometrically by _BUCKET_GROWTH, starting from values of about _RESOLUTION.
_BUCKET_GROWTH = 1.02
_RESOLUTION = 1e-3
# Fraction of inlier texts above the tail quantile.
_TAIL = 0.01

_FENCE_SCHEMA = "lang string, source string, rule string, median double, spread double"


@dataclass(frozen=True)
class Sketch:
    """A quantile sketch: values in ascending order and the text count for each."""

    values: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, bucket_counts: Sequence[Sequence[int]]) -> Sketch:
        """Build a sketch from ``(bucket, text count)`` pairs."""
        buckets, counts = np.array(sorted(bucket_counts), float).T
        return cls((_BUCKET_GROWTH**buckets - 1) * _RESOLUTION, counts)

    def quantile(self, q: float) -> float:
        """Return the smallest value whose cumulative fraction of texts is at least ``q``."""
        cumulative = np.cumsum(self.texts)
        return float(self.values[np.searchsorted(cumulative, q * cumulative[-1])])

    def up_to(self, limit: float) -> Sketch:
        """Return a sketch without the values above ``limit``."""
        return Sketch(
            self.values[self.values <= limit], self.texts[self.values <= limit]
        )

    def leaning_on(self, prior: Sketch, prior_weight: float) -> Sketch:
        """Merge with a ``prior`` sketch rescaled to a total of ``prior_weight`` texts."""
        values = np.append(self.values, prior.values)
        weights = np.append(self.texts, prior.texts * prior_weight / prior.texts.sum())
        order = np.argsort(values, kind="stable")
        return Sketch(values[order], weights[order])


def bucket_of(value: Column) -> Column:
    """Return the bucket index of a non-negative value. 2,600 buckets cover any count."""
    return F.round(log1p(value / _RESOLUTION) / math.log(_BUCKET_GROWTH)).cast("int")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up each rule's ``ratios`` and ``steps`` to the source, language and corpus levels.

    ``source`` is null in language-level rows; ``lang`` is also null in corpus-level rows.
    """
    bucket_keys = ["rule", "is_step", "bucket"]
    grouping_sets = [
        ["lang", "source", *bucket_keys],
        ["lang", *bucket_keys],
        bucket_keys,
    ]
    totals = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("texts").alias("texts")
    )
    bucket_entry = array("bucket", "texts")
    return totals.groupBy("lang", "source", "rule").agg(
        collect_list(when(~col("is_step"), bucket_entry)).alias("ratios"),
        collect_list(when(col("is_step"), bucket_entry)).alias("steps"),
    )


def fit_fences(
    sketches: DataFrame, spread_multiplier: float, prior_weight: float
) -> DataFrame:
    """Fit ``fences``, a map from rule to ``median`` and ``spread``, per ``lang`` and ``source``."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fitted = [
                fit_fence(row_levels.as_py(), spread_multiplier, prior_weight)
                for row_levels in batch["levels"]
            ]
            medians, spreads = zip(*fitted)
            keys = {name: batch[name] for name in ("lang", "source", "rule")}
            yield pa.record_batch(keys | {"median": medians, "spread": spreads})

    merged = materialize(merge_sketches(sketches))
    sketch_pair = struct("ratios", "steps")
    is_source = isnotnull("source")
    corpus = merged.where(isnull("lang")).select("rule", sketch_pair.alias("corpus"))
    languages = merged.where(~is_source).select(
        "lang", "rule", sketch_pair.alias("language")
    )
    sources = attach(
        attach(merged.where(is_source), languages, ["lang", "rule"]), corpus, ["rule"]
    )
    fence_entry = struct("rule", struct("median", "spread"))
    levels = array("corpus", "language", sketch_pair).alias("levels")
    return materialize(
        sources.select("lang", "source", "rule", levels)
        .mapInArrow(fit_batches, _FENCE_SCHEMA)
        .groupBy("lang", "source")
        .agg(map_from_entries(collect_list(fence_entry)).alias("fences"))
    )


def fit_fence(
    levels: Sequence[dict], spread_multiplier: float, prior_weight: float
) -> tuple[float, float]:
    """Return the median and spread of the last group in ``levels``, ordered from coarse to fine.

    Each group is shrunk toward its parent, a prior worth ``prior_weight`` texts whose influence
    decays as the group grows. For the tail, that weight is scaled by ``0.25 / _TAIL``, since tail
    observations are rarer. The spread is at least the width of the median's bucket, and at least
    the change that one count makes in a typical text.
    """
    prior, prior_tail = None, 0.0
    for level in levels:
        observed = Sketch.of(level["ratios"])
        sketch = observed.leaning_on(prior, prior_weight) if prior else observed
        q1, median, q3 = map(sketch.quantile, (0.25, 0.5, 0.75))
        min_spread = max(q3 - q1, Sketch.of(level["steps"]).quantile(0.5))
        prior_tail_weight = prior_weight * 0.25 / _TAIL if prior else 0
        tails = [
            _widen_spread_to_tail(sketch, median, min_spread, spread_multiplier),
            prior_tail,
        ]
        prior = sketch
        prior_tail = float(
            np.average(tails, weights=[observed.texts.sum(), prior_tail_weight])
        )
    return median, max(
        min_spread, prior_tail, (median + _RESOLUTION) * (_BUCKET_GROWTH - 1)
    )


def _widen_spread_to_tail(
    sketch: Sketch, median: float, spread: float, spread_multiplier: float
) -> float:
    """Widen ``spread`` to the inliers' tail width until convergence, and return that tail width."""
    while (
        tail := sketch.up_to(median + spread_multiplier * spread).quantile(1 - _TAIL)
        - median
    ) > spread:
        spread = tail
    return tail
