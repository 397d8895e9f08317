"""Quality rules whose thresholds adapt to each language and source.

Metrics are computed once per document and aggregated into mergeable quantile sketches.
:mod:`.fences` derives each group's outlier thresholds (fences) from its sketches, and these are
joined back to the documents. Only outliers are rejected, so a clean source does not lose a fixed
fraction of its documents, as it would with a percentile cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from floodpulse.llm.fences import bucket_of, fit_fences
from floodpulse.llm.frames import join_lookup, sanitize_text
from floodpulse.llm.words import (
    Words,
    segment_indices,
    split_words,
    sum_segments,
    iter_text_blocks,
)
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = list(b"#*$%&|<>")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must not be an outlier within a document's group."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or 0 for a text without words."""
        return col(self.count) / greatest(self.per, lit(1))

    @property
    def step(self) -> Column:
        """The change in the ratio when its numerator increases by one."""
        return 1 / greatest(self.per, lit(1))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capital_words", "n_words"),
    QualityRule("letterless_words", "n_letterless_words", "n_words"),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_words", "n_repeat_words", "n_words"),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spread_multiplier: float = 4.0,
    prior_texts: float = 30,
) -> DataFrame:
    """Compute metrics for every document and flag whether it passes the quality rules.

    A document is ``base_failed`` if it has fewer than 50 words, or more than half of them are in
    repeated trigrams. Any other document is ``kept`` unless one of its ratios deviates from the
    median for its ``lang`` and ``source`` by more than ``spread_multiplier`` times the spread. The
    spread comes from the group's sketch, plus the rule's step for this document, because short
    texts have coarse ratios. Estimates for each source are shrunk toward its language, and those
    for each language toward the corpus, with a prior weight of ``prior_texts`` documents.

    Returns one row per input row with ``doc_id``, the counts from :func:`compute_text_metrics`,
    ``base_failed``, ``kept``, the failed rule names in ``broken_rules``, and a ``digest`` of text,
    language and source.

    Null text has no words. A null language or source forms its own group. Duplicate rows and rows
    with a null id are all returned, but texts are deduplicated before sketching, so heavy
    duplication cannot shift a threshold. A value exactly at a threshold passes. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    prepared = documents.select(
        "doc_id",
        _document_hash().alias("digest"),
        *(_null_safe_key(name) for name in ("lang", "source")),
        sanitize_text(),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    metrics = materialize(
        compute_text_metrics(prepared).withColumn("base_failed", base_failed)
    )
    valid_metrics = metrics.where(~col("base_failed")).drop("doc_id").distinct()
    fences = fit_fences(
        build_quantile_sketches(valid_metrics, rules), spread_multiplier, prior_texts
    )
    failed_rules = array_compact(
        array(
            *(when(_is_outlier(rule, spread_multiplier), rule.name) for rule in rules)
        )
    )
    return (
        attach(metrics, fences, ["lang", "source"])
        .withColumn("broken_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .select(
            "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "broken_rules", "digest"
        )
    )


def drop_rejected(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with all columns unchanged."""
    key = struct("doc_id", "digest").alias("key")
    rejected = (
        evaluate_quality_rules(documents, **options)
        .where(~col("kept"))
        .select(key)
        .distinct()
    )
    join_key = struct("doc_id", _document_hash().alias("digest"))
    return join_lookup(documents, rejected, "anti", key=join_key).select("row.*")


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with counts computed over the full text.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters in ``#*$%&|<>``; ``n_lines``, the non-blank lines; ``n_dup_lines``, those that
    duplicate an earlier line; ``n_repeat_words``, the words in trigrams that occur more than once;
    ``n_capital_words`` and ``n_letterless_words``.
    """
    passthrough_schema = df.drop("text").schema

    def compute_partition_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            counts = _compute_text_counts(block["text"])
            columns = {name: block[name] for name in passthrough_schema.names}
            yield pa.record_batch(
                columns | {name: counts[name] for name in _COUNT_COLUMNS}
            )

    count_fields = [StructField(name, LongType()) for name in _COUNT_COLUMNS]
    return df.mapInArrow(
        compute_partition_metrics, StructType([*passthrough_schema, *count_fields])
    )


def build_quantile_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count documents by ``lang``, ``source``, ``rule`` and the ``bucket`` of the rule's value.

    Rows with ``is_step`` set bucket the rule's step instead. Sketches from multiple groups or
    corpora can be merged by summing ``texts`` per bucket.
    """
    buckets = (
        struct(
            lit(rule.name).alias("rule"),
            lit(is_step).alias("is_step"),
            bucket_of(rule.step if is_step else rule.value).alias("bucket"),
        )
        for rule in rules
        for is_step in (False, True)
    )
    return (
        metrics.select("lang", "source", inline(array(*buckets)))
        .groupBy("lang", "source", "rule", "is_step", "bucket")
        .agg(F.count("*").alias("texts"))
    )


def _is_outlier(rule: QualityRule, spread_multiplier: float) -> Column:
    fence = col("fences")[rule.name]
    deviation = rule.value - fence["median"]
    return (F.abs(deviation) if rule.two_sided else deviation) > spread_multiplier * (
        fence["spread"] + rule.step
    )


def _null_safe_key(name: str) -> Column:
    """Encode a column as a non-null join key that distinguishes null from every string."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit("")).alias(name)


def _document_hash() -> Column:
    return xxhash64("text", _null_safe_key("lang"), _null_safe_key("source"))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return sum_segments(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    symbol_positions = np.flatnonzero(np.isin(np.arange(256), _SYMBOLS)[words.data])
    lines_by_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": sum_segments(_repeated_trigram_mask(words), words.bounds),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    starts = words.window_starts(3)
    vocab_size = len(words.vocabulary)
    # Dictionary-encode the leading bigram so that the exact trigram key fits in 64 bits.
    prefix_keys = (
        segment_indices(words.bounds)[starts] * vocab_size + words.codes[starts]
    ) * vocab_size
    bigram_ids = (
        pa.array(prefix_keys + words.codes[starts + 1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    trigram_keys = bigram_ids.astype(np.int64) * vocab_size + words.codes[starts + 2]
    trigram_ids = pa.array(trigram_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
