"""Find collocations: phrases whose words co-occur far more often than expected by chance.

:func:`count_phrases` computes exact counts of all frequent phrases, and :func:`score_phrases`
compares each phrase's count with the counts of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
)

from floodpulse.llm.collocations.counting import count_phrases
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach
from floodpulse.operators.ordering import with_row_number
from floodpulse.storage import materialize

__all__ = ["count_phrases", "mine_collocations", "score_phrases"]


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbing_percent: int = 100,
    limit: int = 2000,
) -> DataFrame:
    """Return the top ``limit`` phrases per language from :func:`score_phrases`, with a ``rank``.

    Ties are broken by descending count, then by UTF-8 order. See :func:`count_phrases` for the
    definition of a phrase and the handling of null, empty, long and duplicate texts and of extra
    columns. Languages with no frequent phrase produce no rows, so empty input returns an empty
    result.
    """
    scored = score_phrases(
        count_phrases(documents, min_count, max_words), absorbing_percent
    )
    order = [desc("score"), desc("count"), "phrase"]
    ranked = with_row_number(materialize(scored), ["lang"], order, "rank")
    return ranked.where(col("rank") <= limit)


def score_phrases(counts: DataFrame, absorbing_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, taking the first split on ties.

    A split into parts with ``left_count`` and ``right_count`` occurrences has the exact ``score``
    ``floor(1000 * count * lang_words / (left_count * right_count))``. A phrase is dropped if a
    longer phrase that contains it has at least ``absorbing_percent`` percent of its count.
    """
    phrases = counts.where(col("words") > 1)
    # Counts never increase as a phrase grows, so it is enough to check phrases one word longer.
    subphrase = explode(
        array(_slice_phrase(col("words") - 1), _slice_phrase(1 - col("words")))
    )
    extension_counts = (
        phrases.where(col("words") > 2)
        .select("lang", subphrase.alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    is_subsumed = 100 * col("longer_count") >= absorbing_percent * col("count")
    splits = (
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .where(isnull("longer_count") | ~is_subsumed)
        .withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    )
    split_pos = col("cut")
    for name, n_words in (
        ("left_count", split_pos),
        ("right_count", split_pos - col("words")),
    ):
        parts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = attach(
            splits.withColumn("part", _slice_phrase(n_words)),
            parts,
            ["lang", "part"],
            "inner",
        )

    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(38)") * col(right)

    score = call_function(
        "div",
        1000 * multiply("count", "lang_words"),
        multiply("left_count", "right_count"),
    )
    count_columns = ("count", "left_count", "right_count", "lang_words")
    scored = splits.select(
        "lang", "phrase", *count_columns, score.alias("score"), "cut"
    )
    return dedupe_by_key(scored, ["lang", "phrase"], ["score", "cut"]).drop("cut")


def _slice_phrase(n_words: Column) -> Column:
    """Return the first ``n_words`` words of a phrase, or the last ``-n_words`` if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), n_words)
