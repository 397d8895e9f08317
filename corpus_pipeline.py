"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage
except the last preserves the input columns, including any extra ones. All stages return empty
output for empty input, and texts are read without truncation.

To write padded sequences for training::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floodpulse.llm import (
    mixing,
    near_dedup,
    packing,
    quality_rules,
    queries,
    secret_scan,
)
from floodpulse.session import get_session
from floodpulse.storage import materialize_iteration, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null, empty and short texts.

    Rows are evaluated individually, regardless of id. A null language or source is its own group.
    """
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their 5-word shingles, keeping each group's smallest id.

    Rows with no words or a null id are not grouped and are kept. Duplicate ids collapse to one row.
    """
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Rows and nulls are preserved."""
    return secret_scan.redact_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, without replacement, the largest corpus that satisfies the language weights.

    Languages are learned from documents marked good in ``labels``; if there are none, all documents
    are kept. Rows with the same id are sampled together, and rows with a null id are dropped. Null
    or empty texts match all languages equally and are sampled like any other text.
    """
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    examples = queries.select_language_examples(docs, labels)
    plan = mixing.plan_mixture(docs, examples, queries.LANGUAGE_WEIGHTS, max_rate=1.0)
    return mixing.apply_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into chunks that pack into 2,048-token sequences.

    Null text is treated as empty, and duplicate rows are each packed. See
    :func:`floodpulse.llm.packing.pack_documents` for how ties in the curve ordering are broken.
    """
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage and released once the next is written.
    """
    (_, first_stage), *remaining_stages = STAGES
    raw_docs = queries.read_corpus_table(spark, sf_dir, "documents")
    docs = materialize(first_stage(spark, raw_docs, sf_dir), bulky=True)
    for _, stage in remaining_stages:
        docs = materialize_iteration(
            docs, partial(stage, spark, sf_dir=sf_dir), bulky=True
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the sequences to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="id that fills the last sequence"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )
    args = parser.parse_args()
    chunks = run(get_session(args.cores), args.tables)
    sequences = packing.assemble_sequences(chunks, args.pad_id, queries.SEQUENCE_LENGTH)
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
