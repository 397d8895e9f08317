"""Corpus queries that run the operators with production parameters on a folder of tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from floodpulse.llm import (
    chat_format,
    collocations,
    html_extraction,
    lexical_search,
    line_dedup,
    line_runs,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    top_k,
)
from floodpulse.llm.tokenization import tokenizer_path
from floodpulse.operators.joins import attach

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

CHAT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A fifth of the ids are ``held_out`` from training."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_corpus_table(spark, folder, "labels").where(~is_held_out)
    network = quality_classifier.fit_network(documents, train_labels, "quality")
    return quality_classifier.score_documents(documents, network).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations and hash the content recovered from their token ids and loss masks."""
    vocab_path = tokenizer_path(CHAT_VOCABULARY)
    formatted = chat_format.format_conversations(turns, vocab_path)
    return chat_format.audit_conversations(formatted, vocab_path)


def select_language_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled high quality, with their language as the ``domain`` label."""
    high_quality_ids = labels.where(col("quality") == 1).select("doc_id")
    texts = documents.select("doc_id", "text", col("lang").alias("domain"))
    return attach(texts, high_quality_ids, ["doc_id"], "semi")


def compute_language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match the language weights."""
    documents = read_corpus_table(spark, folder, "documents")
    examples = select_language_examples(
        documents, read_corpus_table(spark, folder, "labels")
    )
    return mixing.plan_mixture(documents, examples, LANGUAGE_WEIGHTS)


def summarize_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's pattern-matched secrets, hash their spans, and list all spans."""
    scanned = secret_scan.scan_secrets(read_corpus_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    known_kinds = secret_scan.KNOWN_KINDS
    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(serialize_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies it."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    weights = html_extraction.fit_weights(
        html_extraction.label_by_markup(pages, "page_id")
    )
    texts = html_extraction.extract_main_text(pages, weights)
    return texts.withColumn("n_chars", length("text").cast("long"))


def deduplicate_corpus_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions.

    Short shared lines also occur in valid documents; see :func:`texts_without_common_lines`.
    """
    return line_dedup.remove_duplicate_passages(
        read_corpus_table(spark, folder, "documents")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five matches in the table for each embedding whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.exact_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def evaluate_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the rules it violates."""
    return quality_rules.evaluate_quality_rules(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 85%."""
    similarity = near_dedup.Similarity(shingle_words=3, percent=85)
    documents = read_corpus_table(spark, folder, "documents")
    return near_dedup.find_near_duplicates(documents, similarity)


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    vocab_path = tokenizer_path(PACKING_VOCABULARY)
    return packing.pack_documents(
        documents, vocab_path, END_OF_DOCUMENT, SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def summarize_packed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return each segment's position and token id checksum."""
    return pack_training_sequences(read_corpus_table(spark, folder, "documents")).drop(
        "ids"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top ten documents for each benchmark item to find possible contamination."""
    index = lexical_search.build_index(read_corpus_table(spark, folder, "documents"))
    items = read_corpus_table(spark, folder, "benchmark")
    queries = items.select(col("item_id").alias("query_id"), "text")
    return lexical_search.search(index, queries, k=10).withColumnRenamed(
        "query_id", "item_id"
    )


def texts_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents and hash the remaining text."""
    documents = read_corpus_table(spark, folder, "documents")
    return line_runs.remove_common_lines(
        documents, min_chars=40, min_documents=5
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of up to five words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    documents = read_corpus_table(spark, folder, "documents")
    phrases = collocations.mine_collocations(
        documents, min_count=100, max_words=5, limit=2000
    )
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return phrases.withColumnsRenamed(short_names).select(
        "lang", col("rank").cast("long"), "phrase", *short_names.values(), "score"
    )
