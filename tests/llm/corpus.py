"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "key",
    "count",
    "digest",
    "kept",
    "group",
    "word",
    "rank",
    "copies",
    "spans",
    "score",
    "redacted",
    "end",
    "ids",
    "part",
    "block",
    "_slot",
    "_salt",
    "a.b",
)

_SYLLABLES = ["".join(pair) for pair in product("bdklmnprstvz", "aeiou")]


def make_prose(num_words: int, seed: int = 0, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random text with ten words per sentence."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 10 == 9) for position, word in enumerate(words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly selected words with new, unique words."""
    words = text.split(" ")
    for position in Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_templated_text(
    template: str, num_fields: int, num_values: int, seed: int
) -> str:
    """Fill evenly spaced template fields, each with a random choice of `num_values` values."""
    words, rng = template.split(" "), Random(seed)
    for field in range(num_fields):
        position = (2 * field + 1) * len(words) // (2 * num_fields)
        words[position] = f"field{field}value{rng.randrange(num_values)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, very short, special-character and very long texts."""
    return [
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "one",
        "Two words",
        "two  WORDS\n",
        "a a a a a a a a",
        "no\N{NO-BREAK SPACE}break \x1c\x85 \N{IDEOGRAPHIC SPACE}",
        "É é İ ß e\u0301 \u0301 🌊 水 \x00",
        "same line\nsame line\nsame line \n\n \n#*$%&|<> x\r\n",
        "it's <|endoftext|> 12,5",
        make_prose(200_000, seed=99),
    ]


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and a single language and source."""
    return documents_from_rows(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    )


def documents_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) rows."""
    return make_df(spark, DOCUMENT_SCHEMA, [(*row, len(row[1] or "")) for row in rows])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Read one of the sample tables."""
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def read_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    """Return the sample documents' texts by id."""
    return {row["doc_id"]: row["text"] for row in read_sample_rows("documents", scale)}


def make_skewed_text(num_words: int, seed: int, vocabulary: int = 400) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    word_ids = Random(seed).choices(range(vocabulary), weights, k=num_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)
