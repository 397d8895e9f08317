import pytest

from floodpulse.llm import queries, statements
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.benchmark_matches, statements.BENCHMARK_MATCHES_SQL),
        (queries.texts_without_common_lines, statements.TEXTS_WITHOUT_COMMON_LINES_SQL),
        (queries.strongest_phrases, statements.STRONGEST_PHRASES_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, statement):
    sample_dir = data_dir("sf0.01")
    create_views_sql = "".join(
        f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet';"
        for table in ("documents", "embeddings", "benchmark")
    )
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, create_views_sql + statement
    )
