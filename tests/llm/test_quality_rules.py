import numpy as np
import pytest

from floodpulse.llm import fences, quality_rules, queries
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    make_edge_case_texts,
    make_prose,
    read_sample_rows,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, rows_of

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def with_symbols(text: str) -> str:
    return text.replace(" ", "# ")


def test_sample_metrics_match_brute_force_and_decisions_match_labels(spark):
    result = queries.evaluate_corpus_quality(spark, data_dir("sf0.01")).collect()
    metrics = {
        row.doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in result
    }
    assert metrics == {
        n: compute_text_metrics(text) for n, text in read_sample_texts("sf0.01").items()
    }

    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    labelled_rows = [
        row for row in result if row.doc_id in labels and not row.base_failed
    ]
    assert [row.kept for row in labelled_rows] == [
        labels[row.doc_id] == 1 for row in labelled_rows
    ]


def test_handles_edge_case_texts_and_base_rule_boundaries(spark):
    half_repeated = f"{make_prose(25, 1)} {make_prose(25, 1)} {make_prose(50, 2)}"
    texts = [
        make_prose(49),
        make_prose(50),
        half_repeated,
        half_repeated.rsplit(" ", 1)[0],
        *make_edge_case_texts(),
    ]
    result = quality_rules.evaluate_quality_rules(
        with_clashing_columns(documents_from_texts(spark, texts))
    )
    rows = rows_of(result, "doc_id", *BASE_METRIC_COLUMNS, "kept")
    assert [row[1:-1] for row in rows] == [compute_text_metrics(text) for text in texts]
    assert [row[-2] for row in rows[:4]] == [True, False, False, True]
    assert [row[-1] for row in rows[4:]] == [False] * (len(texts) - 5) + [True]


def test_fences_are_fitted_per_source_with_shrinkage_for_small_groups(spark):
    rows = [(n, make_prose(80, n), "en", "news") for n in range(150)]
    rows += [
        (1000 + n, with_symbols(make_prose(80, n)), "en", "code") for n in range(30)
    ]
    noisy_text = with_symbols(make_prose(80, 500))
    rows += [(2000, noisy_text, "en", "news")] * 200
    rows += [
        (2001, noisy_text, "en", None),
        (2002, noisy_text, None, "code"),
        (None, noisy_text, "en", "news"),
    ]
    rows += [
        (3000, make_prose(80), None, None),
        (None, make_prose(80, 7), "en", "blog"),
    ] * 2
    documents = with_clashing_columns(documents_from_rows(spark, rows))

    filtered_df = quality_rules.drop_rejected(documents)
    assert filtered_df.columns == documents.columns
    assert rows_of(filtered_df, "doc_id", "text") == rows_of(
        documents_from_rows(spark, [row for row in rows if row[1] != noisy_text]),
        "doc_id",
        "text",
    )


def test_merged_sketch_quartiles_are_within_error_bound(spark):
    char_counts = np.random.default_rng(0).lognormal(6, 1, 2000).astype(int).tolist()
    rows = [
        ("en", f"source {n % 3}", count, 100) for n, count in enumerate(char_counts)
    ]
    metrics_df = make_df(
        spark, "lang string, source string, word_chars long, n_words long", rows
    )
    word_length_rules = quality_rules.RULES[:1]
    sketches = quality_rules.build_quantile_sketches(metrics_df, word_length_rules)
    language_sketches = fences.merge_sketches(sketches).where(
        "lang = 'en' AND source IS NULL"
    )
    merged_sketch = fences.Sketch.of(language_sketches.first().ratios)
    exact_quartiles = np.percentile(char_counts, [25, 50, 75]) / 100
    assert merged_sketch.texts.sum() == 2000
    assert list(map(merged_sketch.quantile, (0.25, 0.5, 0.75))) == pytest.approx(
        exact_quartiles, rel=0.015
    )


def symbol_spreads(
    spark, counts_by_source: dict[str, list[int]], prior_texts: float
) -> dict[str, float]:
    rows = [
        ("en", source, count, 100)
        for source, counts in counts_by_source.items()
        for count in counts
    ]
    metrics_df = make_df(
        spark, "lang string, source string, n_symbols long, n_words long", rows
    )
    sketches = quality_rules.build_quantile_sketches(
        metrics_df, quality_rules.RULES[1:2]
    )
    fence_rows = fences.fit_fences(sketches, 4, prior_texts).collect()
    return {row.source: row.fences["symbols"].spread for row in fence_rows}


def test_spreads_match_reference_forward_search_on_exact_values(spark):
    def compute_reference_spread(counts: list[int]) -> float:
        q1, median, q3 = np.quantile(counts, [0.25, 0.5, 0.75], method="inverted_cdf")
        tail_width = 0
        for _ in range(50):
            inliers = [
                count
                for count in counts
                if count <= median + 4 * max(q3 - q1, tail_width, 1)
            ]
            tail_width = np.quantile(inliers, 0.99, method="inverted_cdf") - median
        return max(q3 - q1, tail_width, 1) / 100

    rng = np.random.default_rng(3)
    outliers = [900] * 100
    counts_by_source = {
        f"tail of {scale}": [0] * 1600
        + rng.geometric(1 / scale, 300).tolist()
        + outliers
        for scale in (2, 5, 10)
    } | {"wide": rng.poisson(20, 2000).tolist()}
    expected = {
        source: compute_reference_spread(counts)
        for source, counts in counts_by_source.items()
    }
    assert symbol_spreads(spark, counts_by_source, prior_texts=0) == pytest.approx(
        expected, rel=0.05
    )
    assert expected["tail of 2"] < expected["tail of 5"] < expected["tail of 10"] < 1


def test_equal_medians_with_different_tails_are_filtered_differently(spark):
    def make_text(n_symbols: int, seed: int) -> str:
        return make_prose(100, seed).replace(" ", "# ", n_symbols)

    rows = [(n, make_text(int(n % 10 == 0), n), "en", "news") for n in range(1500)]
    rows += [
        (2000 + n, make_text(max(n - 80, 0), n), "en", "forum") for n in range(100)
    ]
    rows += [
        (3000 + n, make_text(max(n % 100 - 80, 0), n), "de", "forum")
        for n in range(1500)
    ]
    rows += [
        (-1, make_text(50, 1), "en", "news"),
        (-2, make_text(50, 1), "de", "forum"),
    ]
    result = quality_rules.evaluate_quality_rules(documents_from_rows(spark, rows))
    assert rows_of(result.where("NOT kept"), "doc_id", "broken_rules") == [
        (-1, ["symbols"])
    ]


def test_sparse_values_between_inliers_and_outliers_do_not_widen_fence():
    def fit_spread(*extra_buckets: tuple[int, int]) -> float:
        level = {
            "ratios": [(0, 9 * 10**8), (350, 10**8), *extra_buckets],
            "steps": [(120, 10**9)],
        }
        return fences.fit_fence([level], 4, 30)[1]

    assert fit_spread(*((bucket, 1000) for bucket in range(1, 350))) == fit_spread()
    assert fit_spread() == pytest.approx(0.01, rel=0.03)


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.evaluate_quality_rules(
        documents_from_texts(spark, [])
    ).isEmpty()
