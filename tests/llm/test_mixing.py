import re

import numpy as np
import pytest

from floodpulse.errors import InputError
from floodpulse.llm import mixing, queries
from tests.llm.brute_force import tokenize_words
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    make_edge_case_texts,
    make_prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, rows_of

SYLLABLES = {"north": ["ka", "ke", "ki"], "south": ["lo", "lu", "ly"]}
UNIFORM_TARGETS = {"north": 1, "south": 1}


@pytest.fixture
def labelled(spark):
    rows = [
        (make_prose(300, 0, syllables), domain)
        for domain, syllables in SYLLABLES.items()
    ]
    return make_df(
        spark, "text string, domain string", [*rows, (None, "north"), ("kaka", None)]
    )


def test_sample_mixture_matches_language_weights(spark):
    plan = queries.compute_language_mixture(spark, data_dir("sf0.01")).collect()
    total_tokens = sum(row.n_tokens for row in plan)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        expected_tokens = sum(
            row.n_tokens * row.rate * row.posteriors[language] for row in plan
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=1e-3)

    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    training_ids = {row["doc_id"] for row in read_sample_rows("labels", "sf0.01")}
    held_out_correct = [
        row.domain == languages[row.doc_id]
        for row in plan
        if row.doc_id not in training_ids
    ]
    assert np.mean(held_out_correct) > 0.9


def collect_fitted_rates(
    spark, token_counts, posteriors, targets, max_rate: float, **options
) -> np.ndarray:
    rows = list(
        zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist())
    )
    posteriors_df = make_df(
        spark, "doc_id long, n_tokens long, posteriors array<double>", rows
    )
    rates_df = mixing.fit_rates(
        posteriors_df, token_counts @ posteriors, targets, max_rate, **options
    )
    return np.array([rate for _, rate in rows_of(rates_df, "doc_id", "rate")])


def test_loss_for_infeasible_targets_matches_projected_gradient_descent(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 99, 80)
    posteriors = rng.dirichlet([0.5] * 3, 80)
    domain_tokens = token_counts @ posteriors
    reference_rates = np.ones(80)
    targets = token_counts.sum() * np.array([0.75, 0.2, 0.05])
    for _ in range(50_000):
        errors = (
            (token_counts * reference_rates) @ posteriors - targets
        ) / domain_tokens
        reference_rates = np.clip(reference_rates - posteriors @ errors, 0, 2)

    fitted_rates = collect_fitted_rates(spark, token_counts, posteriors, targets, 2.0)
    loss, reference_loss = (
        (token_counts * [fitted_rates, reference_rates] @ posteriors - targets) ** 2
        / domain_tokens
    ).sum(axis=1)
    assert loss == pytest.approx(reference_loss, rel=1e-3)
    assert (fitted_rates.min(), fitted_rates.max()) == pytest.approx((0, 2))
    with pytest.raises(ArithmeticError, match="did not converge"):
        collect_fitted_rates(spark, token_counts, posteriors, targets, 2.0, max_steps=1)


def test_feasible_targets_are_met_with_overlapping_domains(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 99, 500)
    posteriors = rng.dirichlet([50] * 3, 500)
    targets = (token_counts * np.where(posteriors[:, 0] > 0.35, 3, 0.2)) @ posteriors
    rates = collect_fitted_rates(spark, token_counts, posteriors, targets, 4.0)
    assert (token_counts * rates) @ posteriors == pytest.approx(targets, rel=1e-3)


def test_posteriors_match_manual_calculation(spark):
    labelled = make_df(
        spark, "text string, domain string", [("a a a b", "north"), ("b", "south")]
    )
    classifier, _ = mixing.fit_domain_classifier(labelled, list(UNIFORM_TARGETS))
    posteriors_df = mixing.domain_posteriors(
        documents_from_texts(spark, ["a b unknown"]), classifier, 2
    )
    # Smoothed word likelihood = 0.9 * in-domain frequency + 0.1 * mean frequency across domains.
    likelihoods = np.array(
        [(0.675 + 0.0375) * (0.225 + 0.0625), 0.0375 * (0.9 + 0.0625)]
    )
    assert posteriors_df.first().posteriors == pytest.approx(
        likelihoods / likelihoods.sum()
    )


def test_resampling_follows_rates_and_preserves_columns(spark, labelled):
    texts = [
        make_prose(20, n, SYLLABLES["south" if n < 100 else "north"])
        for n in range(400)
    ]
    documents = with_clashing_columns(documents_from_texts(spark, texts))
    plan = mixing.plan_mixture(documents, labelled, UNIFORM_TARGETS | {"unlabelled": 5})
    resampled_df = mixing.apply_mixture(documents, plan)

    ids = [doc_id for (doc_id,) in rows_of(resampled_df, "doc_id")]
    assert resampled_df.columns == documents.columns
    assert ids == [
        n for n, copies in rows_of(plan, "doc_id", "copies") for _ in range(copies)
    ]
    assert sum(n < 100 for n in ids) == pytest.approx(200, abs=2)
    assert sum(n >= 100 for n in ids) == pytest.approx(200, abs=30)

    downsampling_plan = mixing.plan_mixture(
        documents, labelled, UNIFORM_TARGETS, max_rate=1
    )
    rates = [rate for _, rate in rows_of(downsampling_plan, "doc_id", "rate")]
    assert rates == pytest.approx([1] * 100 + [1 / 3] * 300, abs=1e-3)


def test_handles_edge_case_rows(spark, labelled):
    rows = [(n, text, None, None) for n, text in enumerate(make_edge_case_texts())]
    id_edge_cases = [
        (50, "kaka", None, None),
        (50, "kaka kike", None, None),
        (None, "lolu", None, None),
    ]
    plan = mixing.plan_mixture(
        documents_from_rows(spark, rows + id_edge_cases), labelled, UNIFORM_TARGETS
    ).collect()
    plan_by_id = {row.doc_id: row for row in plan}
    expected_token_counts = {n: len(tokenize_words(text)) for n, text, *_ in rows} | {
        50: 3
    }
    assert {n: row.n_tokens for n, row in plan_by_id.items()} == expected_token_counts
    assert (plan_by_id[0].domain, plan_by_id[0].posteriors) == (
        "north",
        {"north": 0.5, "south": 0.5},
    )


def test_mixture_is_noop_without_labels_or_documents(spark, labelled):
    plan = mixing.plan_mixture(
        documents_from_texts(spark, ["a b", None]), labelled.limit(0), UNIFORM_TARGETS
    )
    assert rows_of(plan) == [(0, 2, None, {}, 1, 1), (1, 0, None, {}, 1, 1)]
    assert mixing.plan_mixture(
        documents_from_texts(spark, []), labelled, UNIFORM_TARGETS
    ).isEmpty()
    with pytest.raises(InputError):
        mixing.plan_mixture(documents_from_texts(spark, []), labelled, {"north": -1})


def test_classification_uses_no_python_udfs(spark, labelled):
    classifier, domains = mixing.fit_domain_classifier(labelled, list(UNIFORM_TARGETS))
    posteriors_df = mixing.domain_posteriors(
        documents_from_texts(spark, ["kaka"]), classifier, len(domains)
    )
    plan = posteriors_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
