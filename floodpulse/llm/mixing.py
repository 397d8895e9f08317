"""Resample a corpus to target domain weights when domain membership is probabilistic.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. A document of ``n`` tokens sampled at rate ``r`` contributes ``n * r * posterior`` expected
tokens to each domain. Projected gradient descent fits one sampling rate per document so that these
totals match the targets in the least-squares sense. All data processing uses Spark SQL: only a few
sums per domain are collected to the driver. Tokens are delimited by whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from floodpulse.errors import InputError
from floodpulse.llm.frames import join_lookup
from floodpulse.reporting import report
from floodpulse.storage import materialize

# Number of hashed word features, which bounds the size of the broadcast classifier.
_NUM_FEATURES = 1 << 16
# Interpolation weight of the cross-domain mean when smoothing each domain's word frequencies.
_SMOOTHING = 0.1
# Words are far from independent, so cap each text's evidence at this many words.
_EVIDENCE_WORDS = 20
# Step sizes evaluated in each iteration. The last pushes every rate to a bound.
_STEP_LENGTHS = np.array([1, 8, 64, 512, 1e18])


def plan_mixture(
    documents: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that domain token totals follow ``weights``.

    ``labelled`` has ``text`` and ``domain`` columns. Domains with no labelled words are excluded
    and the remaining weights renormalized; if no weight remains, every rate is 1. ``total_tokens``
    defaults to the corpus size, reduced if needed so no domain is upsampled beyond ``max_rate``.

    Returns one row per id with ``doc_id``, ``n_tokens``, the most likely ``domain`` (the first
    listed on a tie), the ``posteriors`` map, ``rate`` and ``copies``. ``copies`` is the rate
    stochastically rounded with a hash of the id and ``seed``, so reruns and task retries are
    deterministic.

    A null or empty text has no tokens and uniform posteriors. Rows that share an id count as one
    document with all their words, and rows with a null id are dropped. Texts are never truncated,
    other columns are ignored, and empty input gives an empty plan.
    """
    if not weights or not all(0 <= weight < math.inf for weight in weights.values()):
        raise InputError(
            "mixing needs at least one weight, and none negative or infinite"
        )
    if max_rate <= 0:
        raise InputError("max_rate must be positive")
    classifier, domains = fit_domain_classifier(labelled, list(weights))
    doc_posteriors = materialize(domain_posteriors(documents, classifier, len(domains)))
    baseline_tokens = _expected_tokens(doc_posteriors, len(domains))
    targets = _token_targets(
        [weights[name] for name in domains], baseline_tokens, total_tokens, max_rate
    )

    domain_names = lit(domains).cast("array<string>")
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    uniform_sample = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 32)) / (1 << 32)
    return fit_rates(doc_posteriors, baseline_tokens, targets, max_rate).select(
        "doc_id",
        "n_tokens",
        get(domain_names, argmax_position - 1).alias("domain"),
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform_sample).alias("copies"),
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan's ``copies``, preserving all columns."""
    sampled = plan.where(col("copies") > 0).select("doc_id", "copies")
    return (
        join_lookup(documents, sampled, "inner", doc_id=col("doc_id"))
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Fit a naive Bayes model as a table of ``feature`` and per-domain ``log_likelihoods``.

    Also returns the domains with at least one labelled word, in the order of that array.
    """
    training_data = labelled.where(col("domain").isin(list(domains)))
    domain_counts = array(*(count_if(col("domain") == name) for name in domains))
    counts = materialize(
        _explode_word_features(training_data, "domain")
        .dropna()
        .groupBy("feature")
        .agg(domain_counts.alias("counts"))
    )
    domain_indices = range(len(domains))
    totals = counts.agg(*(F.sum(col("counts")[i]) for i in domain_indices)).first()
    observed_indices = [i for i in domain_indices if totals[i]]
    freqs = [col("counts")[i] / totals[i] for i in observed_indices]
    smoothed = (
        (1 - _SMOOTHING) * freq + _SMOOTHING * sum(freqs) / len(observed_indices)
        for freq in freqs
    )
    log_likelihoods = array(*map(log, smoothed)).cast("array<double>")
    classifier = counts.select("feature", log_likelihoods.alias("log_likelihoods"))
    return classifier, [domains[i] for i in observed_indices]


def domain_posteriors(
    documents: DataFrame, classifier: DataFrame, num_domains: int
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_tokens`` and its array of ``posteriors``."""
    words = _explode_word_features(documents.where(col("doc_id").isNotNull()), "doc_id")
    evidence_weight = least(count("log_likelihoods"), lit(_EVIDENCE_WORDS))
    log_scores = array(
        *(
            coalesce(evidence_weight * avg(col("log_likelihoods")[i]), lit(0.0))
            for i in range(num_domains)
        )
    )
    return (
        words.join(broadcast(classifier), "feature", "left")
        .groupBy("doc_id")
        .agg(
            count("feature").alias("n_tokens"),
            log_scores.cast("array<double>").alias("logs"),
        )
        .withColumn("odds", transform("logs", lambda x: exp(x - array_max("logs"))))
        .withColumn("total", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .withColumn("posteriors", transform("odds", lambda x: x / col("total")))
        .select("doc_id", "n_tokens", "posteriors")
    )


def fit_rates(
    doc_posteriors: DataFrame,
    baseline_tokens: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 300,
) -> DataFrame:
    """Add the sampling ``rate`` in ``[0, max_rate]`` that best fits the domain token targets.

    The loss is the sum over domains of ``(expected - target)^2 / baseline_tokens``, where
    ``baseline_tokens`` is the expected total at rate 1. A document's gradient is the dot product of
    its posteriors and the domain errors. A fixed step size converges slowly when domains overlap,
    so each iteration evaluates projected steps of several sizes in one aggregation. The rates are
    the best convex combination of all steps so far, which depends only on the steps' token totals
    and needs at most one more step than there are domains.

    The fit stops when every domain is within ``tolerance`` of its target, or when the largest step
    proves that the possible relative loss reduction is below ``10 * tolerance``. Raises
    ``ArithmeticError`` if it does not converge within ``max_steps`` iterations.
    """
    scales = np.sqrt(np.maximum(baseline_tokens, 1.0))
    target_tokens = np.array(targets)
    updates = np.zeros((1, len(targets)))
    # Scale each step's residuals so that the loss is their sum of squares.
    residuals = (
        np.array([baseline_tokens]) * min(1.0, max_rate) - target_tokens
    ) / scales
    weights = np.ones(1)
    for step in range(max_steps):
        residual = weights @ residuals
        errors = residual / scales
        if (np.abs(errors) < tolerance).all():
            break
        trial_updates = np.outer(_STEP_LENGTHS, errors)
        trial_residuals = (
            _expected_tokens_after_steps(doc_posteriors, trial_updates, max_rate)
            - target_tokens
        ) / scales
        if (
            2 * residual @ (residual - trial_residuals[-1])
            < 10 * tolerance * residual @ residual
        ):
            break
        updates, residuals = np.vstack([updates, trial_updates]), np.vstack(
            [residuals, trial_residuals]
        )
        weights = _find_min_norm_weights(residuals)
    else:
        raise ArithmeticError(
            f"the mixture's rates did not converge in {max_steps} steps"
        )
    report("mixture", steps=step, largest_error=np.abs(errors).max(initial=0))
    weighted_rates = [
        weight * _projected_rate(update, max_rate)
        for weight, update in zip(weights.tolist(), updates)
        if weight
    ]
    return doc_posteriors.withColumn("rate", least(sum(weighted_rates), lit(max_rate)))


def _projected_rate(update: np.ndarray, max_rate: float) -> Column:
    """Take a gradient descent step from the baseline rate and clip to ``[0, max_rate]``."""
    gradient = sum(
        col("posteriors")[i] * coef for i, coef in enumerate(update.tolist())
    )
    return least(greatest(lit(min(1.0, max_rate)) - gradient, lit(0.0)), lit(max_rate))


def _expected_tokens_after_steps(
    doc_posteriors: DataFrame, updates: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return the expected token count per domain for each candidate update."""
    rates = posexplode(
        array(*(_projected_rate(update, max_rate) for update in updates))
    ).alias("move", "rate")
    tokens = col("n_tokens") * col("rate")
    sums = (F.sum(tokens * col("posteriors")[i]) for i in range(updates.shape[1]))
    totals = np.zeros(updates.shape)
    for update_index, *domain_totals in (
        doc_posteriors.select("*", rates).groupBy("move").agg(*sums).collect()
    ):
        totals[update_index] = domain_totals
    return totals


def _find_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of ``points`` (Wolfe, 1976)."""
    weights = np.zeros(len(points))
    weights[np.argmin((points**2).sum(axis=1))] = 1
    while True:
        best_point = weights @ points
        trial_weights = weights.copy()
        active_set = np.union1d(np.flatnonzero(weights), np.argmin(points @ best_point))
        while True:
            base_point, *other_points = points[active_set]
            directions = np.reshape(other_points, (-1, len(base_point))) - base_point
            coefs = np.linalg.lstsq(directions.T, -base_point)[0]
            affine_weights = np.append(1 - coefs.sum(), coefs)
            active_weights = trial_weights[active_set]
            if (affine_weights >= 0).all():
                trial_weights[active_set] = affine_weights
                break
            # Step towards the affine minimizer until a weight reaches zero, then drop that point.
            step_limits = np.divide(
                active_weights,
                active_weights - affine_weights,
                out=np.full(len(active_weights), np.inf),
                where=affine_weights < 0,
            )
            trial_weights[active_set] = active_weights + step_limits.min() * (
                affine_weights - active_weights
            )
            trial_weights[active_set[step_limits.argmin()]], active_set = 0, np.delete(
                active_set, step_limits.argmin()
            )
        if np.sum((trial_weights @ points) ** 2) >= np.sum(best_point**2):
            return weights
        weights = trial_weights


def _explode_word_features(texts: DataFrame, key_column: str) -> DataFrame:
    """Return one row per word with its hashed ``feature``. Empty texts get a null feature."""
    words = texts.select(key_column, explode_outer(split("text", r"\s+")).alias("word"))
    feature = when(col("word") != "", pmod(xxhash64("word"), lit(_NUM_FEATURES)))
    return words.select(key_column, feature.alias("feature"))


def _expected_tokens(doc_posteriors: DataFrame, num_domains: int) -> list[float]:
    tokens = (col("n_tokens") * col("posteriors")[i] for i in range(num_domains))
    return (
        [total or 0.0 for total in doc_posteriors.agg(*map(F.sum, tokens)).first()]
        if num_domains
        else []
    )


def _token_targets(
    weights: Sequence[float],
    baseline_tokens: Sequence[float],
    total_tokens: float | None,
    max_rate: float,
) -> list[float]:
    """Allocate the token budget across domains with at least one expected token in the corpus."""
    weights = [
        weight if tokens >= 1 else 0.0
        for weight, tokens in zip(weights, baseline_tokens)
    ]
    if not any(weights):
        return list(baseline_tokens)
    fractions = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        budget_limits = (
            max_rate * tokens / fraction
            for tokens, fraction in zip(baseline_tokens, fractions)
            if fraction
        )
        total_tokens = min(sum(baseline_tokens), *budget_limits)
    return [fraction * total_tokens for fraction in fractions]
