import zlib

import numpy as np
import pyarrow as pa
import pytest

from floodpulse.llm import quality_classifier, queries
from floodpulse.llm.quality_classifier import ByteNetwork, TrainingConfig
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    make_edge_case_texts,
    make_prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import data_dir, make_df, rows_of

SHORT_TRAINING = TrainingConfig(steps=60)


def make_noisy_uppercase(text: str) -> str:
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def network() -> ByteNetwork:
    texts = [
        make_prose(40, n) if n % 2 else make_noisy_uppercase(make_prose(40, n))
        for n in range(40)
    ]
    return quality_classifier.train(pa.array(texts), np.arange(40) % 2, SHORT_TRAINING)


def test_held_out_sample_meets_minimum_recall(spark):
    rows = queries.compute_quality_scores(spark, data_dir("sf0.01")).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(read_sample_rows("documents", "sf0.01"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.01")
        if rows_by_id[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            rows_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_gradients_match_finite_differences(network):
    float64_network = ByteNetwork(
        network.filters.astype(float),
        network.echo_filters.astype(float),
        network.weights / 9,
        network.bias.copy(),
    )
    texts = pa.array([make_prose(60), "ab ab ab ab ab", ""])
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - float64_network.score(texts))).mean()

    params = (
        float64_network.filters,
        float64_network.echo_filters,
        float64_network.weights,
        float64_network.bias,
    )
    for param, gradient in zip(params, float64_network.gradients(texts, labels)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_scores_match_reference_forward_pass(network, monkeypatch):
    def compute_pooled_features(chunk: bytes) -> np.ndarray:
        symbols = [*chunk, *[256] * 132][:132]
        repeat_flags = [
            3 < pos < len(chunk) and chunk[pos - 3 : pos + 1] in chunk[:pos][-27:]
            for pos in range(132)
        ]
        activations = (
            sum(
                network.filters[i, symbols[pos + i]]
                + network.echo_filters[i] * repeat_flags[pos + i]
                for i in range(5)
            )
            for pos in range(128)
        )
        return np.maximum.reduce([np.zeros(32), *activations])

    def compute_reference_score(data: bytes) -> float:
        starts = [*range(0, len(data) - 132, 128), max(len(data) - 132, 0)]
        features = np.mean(
            [compute_pooled_features(data[start : start + 132]) for start in starts],
            axis=0,
        )
        return 1 / (1 + np.exp(-features @ network.weights - network.bias[0]))

    monkeypatch.setattr(quality_classifier, "_CHUNKS_PER_GROUP", 3)
    texts = [
        "",
        "é",
        "ab " * 44,
        make_prose(30) + make_noisy_uppercase(make_prose(25)),
        make_prose(150),
        "x" * 133,
    ]
    expected = [compute_reference_score(text.encode()) for text in texts]
    assert network.score(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_training_does_not_truncate_long_text():
    text = pa.array(["\x01" * 200 + "a" * 300_000 + "\x02" * 200])
    one_step_network, two_step_network = (
        quality_classifier.train(
            text, np.ones(1), TrainingConfig(steps=steps, weight_decay=0)
        )
        for steps in (1, 2)
    )
    assert np.flatnonzero(
        (one_step_network.filters != two_step_network.filters).any(axis=(0, 2))
    ).tolist() == [1, 2, 97]


def test_score_covers_end_of_long_text_and_is_independent_of_batch(network):
    clean_text = make_prose(5000)
    texts = [
        clean_text,
        f"{clean_text} {make_noisy_uppercase(make_prose(20))}",
        f"{clean_text} {make_noisy_uppercase(make_prose(20_000))}",
    ]
    scores = network.score(pa.array(texts))
    assert scores[0] > scores[1] > 0.5 > scores[2]
    assert [network.score(pa.array([text]))[0] for text in texts] == list(scores)


def test_edge_case_rows_get_valid_probabilities(spark, network):
    rows = [(n, text, None, None) for n, text in enumerate(make_edge_case_texts())]
    rows += [rows[4], (None, "one", None, None)]
    documents = with_clashing_columns(documents_from_rows(spark, rows))
    scored_rows = rows_of(quality_classifier.score_documents(documents, network))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[0], scores[None]) == (scores[1], scores[4])


def test_training_sample_respects_limits_and_skips_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "train", lambda texts, labels, _: sorted(labels)
    )
    documents = documents_from_texts(spark, [None, *["ten  bytes"] * 30])
    edge_case_labels = [(0, 1), (1, 0), (1, 1), (2, None), (None, 1), (99, 1)]

    def sample_labels(labels: list[tuple], **limits) -> list[float]:
        labels_df = make_df(spark, "doc_id long, good int", labels)
        return quality_classifier.fit_network(
            documents, labels_df, "good", TrainingConfig(**limits)
        )

    assert sample_labels(edge_case_labels) == [0.5, 1]
    assert len(sample_labels([(n, 1) for n in range(1, 31)], max_examples=7)) == 7
    assert len(sample_labels([(n, 1) for n in range(1, 31)], max_bytes=45)) == 4


def test_scores_default_to_half_without_training_examples(spark):
    empty_df = documents_from_texts(spark, [])
    network = quality_classifier.fit_network(
        empty_df, make_df(spark, "doc_id long, q int", []), "q"
    )
    assert list(network.score(pa.array(["", "text"]))) == [0.5, 0.5]
    assert quality_classifier.score_documents(empty_df, network).isEmpty()
