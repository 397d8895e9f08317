"""A byte-level convolutional network that scores whole documents for quality.

Each text is split into chunks that overlap by one filter width, so every byte window is covered.
Each filter is max-pooled over each chunk, the pooled values are averaged over the document, and a
logistic unit maps them to a probability. A filter cannot compare bytes with each other, so a second
input channel flags bytes that repeat a recent byte sequence.

The network has about 41,000 weights. It is trained on a bounded sample, and then scores all
documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64
from pyspark.sql.types import StructType

from floodpulse.llm.frames import (
    sample_by_key_hash,
    select_texts_with_id,
    sanitize_text,
)
from floodpulse.llm.words import (
    lengths_to_offsets,
    segment_indices,
    iter_text_blocks,
    utf8_bytes,
)
from floodpulse.operators.joins import attach
from floodpulse.storage import materialize

_NUM_FILTERS = 32
_FILTER_BYTES = 5
_WINDOWS_PER_CHUNK = 128
# Padding symbol for positions past the end of a text.
_PADDING = 256
_NUM_SYMBOLS = _PADDING + 1
# A byte is a repeat if the 4-gram ending at it also occurs at most this many bytes earlier.
_REPEAT_LOOKBACK = 24
# Chunks per convolution batch, sized so that the activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 24
# Number of chunks extracted from the texts at a time.
_CHUNKS_PER_GROUP = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    ``max_examples`` and ``max_bytes`` bound the labelled sample, which is collected to the driver.
    Sampled texts are not truncated.
    """

    max_examples: int = 4096
    max_bytes: int = 32 << 20
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.05
    weight_decay: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class _Chunks:
    """Chunk offsets into the byte buffer of a batch of texts. Text ``i`` has ``counts[i]`` chunks."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Chunks:
        data, byte_offsets = utf8_bytes(texts)
        lengths = np.diff(byte_offsets)
        num_windows = np.maximum(lengths - _FILTER_BYTES + 1, 1)
        counts = -(-num_windows // _WINDOWS_PER_CHUNK)
        chunk_offsets = lengths_to_offsets(counts)
        doc_idx = segment_indices(chunk_offsets)
        # Align the last chunk with the end of its text, so only short texts need padding.
        last_start = np.maximum(num_windows - _WINDOWS_PER_CHUNK, 0)[doc_idx]
        starts = np.minimum(
            (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * _WINDOWS_PER_CHUNK,
            last_start,
        )
        return cls(data, byte_offsets[doc_idx] + starts, lengths[doc_idx], counts)

    def groups(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the index slice, symbols and repeat flags for each group of chunks."""
        width = _WINDOWS_PER_CHUNK + _FILTER_BYTES - 1
        for group_start in range(0, len(self.starts), _CHUNKS_PER_GROUP):
            chunk_slice = slice(group_start, group_start + _CHUNKS_PER_GROUP)
            starts = self.starts[chunk_slice]
            padded = np.pad(self.data[starts[0] : starts[-1] + width], (0, width))
            windows = np.lib.stride_tricks.sliding_window_view(padded, width)
            symbols = windows[starts - starts[0]].astype(np.uint16)
            symbols[np.arange(width) >= self.lengths[chunk_slice, None]] = _PADDING
            yield chunk_slice, symbols, _mark_repeats(symbols)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-chunk rows of ``values`` for each text."""
        by_text = np.split(values, np.cumsum(self.counts)[:-1])
        return (
            np.array([rows.sum(axis=0, dtype=float) for rows in by_text])
            / self.counts[:, None]
        )


def _mark_repeats(symbols: np.ndarray) -> np.ndarray:
    codes = symbols.T.astype(np.uint32, order="C")
    four_grams = codes[:-3] << 24 ^ codes[1:-2] << 16 ^ codes[2:-1] << 8 ^ codes[3:]
    repeats = np.zeros(codes.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        repeats[3 + distance :] |= four_grams[distance:] == four_grams[:-distance]
    return repeats.T & (symbols != _PADDING)


@dataclass(frozen=True)
class ByteNetwork:
    """The weights of the network.

    At position ``i`` of a window, symbol ``b`` adds ``filters[i, b]`` to the filter activations,
    and a set repeat flag adds ``echo_filters[i]``.
    """

    filters: np.ndarray
    echo_filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = _Chunks.of(texts)
        pooled = np.empty((len(chunks.starts), _NUM_FILTERS), self.filters.dtype)
        for chunk_slice, *channels in chunks.groups():
            pooled[chunk_slice] = np.vstack(
                [batch.max(0, initial=0) for batch in self._convolve(*channels)]
            )
        return self._probability(chunks.average(pooled))

    def gradients(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss for the four parameter arrays, in field order.

        ``sample_weights`` gives each text's weight in the mean.
        """
        chunks = _Chunks.of(texts)
        groups = list(chunks.groups())
        activations = (
            batch for _, *channels in groups for batch in self._convolve(*channels)
        )
        maxima = [
            (batch.max(0, initial=0), batch.argmax(0).astype(np.uint8))
            for batch in activations
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima))
        features = chunks.average(pooled)
        loss_weights = (
            1 / len(labels)
            if sample_weights is None
            else sample_weights / sample_weights.sum()
        )
        errors = (self._probability(features) - labels) * loss_weights

        chunk_errors = np.repeat(errors / chunks.counts, chunks.counts)
        filter_grad = np.zeros(self.filters.shape)
        repeat_grad = np.zeros(self.echo_filters.shape)
        for chunk_slice, symbols, repeats in groups:
            pool_grad = np.outer(chunk_errors[chunk_slice], self.weights) * (
                pooled[chunk_slice] > 0
            )
            for pos in range(_FILTER_BYTES):
                argmax_symbols = np.take_along_axis(
                    symbols, max_positions[chunk_slice] + pos, axis=1
                )
                np.add.at(
                    filter_grad[pos],
                    (argmax_symbols, np.arange(_NUM_FILTERS)),
                    pool_grad,
                )
                argmax_repeats = np.take_along_axis(
                    repeats, max_positions[chunk_slice] + pos, axis=1
                )
                repeat_grad[pos] += (pool_grad * argmax_repeats).sum(axis=0)
        return filter_grad, repeat_grad, errors @ features, errors.sum(keepdims=True)

    def _convolve(
        self, symbols: np.ndarray, repeats: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield activations of shape (windows, chunks, filters) for each batch of chunks."""
        # Combine both channels into one table, so each position needs a single lookup.
        tables = np.concatenate(
            [self.filters, self.filters + self.echo_filters[:, None]], axis=1
        )
        inputs = symbols + repeats * np.uint16(_NUM_SYMBOLS)
        for start in range(0, len(inputs), _CHUNKS_PER_BATCH):
            indices = inputs[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = tables[0].take(indices[:_WINDOWS_PER_CHUNK], axis=0)
            for pos in range(1, _FILTER_BYTES):
                activations += tables[pos].take(
                    indices[pos : pos + _WINDOWS_PER_CHUNK], axis=0
                )
            yield activations

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features * self.weights).sum(axis=1) + self.bias) / 2
        )


def fit_network(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    config: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Fit the network on a bounded sample of the labelled documents.

    ``labels`` contains ``doc_id`` and the 0/1 column named by ``label``. Rows with a null in either
    are dropped, and multiple labels for one id are averaged. Sampling uses a hash of the id, so the
    network does not depend on row order. With no training examples, it scores every text 0.5.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label).cast("double").alias("label")
    )
    matched_labels = typed_labels.dropna().join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = sample_by_key_hash(matched_labels, "doc_id", config.max_examples)
    targets = sampled_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    examples = materialize(
        attach(select_texts_with_id(documents), targets, ["doc_id"], "inner")
        .where(octet_length("text") <= config.max_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    # The unpartitioned window and the broadcast handle at most max_examples rows.
    cumulative_bytes = F.sum("size").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    sizes = examples.select("doc_id", octet_length("text").alias("size"))
    within_budget = sizes.withColumn("size", cumulative_bytes).where(
        col("size") <= config.max_bytes
    )
    sample = (
        examples.join(broadcast(within_budget), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network using Adam with decoupled weight decay and linear learning rate decay.

    Both classes are sampled with equal probability, so scores do not depend on class imbalance.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork(
        rng.normal(0, 0.02, (_FILTER_BYTES, _NUM_SYMBOLS, _NUM_FILTERS)).astype(
            np.float32
        ),
        rng.normal(0, 0.1, (_FILTER_BYTES, _NUM_FILTERS)).astype(np.float32),
        np.zeros(_NUM_FILTERS),
        np.zeros(1),
    )
    if not len(labels):
        return network

    _, class_idx, class_counts = np.unique(
        labels.round(), return_inverse=True, return_counts=True
    )
    sample_probs = 1 / (len(class_counts) * class_counts[class_idx])
    parameters = network.filters, network.echo_filters, network.weights, network.bias
    first_moments = [np.zeros(param.shape) for param in parameters]
    second_moments = [np.zeros(param.shape) for param in parameters]
    for step in range(1, config.steps + 1):
        batch = rng.choice(
            len(labels), min(config.batch_size, len(labels)), p=sample_probs
        )
        sample_idx, sample_counts = np.unique(batch, return_counts=True)
        gradients = network.gradients(
            texts.take(sample_idx), labels[sample_idx], sample_counts
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        network.filters[:] *= 1 - learning_rate * config.weight_decay
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-5
            param -= learning_rate * m / (1 - 0.9**step) / scale
    return network


def score_documents(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text of each row.

    The score depends only on the text, so identical texts get the same score. Null text is scored
    as empty text, which is a single chunk of padding. Long texts are convolved in batches of
    chunks. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    produces an empty result.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            scores = network.score(block["text"])
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    schema = StructType([documents.schema["doc_id"]]).add("score", "double")
    return documents.select("doc_id", sanitize_text()).mapInArrow(
        score_partition, schema
    )
