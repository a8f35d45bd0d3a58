"""A text classifier on learned subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Words, word bigrams and character n-grams are hashed to embeddings. A document is represented by the mean of its
embeddings, and a softmax layer converts that to probabilities. Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.documents import SampleLimits, sample_labelled_documents
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import (
    Words,
    character_ngrams,
    code_points,
    is_whitespace,
    chunk_texts,
    mix64,
    slices,
    with_text_columns,
)
from tallyline.plans.lineage import workspace

# Every document updates the output layer, so it uses a lower learning rate than the embeddings.
_OUTPUT_LEARNING_RATE_FACTOR = 0.1


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: bucket count and n-gram orders. Case and punctuation are preserved."""

    bucket_bits: int = 18
    orders: range = range(2, 5)

    def buckets(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield batches of bucket indices for each text's character n-grams, words, end marker and word bigrams."""
        for hashes in self._features(texts):
            yield hashes.with_values(
                (hashes.values & (2**self.bucket_bits - 1)).astype(np.int32)
            )

    def _features(self, texts: pa.Array) -> Iterator[Ragged]:
        words_by_chunk = []
        for chars in map(code_points, chunk_texts(texts)):
            in_word = ~is_whitespace(chars.values)
            words_by_chunk.append(Words(chars, in_word).hashes())
            yield character_ngrams(chars, in_word, self.orders)
        words = Ragged.joined(words_by_chunk)
        yield words.padded(0, 0, 1)
        # Hash each bigram by the difference of its word hashes, so all immediate repeats share one embedding.
        yield words.with_values(
            mix64(words.values - np.roll(words.values, 1) + 1)
        ).where(words.places() > 0)


@dataclass(frozen=True)
class TrainingConfig:
    """SGD settings: at least ``epochs`` epochs and ``least_steps`` steps, with ``rate`` decaying linearly to zero."""

    dimensions: int = 8
    epochs: int = 3
    least_steps: int = 3_000
    rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Trained weights: one embedding per bucket, and an output layer with one column each for labels 0 and 1."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    subwords: SubwordConfig = SubwordConfig(),
    config: TrainingConfig = TrainingConfig(),
    limits: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 * 1024 * 1024),
) -> QualityModel:
    """Train on a sample of labelled documents, capped by ``limits``. ``label`` is 1 for high quality, else 0.

    Rows with a null ``label`` or ``doc_id`` are skipped, and an id with both labels counts as positive. With no
    labels, every text scores 0.5. The model is deterministic regardless of how the input is partitioned.
    """
    with workspace(docs.sparkSession) as scratch:
        sample = (
            sample_labelled_documents(docs, labels, limits, scratch)
            .toArrow()
            .sort_by("doc_id")
        )
    bags = [
        _to_bag_of_features(groups)
        for batch in slices(sample["text"].combine_chunks())
        for groups in zip(*subwords.buckets(batch))
    ]
    is_positive = sample["label"].to_numpy() == 1
    return QualityModel(
        subwords,
        *_run_gradient_descent(
            bags,
            np.column_stack([~is_positive, is_positive]),
            2**subwords.bucket_bits,
            config,
        ),
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability of label 1, computed from each row's full ``text``.

    Null text is treated as empty and is scored on the end marker alone.
    """
    # The output layer is linear, so tasks only need each embedding's contribution to the log odds.
    subwords = model.subwords
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def score_batch(texts: pa.Array) -> list:
        log_odds_sum, n_features = np.zeros((2, len(texts)))
        for buckets in subwords.buckets(texts):
            log_odds_sum += buckets.with_values(log_odds.take(buckets.values)).sums()
            n_features += buckets.lengths()
        return [(1 + np.tanh(log_odds_sum / n_features / 2)) / 2]

    return with_text_columns(docs, "score double", score_batch)


def _to_bag_of_features(
    feature_groups: tuple[np.ndarray, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct buckets and their relative frequencies."""
    buckets, counts = np.unique(np.concatenate(feature_groups), return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


def _run_gradient_descent(
    bags: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_buckets: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((n_buckets, config.dimensions), np.float32)
    output_weights = rng.standard_normal((config.dimensions, 2), np.float32)
    epochs = max(config.epochs, -(-config.least_steps // max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for doc_index, learning_rate in zip(
        order, np.linspace(config.rate, 0, len(order), dtype=np.float32)
    ):
        buckets, frequencies = bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output_weights
        exp_logits = np.exp(logits - logits.max())
        error = learning_rate * (targets[doc_index] - exp_logits / exp_logits.sum())
        # Normalise both gradients so that long and short documents produce similar step sizes.
        embeddings[buckets] = vectors + np.outer(
            frequencies / np.linalg.norm(frequencies), output_weights @ error
        )
        output_weights += (
            np.outer(mean / (1 + mean @ mean), error) * _OUTPUT_LEARNING_RATE_FACTOR
        )
    return embeddings, output_weights
