"""Score document quality using pooled random-indexing vectors, a two-layer network, and temperature scaling.

Word vectors are learned from the full corpus. The network is trained on a bounded sample of labelled documents, with
a holdout set used to calibrate the temperature (Guo et al., 2017). Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from gateclock.llm.random_indexing import (
    pool_word_vectors,
    pooled_feature_scales,
    word_vectors,
)
from gateclock.llm.tasks import select_id_and_text, map_text_column

_HIDDEN_UNITS = 32
_STEPS = 1200
_BATCH_ROWS = 128
_LEARNING_RATE = 5e-3
_WEIGHT_DECAY = 5e-3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)
_MAX_Z_SCORE = 8


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden ReLU layer, and a logit divided by `temperature`."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, hidden activations and logits. Uses `einsum` because BLAS may not be batch-invariant."""
        inputs = np.clip(
            (features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(
            np.einsum("ri,hi->rh", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return (
            inputs,
            hidden,
            np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[2] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and network used for scoring. Size depends on the `word_vectors` parameters, not the corpus."""

    vectors: np.ndarray
    network: Network


def _train_network(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float
) -> Network:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (_HIDDEN_UNITS, num_features))
    parameters = (
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), *parameters)
    network = Network(
        features.mean(axis=0), features.std(axis=0) / feature_scales + 1e-6, *parameters
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch])
        errors = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            hidden_errors.T @ inputs + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * network.output_weights,
            errors.sum(),
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            parameter -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float = 1.0
) -> Network:
    """Train on 80% of the rows and calibrate on the held-out 20%. The rows must be in random order.

    Each feature is scaled to the standard deviation given by `feature_scales`.
    """
    holdout = np.arange(len(labels)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    network = _train_network(features[~holdout], labels[~holdout], feature_scales)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[holdout])[2], labels[holdout]
        ),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all `docs` and train the network on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Other or null values, null or unknown ids, and
    documents with conflicting labels are ignored; duplicate rows count once. With no examples, every score is 0.5.
    """
    docs = select_id_and_text(docs)
    sample_hash = xxhash64("doc_id")
    vectors = word_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs, "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_examples)
    )
    examples = docs.join(broadcast(sampled_labels), "doc_id")
    pooled = map_text_column(
        examples,
        lambda texts: pa.array(map(bytes, pool_word_vectors(texts, vectors_bc.value))),
        "binary",
    )
    training_df = examples.select(
        sample_hash.alias("luck"), "label", pooled.alias("pooled")
    ).distinct()
    rows = training_df.orderBy("luck", "pooled").take(max_examples)
    vectors_bc.destroy()
    feature_scales = pooled_feature_scales(vectors)
    features = np.frombuffer(b"".join(row.pooled for row in rows), np.float32).reshape(
        -1, len(feature_scales)
    )
    return QualityModel(
        vectors,
        fit_network(features, np.array([row.label for row in rows]), feature_scales),
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the calibrated probability that the full text is high quality. It depends only on the text.

    Null texts and texts without words all get the score of an all-zero vector.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            model_bc.value.network.probabilities(
                pool_word_vectors(texts, model_bc.value.vectors)
            )
        )

    return docs.withColumn("score", map_text_column(docs, score_batch, "double"))
