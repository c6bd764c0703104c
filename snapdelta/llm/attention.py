"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance is encoded from its features and learned token embeddings. A gated attention network weights the
encodings within each bag, and a classifier scores their weighted mean.
"""

from typing import NamedTuple

import numpy as np

from snapdelta.llm.adam import Parameters, minimise
from snapdelta.llm.batches import lengths_to_offsets, offsets_to_segment_ids, ranges

VOCAB_SIZE = 1 << 15

_EMBEDDING_WIDTH = 2
_EMBEDDING_SCALE = 0.03


class Bags(NamedTuple):
    """Non-empty bags of consecutive instances. Each instance has a row of `features` and a segment of `tokens`."""

    features: np.ndarray
    tokens: np.ndarray
    token_bounds: np.ndarray
    bounds: np.ndarray

    def take(self, bag_ids: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        bag_sizes = self.bounds[bag_ids + 1] - self.bounds[bag_ids]
        instance_ids = ranges(self.bounds[bag_ids], bag_sizes)
        lengths = self.token_bounds[instance_ids + 1] - self.token_bounds[instance_ids]
        tokens = self.tokens[ranges(self.token_bounds[instance_ids], lengths)]
        return Bags(
            self.features[instance_ids],
            tokens,
            lengths_to_offsets(lengths),
            lengths_to_offsets(bag_sizes),
        )


class Activations(NamedTuple):
    """Activations of one forward pass. `pooled` and `scores` have one row per bag, the others one per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_network(
    num_features: int, rng: np.random.Generator, hidden_size: int = 16
) -> Parameters:
    """Initialise hidden weights randomly and zero the embeddings and output layer, so every bag scores 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "embeddings": np.zeros((_EMBEDDING_WIDTH, VOCAB_SIZE)),
        "encoder": init_weights(num_features + _EMBEDDING_WIDTH, hidden_size),
        "encoder_bias": np.zeros(hidden_size),
        "signal": init_weights(hidden_size, hidden_size // 2),
        "gate": init_weights(hidden_size, hidden_size // 2),
        "relevance": init_weights(hidden_size // 2),
        "output": np.zeros(hidden_size),
        "output_bias": np.zeros(1),
    }


def forward(network: Parameters, bags: Bags) -> Activations:
    """Run a forward pass and return the activations, including each bag's score."""
    starts = bags.bounds[:-1]
    bag_ids = offsets_to_segment_ids(bags.bounds)
    instance_ids = offsets_to_segment_ids(bags.token_bounds)
    embedded = [
        _EMBEDDING_SCALE * np.bincount(instance_ids, row[bags.tokens], len(bag_ids))
        for row in network["embeddings"]
    ]
    inputs = np.column_stack([bags.features, *embedded])
    encoded = np.tanh(inputs @ network["encoder"] + network["encoder_bias"])
    signal = np.tanh(encoded @ network["signal"])
    gate = _sigmoid(encoded @ network["gate"])
    relevance = (signal * gate) @ network["relevance"]
    weights = np.exp(relevance - np.maximum.reduceat(relevance, starts)[bag_ids])
    attention = weights / np.add.reduceat(weights, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ network["output"] + network["output_bias"])
    return Activations(inputs, encoded, signal, gate, attention, pooled, scores)


def loss_gradient(network: Parameters, bags: Bags, labels: np.ndarray) -> Parameters:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    inputs, encoded, signal, gate, attention, pooled, scores = forward(network, bags)
    bag_ids = offsets_to_segment_ids(bags.bounds)
    instance_ids = offsets_to_segment_ids(bags.token_bounds)
    d_output = (scores - labels) / len(labels)
    d_relevance = (
        attention
        * d_output[bag_ids]
        * ((encoded - pooled[bag_ids]) @ network["output"])
    )
    d_product = np.outer(d_relevance, network["relevance"])
    d_signal = d_product * gate * (1 - signal**2)
    d_gate = d_product * signal * gate * (1 - gate)
    d_via_attention = d_signal @ network["signal"].T + d_gate @ network["gate"].T
    d_encoder = (
        np.outer(attention * d_output[bag_ids], network["output"]) + d_via_attention
    ) * (1 - encoded**2)
    d_embedded = _EMBEDDING_SCALE * network["encoder"][-_EMBEDDING_WIDTH:] @ d_encoder.T
    return {
        "embeddings": np.array(
            [
                np.bincount(bags.tokens, row[instance_ids], VOCAB_SIZE)
                for row in d_embedded
            ]
        ),
        "encoder": inputs.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "relevance": d_relevance @ (signal * gate),
        "output": d_output @ pooled,
        "output_bias": d_output.sum(keepdims=True),
    }


def train_network(
    bags: Bags, labels: np.ndarray, steps: int, seed: int, batch_size: int = 96
) -> Parameters:
    """Train a network on the bag labels using minibatch Adam with a small weight decay."""
    rng = np.random.default_rng(seed)
    network = init_network(bags.features.shape[1], rng)
    if not len(labels):
        return network
    mean = bags.features.mean(axis=0)
    scale = bags.features.std(axis=0) + 0.1
    standardised_bags = bags._replace(features=(bags.features - mean) / scale)

    def compute_gradient(params: Parameters) -> Parameters:
        bag_ids = rng.integers(len(labels), size=batch_size)
        grads = loss_gradient(params, standardised_bags.take(bag_ids), labels[bag_ids])
        return {name: grad + 1e-4 * params[name] for name, grad in grads.items()}

    network = minimise(network, compute_gradient, steps, rate=0.03)
    # Fold the standardisation into the first layer so the network accepts raw features.
    network["encoder"][: len(scale)] /= scale[:, None]
    network["encoder_bias"] -= mean @ network["encoder"][: len(mean)]
    return network
