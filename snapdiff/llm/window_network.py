"""A small neural network that predicts a token's class from a bidirectional context window."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NetworkConfig(NamedTuple):
    """Input vocabulary size, number of output classes, context window radius, and layer dimensions."""

    symbols: int
    classes: int
    radius: int = 3
    embedding: int = 16
    hidden: int = 32

    def layers(self) -> list[tuple[int, int]]:
        """Return the shapes of the embeddings, the hidden weights and biases, and the output weights and biases."""
        input_dim = 2 * self.radius * self.embedding
        hidden_shapes = [(input_dim, self.hidden), (1, self.hidden)]
        output_shapes = [(self.hidden, self.classes), (1, self.classes)]
        return [(self.symbols, self.embedding), *hidden_shapes, *output_shapes]


class WindowNetwork:
    """Feed-forward classifier with context token embeddings, one tanh hidden layer and a softmax output.

    Every token in a sequence is predicted except the first and last ``radius`` tokens. Each target token is
    masked from its own context window. The layers are views into one flat parameter vector.
    """

    def __init__(self, config: NetworkConfig, parameters: np.ndarray):
        self.shape, self.parameters = config, parameters
        (
            self.embeddings,
            self.to_hidden,
            self.hidden_bias,
            self.to_output,
            self.output_bias,
        ) = self._layers(parameters)
        self.shifts = [
            offset for offset in range(2 * config.radius + 1) if offset != config.radius
        ]

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int = 0
    ) -> WindowNetwork:
        """Create a randomly initialized network with the output layer set to predict the class priors."""
        num_parameters = sum(rows * columns for rows, columns in config.layers())
        network = cls(
            config,
            np.random.default_rng(seed)
            .normal(0, 0.15, num_parameters)
            .astype(np.float32),
        )
        network.to_output[:], network.output_bias[:] = 0, np.log(class_priors)
        return network

    def log_probabilities(
        self, token_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its context."""
        logits = self._forward(token_ids)[2]
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, token_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the loss summed over the ``loss_mask`` targets, in the flat parameter layout."""
        inputs, hidden, logits = self._forward(token_ids)
        output_delta = np.exp(logits, out=logits)
        output_delta *= loss_mask / output_delta.sum(axis=0)
        output_delta[targets, np.arange(len(targets))] -= loss_mask
        hidden_delta = (output_delta.T @ self.to_output.T) * (1 - hidden * hidden)

        gradient = np.zeros_like(self.parameters)
        (
            embedding_grad,
            hidden_weight_grad,
            hidden_bias_grad,
            output_weight_grad,
            output_bias_grad,
        ) = self._layers(gradient)
        output_weight_grad[:], output_bias_grad[:] = (
            hidden.T @ output_delta.T,
            output_delta.sum(axis=1),
        )
        hidden_weight_grad[:], hidden_bias_grad[:] = (
            inputs.T @ hidden_delta,
            hidden_delta.sum(axis=0),
        )
        embedding_dim = self.shape.embedding
        grad_by_position = np.zeros((len(token_ids), embedding_dim), gradient.dtype)
        for offset, weights in zip(
            self.shifts, np.split(self.to_hidden, len(self.shifts))
        ):
            grad_by_position[offset : offset + len(targets)] += hidden_delta @ weights.T
        flat_indices = token_ids.astype(np.int64)[:, None] * embedding_dim + np.arange(
            embedding_dim
        )
        np.add.at(
            embedding_grad.reshape(-1), flat_indices.ravel(), grad_by_position.ravel()
        )
        return gradient

    def _forward(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs and hidden activations (one row per target) and the logits (one column per target)."""
        windows = np.lib.stride_tricks.sliding_window_view(
            token_ids, 2 * self.shape.radius + 1
        )
        inputs = self.embeddings.take(windows[:, self.shifts], axis=0).reshape(
            len(windows), -1
        )
        hidden = np.tanh(inputs @ self.to_hidden + self.hidden_bias)
        logits = self.to_output.T @ hidden.T
        logits += self.output_bias.T
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _layers(self, flat_vector: np.ndarray) -> list[np.ndarray]:
        layer_shapes = self.shape.layers()
        parts = np.split(
            flat_vector,
            np.cumsum([rows * columns for rows, columns in layer_shapes])[:-1],
        )
        return [part.reshape(shape) for part, shape in zip(parts, layer_shapes)]
