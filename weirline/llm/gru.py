"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax, run within a single task.

Texts are processed in parallel, one per batch column. Arrays have a row per feature and a column per sequence or token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from weirline.llm.arrays import expand_counts, batch_by_size, counts_to_offsets

# End-of-text token. With a zeroed hidden state, it also serves as the start-of-text input.
END_TOKEN = 0
# Number of tokens whose hidden states are held in memory at once while scoring.
SCORE_WINDOW = 16_384


@dataclass(frozen=True)
class NetworkShape:
    """The hidden and embedding size, and the start offset of each token class followed by the vocabulary size."""

    width: int
    class_bounds: tuple[int, ...]

    def blocks(self) -> list[tuple[int, int]]:
        width = self.width
        n_classes = len(self.class_bounds) - 1
        n_tokens = self.class_bounds[-1]
        gate_shapes = [(3 * width, width), (3 * width, width), (3 * width, 1)]
        return [
            (width, n_tokens),
            *gate_shapes,
            (n_classes, width),
            (n_classes, 1),
            (n_tokens, width),
            (n_tokens, 1),
        ]


class StepCache(NamedTuple):
    """Activations of one forward step, cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def _target_log_probs(weights, bias, states, targets, grads=None) -> np.ndarray:
    """Return the log-softmax at ``targets``. Accumulate negative log-likelihood gradients in ``grads``, if given."""
    columns = np.arange(len(targets))
    logits = weights @ states
    logits += bias
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    probs = np.exp(logits, out=logits)
    normalizers = probs.sum(axis=0)
    if grads is not None:
        weight_grad, bias_grad, state_grad = grads
        probs /= normalizers
        probs[targets, columns] -= 1
        weight_grad += probs @ states.T
        bias_grad += probs.sum(axis=1, keepdims=True)
        state_grad += weights.T @ probs
    return target_logits - np.log(normalizers)


class Network:
    """A GRU stored as named views into one flat vector, which holds either the parameters or their gradient."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray):
        self.shape, self.flat = shape, flat
        blocks = shape.blocks()
        parts = np.split(
            flat, np.cumsum([rows * columns for rows, columns in blocks])[:-1]
        )
        views = [part.reshape(block) for part, block in zip(parts, blocks)]
        self.embedding, self.input_weights, self.state_weights, self.gate_bias = views[
            :4
        ]
        self.class_weights, self.class_bias, self.token_weights, self.token_bias = (
            views[4:]
        )
        self.classes = np.repeat(
            np.arange(len(self.class_bias), dtype=np.uint16),
            np.diff(shape.class_bounds),
        )

    @classmethod
    def from_frequencies(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution of ``frequencies``, regardless of context."""
        network = cls(
            shape,
            np.zeros(
                sum(rows * columns for rows, columns in shape.blocks()), np.float32
            ),
        )
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        for weights in (network.input_weights, network.state_weights):
            weights[:] = rng.normal(0, shape.width**-0.5, weights.shape)
        # Bias the update gates so that initial memory timescales range from two to about twenty tokens.
        network.gate_bias[: shape.width, 0] = np.linspace(0, -3, shape.width)
        network.class_bias[:, 0] = np.log(
            np.bincount(network.classes, frequencies) / frequencies.sum()
        )
        network.token_bias[:, 0] = np.log(frequencies / frequencies.sum())
        return network

    def _step(self, prev_state: np.ndarray, tokens: np.ndarray) -> StepCache:
        width = self.shape.width
        embedded = self.embedding.take(tokens, axis=1)
        input_proj = self.input_weights @ embedded + self.gate_bias
        state_proj = self.state_weights @ prev_state
        gates = 0.5 * np.tanh(0.5 * (input_proj[:-width] + state_proj[:-width])) + 0.5
        candidate = np.tanh(input_proj[-width:] + gates[width:] * state_proj[-width:])
        return StepCache(
            embedded,
            prev_state,
            gates,
            state_proj[-width:],
            candidate,
            prev_state + gates[:width] * (candidate - prev_state),
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple:
        """Return log P(class) + log P(token | class) per target, and the state gradients if ``gradient`` is given."""
        order = np.argsort(self.classes[targets], kind="stable")
        states = states.take(order, axis=1)
        targets = targets[order]
        classes = self.classes[targets]
        state_grad = np.zeros_like(states)
        grads = gradient and (gradient.class_weights, gradient.class_bias, state_grad)
        log_p = _target_log_probs(
            self.class_weights, self.class_bias, states, classes, grads
        )
        class_offsets = counts_to_offsets(np.bincount(classes)).tolist()
        for (low, high), (start, end) in zip(
            pairwise(self.shape.class_bounds), pairwise(class_offsets)
        ):
            if high - low > 1 and end > start:
                rows = slice(low, high)
                columns = slice(start, end)
                grads = gradient and (
                    gradient.token_weights[rows],
                    gradient.token_bias[rows],
                    state_grad[:, columns],
                )
                layer = self.token_weights[rows], self.token_bias[rows]
                log_p[columns] += _target_log_probs(
                    *layer, states[:, columns], targets[columns] - low, grads
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_p[inverse_order], gradient and state_grad.take(inverse_order, axis=1)

    def backpropagate(
        self, state: np.ndarray, window: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run next-token prediction and backpropagation over ``window`` (time by batch), starting from ``state``.

        Returns the summed loss, its gradient truncated at the start of the window, and the final hidden state.
        """
        inputs = window[:-1]
        width = self.shape.width
        steps = []
        state_masks = (inputs != END_TOKEN).astype(state.dtype)
        for tokens, mask in zip(inputs, state_masks):
            steps.append(self._step(state * mask, tokens))
            state = steps[-1].state
        gradient = Network(self.shape, np.zeros_like(self.flat))
        log_p, state_grads = self._predict(
            np.hstack([step.state for step in steps]), window[1:].ravel(), gradient
        )

        recurrent_grad, embedding_grads = 0, []
        for step, mask, state_grad in reversed(
            list(zip(steps, state_masks, np.hsplit(state_grads, len(steps))))
        ):
            state_grad = state_grad + recurrent_grad
            update = step.gates[:width]
            reset = step.gates[width:]
            candidate_grad = state_grad * update * (1 - step.proposal * step.proposal)
            gate_grad = np.concatenate(
                (
                    state_grad * (step.proposal - step.before),
                    candidate_grad * step.recalled,
                )
            )
            gate_grad *= step.gates * (1 - step.gates)
            input_proj_grad = np.concatenate((gate_grad, candidate_grad))
            state_proj_grad = np.concatenate((gate_grad, candidate_grad * reset))
            gradient.input_weights += input_proj_grad @ step.embedded.T
            gradient.state_weights += state_proj_grad @ step.before.T
            gradient.gate_bias += input_proj_grad.sum(axis=1, keepdims=True)
            embedding_grads.append(self.input_weights.T @ input_proj_grad)
            recurrent_grad = (
                state_grad * (1 - update) + self.state_weights.T @ state_proj_grad
            ) * mask
        tokens = inputs[::-1].ravel()
        for row, feature_grad in zip(gradient.embedding, np.hstack(embedding_grads)):
            row += np.bincount(tokens, feature_grad, len(row))
        return -float(log_p.sum()), gradient.flat, state

    def train(self, tokens: np.ndarray, window: int, updates: int, rate: float) -> None:
        """Run one epoch of Adam over concatenated texts, with a batch size that gives about ``updates`` steps."""
        batch_size = -(-len(tokens) // (window * updates))
        seq_len = -(-len(tokens) // batch_size)
        # Wrap around the token stream so that the last sequence is full and the first starts with END_TOKEN.
        sequences = tokens.take(
            np.arange(-1, seq_len)[:, None] + seq_len * np.arange(batch_size),
            mode="wrap",
        )
        state = np.zeros((self.shape.width, batch_size), self.flat.dtype)
        first_moment, second_moment = np.zeros((2, len(self.flat)), self.flat.dtype)
        for step, start in enumerate(range(0, seq_len, window), 1):
            _, gradient, state = self.backpropagate(
                state, sequences[start : start + window + 1].astype(np.intp)
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            # The large epsilon in the denominator damps updates for rare tokens, whose gradients are noisy.
            self.flat -= (
                rate
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.1)
            )

    def _walk(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the states and next tokens of unfinished texts per time step. ``lengths`` must be descending."""
        state = np.zeros((self.shape.width, len(starts)), self.flat.dtype)
        inputs = np.full(len(starts), END_TOKEN)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            state = self._step(state[:, :n_active], inputs[:n_active]).state
            inputs = tokens[starts[:n_active] + step]
            yield state, inputs

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, carrying the hidden state across all of its tokens."""
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        steps = self._walk(tokens, counts_to_offsets(lengths)[order], lengths[order])
        for window in batch_by_size(steps, lambda step: len(step[1]), SCORE_WINDOW):
            states, targets = zip(*window)
            log_p, _ = self._predict(
                np.concatenate(states, axis=1), np.concatenate(targets)
            )
            _, batch_indices = expand_counts(np.array([len(step) for step in targets]))
            totals += np.bincount(order[batch_indices], log_p, len(lengths))
        return totals
