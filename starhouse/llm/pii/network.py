"""A character-level bidirectional LSTM with a CRF output layer, as in Huang et al. (2015).

Arrays are laid out as (time, direction, unit, window), so that each step of the recurrence is one
matrix product and a few passes over contiguous memory for a whole batch of windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from starhouse.llm.training import normal

_EMBEDDING_DIM = 7


class BiLstmCrf:
    """Sequence tagger that assigns one of ``num_tags`` tags to each one-byte symbol in a window."""

    def __init__(self, num_tags: int, hidden: int, rng: np.random.Generator):
        input_dim = hidden + _EMBEDDING_DIM + 1
        self.weights = {
            "embeddings": normal(rng, 1.0, _EMBEDDING_DIM, 256),
            # Per direction, maps the previous state, the symbol embedding and a constant 1 (bias)
            # to the input, forget and output gates and the candidate values.
            "gates": normal(rng, input_dim**-0.5, 2, 4 * hidden, input_dim),
            "emissions": normal(rng, 0.1, 2, num_tags, hidden),
            "tag_bias": np.zeros((num_tags, 1), np.float32),
            "transitions": 2 * np.eye(num_tags, dtype=np.float32) - 2,
        }
        self.weights["gates"][:, hidden : 2 * hidden, -1] = 1
        self._hidden = hidden

    def best_tags(self, symbols: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each window. Input and output have one row per window."""
        transitions = self.weights["transitions"]
        scores = self._emissions(
            (state for *_, state in self._recur(symbols)), *symbols.shape
        )
        for previous, current in zip(scores, scores[1:]):
            current += (previous[:, None] + transitions[..., None]).max(axis=0)
        tags = np.empty(symbols.shape[::-1], np.intp)
        tags[-1] = scores[-1].argmax(axis=0)
        for step in range(len(scores) - 2, -1, -1):
            tags[step] = (
                scores[step] + transitions.take(tags[step + 1], axis=1)
            ).argmax(axis=0)
        return tags.T.astype(np.uint8)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Compute the per-symbol negative log likelihood of ``tags`` and its gradients."""
        weights, hidden = self.weights, self._hidden
        steps = [[part.copy() for part in step] for step in self._recur(symbols)]
        inputs, gates, cells, states = map(np.stack, zip(*steps))
        scores = self._emissions(states, *symbols.shape)
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, weights["transitions"], tags.T
        )

        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = weights["emissions"].mT @ d_emissions
        d_gates = np.empty_like(gates)
        d_inputs = np.empty_like(inputs)
        d_cell = d_recurrent = 0
        for step in reversed(range(len(steps))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates[step])
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[step]
            )
            d_state = d_states[step] + d_recurrent
            cell_tanh = np.tanh(cells[step])
            d_cell = d_cell + d_state * output_gate * (1 - cell_tanh**2)
            d_input_gate[:] = d_cell * candidate
            d_forget_gate[:] = d_cell * cells[step - 1] if step else 0
            d_output_gate[:] = d_state * cell_tanh
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            sigmoid_gates = gates[step, :, : 3 * hidden]
            d_gates[step, :, : 3 * hidden] *= 2 * sigmoid_gates * (1 - sigmoid_gates)
            d_inputs[step] = weights["gates"].mT @ d_gates[step]
            d_cell = d_cell * forget_gate
            d_recurrent = d_inputs[step, :, :hidden]

        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, hidden:-1].transpose(
            1, 0, 2
        )
        flat_symbols = symbols.T.ravel()
        return loss, {
            "embeddings": np.array(
                [np.bincount(flat_symbols, row.ravel(), 256) for row in d_embedded]
            ),
            "gates": (d_gates @ inputs.mT).sum(axis=0),
            "emissions": (d_emissions @ states.mT).sum(axis=0),
            "tag_bias": d_scores.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def _recur(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's inputs, gates, cell and state for both directions. Reuses buffers."""
        weights = self.weights["gates"]
        hidden = self._hidden
        embeddings = self.weights["embeddings"]
        symbols_by_step = symbols.T.astype(np.intp, order="C")
        inputs = np.ones((2, weights.shape[2], len(symbols)), weights.dtype)
        gates = np.empty((2, 4 * hidden, len(symbols)), weights.dtype)
        cell, state = np.zeros((2, 2, hidden, len(symbols)), weights.dtype)
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        sigmoid_gates = gates[:, : 3 * hidden]
        for step in range(symbols.shape[1]):
            inputs[:, :hidden] = state
            embeddings.take(
                symbols_by_step[step], axis=1, out=inputs[0, hidden:-1], mode="clip"
            )
            embeddings.take(
                symbols_by_step[~step], axis=1, out=inputs[1, hidden:-1], mode="clip"
            )
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much cheaper to compute.
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=state)
            np.tanh(cell, out=state)
            state *= output_gate
            yield inputs, gates, cell, state

    def _emissions(
        self, states: Iterable[np.ndarray], num_windows: int, length: int
    ) -> np.ndarray:
        """Compute emission scores with shape (time, tag, window)."""
        bias = self.weights["tag_bias"]
        scores = np.full((length, len(bias), num_windows), bias)
        for step, state in enumerate(states):
            forward, backward = self.weights["emissions"] @ state
            scores[step] += forward
            scores[~step] += backward
        return scores


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[-1]).swapaxes(0, 1)


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss and its score and transition gradients by scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(scores)
    scales = np.empty((len(scores), 1, scores.shape[2]), scores.dtype)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    potentials /= scales
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (potentials[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / tags.size,
        (forward * backward - one_hot) / tags.size,
        (expected_counts - observed_counts) / tags.size,
    )
