"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Inputs are time-major matrices of token IDs with shape (time, batch), so each step advances all sequences
at once. The gates use a hard sigmoid, which costs a sixth as much to compute as the standard sigmoid.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PADDING_ID = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_GATE_SLOPE = np.float32(0.25)
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Axis 0 is the direction; axis 1 of `inputs` and `recurrent` is (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        def init_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        scale = hidden_size**-0.5
        return cls(
            init_normal(0.3, 2, 3, PADDING_ID + 1, hidden_size),
            init_normal(scale, 2, 3, hidden_size, hidden_size),
            init_normal(scale, 2, num_classes, hidden_size),
            init_normal(0, num_classes, 1),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time, class, batch)."""
        return self._labelled(
            token_ids,
            [
                self._steps(direction, token_ids[order])
                for direction, order in enumerate(_DIRECTIONS)
            ],
        )

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        activations = [
            list(self._steps(direction, token_ids[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._labelled(token_ids, activations)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        loss_mask = token_ids != PADDING_ID
        grad_logits *= (loss_mask / loss_mask.sum()).astype(grad_logits.dtype)[
            :, None, :
        ]
        direction_grads = (
            self._backward(
                direction, token_ids[order], activations[direction], grad_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        )
        return ByteGru(
            *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(
        self, direction: int, token_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the hidden state, both gates, the candidate and its recurrent projection at each time step."""
        input_weights = self.inputs[direction].copy()
        recurrent_weights = self.recurrent[direction].copy()
        input_weights[:2] = input_weights[:2] * _GATE_SLOPE + 0.5
        recurrent_weights[:2] *= _GATE_SLOPE
        state = np.zeros(
            (token_ids.shape[1], input_weights.shape[-1]), input_weights.dtype
        )
        for step_tokens in token_ids:
            input_proj = input_weights.take(step_tokens, axis=1)
            recurrent_proj = state @ recurrent_weights
            gates, candidate = input_proj[:2], input_proj[2]
            gates += recurrent_proj[:2]
            gates.clip(0, 1, out=gates)
            candidate += gates[1] * recurrent_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + gates[0] * (candidate - state)
            yield state, gates, candidate, recurrent_proj[2]

    def _labelled(
        self, token_ids: np.ndarray, activations: list[Iterable[tuple[np.ndarray, ...]]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(token_ids), 1, token_ids.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for step_scores, (state, *_) in zip(scores[order], activations[direction]):
                step_scores += self.outputs[direction] @ state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _backward(
        self,
        direction: int,
        token_ids: np.ndarray,
        activations: list,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the input, recurrent and output weight gradients for one direction."""
        states, gates, candidates, recurrent_proj = map(np.stack, zip(*activations))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset = gates[:, 0], gates[:, 1]
        slopes = ((gates > 0) & (gates < 1)) * _GATE_SLOPE

        # Derivatives of the new state with respect to the input and recurrent terms of the three pre-activations.
        d_candidate = update * (1 - candidates**2)
        d_gates = [
            (candidates - prev_states) * slopes[:, 0],
            d_candidate * recurrent_proj * slopes[:, 1],
        ]
        d_input = np.stack([*d_gates, d_candidate], axis=1)
        d_recurrent = np.stack([*d_gates, d_candidate * reset], axis=1)

        grad_states = grad_logits.transpose(0, 2, 1) @ self.outputs[direction]
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        for t in range(len(token_ids) - 1, 0, -1):
            grad_states[t - 1] += grad_states[t] * (1 - update[t]) + (
                (d_recurrent[t] * grad_states[t]) @ recurrent_transposed
            ).sum(axis=0)

        one_hot = np.eye(PADDING_ID + 1, dtype=grad_states.dtype)[token_ids]
        time_batch_axes = ([0, 1], [0, 2])
        return (
            np.tensordot(
                one_hot, d_input * grad_states[:, None], time_batch_axes
            ).swapaxes(0, 1),
            np.tensordot(
                prev_states, d_recurrent * grad_states[:, None], time_batch_axes
            ).swapaxes(0, 1),
            np.tensordot(states, grad_logits, time_batch_axes).T,
        )


def train(
    model: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the model in place, taking one Adam step (Kingma and Ba, 2015) per batch of token IDs and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights()] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        gradients = model.gradients(*batch).weights()
        grad_norm = sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        for weights, gradient, m, v in zip(
            model.weights(), gradients, first_moments, second_moments
        ):
            gradient /= max(1.0, grad_norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
