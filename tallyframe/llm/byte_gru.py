"""A bidirectional GRU (Cho et al., 2014) for per-byte classification, with forward and backward passes.

Arrays have shape (direction, feature, window), so one matrix multiplication per time step covers both directions and
a whole batch of windows. Direction 1 processes its windows in reverse.
"""

from dataclasses import dataclass

import numpy as np

from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)

# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class ByteGru:
    """Byte embeddings, gate weights for both directions, and the output layer's weights and bias.

    ``gates`` maps (state, embedding, 1) to four row blocks: reset gate, update gate, and the candidate state's
    recurrent and input terms. The reset gate scales the recurrent term. ``wiring`` is a connectivity mask that is 0
    where a block must not depend on an input.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    wiring: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_dim: int, embed_dim: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize a model with small random weights."""
        mask = np.ones((4 * hidden_dim, hidden_dim + embed_dim + 1), np.float32)
        mask[2 * hidden_dim : 3 * hidden_dim, hidden_dim:-1] = mask[
            3 * hidden_dim :, :hidden_dim
        ] = 0
        return cls(
            rng.standard_normal((256, embed_dim), np.float32),
            rng.standard_normal((2, *mask.shape), np.float32)
            * mask
            * (hidden_dim + embed_dim) ** -0.5,
            rng.standard_normal((2, num_labels, hidden_dim), np.float32)
            * (2 * hidden_dim) ** -0.5,
            np.zeros((num_labels, 1), np.float32),
            mask,
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, which are updated in place."""
        return [self.embedding, self.gates, self.output, self.bias]

    def _unroll(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run both directions. Entry t holds the state after t bytes, the next byte's embedding and a constant 1."""
        batch_size, seq_len = windows.shape
        hidden_dim = self.output.shape[2]
        inputs = np.empty(
            (seq_len + 1, 2, self.gates.shape[2], batch_size), self.gates.dtype
        )
        inputs[0, :, :hidden_dim], inputs[:, :, -1] = 0, 1
        inputs[:-1, 0, hidden_dim:-1] = self.embedding.take(
            windows.T, axis=0
        ).transpose(0, 2, 1)
        inputs[:-1, 1, hidden_dim:-1] = inputs[-2::-1, 0, hidden_dim:-1]
        for step_input, next_state in zip(
            inputs[:-1], inputs[1:, :, :hidden_dim], strict=True
        ):
            blocks = (self.gates @ step_input).reshape(2, 4, hidden_dim, batch_size)
            sigmoid_gates, (reset, update, recurrent, candidate) = blocks[
                :, :2
            ], blocks.swapaxes(0, 1)
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * recurrent
            np.tanh(candidate, out=candidate)
            np.subtract(step_input[:, :hidden_dim], candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((reset, update, recurrent, candidate))
        return inputs

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for input bytes of shape (window, position)."""
        return self._softmax(self._unroll(windows)[1:, :, : self.output.shape[2]])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy through time, using each window's label for all its positions."""
        hidden_dim, tape = self.output.shape[2], []
        inputs = self._unroll(windows, tape)
        states = inputs[1:, :, :hidden_dim]
        valid_mask = windows.T != PADDING
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = self.output.swapaxes(1, 2) @ d_direction_logits

        d_gates = np.zeros_like(self.gates)
        d_embedded = np.empty_like(inputs[:-1, :, hidden_dim:-1])
        d_state = 0
        for step, (reset, update, recurrent, candidate) in reversed(
            list(enumerate(tape))
        ):
            d_state = d_state + d_state_from_output[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent * 2 * reset * (1 - reset)
            d_update = (
                d_state
                * (inputs[step, :, :hidden_dim] - candidate)
                * 2
                * update
                * (1 - update)
            )
            d_blocks = np.concatenate(
                [d_reset, d_update, d_candidate * reset, d_candidate], axis=1
            )
            d_gates += d_blocks @ inputs[step].swapaxes(1, 2)
            d_input = self.gates.swapaxes(1, 2) @ d_blocks
            d_state, d_embedded[step] = (
                d_state * update + d_input[:, :hidden_dim],
                d_input[:, hidden_dim:-1],
            )

        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding,
            windows.T,
            (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(1, 2),
        )
        d_output = (d_direction_logits @ states.swapaxes(2, 3)).sum(axis=0)
        return [
            d_embedding,
            d_gates * self.wiring,
            d_output,
            d_logits.sum(axis=(0, 2))[:, None],
        ]
