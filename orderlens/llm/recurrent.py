"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of feature vectors and returns one logit for each window.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BidirectionalGru:
    """Parameters are float32 arrays in ``weights``; 0 is forward in time, 1 backward.

    ``w`` maps inputs, ``u`` the previous state to the update gate, the reset gate
    and the new state; ``a`` gives the attention, ``o`` and ``c`` the logit.
    """

    def __init__(self, inputs: int, hidden: int, seed: int):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.4, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"a": draw(2 * hidden), "o": draw(2 * hidden), "c": np.zeros(1, np.float32)}
        for side in "01":
            self.weights |= {"w" + side: draw(inputs, 3 * hidden), "u" + side: draw(hidden, 3 * hidden) / 2,
                             "b" + side: np.zeros(3 * hidden, np.float32)}

    def projected(self, features: np.ndarray) -> list[np.ndarray]:
        """What the inputs add to the gates, for each direction; words that recur need this only once."""
        return [features @ self.weights["w" + side] + self.weights["b" + side] for side in "01"]

    def logits(self, projected: list[np.ndarray], index: np.ndarray, present: np.ndarray, trace: dict | None = None):
        """``index[window, place]`` chooses the input, ``present`` is false on padding; ``trace`` keeps the steps."""
        windows, length = index.shape
        h = self.hidden
        states = np.empty((length, windows, 2 * h), np.float32)
        for side in (0, 1):
            u = self.weights[f"u{side}"]
            state = np.zeros((windows, h), np.float32)
            for place in range(length) if side == 0 else range(length - 1, -1, -1):
                gates, back = projected[side][index[:, place]], state @ u
                zr = sigmoid(gates[:, :2 * h] + back[:, :2 * h])
                new = np.tanh(gates[:, 2 * h:] + zr[:, h:] * back[:, 2 * h:])
                keep = np.where(present[:, place, None], zr[:, :h], 1)
                if trace is not None:
                    trace[side, place] = state, zr, new, keep, back[:, 2 * h:]
                state = keep * state + (1 - keep) * new
                states[place, :, side * h:(side + 1) * h] = state
        attention = np.where(present.T, states @ self.weights["a"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", attention, states)
        if trace is not None:
            trace["end"] = states, attention, pooled
        return pooled @ self.weights["o"] + self.weights["c"][0]

    def gradients(self, features: np.ndarray, index: np.ndarray, present: np.ndarray, labels: np.ndarray,
                  importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss."""
        trace: dict = {}
        logits = self.logits(self.projected(features), index, present, trace)
        states, attention, pooled = trace["end"]
        error = ((sigmoid(logits) - labels) * importance / len(labels)).astype(np.float32)
        found = {name: np.zeros_like(value) for name, value in self.weights.items()}
        found["o"], found["c"] = error @ pooled, error.sum(keepdims=True)
        of_pooled = error[:, None] * self.weights["o"]
        of_attention = attention * (np.einsum("twh,wh->tw", states, of_pooled) - (pooled * of_pooled).sum(axis=1))
        found["a"] = np.einsum("tw,twh->h", of_attention, states)
        of_states = attention[:, :, None] * of_pooled + of_attention[:, :, None] * self.weights["a"]
        h, length = self.hidden, index.shape[1]
        for side in (0, 1):
            u, carried = self.weights[f"u{side}"], np.zeros((len(labels), h), np.float32)
            for place in range(length - 1, -1, -1) if side == 0 else range(length):
                before, zr, new, keep, back = trace[side, place]
                total = carried + of_states[place, :, side * h:(side + 1) * h]
                of_new = total * (1 - keep) * (1 - new * new)
                of_keep = total * (before - new) * keep * (1 - keep)
                of_reset = of_new * back * zr[:, h:] * (1 - zr[:, h:])
                into_input = np.hstack([of_keep, of_reset, of_new])
                into_state = np.hstack([of_keep, of_reset, of_new * zr[:, h:]])
                found[f"w{side}"] += features[index[:, place]].T @ into_input
                found[f"b{side}"] += into_input.sum(axis=0)
                found[f"u{side}"] += before.T @ into_state
                carried = total * keep + into_state @ u.T
        return found
