"""A small bidirectional gated recurrent network with attention pooling, in NumPy."""

from __future__ import annotations

import numpy as np

_sigmoid = lambda x: 0.5 * (1 + np.tanh(0.5 * x))


class GatedPooling:
    """Scores windows of inputs, shape (windows, steps, inputs), as probabilities of label 1."""

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.normal(0, 1 / np.sqrt(shape[0]), shape)).astype(np.float32)
        self.hidden = hidden
        self.weights = {f"{k}{d}": v for d in "fb" for k, v in
                        (("x", scaled(inputs, 3 * hidden)), ("h", scaled(hidden, 3 * hidden)), ("b", np.zeros(3 * hidden, np.float32)))}
        self.weights |= {"attend": scaled(2 * hidden), "out": scaled(2 * hidden), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        w, n = self.weights, self.hidden
        h = np.zeros((len(x), n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        driven = x @ w["x" + d] + w["b" + d]
        for t in range(x.shape[1]):
            own = h @ w["h" + d]
            gates = _sigmoid(driven[:, t, :2 * n] + own[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(driven[:, t, 2 * n:] + reset * own[:, 2 * n:])
            if keep is not None:
                keep.append((h, update, reset, new, own[:, 2 * n:]))
            h = update * h + (1 - update) * new
            states[:, t] = h
        return states

    def _forward(self, x: np.ndarray, keep: tuple[list, list] | None = None):
        ahead, back = keep or (None, None)
        states = np.concatenate([self._run(x, "f", ahead), self._run(x[:, ::-1], "b", back)[:, ::-1]], axis=2)
        power = states @ self.weights["attend"]
        share = np.exp(power - power.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(1)
        return states, share, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def score(self, x: np.ndarray, batch: int = 4096) -> np.ndarray:
        parts = [self._forward(x[i:i + batch])[3] for i in range(0, len(x), batch)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        keep, w, n = ([], []), self.weights, self.hidden
        states, share, pooled, p = self._forward(x, keep)
        error = (p - labels)[:, None] / len(x)
        out = {"out": (error * pooled).sum(0), "bias": error.sum(0)}
        to_pooled = error * w["out"]
        to_share = (states * to_pooled[:, None]).sum(2)
        to_power = share * (to_share - (share * to_share).sum(1, keepdims=True))
        out["attend"] = (to_power[:, :, None] * states).sum((0, 1))
        to_states = share[:, :, None] * to_pooled[:, None] + to_power[:, :, None] * w["attend"]
        for d, steps, flow, seen in (("f", keep[0], to_states[:, :, :n], x), ("b", keep[1], to_states[:, ::-1, n:], x[:, ::-1])):
            total = {k + d: np.zeros_like(w[k + d]) for k in "xhb"}
            carry = np.zeros((len(x), n), np.float32)
            for t in range(x.shape[1] - 1, -1, -1):
                before, update, reset, new, own = steps[t]
                carry = carry + flow[:, t]
                to_new = carry * (1 - update) * (1 - new**2)
                to_update = carry * (before - new) * update * (1 - update)
                to_reset = to_new * own * reset * (1 - reset)
                driven = np.concatenate([to_update, to_reset, to_new], axis=1)
                inner = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                total["x" + d] += seen[:, t].T @ driven
                total["b" + d] += driven.sum(0)
                total["h" + d] += before.T @ inner
                carry = carry * update + inner @ w["h" + d].T
            out |= total
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 5) -> GatedPooling:
        """Adam on batches drawn with a fixed seed."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), batch)
            for k, g in self._gradients(x[rows], labels[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
        return self
