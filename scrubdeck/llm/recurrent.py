"""A bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Labeller:
    """Reads a sequence both ways; gives each item the logit of label 1."""

    def __init__(self, width: int, hidden: int = 24, seed: int = 0):
        rng, h = np.random.default_rng(seed), hidden
        self.hidden = h
        self.weights = {f"{d}{k}": rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
                        for d in "fb" for k, shape in (("x", (width, 4 * h)), ("h", (h, 4 * h)))}
        for d in "fb":  # gates: in, forget, out, new; at first nothing is forgotten
            self.weights[f"{d}c"] = np.repeat(np.float32([0, 1, 0, 0]), h)
        self.weights |= {"o": rng.normal(0, 0.1, (2 * h + width, 1)).astype(np.float32), "oc": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """States over time (axis 0); ``mask`` is 0 past a sequence's end, where the state stays zero."""
        w, h = self.weights, self.hidden
        inputs = x @ w[f"{d}x"] + w[f"{d}c"]
        out, trail = np.zeros((*x.shape[:2], h), np.float32), []
        state = cell = np.zeros((x.shape[1], h), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + state @ w[f"{d}h"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * h]), 3, 1)
            new = np.tanh(gates[:, 3 * h:])
            before, last = cell, state
            cell = (f * cell + i * new) * mask[t]
            seen = np.tanh(cell)
            state = out[t] = o * seen
            if keep:
                trail.append((t, i, f, o, new, before, seen, last))
        return out, trail

    def _back(self, x: np.ndarray, mask: np.ndarray, d: str, slope: np.ndarray, trail: list, grads: dict) -> None:
        w = self.weights
        to_state = to_cell = np.zeros_like(slope[0])
        all_gates = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        for t, i, f, o, new, before, seen, last in reversed(trail):
            s = slope[t] + to_state
            c = (to_cell + s * o * (1 - seen ** 2)) * mask[t]
            all_gates[t] = g = np.concatenate([c * new * i * (1 - i), c * before * f * (1 - f), s * seen * o * (1 - o),
                                               c * i * (1 - new ** 2)], 1)
            grads[f"{d}h"] += last.T @ g
            to_state, to_cell = g @ w[f"{d}h"].T, c * f
        flat = all_gates.reshape(-1, 4 * self.hidden)
        grads[f"{d}x"] += x.reshape(-1, x.shape[2]).T @ flat
        grads[f"{d}c"] += flat.sum(0)

    @staticmethod
    def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, rows)), len(rows), rows[0].shape[1]), np.float32)
        mask = np.zeros((*x.shape[:2], 1), np.float32)
        for k, r in enumerate(rows):
            x[:len(r), k], mask[:len(r), k] = r, 1
        return x, mask

    def fit(self, rows: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> "Labeller":
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), batch):
                own = order[at:at + batch]
                x, mask = self._padded([rows[k] for k in own])
                y = np.zeros_like(mask)
                for k, j in enumerate(own):
                    y[:len(labels[j]), k, 0] = labels[j]
                (ahead, trail_f), (behind, trail_b) = (self._read(x, mask, d, True) for d in "fb")
                read = np.concatenate([ahead, behind, x], 2)
                slope = (_sigmoid(read @ self.weights["o"] + self.weights["oc"]) - y) * mask / mask.sum()
                grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
                grads["o"] = read.reshape(-1, read.shape[2]).T @ slope.reshape(-1, 1)
                grads["oc"] = slope.sum((0, 1))
                to_read = slope @ self.weights["o"].T
                self._back(x, mask, "f", to_read[:, :, :self.hidden], trail_f, grads)
                self._back(x, mask, "b", to_read[:, :, self.hidden:2 * self.hidden], trail_b, grads)
                step += 1
                for k, w in self.weights.items():  # Adam, slower towards the end
                    g = np.clip(grads[k], -1, 1)
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                    w -= (rate * (1 - epoch / epochs) * m[k] / (1 - 0.9 ** step)
                          / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def predict(self, rows: list[np.ndarray], cells: int = 40_000) -> list[np.ndarray]:
        """Logits for every sequence; sequences of like length are read together, ``cells`` items at a time."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(rows)
        order, at = sorted((k for k in range(len(rows)) if len(rows[k])), key=lambda k: -len(rows[k])), 0
        while at < len(order):
            own = order[at:at + max(1, cells // len(rows[order[at]]))]
            x, mask = self._padded([rows[k] for k in own])
            read = np.concatenate([self._read(x, mask, d, False)[0] for d in "fb"] + [x], 2)
            scores = (read @ self.weights["o"] + self.weights["oc"])[:, :, 0]
            for k, j in enumerate(own):
                out[j] = scores[:len(rows[j]), k]
            at += len(own)
        return out
