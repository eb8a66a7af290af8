"""A small character tagger: bidirectional LSTM with a conditional random field, in numpy.

Windows of characters go in as symbol numbers of shape (windows, length); tags
come out in the same shape.  Training maximises the likelihood of whole tag
sequences, so transitions (a span's inside never follows another kind's) are
learned with the characters.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        # first axis: reading forwards, reading backwards; gates are input, forget, output, candidate
        self.weights = {
            "symbol": rng.normal(0, 0.3, (2, symbols, 4 * hidden)),
            "state": rng.normal(0, 0.3 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags),
            "step": np.zeros((tags, tags)), "first": np.zeros(tags)}
        self.weights["symbol"][:, :, hidden:2 * hidden] += 1.0

    def _read(self, x: np.ndarray, keep: bool = False):
        """Tag scores (windows, length, tags), with every step's state if ``keep``."""
        w, h = self.weights, self.hidden
        both = np.stack([x, x[:, ::-1]])
        state, cell = (np.zeros((2, len(x), h)) for _ in range(2))
        states, trace = np.empty((2, x.shape[1], len(x), h)), []
        for t in range(x.shape[1]):
            z = np.stack([w["symbol"][d][both[d, :, t]] for d in (0, 1)]) + state @ w["state"]
            gate, new = _sigmoid(z[..., :3 * h]), np.tanh(z[..., 3 * h:])
            before, cell = cell, gate[..., h:2 * h] * cell + gate[..., :h] * new
            squashed = np.tanh(cell)
            if keep:
                trace.append((gate, new, before, state, squashed))
            state = gate[..., 2 * h:] * squashed
            states[:, t] = state
        joined = np.concatenate([states[0], states[1][::-1]], axis=-1).transpose(1, 0, 2)
        return joined @ w["out"] + w["bias"], joined, trace, both

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient."""
        w, h, (n, length) = self.weights, self.hidden, x.shape
        score, joined, trace, both = self._read(x, keep=True)

        def total(a, axis):
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = w["first"] + score[:, 0]
        for t in range(1, length):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + w["step"], 1) + score[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = total(w["step"] + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
        whole = total(ahead[:, -1], 1)
        rows = np.arange(n)
        given = w["first"][y[:, 0]] + np.take_along_axis(score, y[..., None], 2).sum((1, 2)) + w["step"][y[:, :-1], y[:, 1:]].sum(1)
        belief = np.exp(ahead + back - whole[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + w["step"] + (score + back)[:, 1:, None, :] - whole[:, None, None, None]).sum((0, 1))
        np.subtract.at(pair, (y[:, :-1], y[:, 1:]), 1)
        first = belief[:, 0].sum(0)
        np.subtract.at(first, y[:, 0], 1)
        belief[rows[:, None], np.arange(length), y] -= 1
        grad = {"step": pair, "first": first, "bias": belief.sum((0, 1)),
                "out": np.tensordot(joined, belief, ((0, 1), (0, 1))),
                "symbol": np.zeros_like(w["symbol"]), "state": np.zeros_like(w["state"])}
        into = (belief @ w["out"].T).transpose(1, 0, 2)
        into = np.stack([into[..., :h], into[::-1, :, h:]])
        d_state, d_cell = np.zeros((2, n, h)), np.zeros((2, n, h))
        for t in range(length - 1, -1, -1):
            gate, new, before, state, squashed = trace[t]
            d_state = d_state + into[:, t]
            d_cell = d_cell + d_state * gate[..., 2 * h:] * (1 - squashed ** 2)
            d_gate = np.concatenate([d_cell * new, d_cell * before, d_state * squashed], axis=-1) * gate * (1 - gate)
            z = np.concatenate([d_gate, d_cell * gate[..., :h] * (1 - new ** 2)], axis=-1)
            for d in (0, 1):
                np.add.at(grad["symbol"][d], both[d, :, t], z[d])
            grad["state"] += state.transpose(0, 2, 1) @ z
            d_state, d_cell = z @ w["state"].transpose(0, 2, 1), d_cell * gate[..., h:2 * h]
        return float((whole - given).mean()), {k: g / n for k, g in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02) -> Tagger:
        rng = np.random.default_rng(2)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for i in range(1, steps + 1 if len(x) else 1):
            pick = rng.integers(0, len(x), batch)
            _, grad = self.gradient(x[pick], y[pick])
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                pace = rate * min(1.0, 2 * (1 - i / (steps + 1)))
                self.weights[k] -= pace * (mean[k] / (1 - 0.9 ** i)) / (np.sqrt(square[k] / (1 - 0.99 ** i)) + 1e-8)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        score = self._read(x)[0]
        best, came = self.weights["first"] + score[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.weights["step"]
            came.append(ways.argmax(1))
            best = ways.max(1) + score[:, t]
        out = np.empty(x.shape, np.int64)
        out[:, -1] = best.argmax(1)
        for t in range(x.shape[1] - 2, -1, -1):
            out[:, t] = came[t][np.arange(len(x)), out[:, t + 1]]
        return out
