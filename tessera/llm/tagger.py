"""A character tagger in numpy: bidirectional LSTM scores under CRF transitions.

Sequences are arrays of symbol numbers of one length, ``[rows, time]``. Training follows
the exact gradient of the CRF log-likelihood; decoding is Viterbi over all rows at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def _logsum(a, axis):
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class CharTagger:
    def __init__(self, symbols: int, labels: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape):
            return rng.normal(0, 0.25, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, labels), "out_bias": np.zeros(labels, np.float32),
                        "move": np.zeros((labels, labels), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(symbols, 4 * hidden), f"{way}_state": draw(hidden, 4 * hidden)}

    def _run(self, way: str, x: np.ndarray):
        """LSTM states ``[time, rows, hidden]`` and what the gradient needs."""
        h_size, state = self.hidden, self.weights[f"{way}_state"]
        inputs = self.weights[f"{way}_in"][x]
        h = c = np.zeros((x.shape[1], h_size), np.float32)
        hs, kept = [], []
        for z in inputs:
            z = z + h @ state
            gates, g = _sigmoid(z[:, : 3 * h_size]), np.tanh(z[:, 3 * h_size :])
            i, f, o = np.split(gates, 3, axis=1)
            before, c = (h, c), f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            hs.append(h)
            kept.append((*before, i, f, o, g, tanh_c))
        return np.stack(hs), kept

    def _run_gradient(self, way: str, x: np.ndarray, kept: list, dhs: np.ndarray) -> dict[str, np.ndarray]:
        state = self.weights[f"{way}_state"]
        d_in, d_state = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(state)
        dh = dc = np.zeros_like(dhs[0])
        for t in reversed(range(len(kept))):
            h, c, i, f, o, g, tanh_c = kept[t]
            dh = dh + dhs[t]
            dc = dc + dh * o * (1 - tanh_c**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o),
                                 dc * i * (1 - g**2)], axis=1)
            np.add.at(d_in, x[t], dz)
            d_state += h.T @ dz
            dh, dc = dz @ state.T, dc * f
        return {f"{way}_in": d_in, f"{way}_state": d_state}

    def scores(self, rows: np.ndarray, keep: bool = False):
        """Label scores ``[time, rows, labels]`` from both directions."""
        x = rows.T
        ahead, kept_ahead = self._run("ahead", x)
        back, kept_back = self._run("back", x[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        found = states @ self.weights["out"] + self.weights["out_bias"]
        return (found, states, kept_ahead, kept_back) if keep else found

    def gradient(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per character, and its gradient."""
        x, y = rows.T, labels.T
        s, states, kept_ahead, kept_back = self.scores(rows, keep=True)
        move, steps, n = self.weights["move"], len(s), x.size
        left, right = np.empty_like(s), np.zeros_like(s)
        left[0] = s[0]
        for t in range(1, steps):
            left[t] = s[t] + _logsum(left[t - 1][:, :, None] + move, 1)
        for t in reversed(range(steps - 1)):
            right[t] = _logsum(move + (s[t + 1] + right[t + 1])[:, None, :], 2)
        total = _logsum(left[-1], 1)
        d_s = np.exp(left + right - total[:, None])
        at = np.ogrid[:steps, : x.shape[1]]
        loss = total.sum() - s[at[0], at[1], y].sum() - move[y[:-1], y[1:]].sum()
        d_s[at[0], at[1], y] -= 1
        pairs = left[:-1, :, :, None] + move + (s[1:] + right[1:])[:, :, None, :] - total[:, None, None]
        d_move = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_move, (y[:-1], y[1:]), 1)
        d_s /= n
        d_states = d_s @ self.weights["out"].T
        grads = {"out": np.tensordot(states, d_s, ((0, 1), (0, 1))), "out_bias": d_s.sum((0, 1)), "move": d_move / n}
        grads |= self._run_gradient("ahead", x, kept_ahead, d_states[:, :, : self.hidden])
        grads |= self._run_gradient("back", x[::-1], kept_back, d_states[::-1, :, self.hidden :])
        return loss / n, grads

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02,
            seed: int = 5) -> float:
        """Train with Adam; returns the mean loss of the last epoch."""
        rng, step, losses = np.random.default_rng(seed), 0, [0.0]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(epochs):
            order, losses = rng.permutation(len(rows)), []
            for start in range(0, len(rows), batch):
                part = order[start : start + batch]
                loss, grads = self.gradient(rows[part], labels[part])
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    ratio = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * ratio).astype(np.float32)
        return float(np.mean(losses))

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best label path per row, and each label's lead over the next best one."""
        s, move = self.scores(rows), self.weights["move"]
        best, back = s[0], []
        for t in range(1, len(s)):
            options = best[:, :, None] + move
            back.append(options.argmax(1))
            best = options.max(1) + s[t]
        path = [best.argmax(1)]
        for pointer in reversed(back):
            path.append(np.take_along_axis(pointer, path[-1][:, None], 1)[:, 0])
        labels = np.stack(path[::-1])
        own = np.take_along_axis(s, labels[:, :, None], 2)[:, :, 0]
        others = s.copy()
        np.put_along_axis(others, labels[:, :, None], -np.inf, 2)
        return labels.T, (own - others.max(2)).T
