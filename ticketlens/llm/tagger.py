"""A character tagger: a bidirectional LSTM with CRF transitions, written and trained in numpy."""

from __future__ import annotations

import numpy as np

#: Input symbols: one for all digits, the letters by case, each common mark; 0 is everything else.
_GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t\n\r", *"@.-+()_:/,;!?%#*$&|=<>[]{}'\"\\~"]
SYMBOLS = np.zeros(256, np.int64)
for _i, _group in enumerate(_GROUPS):
    SYMBOLS[[ord(c) for c in _group]] = _i + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags windows of symbols; both directions run side by side as the first axis."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.weights = {"x": draw(2, len(_GROUPS) + 1, 4 * hidden), "h": draw(2, hidden, 4 * hidden), "o": draw(2 * hidden, tags), "b": np.zeros(tags, np.float32), "t": np.zeros((tags, tags), np.float32)}
        self.weights["x"][:, :, hidden : 2 * hidden] += 0.5  # forget little at first

    def _states(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (windows, length, 2 x hidden)."""
        n, length, size = *x.shape, self.hidden
        both = np.stack([x, x[:, ::-1]])
        h, c = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
        out = np.empty((2, length, n, size), np.float32)
        for t in range(length):
            gates = np.stack([self.weights["x"][d][both[d, :, t]] for d in (0, 1)]) + h @ self.weights["h"]
            i, f, o = np.moveaxis(_sigmoid(gates[..., : 3 * size]).reshape(2, n, 3, size), 2, 0)
            g = np.tanh(gates[..., 3 * size :])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = out[:, t] = o * squashed
            if keep is not None:
                keep.append((i, f, o, g, before, last, squashed))
        return np.concatenate([out[0], out[1, ::-1]], axis=-1).transpose(1, 0, 2)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._states(x) @ self.weights["o"] + self.weights["b"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window."""
        unary = self.scores(x)
        best, back = unary[:, 0], []
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + self.weights["t"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + unary[:, t]
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags `y` and its gradients."""
        n, length, size, trans = *x.shape, self.hidden, self.weights["t"]
        kept: list = []
        states = self._states(x, kept)
        unary = states @ self.weights["o"] + self.weights["b"]
        ahead, behind = [unary[:, 0]], [np.zeros_like(unary[:, 0])]
        for t in range(1, length):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + trans, 1) + unary[:, t])
            behind.append(_logsumexp(trans + (unary[:, length - t] + behind[-1])[:, None], 2))
        a, b = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _logsumexp(a[:, -1], 1)
        rows, places = np.arange(n)[:, None], np.arange(length)
        loss = float((total - unary[rows, places, y].sum(1) - trans[y[:, :-1], y[:, 1:]].sum(1)).mean())
        d_unary = np.exp(a + b - total[:, None, None])
        d_unary[rows, places, y] -= 1
        pairs = np.exp(a[:, :-1, :, None] + trans + (unary + b)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        grads = {"t": pairs, "b": d_unary.sum((0, 1)), "o": np.einsum("ntk,ntc->kc", states, d_unary), "x": np.zeros_like(self.weights["x"]), "h": np.zeros_like(self.weights["h"])}
        d_states = (d_unary @ self.weights["o"].T).transpose(1, 0, 2)
        d_out = np.stack([d_states[..., :size], d_states[::-1, :, size:]])
        d_h, d_c = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
        both = np.stack([x, x[:, ::-1]])
        for t in reversed(range(length)):
            i, f, o, g, before, last, squashed = kept[t]
            d_h = d_h + d_out[:, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=-1)
            grads["h"] += last.transpose(0, 2, 1) @ d_gates
            for d in (0, 1):
                np.add.at(grads["x"][d], both[d, :, t], d_gates[d])
            d_h, d_c = d_gates @ self.weights["h"].transpose(0, 2, 1), d_c * f
        return loss, {k: v / n for k, v in grads.items()}

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Adam with a rate that falls to zero."""
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                chosen, step = order[at : at + batch], step + 1
                for k, g in self.gradients(x[chosen], y[chosen])[1].items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[k] -= (rate * (1 - (step - 1) / steps) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
