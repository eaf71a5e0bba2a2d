"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words, each a vector, and gives one log-odds value for a window.  The
vectors of words and of the character sequences in them are learned along with the network.
Arrays are laid out as (time, feature, window), so that each step works on whole rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class SlotVectors:
    """A learned vector for each slot of a hash table, laid out as (feature, slot).

    The first feature starts at the values given in `start`, the others at small random ones.
    Slots that are not `known` stay at zero: what was seen once or twice would be learned by heart.
    """

    def __init__(self, start: np.ndarray, known: np.ndarray, features: int, seed: int):
        random = np.random.default_rng(seed)
        self.table = (0.1 * random.standard_normal((features, len(start)))).astype(np.float32)
        self.table[0] = start
        self.table *= known
        self.known = known
        self.squares = np.full_like(self.table, 0.001)

    def means(self, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The mean vector of each run of slots; the runs follow one another and none is empty."""
        first = np.cumsum(sizes) - sizes
        return np.stack([np.add.reduceat(row[slots], first) for row in self.table]) / sizes.astype(np.float32)

    def learn(self, slots: np.ndarray, sizes: np.ndarray, slope: np.ndarray, rate: float) -> None:
        """Move the vectors of `slots` against the slope by their runs' means (Adagrad)."""
        size = self.table.shape[1]
        used = np.flatnonzero((np.bincount(slots, minlength=size) > 0) & self.known)
        g = np.stack([np.bincount(slots, np.repeat(row, sizes), size)[used] for row in slope / sizes])
        self.squares[:, used] += g**2
        self.table[:, used] -= rate * g / np.sqrt(self.squares[:, used])


class RecurrentNetwork:
    """Weights of both directions (input, bias, state), and of the attention and the output."""

    def __init__(self, inputs: int, hidden: int = 6, seed: int = 0):
        random = np.random.default_rng(seed)
        self.hidden = hidden

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way} input": start(3 * hidden, inputs), f"{way} bias": np.zeros((3 * hidden, 1), np.float32),
                f"{way} state": start(3 * hidden, hidden),
            }
        self.weights |= {"attention": start(2 * hidden), "output": start(2 * hidden), "offset": np.zeros(1, np.float32)}

    def _run(self, way: str, x: np.ndarray, real: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each step; padded steps leave the state as it was."""
        w, b, u = (self.weights[f"{way} {part}"] for part in ("input", "bias", "state"))
        n = self.hidden
        h, states, steps = np.zeros((n, x.shape[2]), np.float32), np.empty((len(x), n, x.shape[2]), np.float32), []
        for t in range(len(x)):
            given, own = w @ x[t] + b, u @ h
            gates = sigmoid(given[: 2 * n] + own[: 2 * n])
            reset, stay = gates[:n], gates[n:]
            new = np.tanh(given[2 * n :] + reset * own[2 * n :])
            if keep:
                steps.append((h, reset, stay, new, own[2 * n :]))
            h = h + real[t] * (1 - stay) * (new - h)
            states[t] = h
        return states, steps

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Log-odds of each window; `real` is 1 for words and 0 for padding, which comes last."""
        real = real.astype(np.float32)[:, None]
        ahead, ahead_steps = self._run("ahead", x, real, keep)
        back, back_steps = self._run("back", x[::-1], real[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=1)
        heed = np.einsum("h,thb->tb", self.weights["attention"], states) + np.where(real[:, 0] > 0, 0, -1e9)
        share = np.exp(heed - heed.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", share, states)
        return self.weights["output"] @ pooled + self.weights["offset"], (x, real, states, share, pooled, ahead_steps, back_steps)

    def gradient(self, kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss by weight, from its slope by each window's log-odds."""
        return self.slopes(kept, slope)[0]

    def slopes(self, kept: tuple, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the loss by weight and by input, from its slope by each window's log-odds."""
        x, real, states, share, pooled, ahead_steps, back_steps = kept
        by_pooled = self.weights["output"][:, None] * slope
        by_share = np.einsum("hb,thb->tb", by_pooled, states)
        by_heed = share * (by_share - (share * by_share).sum(axis=0))
        by_state = share[:, None] * by_pooled + by_heed[:, None] * self.weights["attention"][:, None]
        out = {"output": pooled @ slope, "offset": slope.sum(keepdims=True), "attention": np.einsum("tb,thb->h", by_heed, states)}
        n = self.hidden
        ahead, ahead_x = self._back("ahead", x, real, ahead_steps, by_state[:, :n])
        back, back_x = self._back("back", x[::-1], real[::-1], back_steps, by_state[::-1, n:])
        return out | ahead | back, ahead_x + back_x[::-1]

    def _back(self, way: str, x: np.ndarray, real: np.ndarray, steps: list, by_state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        w, u = self.weights[f"{way} input"], self.weights[f"{way} state"]
        by_x = np.empty_like(x)
        by_input, by_bias, by_u = (np.zeros_like(self.weights[f"{way} {part}"]) for part in ("input", "bias", "state"))
        by_h = np.zeros_like(by_state[0])
        for t in reversed(range(len(x))):
            h, reset, stay, new, own = steps[t]
            by_h = by_h + by_state[t]
            moved = by_h * real[t]
            by_new = moved * (1 - stay) * (1 - new**2)
            by_stay = moved * (h - new) * stay * (1 - stay)
            by_reset = by_new * own * reset * (1 - reset)
            by_given = np.concatenate([by_reset, by_stay, by_new])
            by_own = np.concatenate([by_reset, by_stay, by_new * reset])
            by_input += by_given @ x[t].T
            by_x[t] = w.T @ by_given
            by_bias += by_given.sum(axis=1, keepdims=True)
            by_u += by_own @ h.T
            by_h = by_h - moved * (1 - stay) + u.T @ by_own
        return {f"{way} input": by_input, f"{way} bias": by_bias, f"{way} state": by_u}, by_x

    def fit(
        self, y: np.ndarray, inputs: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], learn: Callable[[np.ndarray, np.ndarray], None],
        updates: int = 400, size: int = 256, rate: float = 0.01, seed: int = 0,
    ) -> None:
        """Adam on the logistic loss, over random batches of windows with labels `y`.

        `inputs` gives a batch's words and which of them are real; `learn` receives the batch and
        the slope of the loss by those words.
        """
        random = np.random.default_rng(seed)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for t in range(1, updates + 1):
            rows = random.integers(0, len(y), min(size, len(y)))
            logits, kept = self.forward(*inputs(rows), keep=True)
            slopes, by_x = self.slopes(kept, (sigmoid(logits) - y[rows]).astype(np.float32) / len(rows))
            learn(rows, by_x)
            for name, g in slopes.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g**2
                step = rate * (first[name] / (1 - 0.9**t)) / (np.sqrt(second[name] / (1 - 0.999**t)) + 1e-8)
                self.weights[name] = (self.weights[name] - step).astype(np.float32)
