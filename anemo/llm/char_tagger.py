"""A character tagger: a bidirectional LSTM whose outputs a linear-chain CRF decodes, in numpy.

Text is tagged in overlapping windows of fixed width. Where windows overlap, their scores are averaged
with less weight towards the edges, and one Viterbi pass decodes the whole stretch.
"""

from __future__ import annotations

import numpy as np

WIDTH, STRIDE, HIDDEN = 64, 32, 16

#: Kinds of characters; 0 is padding, the last kind is everything beyond ASCII.
_GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " ", "\t\n\r\x0b\x0c", "@", ".", "-", "+", "()", "_%", ":/="]
N_KINDS = len(_GROUPS) + 3
_KINDS = np.full(128, N_KINDS - 2)
for _k, _group in enumerate(_GROUPS):
    _KINDS[[ord(c) for c in _group]] = _k + 1


def kinds(text: str) -> np.ndarray:
    """The kind of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _KINDS[np.minimum(points, 127)], N_KINDS - 1)


def windows(values: np.ndarray) -> np.ndarray:
    """Overlapping windows over a sequence, the last one padded with 0."""
    n = 1 + max(0, -(-(len(values) - WIDTH) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + WIDTH, values.dtype)
    padded[: len(values)] = values
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags 0 to ``n_tags - 1``, of which 0 is text of no interest."""

    def __init__(self, n_tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32), "moves": draw(n_tags, n_tags)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(N_KINDS, 4 * HIDDEN), f"{way}_own": draw(HIDDEN, 4 * HIDDEN)}
            self.weights[f"{way}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over ``x`` (windows, time), and what the gradient needs."""
        into, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.zeros((x.shape[1], len(x), HIDDEN), np.float32), []
        for t in range(x.shape[1]) if way == "ahead" else range(x.shape[1] - 1, -1, -1):
            z = into[x[:, t]] + h @ own
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            last_h, last_c = h, c
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            steps.append((t, last_h, last_c, i, f, o, new, squashed))
        return states, steps

    def _run_gradient(self, way: str, x: np.ndarray, steps: list, wanted: np.ndarray, gradient: dict) -> None:
        own, chosen = self.weights[f"{way}_own"], np.eye(N_KINDS, dtype=np.float32)
        into_g, own_g = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t, last_h, last_c, i, f, o, new, squashed in reversed(steps):
            dh = dh + wanted[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * last_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            into_g += chosen[x[:, t]].T @ dz
            own_g += last_h.T @ dz
            dh, dc = dz @ own.T, dc * f
        gradient[f"{way}_in"], gradient[f"{way}_own"] = into_g, own_g

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The score of each tag at each place of each window."""
        both = np.concatenate([self._run(way, x)[0] for way in ("ahead", "back")], axis=2)
        return (both @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` under the CRF, and its gradient."""
        runs = {way: self._run(way, x) for way in ("ahead", "back")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        scores, moves = both @ self.weights["out"] + self.weights["bias"], self.weights["moves"]
        n_steps, n = scores.shape[:2]
        before, after = np.zeros_like(scores), np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, n_steps):
            before[t] = scores[t] + _logsumexp(before[t - 1][:, :, None] + moves, 1)
        for t in range(n_steps - 2, -1, -1):
            after[t] = _logsumexp(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _logsumexp(before[-1], 1)
        own, rows, places = tags.T, np.arange(n), np.arange(n_steps)[:, None]
        loss = total - scores[places, rows, own].sum(axis=0) - moves[own[:-1], own[1:]].sum(axis=0)
        wrong = np.exp(before + after - total[:, None])
        wrong[places, rows, own] -= 1
        wrong /= n
        pairs = np.exp(before[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (own[:-1], own[1:]), -1)
        gradient = {"out": np.einsum("tbh,tbk->hk", both, wrong), "bias": wrong.sum(axis=(0, 1)), "moves": pairs / n}
        back = wrong @ self.weights["out"].T
        for k, (way, (_, steps)) in enumerate(runs.items()):
            self._run_gradient(way, x, steps, back[:, :, k * HIDDEN : (k + 1) * HIDDEN], gradient)
        return float(loss.mean()), gradient

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 128, rate: float = 0.02, seed: int = 0) -> list[float]:
        """Adam over random batches; returns the losses."""
        rng, losses = np.random.default_rng(seed), []
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(batch, len(x)))
            loss, gradient = self.gradient(x[rows], tags[rows])
            losses.append(loss)
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] -= (rate * min(1, 2 * (1 - step / (steps + 1))) * change).astype(np.float32)
        return losses

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each stretch (kinds of its characters), over all its windows."""
        if not stretches:
            return []
        cut = [windows(s) for s in stretches]
        owner = np.repeat(np.arange(len(cut)), [len(w) for w in cut])
        every = np.concatenate(cut)
        scores = np.concatenate([self.scores(every[a : a + 1024]) for a in range(0, len(every), 1024)])
        weight = np.minimum(np.arange(1, WIDTH + 1), np.arange(WIDTH, 0, -1)).astype(np.float32)[:, None]
        ends, result = np.searchsorted(owner, np.arange(len(cut) + 1)), []
        for stretch, a, b in zip(stretches, ends, ends[1:]):
            length = (b - a - 1) * STRIDE + WIDTH
            total, weights = np.zeros((length, scores.shape[2]), np.float32), np.zeros((length, 1), np.float32)
            for k, window in enumerate(scores[a:b]):
                total[k * STRIDE : k * STRIDE + WIDTH] += window * weight
                weights[k * STRIDE : k * STRIDE + WIDTH] += weight
            result.append(self._best(total[: len(stretch)] / weights[: len(stretch)]))
        return result

    def _best(self, scores: np.ndarray) -> np.ndarray:
        moves, best, came = self.weights["moves"], scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, None] + moves
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags
