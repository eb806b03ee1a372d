"""A character tagger: a bidirectional LSTM whose tags are tied by a conditional random field.

Texts are read in windows of equal length.  Every character gets scores for its tags from what
stands before and after it, and the best sequence of tags follows from these and from the learned
scores of tags side by side.  Training and tagging are plain numpy over batches of windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters of a window, and those at each end that the windows beside it also hold.
WINDOW, MARGIN = 96, 24
CORE = WINDOW - 2 * MARGIN
#: Codes of characters: ASCII by itself, other letters and signs together, and what lies beyond the text.
CODES = 130
_BEYOND = CODES - 1


def encode(text: str) -> np.ndarray:
    """The code of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 128).astype(np.uint8)


def windows(values: np.ndarray, cores: np.ndarray, beyond: int) -> np.ndarray:
    """The windows around the given cores; ``beyond`` stands for places outside the text."""
    at = cores[:, None] * CORE + np.arange(-MARGIN, WINDOW - MARGIN)
    return np.where((at >= 0) & (at < len(values)), values[at.clip(0, max(len(values) - 1, 0))], np.asarray(beyond, values.dtype))


def text_windows(codes: np.ndarray, cores: np.ndarray) -> np.ndarray:
    """The windows of an encoded text around the given cores."""
    return windows(codes, cores, _BEYOND)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(codes: np.ndarray, letters: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Hidden states for codes of shape (time, windows), and what the gradients need."""
    steps, n, width = *codes.shape, state.shape[0]
    hidden, cell = np.zeros((steps + 1, n, width), np.float32), np.zeros((steps + 1, n, width), np.float32)
    gates = np.empty((steps, n, 4 * width), np.float32)
    for t in range(steps):
        x = letters[codes[t]] + hidden[t] @ state
        g = gates[t]
        g[:, :3 * width] = _sigmoid(x[:, :3 * width])
        g[:, 3 * width:] = np.tanh(x[:, 3 * width:])
        keep, let, out, new = np.split(g, 4, axis=1)
        cell[t + 1] = keep * cell[t] + let * new
        hidden[t + 1] = out * np.tanh(cell[t + 1])
    return hidden[1:], (codes, hidden, cell, gates)


def _lstm_gradients(up: np.ndarray, held: tuple, letters: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, hidden, cell, gates = held
    d_letters, d_state = np.zeros_like(letters), np.zeros_like(state)
    d_hidden, d_cell = np.zeros_like(hidden[0]), np.zeros_like(cell[0])
    changes = np.empty_like(gates)
    for t in reversed(range(len(codes))):
        keep, let, out, new = np.split(gates[t], 4, axis=1)
        curve = np.tanh(cell[t + 1])
        d_hidden = d_hidden + up[t]
        d_cell = d_cell + d_hidden * out * (1 - curve * curve)
        changes[t] = np.hstack([d_cell * cell[t] * keep * (1 - keep), d_cell * new * let * (1 - let),
                                d_hidden * curve * out * (1 - out), d_cell * let * (1 - new * new)])
        d_state += hidden[t].T @ changes[t]
        d_hidden, d_cell = changes[t] @ state.T, d_cell * keep
    flat = changes.reshape(-1, changes.shape[2])
    for code in np.unique(codes):
        d_letters[code] = flat[codes.ravel() == code].sum(axis=0)
    return d_letters, d_state


def _field_gradients(scores: np.ndarray, pairs: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed tags, and the same for tags side by side."""
    steps, n, kinds = scores.shape
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(pairs)
    before, after = np.empty_like(own), np.ones_like(own)
    before[0] = own[0] / own[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        x = before[t - 1] @ step * own[t]
        before[t] = x / x.sum(axis=1, keepdims=True)
    for t in reversed(range(steps - 1)):
        x = after[t + 1] * own[t + 1] @ step.T
        after[t] = x / x.sum(axis=1, keepdims=True)
    expected = before * after
    expected /= expected.sum(axis=2, keepdims=True)
    both = before[:-1, :, :, None] * step * (own * after)[1:, :, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    d_pairs = both.sum(axis=(0, 1))
    np.subtract.at(d_pairs, (tags[:-1], tags[1:]), 1)
    expected[np.arange(steps)[:, None], np.arange(n), tags] -= 1
    return expected, d_pairs


@dataclass
class Tagger:
    """Learned weights by name; tag 0 is a character outside all spans."""

    weights: dict[str, np.ndarray]

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
        w = self.weights
        ahead, held = _lstm(codes, w["letters"], w["state"])
        back, held_back = _lstm(codes[::-1], w["letters_back"], w["state_back"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ w["out"] + w["bias"], both, held, held_back

    def tags(self, codes: np.ndarray, batch: int = 1024) -> np.ndarray:
        """The best tags of every window (one row each)."""
        out = np.empty(codes.shape, dtype=np.uint8)
        for low in range(0, len(codes), batch):
            scores = self.scores(np.ascontiguousarray(codes[low:low + batch].T))[0]
            best, came = scores[0], np.empty(scores.shape, dtype=np.uint8)
            for t in range(1, len(scores)):
                ways = best[:, :, None] + self.weights["pairs"]
                came[t] = ways.argmax(axis=1)
                best = ways.max(axis=1) + scores[t]
            last = best.argmax(axis=1)
            for t in reversed(range(len(scores))):
                out[low:low + batch, t] = last
                last = came[t][np.arange(len(last)), last]
        return out


def fit_tagger(codes: np.ndarray, tags: np.ndarray, kinds: int, width: int = 32, steps: int = 300, batch: int = 64, rate: float = 0.015) -> Tagger:
    """Learn from windows and their tags (one row each; ``kinds`` different tags) in about ``steps`` batches.

    The same windows give the same tagger; without any window, every tag is 0.
    """
    random = np.random.default_rng(0)
    draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
    w = {"letters": draw(CODES, 4 * width), "state": draw(width, 4 * width), "letters_back": draw(CODES, 4 * width), "state_back": draw(width, 4 * width),
         "out": draw(2 * width, kinds), "bias": np.eye(1, kinds, dtype=np.float32)[0], "pairs": np.zeros((kinds, kinds), np.float32)}
    model = Tagger(w)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    rounds = -(-steps * batch // max(len(codes), batch))
    turn, turns = 0, rounds * -(-len(codes) // batch)
    for _ in range(rounds):
        order = random.permutation(len(codes))
        for low in range(0, len(codes), batch):
            some = order[low:low + batch]
            scores, both, held, held_back = model.scores(np.ascontiguousarray(codes[some].T))
            d_scores, d_pairs = _field_gradients(scores, w["pairs"], tags[some].T)
            up = d_scores @ w["out"].T
            d = {"out": both.reshape(-1, 2 * width).T @ d_scores.reshape(-1, kinds), "bias": d_scores.sum(axis=(0, 1)), "pairs": d_pairs}
            d["letters"], d["state"] = _lstm_gradients(up[:, :, :width], held, w["letters"], w["state"])
            d["letters_back"], d["state_back"] = _lstm_gradients(up[::-1, :, width:], held_back, w["letters_back"], w["state_back"])
            turn += 1
            norm = np.sqrt(sum(float((g * g).sum()) for g in d.values())) / len(some)
            for k, g in d.items():
                g = g / len(some) / max(1.0, norm / 5)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= rate * (1 - turn / (turns + 1)) * mean[k] / (1 - 0.9 ** turn) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)
    return model
