"""Character-level bidirectional LSTM with CRF transitions, trained and run in numpy.

Characters enter as a few dozen classes, two LSTMs read a window in either
direction, a linear layer scores the tags of each character, and a conditional
random field scores whole tag sequences. The model is small enough to train in
seconds and to send along with a Spark task.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)
"""Tag 0 is outside; kind k begins with tag 2k+1 and goes on with tag 2k+2."""

MARKS = "@.-+()_% \n,:/#=\"'$"
PAD, OTHER = 0, 1


def _classes() -> np.ndarray:
    """Class of each ASCII character: every mark its own; digits, capitals and small letters one each."""
    table = np.full(128, OTHER, np.uint8)
    for number, chars in enumerate((string.digits, string.ascii_uppercase, string.ascii_lowercase, *MARKS), 2):
        table[[ord(c) for c in chars]] = number
    return table


CLASSES = _classes()
CLASS_COUNT = int(CLASSES.max()) + 1


def classes_of(text: str) -> np.ndarray:
    """Class of each character; letters beyond ASCII count as other."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], OTHER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _read(x: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, window, unit) of one LSTM over ``x`` (time, window), and what training needs."""
    units = len(wh)
    h = c = np.zeros((x.shape[1], units), np.float32)
    states, kept = np.empty((*x.shape, units), np.float32), []
    for t in range(len(x)):
        z = wx[x[t]] + h @ wh
        gates = _sigmoid(z[:, : 3 * units])
        i, f, o = gates[:, :units], gates[:, units : 2 * units], gates[:, 2 * units :]
        g = np.tanh(z[:, 3 * units :])
        before, last = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        states[t] = h = o * squashed
        kept.append((last, before, i, f, o, g, squashed))
    return states, kept


def _read_back(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's two weight tables, from those of its hidden states."""
    d_wx, d_wh = np.zeros_like(wx), np.zeros_like(wh)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        last, before, i, f, o, g, squashed = kept[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 1)
        np.add.at(d_wx, x[t], d_z)
        d_wh += last.T @ d_z
        d_h, d_c = d_z @ wh.T, d_c * f
    return d_wx, d_wh


@dataclass(frozen=True)
class Tagger:
    """Weights: class and state tables of both directions, tag scores, and tag-to-tag transitions."""

    weights: dict[str, np.ndarray]

    def tag_scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores (time, window, tag) of windows of character classes (time, window)."""
        w = self.weights
        ahead, kept = _read(x, w["ahead_x"], w["ahead_h"])
        back, kept_back = _read(x[::-1], w["back_x"], w["back_h"])
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ w["tag"] + w["bias"], (states, kept, kept_back)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tag sequences ``y``, and its gradients."""
        w, n = self.weights, x.shape[1]
        scores, (states, kept, kept_back) = self.tag_scores(x)
        step = w["step"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, len(x)):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + step, 1) + scores[t]
            beta[-t - 1] = _log_sum(step + (scores[-t] + beta[-t])[:, None], 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        pairs = alpha[:-1, :, :, None] + step + (scores[1:] + beta[1:])[:, :, None] - total[:, None, None]
        d_step = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_step, (y[:-1], y[1:]), 1)
        truth = np.take_along_axis(scores, y[:, :, None], 2).sum() + step[y[:-1], y[1:]].sum()
        np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(d_scores, y[:, :, None], 2) - 1, 2)
        d_scores /= n
        units = len(w["ahead_h"])
        d_states = d_scores @ w["tag"].T
        grads = {"tag": np.einsum("tnu,tnk->uk", states, d_scores, optimize=True), "bias": d_scores.sum((0, 1)), "step": d_step / n}
        grads["ahead_x"], grads["ahead_h"] = _read_back(x, w["ahead_x"], w["ahead_h"], kept, d_states[:, :, :units])
        grads["back_x"], grads["back_h"] = _read_back(x[::-1], w["back_x"], w["back_h"], kept_back, d_states[::-1, :, units:])
        return float(total.sum() - truth) / n, grads

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tag sequence of each window, and each tag's lead over 'outside' at its place."""
        scores, _ = self.tag_scores(x)
        step, every = self.weights["step"], np.arange(x.shape[1])
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(x)):
            paths = best[:, :, None] + step
            came[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        tags = np.empty(x.shape, np.int8)
        tags[-1] = best.argmax(1)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = came[t][every, tags[t]]
        lead = np.take_along_axis(scores, tags[:, :, None].astype(np.int64), 2)[:, :, 0] - scores[:, :, 0]
        return tags, lead


def train_tagger(
    examples: list[tuple[str, list[tuple[str, int, int]]]], units: int = 16, rounds: int = 260, batch: int = 64, seed: int = 0
) -> Tagger:
    """Learn from texts of equal length with labelled spans ``(kind, start, end)``, by Adam on random batches."""
    rng = np.random.default_rng(seed)
    x = np.stack([classes_of(text) for text, _ in examples], 1)
    y = np.zeros(x.shape, np.int64)
    for n, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            y[start:end, n] = 2 * KINDS.index(kind) + 2
            y[start, n] -= 1
    shapes = {
        "ahead_x": (CLASS_COUNT, 4 * units), "ahead_h": (units, 4 * units), "back_x": (CLASS_COUNT, 4 * units),
        "back_h": (units, 4 * units), "tag": (2 * units, TAGS), "bias": (TAGS,), "step": (TAGS, TAGS),
    }
    weights = {k: rng.normal(0, 0.25, s).astype(np.float32) for k, s in shapes.items()}
    model = Tagger(weights)
    mean, spread = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    for t in range(1, rounds + 1):
        chosen = rng.integers(0, x.shape[1], batch)
        _, grads = model.gradients(x[:, chosen], y[:, chosen])
        rate = 0.03 * min(1, 2 * (1 - t / (rounds + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.99**t)) + 1e-6)
    return model
