"""A small causal self-attention model over tokens, in numpy.

The model starts from what counts say: how likely each class of tokens is after a given
one. One layer of attention over the tokens before moves these odds. Its output weights
start at zero, so an untrained model gives the counts' probabilities unchanged.
"""

from __future__ import annotations

import numpy as np

WIDTH, HIDDEN = 8, 24

#: Tokens in a window, and those at its start that an earlier window has scored.
WINDOW, CONTEXT = 32, 8

#: Keeps products of queries and keys small, and the highest exponent on either side.
SCALE, LIMIT = np.float32(WIDTH**-0.5), np.float32(30)

Weights = dict[str, np.ndarray]


def new_weights(tokens: int, classes: int) -> Weights:
    rnd = np.random.default_rng(1)

    def some(*shape: int) -> np.ndarray:
        return (rnd.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    return {
        "embedding": 0.3 * some(WIDTH, tokens).T.copy() * np.float32(WIDTH**0.5),
        "query": some(WIDTH, WIDTH), "key": some(WIDTH, WIDTH), "value": some(WIDTH, WIDTH),
        # How much a token attends to those so many places before it; the last ones most at first.
        "distance": -np.arange(WINDOW, dtype=np.float32) / 2,
        "mix": some(2 * WIDTH, HIDDEN), "mix_bias": np.zeros(HIDDEN, np.float32),
        "output": np.zeros((HIDDEN, classes), np.float32),
    }


def windows(lengths: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts that lie one after the other: their texts, places and which of these count.

    With a stride below the window's size, neighbours overlap, and a place counts in the first window only.
    """
    n = np.maximum(1, -(-(lengths - WINDOW + stride) // stride)) * (lengths > 0)
    text = np.repeat(np.arange(len(lengths)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    inside = (number * stride)[:, None] + np.arange(WINDOW)
    ends = np.cumsum(lengths)[text][:, None]
    places = ends - lengths[text][:, None] + inside
    seen = np.where(number > 0, WINDOW - stride, 0)[:, None]
    return text, np.minimum(places, ends - 1), (places < ends) & (np.arange(WINDOW) >= seen)


class Model:
    """Weights with the classes of tokens and ``odds``, the share of each class after each token."""

    def __init__(self, weights: Weights, class_of: np.ndarray, odds: np.ndarray):
        self.weights, self.class_of, self.odds = weights, class_of, odds
        apart = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        self.apart, self.earlier = np.maximum(apart, 0), (apart >= 0).astype(np.float32)

    def forward(self, before: np.ndarray, after: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, tuple]:
        """How much attention changes the natural log odds of each token.

        ``before`` has the tokens up to each place by window, ``after`` the row of odds that holds there,
        and ``following`` the token that comes next. The last two may leave out places at the start of
        all windows, which then serve as context only.
        """
        w, skipped = self.weights, before.shape[1] - following.shape[1]
        x = w["embedding"].take(before, axis=0)
        asking = x[:, skipped:]
        q, k, v = ((part.reshape(-1, WIDTH) @ by).reshape(part.shape) for part, by in ((asking, w["query"] * SCALE), (x, w["key"]), (x, w["value"])))
        a = q @ k.transpose(0, 2, 1)
        a += w["distance"][self.apart[skipped:]]
        np.clip(a, -LIMIT, LIMIT, out=a)
        np.exp(a, out=a)
        a *= self.earlier[skipped:]
        # A column of ones beside the values adds up what each place attends to.
        mixed = a @ np.concatenate([v, np.ones((*v.shape[:2], 1), np.float32)], axis=2)
        attended = mixed[..., WIDTH:]
        joined = np.concatenate([asking, mixed[..., :WIDTH] / attended], axis=2).reshape(-1, 2 * WIDTH)
        hidden = joined @ w["mix"]
        hidden += w["mix_bias"]
        np.maximum(hidden, 0, out=hidden)
        scores = hidden @ w["output"]
        np.clip(scores, -LIMIT, LIMIT, out=scores)
        own = scores[np.arange(len(scores)), self.class_of[following.ravel()]]
        np.exp(scores, out=scores)
        scores *= self.odds.take(after.ravel(), axis=0)
        total = scores @ np.ones(scores.shape[1], np.float32)
        return (own - np.log(total)).reshape(following.shape), (x, q, k, v, a, attended, joined, hidden, scores, total)

    def changes(self, lengths: np.ndarray, inputs: list[np.ndarray], size: int) -> np.ndarray:
        """What ``forward`` adds up to for each of some texts that lie one after the other, ``size`` windows at a time."""
        owner, places, counting = windows(lengths, WINDOW - CONTEXT)
        sums = np.zeros(len(owner))
        # All windows of a text but its first one begin with places that are scored already.
        for skipped, chosen in ((0, counting[:, 0]), (CONTEXT, ~counting[:, 0])):
            rows = np.flatnonzero(chosen)
            for start in range(0, len(rows), size):
                some = rows[start : start + size]
                at = places[some]
                change, _ = self.forward(inputs[0][at], *(i[at[:, skipped:]] for i in inputs[1:]))
                sums[some] = (change * counting[some, skipped:]).sum(axis=1, dtype=float)
        return np.bincount(owner, sums, len(lengths))

    def gradients(self, before: np.ndarray, after: np.ndarray, following: np.ndarray, counts: np.ndarray) -> Weights:
        """The gradient of the mean negative log probability of the places that count."""
        w = self.weights
        _, (x, q, k, v, a, attended, joined, hidden, d_scores, total) = self.forward(before, after, following)
        share = (counts.ravel() / max(1, counts.sum())).astype(np.float32)
        d_scores *= (share / total)[:, None]
        d_scores[np.arange(len(d_scores)), self.class_of[following.ravel()]] -= share
        d_hidden = d_scores @ w["output"].T
        d_hidden *= hidden > 0
        d_joined = d_hidden @ w["mix"].T
        # What a place's mean of values gains is what it gains from each value, weighted by attention.
        mean = (d_joined[:, WIDTH:] * joined[:, WIDTH:]).sum(axis=1).reshape(*before.shape, 1)
        d_x, d_mixed = d_joined[:, :WIDTH], d_joined[:, WIDTH:].reshape(x.shape)
        a /= attended
        d_a = d_mixed @ v.transpose(0, 2, 1)
        d_a -= mean
        d_a *= a
        by_name = {"query": d_a @ k * SCALE, "key": d_a.transpose(0, 2, 1) @ q, "value": a.transpose(0, 2, 1) @ d_mixed}
        by_name = {name: d.reshape(-1, WIDTH) for name, d in by_name.items()}
        d_x = d_x + sum(d @ w[name].T for name, d in by_name.items())
        flat = x.reshape(-1, WIDTH)
        d_embedding = np.stack([np.bincount(before.ravel(), c, len(w["embedding"])) for c in d_x.T], axis=1)
        by_distance = np.bincount(self.apart.ravel(), d_a.sum(axis=0).ravel(), WINDOW)
        return {
            "embedding": d_embedding, "distance": by_distance, "output": hidden.T @ d_scores,
            "mix": joined.T @ d_hidden, "mix_bias": d_hidden.sum(axis=0),
        } | {name: flat.T @ d for name, d in by_name.items()}


class Trainer:
    """Adam steps on a model's weights."""

    def __init__(self, model: Model, rate: float = 0.005):
        self.model, self.rate, self.steps = model, rate, 0
        self.mean = {n: np.zeros_like(w) for n, w in model.weights.items()}
        self.square = {n: np.zeros_like(w) for n, w in model.weights.items()}

    def step(self, *batch: np.ndarray) -> None:
        self.steps += 1
        for name, g in self.model.gradients(*batch).items():
            m, s = self.mean[name], self.square[name]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            step = m / (1 - 0.9**self.steps) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)
            self.model.weights[name] -= (self.rate * step).astype(np.float32)
