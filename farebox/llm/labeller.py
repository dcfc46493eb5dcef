"""A bidirectional LSTM that labels the blocks of a page, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    w = {"out": rng.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        w[f"{way}_x"] = rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden))
        w[f"{way}_h"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
        w[f"{way}_b"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {k: v.astype(np.float32) for k, v in w.items()}


def run_cells(w: Weights, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """States (steps, pages, hidden) of one direction; steps come first in ``x`` and ``mask`` too."""
    steps, pages, _ = x.shape
    size = w[f"{way}_h"].shape[0]
    h = c = np.zeros((pages, size), np.float32)
    z_all = x @ w[f"{way}_x"] + w[f"{way}_b"]
    states, kept = np.zeros((steps, pages, size), np.float32), []
    for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
        z = z_all[t] + h @ w[f"{way}_h"]
        i, f, o = (sigmoid(z[:, k * size:(k + 1) * size]) for k in range(3))
        g = np.tanh(z[:, 3 * size:])
        m = mask[t][:, None]
        before = (h, c)
        c = (f * c + i * g) * m
        tanh_c = np.tanh(c)
        h = o * tanh_c * m
        states[t] = h
        kept.append((t, i, f, o, g, tanh_c, before))
    return states, kept


def scores(w: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Log odds that each block is main text."""
    both = np.concatenate([run_cells(w, way, x, mask)[0] for way in ("ahead", "back")], axis=2)
    return both @ w["out"] + w["bias"]


def gradients(w: Weights, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> Weights:
    runs = {way: run_cells(w, way, x, mask) for way in ("ahead", "back")}
    both = np.concatenate([states for states, _ in runs.values()], axis=2)
    error = (sigmoid(both @ w["out"] + w["bias"]) - wanted) * mask / mask.sum()
    grad = {"out": np.tensordot(error, both, 2), "bias": error.sum(keepdims=True).reshape(1)}
    size = both.shape[2] // 2
    for n, (way, (_, kept)) in enumerate(runs.items()):
        from_out = error[:, :, None] * w["out"][n * size:(n + 1) * size]
        dh = dc = np.zeros((x.shape[1], size), np.float32)
        dz_all = np.zeros((*x.shape[:2], 4 * size), np.float32)
        grad[f"{way}_h"] = np.zeros_like(w[f"{way}_h"])
        for t, i, f, o, g, tanh_c, (h, c) in reversed(kept):
            m = mask[t][:, None]
            dh = (dh + from_out[t]) * m
            dc = (dc + dh * o * (1 - tanh_c ** 2)) * m
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                 dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            dz_all[t] = dz
            grad[f"{way}_h"] += h.T @ dz
            dh, dc = dz @ w[f"{way}_h"].T, dc * f
        grad[f"{way}_x"] = np.tensordot(x, dz_all, ((0, 1), (0, 1)))
        grad[f"{way}_b"] = dz_all.sum(axis=(0, 1))
    return grad


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of (blocks, inputs) as one array with steps first, and where it holds blocks."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
        mask[:len(page), k] = 1
    return x, mask


def train(pages: list[np.ndarray], wanted: list[np.ndarray], hidden: int = 16, steps: int = 300,
          batch: int = 32, rate: float = 0.01, seed: int = 5) -> Weights:
    """Adam on batches of labelled pages."""
    rng = np.random.default_rng(seed)
    w = new_weights(pages[0].shape[1], hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.choice(len(pages), batch)
        x, mask = padded([pages[k] for k in chosen])
        y, _ = padded([wanted[k][:, None] for k in chosen])
        grad = gradients(w, x, mask, y[:, :, 0])
        length = sum(float((g * g).sum()) for g in grad.values()) ** 0.5
        pace = rate * (1 - 0.9 * step / steps)  # smaller steps towards the end
        for k, g in grad.items():
            g = g / max(length, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = (w[k] - pace * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w
