"""A small causal self-attention model over symbols, in numpy.

Texts come as blocks of symbols. Each block is read together with the one before it, so windows
overlap by half and every symbol is predicted once, from at least a block of context where the
text has one. What follows a symbol on average is given as a table; attention learns to correct it.
"""

from __future__ import annotations

import numpy as np

#: Number of symbols; END closes a text and stands before it, PAD fills blocks up.
SYMBOLS, END, PAD = 256, 0, 255
#: Symbols in a block, and numbers that describe one.
BLOCK, WIDTH = 16, 16
#: What stands before a text.
LEAD = bytes([PAD] * (BLOCK - 1) + [END])
#: Blocks computed together; what they need fits in a processor's cache.
TOGETHER = 64
#: Blocks in one step of training.
STEP = 32
_SHAPES = {"query": (SYMBOLS, WIDTH), "key": (SYMBOLS, WIDTH), "value": (SYMBOLS, WIDTH), "out": (WIDTH, SYMBOLS), "place": (BLOCK, 2 * BLOCK)}
#: A symbol sees itself and those before it, padding excepted. Weights stay so small that no exponential overflows.
_CAUSAL = np.where(np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK, 0, -1e9).astype("f4")
_PADDED = np.where(np.arange(SYMBOLS) == PAD, -1e9, 0).astype("f4")
LARGEST_WEIGHT = 2.0


def initial_weights(seed: int = 1) -> np.ndarray:
    """Weights that leave the table's prediction as it is."""
    rng = np.random.default_rng(seed)
    parts = [np.zeros(shape) if name in ("out", "place") else rng.normal(0, 0.3, shape) for name, shape in _SHAPES.items()]
    return np.concatenate([part.ravel() for part in parts]).astype("f4")


def _named(weights: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(shape) for shape in _SHAPES.values()])
    w = {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), np.split(weights, ends[:-1]))}
    # One more number per symbol keeps padding out of sight.
    w["asks"] = np.concatenate([w["query"], np.ones((SYMBOLS, 1), weights.dtype)], axis=1)
    w["shows"] = np.concatenate([w["key"], _PADDED[:, None]], axis=1)
    w["sight"] = w["place"] + _CAUSAL
    return w


def laid_out(text: bytes) -> bytes:
    """A text's symbols in whole blocks, with its end, and a block of its own before them."""
    return LEAD + text + bytes([END]) + bytes([PAD]) * (-(len(text) + 1) % BLOCK)


def windows(blocks: bytes, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the model reads and what it is to predict, for each block but the ``leads``.

    ``blocks`` are texts as ``laid_out`` gives them, one after the other.
    """
    symbols = np.frombuffer(blocks, np.uint8)
    before = np.concatenate([[PAD], symbols[:-1]]).astype(np.uint8).reshape(-1, BLOCK)
    before[leads, 0] = PAD  # a text doesn't see the one before it
    own = np.delete(np.arange(len(before)), leads)
    return np.concatenate([before[own - 1], before[own]], axis=1), symbols.reshape(-1, BLOCK)[own]


def _looked_at(w: dict[str, np.ndarray], read: np.ndarray):
    """Queries, keys and values, how much each place takes from each, the sum of that, and what it takes."""
    q, k, v = (np.take(w[name], of, 0) for name, of in (("asks", read[:, BLOCK:]), ("shows", read), ("value", read)))
    seen = np.matmul(q, k.transpose(0, 2, 1))
    seen += w["sight"]
    np.exp(seen, out=seen)
    total = seen.sum(-1, keepdims=True)
    return q, k, v, seen, total, np.matmul(seen, v) / total


def log_probabilities(weights: np.ndarray, table: np.ndarray, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The natural logarithm of each wanted symbol's probability, 0 for padding; ``table`` holds such logarithms."""
    w, usual, found = _named(weights), np.exp(table), np.zeros(wanted.shape, "f4")
    # Room that is used again costs far less than new room for each part.
    room = np.empty((2, TOGETHER, BLOCK, SYMBOLS), "f4")
    for i in range(0, len(read), TOGETHER):
        part, last = wanted[i : i + TOGETHER], read[i : i + TOGETHER, BLOCK:]
        changed, before = room[:, : len(part)]
        # Block by block: matrices this small are never spread over threads, which would fight for the cores.
        np.matmul(_looked_at(w, read[i : i + TOGETHER])[-1], w["out"], out=changed)
        own = np.take_along_axis(changed, part[..., None].astype(np.int64), 2)[..., 0] + table[last, part]
        np.exp(changed, out=changed)
        np.take(usual, last, 0, out=before, mode="clip")
        found[i : i + TOGETHER] = own - np.log(np.vecdot(changed, before))
    return np.where(wanted == PAD, 0, found)


def _by_symbol(symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of equal symbols, added up."""
    places = symbols[..., None].astype(np.int64) * WIDTH + np.arange(WIDTH)
    return np.bincount(places.ravel(), values.ravel(), SYMBOLS * WIDTH)


def gradient(weights: np.ndarray, table: np.ndarray, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How the mean log probability of the wanted symbols changes with each weight."""
    w = _named(weights)
    q, k, v, seen, total, mixed = _looked_at(w, read)
    seen /= total
    wrong = np.matmul(mixed, w["out"])
    wrong += table[read[:, BLOCK:]]
    np.exp(wrong, out=wrong)
    counts = (wanted != PAD) / np.float32(max(1, np.count_nonzero(wanted != PAD)))
    wrong *= (-counts / wrong.sum(-1))[..., None]
    wrong.reshape(-1, SYMBOLS)[np.arange(wanted.size), wanted.ravel()] += counts.ravel()
    g = {}
    g["out"] = np.matmul(mixed.transpose(0, 2, 1), wrong).sum(0)
    of_mixed = np.matmul(wrong, w["out"].T)
    g["value"] = _by_symbol(read, np.matmul(seen.transpose(0, 2, 1), of_mixed))
    of_seen = np.matmul(of_mixed, v.transpose(0, 2, 1))
    of_seen = seen * (of_seen - (of_seen * seen).sum(-1, keepdims=True))
    g["place"] = of_seen.sum(0)
    g["query"] = _by_symbol(read[:, BLOCK:], np.matmul(of_seen, k[..., :WIDTH]))
    g["key"] = _by_symbol(read, np.matmul(of_seen.transpose(0, 2, 1), q[..., :WIDTH]))
    return np.concatenate([g[name].ravel() for name in _SHAPES]).astype("f4")


class Trainer:
    """Follows the gradient in steps that adapt to each weight (Adam)."""

    def __init__(self, weights: np.ndarray, table: np.ndarray, rate: float):
        self.weights, self.table, self.rate = weights.copy(), table, rate
        self.mean, self.square, self.steps = np.zeros_like(weights), np.zeros_like(weights), 0

    def learn(self, read: np.ndarray, wanted: np.ndarray) -> None:
        for i in range(0, len(read), STEP):
            g = gradient(self.weights, self.table, read[i : i + STEP], wanted[i : i + STEP])
            self.steps += 1
            self.mean += 0.1 * (g - self.mean)
            self.square += 0.01 * (g * g - self.square)
            step = self.mean / (1 - 0.9**self.steps) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6)
            self.weights = np.clip(self.weights + self.rate * step, -LARGEST_WEIGHT, LARGEST_WEIGHT).astype("f4")
