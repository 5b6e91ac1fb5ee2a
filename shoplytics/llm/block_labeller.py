"""A small recurrent network that labels every block of a page in the light of all others."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shoplytics.llm.html_blocks import Block
from shoplytics.llm.textbytes import NOT_BLANK, text_slices, tokens

_PATHS, _WORDS, _SIGNS = 1024, 256, 4
_INPUTS = _PATHS + _WORDS + _SIGNS
#: Blocks times steps computed at once.
_CELLS = 1 << 13


@lru_cache(maxsize=50_000)
def _path_places(path: tuple[str, ...]) -> np.ndarray:
    """Hashed places of the elements, their class names, and each element below its parent."""
    elements = [names.split(" ") for names in path]
    parts = {name if i == 0 else f".{name}" for names in elements for i, name in enumerate(names)}
    parts |= {f"{a[0]}>{b[0]}" for a, b in zip(elements, elements[1:])}
    parts.add(f"last:{path[-1]}" if path else "none")
    return np.array([zlib.crc32(p.encode()) % _PATHS for p in sorted(parts)])


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: its path, the share of each hashed word, and its size, links and ending."""
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    places = [_path_places(b.path) for b in blocks]
    out[np.repeat(np.arange(len(blocks)), [len(p) for p in places]), np.concatenate([np.zeros(0, int), *places])] = 1
    for texts in text_slices(pa.array([b.text for b in blocks], pa.string())):
        words = tokens(texts, NOT_BLANK, lower=True)
        rows = slice(texts.first, texts.first + texts.count)
        hashed = words.row * _WORDS + (words.hash % np.uint64(_WORDS)).astype(np.int64)
        counts = np.bincount(hashed, minlength=texts.count * _WORDS).reshape(texts.count, _WORDS)
        total = counts.sum(axis=1)
        out[rows, _PATHS : _PATHS + _WORDS] = counts / total[:, None]
        out[rows, -4] = np.log1p(total) / 4
    out[:, -3] = [b.linked / len(b.text) for b in blocks]
    out[:, -2] = [b.text[-1] in ".!?…" for b in blocks]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _forward(x: np.ndarray, mask: np.ndarray, into: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list]:
    """A long short-term memory over the first axis; its state is empty wherever ``mask`` is 0."""
    size = len(own)
    gates_in = x @ into
    state = cell = np.zeros((x.shape[1], size), np.float32)
    states, steps = np.empty((*x.shape[:2], size), np.float32), []
    for t, m in enumerate(mask):
        gates = gates_in[t] + state @ own
        opened = _sigmoid(gates[:, : 3 * size])
        new = np.tanh(gates[:, 3 * size :])
        before = state, cell
        cell = m * (opened[:, :size] * new + opened[:, size : 2 * size] * cell)
        squashed = np.tanh(cell)
        state = states[t] = m * opened[:, 2 * size :] * squashed
        steps.append((before, opened, new, squashed, m))
    return states, steps


def _backward(error: np.ndarray, x: np.ndarray, steps: list, into: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the inputs and both weight matrices from the states' ``error``."""
    size = len(own)
    d_gates = np.empty((*x.shape[:2], 4 * size), np.float32)
    d_own = np.zeros_like(own)
    d_state = d_cell = np.zeros((x.shape[1], size), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        (state, cell), opened, new, squashed, m = steps[t]
        take, keep, show = (opened[:, i * size : (i + 1) * size] for i in range(3))
        d_state = m * (error[t] + d_state)
        d_cell = m * (d_cell + d_state * show * (1 - squashed**2))
        slopes = opened * (1 - opened)
        d_gates[t] = np.concatenate([d_cell * new, d_cell * cell, d_state * squashed, d_cell * take * (1 - new**2)], axis=1)
        d_gates[t, :, : 3 * size] *= slopes
        d_own += state.T @ d_gates[t]
        d_state, d_cell = d_gates[t] @ own.T, d_cell * keep
    flat = d_gates.reshape(-1, 4 * size)
    return d_gates @ into.T, x.reshape(len(flat), -1).T @ flat, d_own


class BlockLabeller:
    """Reads a page's blocks in both directions and gives each the chance of being main text."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fit(cls, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 10, size: int = 16, seed: int = 1) -> BlockLabeller:
        """``pages`` are features and 0/1 labels; words are left out at random so that layout counts more."""
        draw = np.random.default_rng(seed)
        width = 2 * size
        shapes = {"read": (_INPUTS, width), "out": (2 * size + width, 1)}
        for way in ("on", "back"):
            shapes |= {f"{way}_in": (width, 4 * size), f"{way}_own": (size, 4 * size)}
        weights = {k: (draw.normal(size=s) / np.sqrt(min(s[0], 64))).astype(np.float32) for k, s in shapes.items()}
        model = cls(weights)
        mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
        step = 0
        groups = np.array_split(sorted(range(len(pages)), key=lambda i: len(pages[i][0])), max(1, len(pages) // 16))
        for done in range(rounds):
            rate = np.float32(0.01 * (1 - done / rounds))
            for at in (groups[i] for i in draw.permutation(len(groups))):
                x, mask = _padded([pages[i][0] for i in at])
                x[..., _PATHS : _PATHS + _WORDS] *= draw.random((*x.shape[:2], 1)) < 0.5
                y, _ = _padded([pages[i][1][:, None] for i in at])
                step += 1
                for k, g in model._gradients(x, mask, y).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    weights[k] -= rate * scaled
        return model

    def _run(self, read: np.ndarray, mask: np.ndarray) -> tuple:
        w = self.weights
        on, on_steps = _forward(read, mask, w["on_in"], w["on_own"])
        back, back_steps = _forward(read[::-1], mask[::-1], w["back_in"], w["back_own"])
        joined = np.concatenate([on, back[::-1], read], axis=2)
        return _sigmoid(joined @ w["out"]), joined, on_steps, back_steps

    def _gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        read = np.tanh(x @ w["read"])
        chance, joined, on_steps, back_steps = self._run(read, mask)
        error = mask * (chance - y) / mask.sum()
        d_joined = error @ w["out"].T
        size = len(w["on_own"])
        d_on, on_in, on_own = _backward(d_joined[..., :size], read, on_steps, w["on_in"], w["on_own"])
        d_back, back_in, back_own = _backward(
            d_joined[::-1, :, size : 2 * size], read[::-1], back_steps, w["back_in"], w["back_own"]
        )
        d_read = (d_joined[..., 2 * size :] + d_on + d_back[::-1]) * (1 - read**2)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        return {
            "out": flat(joined).T @ flat(error), "read": flat(x).T @ flat(d_read),
            "on_in": on_in, "on_own": on_own, "back_in": back_in, "back_own": back_own,
        }

    def label(self, pages: list[list[Block]]) -> Iterator[tuple[int, np.ndarray]]:
        """Each page's place with the chance of every block; pages of similar length are read together."""
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while order:
            n = max(1, _CELLS // len(pages[order[-1]]))
            together, order = order[-n:], order[:-n]
            blocks = [b for i in together for b in pages[i]]
            parts = (features(blocks[at : at + _CELLS]) for at in range(0, len(blocks), _CELLS))
            read = np.concatenate([np.tanh(part @ self.weights["read"]) for part in parts])
            chances = self._run(*_padded(np.split(read, np.cumsum([len(pages[i]) for i in together])[:-1])))[0]
            for column, i in enumerate(together):
                yield i, chances[: len(pages[i]), column, 0]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side along the second axis, and 1 where a sequence has a row."""
    longest = max(map(len, pages))
    out = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        out[: len(page), i], mask[: len(page), i] = page, 1
    return out, mask
