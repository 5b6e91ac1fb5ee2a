"""The best few scored rows of many searches, kept while a task streams through its data."""

from __future__ import annotations

import numpy as np


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in order, equal scores by id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        return at[np.lexsort((ids[at], -scores[at]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Best:
    """The best ``k`` (score, id) of each slot among all that were added."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * slots
        self.ids = [np.zeros(0, np.int64)] * slots

    def least(self, slot: int) -> int | None:
        """The score that a new row must reach, or None while the slot has room."""
        return int(self.scores[slot][-1]) if len(self.scores[slot]) == self.k else None

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.least(slot)
        if least is not None:
            better = scores >= least
            scores, ids = scores[better], ids[better]
        if len(scores):
            keep = first(scores, ids, self.k)
            scores = np.concatenate([self.scores[slot], scores[keep]])
            ids = np.concatenate([self.ids[slot], ids[keep]])
            keep = first(scores, ids, self.k)
            self.scores[slot], self.ids[slot] = scores[keep], ids[keep]

    def rows(self, names: np.ndarray) -> list[np.ndarray]:
        """Three columns: the slot's name, score and id of all that is kept."""
        slots = np.repeat(names, [len(x) for x in self.ids]).astype(np.int64)
        return [slots, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.scores, self.ids))]
