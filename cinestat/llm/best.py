"""Running lists of the best rows, kept by a task while it reads its part of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

_NO_ROWS = np.empty(0, np.int64)


class Best:
    """The ``k`` highest scores of each slot so far, ties to the smaller id; a repeated pair of both counts once."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores: list[np.ndarray] = [np.empty(0)] * slots
        self.ids: list[np.ndarray] = [_NO_ROWS] * slots

    def least(self, slot: int) -> float:
        """What a score must reach to be taken."""
        return self.scores[slot][-1] if len(self.scores[slot]) == self.k else -np.inf

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(slot)
        if good.any():
            scores = np.concatenate([self.scores[slot], scores[good]])
            ids = np.concatenate([self.ids[slot], ids[good]])
            order = np.lexsort((ids, -scores))
            new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0))
            order = order[new][:self.k]
            self.scores[slot], self.ids[slot] = scores[order], ids[order]

    def batch(self) -> pa.RecordBatch:
        slot = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        return pa.record_batch([slot, np.concatenate([_NO_ROWS, *self.ids]),
                                np.concatenate([np.empty(0), *self.scores])],
                               names=["slot", "vec_id", "score"])


def gathered(blocks: Iterator[Row], rows: int) -> Iterator[list[Row]]:
    """Blocks (with a list ``ids`` each) in groups that end once they hold ``rows`` ids.

    How many blocks a table has depends on its partitions; how many groups, on its rows only.
    """
    group: list[Row] = []
    for block in blocks:
        group.append(block)
        if sum(len(b.ids) for b in group) >= rows:
            yield group
            group = []
    if group:
        yield group
