"""What is connected among the rows that a task holds."""

from __future__ import annotations

import numpy as np


class Forest:
    """Which of ``size`` rows are connected; the smallest row of each tree stands for it."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def pairs_between(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row of node a with every row of node b, for small nodes given by first row and size."""
    count = sizes_a * sizes_b
    node = np.repeat(np.arange(len(a)), count)
    n = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
    return a[node] + n // sizes_b[node], b[node] + n % sizes_b[node]
