"""What a regression tree is made of: its features and its nodes."""

from __future__ import annotations

from dataclasses import dataclass, field

REL_TOL = 1e-9


@dataclass
class Node:
    """Statistics and split rule of one node; ids are heap ids (root 1).

    ``points`` is the number of distinct feature tuples the node was grown from.
    """

    id: int
    depth: int
    w: float
    sy: float
    syy: float
    feature: int | None = None
    threshold: float | None = None
    level: str | None = None
    points: int = 0

    @property
    def mean(self) -> float:
        return self.sy / self.w if self.w > 0 else float("nan")

    @property
    def sse(self) -> float:
        return max(self.syy - self.sy * self.sy / self.w, 0.0) if self.w > 0 else 0.0

    @property
    def is_split(self) -> bool:
        return self.feature is not None


@dataclass
class TreeSpec:
    """Feature layout shared by every tree of a batch."""

    categorical: list[str]
    numeric: list[str]
    baselines: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return list(self.categorical) + list(self.numeric)

    def is_categorical(self, f: int) -> bool:
        return f < len(self.categorical)


@dataclass
class TreeRules:
    """Growth limits of a regression tree."""

    min_split: float = 20
    min_bucket: float = 7
    max_depth: int = 30

    def may_split(self, node: Node, min_error: float) -> bool:
        """Whether a leaf is large, shallow and wrong enough to be split."""
        return (node.depth < self.max_depth and node.w >= self.min_split and node.sse > 0
                and node.sse > min_error * (1 + REL_TOL))
