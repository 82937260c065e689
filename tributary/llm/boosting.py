"""Gradient-boosted trees over counted feature cells, applied as column expressions.

With a few small integer features, a training table of any size comes down to
one row per combination of values: how often it occurs and how often it is
positive.  Trees grown on these counts are those of the whole table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Cell:
    features: tuple[int, ...]
    count: float
    positive: float


@dataclass(frozen=True)
class Split:
    """Values up to ``most`` of a feature go to ``low``, others to ``high``: each a further split or a score."""

    feature: int
    most: int
    low: Split | float
    high: Split | float


Tree = Split | float


def value(tree: Tree, features: tuple[int, ...]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.most else tree.high
    return tree


def probability(trees: list[Tree], features: tuple[int, ...]) -> float:
    return 1 / (1 + math.exp(-sum(value(t, features) for t in trees)))


def grow(cells: list[tuple[Cell, float, float]], depth: int, rate: float, ridge: float) -> Tree:
    """The tree that best fits the gradients: cells come with their gradient and curvature."""
    pull, curve = sum(g for _, g, _ in cells), sum(h for _, _, h in cells)
    gain = lambda g, h: g * g / (h + ridge)
    best = (1e-6, None)
    for feature in range(len(cells[0][0].features)) if depth else ():
        sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for cell, g, h in cells:
            sums[cell.features[feature]][0] += g
            sums[cell.features[feature]][1] += h
        low_g = low_h = 0.0
        for most in sorted(sums)[:-1]:
            low_g, low_h = low_g + sums[most][0], low_h + sums[most][1]
            better = gain(low_g, low_h) + gain(pull - low_g, curve - low_h) - gain(pull, curve)
            best = max(best, (better, (feature, most)), key=lambda b: b[0])
    if not best[1]:
        return rate * pull / (curve + ridge)
    feature, most = best[1]
    sides = [[c for c in cells if (c[0].features[feature] <= most) == low] for low in (True, False)]
    return Split(feature, most, *(grow(side, depth - 1, rate, ridge) for side in sides))


def boosted_trees(cells: list[Cell], rounds: int = 20, depth: int = 3, rate: float = 0.4, ridge: float = 1.0) -> list[Tree]:
    """Trees whose summed scores are the log-odds of a positive."""
    trees: list[Tree] = []
    scores = [0.0] * len(cells)
    for _ in range(rounds if cells else 0):
        odds = [1 / (1 + math.exp(-s)) for s in scores]
        trees.append(grow([(c, c.positive - c.count * p, c.count * p * (1 - p)) for c, p in zip(cells, odds, strict=True)], depth, rate, ridge))
        scores = [s + value(trees[-1], c.features) for s, c in zip(scores, cells, strict=True)]
    return trees


def tree_column(tree: Tree, features: list[Column]) -> Column:
    if not isinstance(tree, Split):
        return F.lit(float(tree))
    return F.when(features[tree.feature] <= tree.most, tree_column(tree.low, features)).otherwise(tree_column(tree.high, features))


def probability_column(trees: list[Tree], features: list[Column]) -> Column:
    return 1 / (1 + F.exp(-sum((tree_column(t, features) for t in trees), F.lit(0.0))))
