"""Gradient-boosted trees over counted feature combinations, compiled into column expressions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Tree(NamedTuple):
    """Take the left side where ``feature`` is at most ``most``; a side is a tree or a leaf's score."""

    feature: str
    most: int
    left: Tree | float
    right: Tree | float


def boost(names: list[str], cells: np.ndarray, positive: np.ndarray, total: np.ndarray,
          trees: int = 20, depth: int = 3, rate: float = 0.4) -> list[Tree | float]:
    """Fit trees by logistic loss. Row k of ``cells`` has integer features that ``total[k]`` cases share,
    ``positive[k]`` of them positive."""
    share = np.clip(positive.sum() / max(total.sum(), 1), 1e-3, 1 - 1e-3)
    score = np.full(len(cells), np.log(share / (1 - share)))
    model: list[Tree | float] = [float(score[0]) if len(cells) else 0.0]
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = positive - total * chance, total * chance * (1 - chance)
        tree = _grow(names, cells, slope, curve, np.arange(len(cells)), depth, rate)
        model.append(tree)
        score += np.array([_score(tree, names, row) for row in cells])
    return model


def _grow(names, cells, slope, curve, rows, depth, rate) -> Tree | float:
    gain = lambda part: slope[part].sum() ** 2 / (curve[part].sum() + 1)
    best = (gain(rows) + 1e-6, None)
    for k in range(len(names) if depth else 0):
        for most in np.unique(cells[rows, k])[:-1]:
            left = cells[rows, k] <= most
            best = max(best, (gain(rows[left]) + gain(rows[~left]), (k, int(most))), key=lambda x: x[0])
    if best[1] is None:
        return float(rate * slope[rows].sum() / (curve[rows].sum() + 1))
    k, most = best[1]
    left = cells[rows, k] <= most
    return Tree(names[k], most, *(_grow(names, cells, slope, curve, part, depth - 1, rate)
                                  for part in (rows[left], rows[~left])))


def _score(tree: Tree | float, names: list[str], row: np.ndarray) -> float:
    while isinstance(tree, Tree):
        tree = tree.left if row[names.index(tree.feature)] <= tree.most else tree.right
    return tree


def probabilities(model: list[Tree | float], names: list[str], cells: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.array([sum(_score(tree, names, row) for tree in model) for row in cells])))


def log_odds(model: list[Tree | float], features: Column) -> Column:
    """The model's score of a struct of features, as an expression."""
    def expression(tree: Tree | float) -> Column:
        if not isinstance(tree, Tree):
            return F.lit(tree)
        return F.when(features[tree.feature] <= tree.most, expression(tree.left)).otherwise(expression(tree.right))

    return sum((expression(tree) for tree in model), F.lit(0.0))
