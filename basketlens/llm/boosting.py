"""Gradient-boosted trees fitted by MLlib, readable as a column expression or as numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Node = float | tuple  # a leaf's value, or (feature, threshold, node up to it, node above it)


def _read_tree(lines: list[str]) -> Node:
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)  # its Else
    return int(feature), float(threshold), low, _read_tree(lines)


@dataclass(frozen=True)
class BoostedTrees:
    """A sum of weighted trees; ``margin`` above 0 speaks for class 1."""

    trees: tuple[tuple[float, Node], ...]

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], label: str, rounds: int = 15, depth: int = 3) -> BoostedTrees:
        """Fit on a small table of labelled rows, in one partition."""
        data = VectorAssembler(inputCols=features, outputCol="_x").transform(rows).select("_x", label).coalesce(1).cache()
        model = GBTClassifier(featuresCol="_x", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=5).fit(data)
        data.unpersist()
        trees = re.split(r"\n\s*Tree \d+ \(weight ([^)]+)\):\n", model.toDebugString)
        return cls(tuple((float(w), _read_tree(t.splitlines())) for w, t in zip(trees[1::2], trees[2::2])))

    def margin(self, features: list[Column]) -> Column:
        """The margin as an expression over the feature columns, in the order of the fit."""
        def value(node: Node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(features[feature] <= threshold, value(low)).otherwise(value(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * value(tree)
        return total

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The margin of each row of a feature matrix."""
        def value(node: Node) -> np.ndarray | float:
            if isinstance(node, float):
                return node
            feature, threshold, low, high = node
            return np.where(rows[:, feature] <= threshold, value(low), value(high))

        return sum((weight * value(tree) for weight, tree in self.trees), np.zeros(len(rows)))
