"""Quality rules learned as gradient-boosted trees over document statistics.

The trees are kept as flat numpy arrays of nodes, so a batch of documents
descends all of them together.  The score never rises with the features named
in ``FALLING``: more symbols or repeats can't make a document look better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.document_stats import RATIOS, ratios

FALLING = ("symbol_share", "dup_line_share", "repeat_share")


@dataclass(frozen=True)
class TreeModel:
    """Nodes of all trees: a leaf points at itself, so every row takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        margin = np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-margin))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> TreeModel:
    """Boost trees on ``x`` (rows of ``RATIOS``) towards labels ``y`` with logistic loss."""
    falling = [RATIOS.index(name) for name in FALLING]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    nodes: list[list[float]] = []
    roots = []

    def leaf(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(g / (h + penalty), low, high))

    def add(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        here = leaf(g[rows].sum(), h[rows].sum(), low, high)
        nodes.append([0, np.inf, at, at, rate * here])
        best = None
        for j in range(x.shape[1]) if level else ():
            n = len(cuts[j]) + 1
            gs, hs = (np.cumsum(np.bincount(binned[rows, j], w[rows], n)) for w in (g, h))
            lefts = np.clip(gs / (hs + penalty), low, high)[:-1]
            rights = np.clip((gs[-1] - gs) / (hs[-1] - hs + penalty), low, high)[:-1]
            gain = gs[:-1] ** 2 / (hs[:-1] + penalty) + (gs[-1] - gs[:-1]) ** 2 / (hs[-1] - hs[:-1] + penalty)
            if j in falling:
                gain = np.where(lefts >= rights, gain, -np.inf)
            if len(gain) and (best is None or gain.max() > best[0]):
                k = int(gain.argmax())
                best = (gain[k], j, k, lefts[k], rights[k])
        if best is None or best[0] <= g[rows].sum() ** 2 / (h[rows].sum() + penalty) + 1e-6:
            margin[rows] += rate * here
            return at
        _, j, k, left, right = best
        middle = (left + right) / 2
        below = binned[rows, j] <= k
        bounds = ((middle, high), (low, middle)) if j in falling else ((low, high), (low, high))
        children = [add(rows[side], g, h, level - 1, *b) for side, b in zip((below, ~below), bounds, strict=True)]
        nodes[at][:4] = [j, cuts[j][k], *children]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        roots.append(add(np.arange(len(y)), y - p, p * (1 - p), depth, -4.0, 4.0))
    table = np.array(nodes)
    feature, left, right = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return TreeModel(np.array(roots), feature, table[:, 1], left, right, table[:, 4], depth, base)


def fit(training: DataFrame, max_rows: int = 50_000) -> TreeModel | None:
    """Fit on ``counts`` and ``label`` of at most ``max_rows`` labelled rows.

    The rows with the lowest hash of their statistics are taken, a sample that does not
    depend on the tables' layout.  None without labelled rows.
    """
    sample = training.orderBy(F.xxhash64("counts", "label")).limit(max_rows).toArrow().combine_chunks()
    if not len(sample):
        return None
    x = ratios(sample["counts"].combine_chunks())
    return grow(x, np.asarray(sample["label"], float))


def tree_score(model: TreeModel | None, counts: Column) -> Column:
    """The probability, 0 to 1, that a document with these statistics is good; 1 without a model."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.score(ratios(batch)))

    return score(counts)
