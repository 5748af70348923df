"""Quality scores from an approximate Gaussian kernel over document statistics.

Random Fourier features turn the kernel into a linear model.  Its normal
equations are sums over rows, so every partition adds up its own share and
all labelled rows take part.  Isotonic calibration then maps the ridge scores
to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.document_stats import RATIOS, ratios
from tariffwake.llm.storage import summed

BINS = 2000


@dataclass(frozen=True)
class KernelModel:
    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.center) / self.scale, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, z, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.levels)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(training: DataFrame, n_waves: int = 200, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> KernelModel:
    """Fit on rows of ``counts`` (document statistics) and ``label`` (0 to 1).

    ``width`` is the kernel's, in standard deviations.  Rows without a label
    must be left out before.  Without any row the model scores 0.5 everywhere.
    """
    d = len(RATIOS)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = ratios(batch["counts"])
        return np.stack([np.full(d, len(x)), x.sum(0), (x * x).sum(0)])

    n, total, squares = summed(training, moments, (3, d))
    n = max(n[0], 1.0)
    center = total / n
    scale = np.sqrt(np.maximum(squares / n - center**2, 1e-6))
    rng = np.random.default_rng(seed)
    size = n_waves + d + 1
    model = KernelModel(
        center, scale, rng.normal(size=(d, n_waves)) / width, rng.uniform(0, 2 * np.pi, n_waves), np.zeros(size), np.zeros(1), np.full(1, 0.5)
    )

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        f = model.features(ratios(batch["counts"]))
        return np.column_stack([f.T @ f, f.T @ np.asarray(batch["label"], float)])

    sums = summed(training, equations, (size, size + 1))
    if not sums[-1, -2]:
        return model
    penalty = np.diag(np.r_[np.full(size - 1, ridge * n), 1e-9])
    model = KernelModel(center, scale, model.directions, model.phases, np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1]), model.knots, model.levels)
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        raw = model.raw(ratios(batch["counts"]))
        at = np.clip(np.searchsorted(edges, raw) - 1, 0, BINS - 1)
        return np.stack([np.bincount(at, w, BINS) for w in (None, raw, np.asarray(batch["label"], float))])

    rows, raw, positive = summed(training, histogram, (3, BINS))
    used = rows > 0
    levels = rising(positive[used] / rows[used], rows[used])
    return KernelModel(center, scale, model.directions, model.phases, model.weights, raw[used] / rows[used], np.clip(levels, 0, 1))


def quality_score(model: KernelModel, counts: Column) -> Column:
    """The probability, 0 to 1, that a document with these statistics is good."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.score(ratios(batch)))

    return score(counts)
