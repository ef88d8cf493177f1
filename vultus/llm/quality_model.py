"""Quality scores from a generalised additive model with pairwise interactions.

Every feature is cut into bins at quantiles.  Boosting goes round the features
in turn and fits a shallow tree on the bins of one feature at a time, so the
sum of a feature's trees is a lookup table over its bins.  The pairs of features
that explain most of what is left then get small two-way tables.  A score is the
sum of the looked-up values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vultus.llm.labelled import SAMPLE_ROWS, labelled_sample, score_texts
from vultus.llm.text_batches import text_slices
from vultus.llm.text_features import text_statistics
from vultus.session import ship_package


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature and one per chosen pair, in log-odds."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 of rows of features."""
        total = np.full(len(features), self.bias)
        for values, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, values, side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], features[:, i], side="right"), np.searchsorted(self.coarse[j], features[:, j], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.zeros(0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """Values over ordered bins of the tree that best fits the sums, by greedy splits into at most ``leaves`` runs."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:], strict=False):
            m = np.arange(a + 1, b)
            m = m[(h[m] - h[a] >= least) & (h[b] - h[m] >= least)]
            if len(m):
                won = gain(a, m) + gain(m, b) - gain(a, b)
                if won.max() > best[0]:
                    best = (won.max(), int(m[won.argmax()]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:], strict=False):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    bins: int = 64,
    pair_bins: int = 8,
    pairs: int = 6,
    rounds: int = 150,
    rate: float = 0.15,
    leaves: int = 3,
    least: float = 2.0,
) -> AdditiveModel:
    """Fit on one row of features per label; without labels every score is the prior."""
    n, width = features.shape
    edges = [_quantile_edges(v, bins) for v in features.T]
    coarse = [_quantile_edges(v, pair_bins) for v in features.T]
    binned = [np.searchsorted(e, v, side="right") for e, v in zip(edges, features.T, strict=True)]
    rough = [np.searchsorted(e, v, side="right") for e, v in zip(coarse, features.T, strict=True)]
    bias = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 1.0)))
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(n, bias)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds if n else 0):
        for k in range(width):
            step = rate * _tree(*sums(binned[k], len(tables[k])), leaves, least)
            tables[k] += step
            total += step[binned[k]]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        return rough[i] * shape[1] + rough[j], shape

    def explained(pair: tuple[int, int]) -> float:
        at, shape = cells(*pair)
        g, h = sums(at, shape[0] * shape[1])
        return float((g**2 / (h + 1.0)).sum())

    chosen = sorted(combinations(range(width), 2), key=explained, reverse=True)[:pairs] if n else []
    grids = {pair: np.zeros(cells(*pair)[1]) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, grid in grids.items():
            at, shape = cells(*pair)
            g, h = sums(at, grid.size)
            step = rate * g / (h + 1.0)
            grid += step.reshape(shape)
            total += step[at]
    return AdditiveModel(edges, coarse, bias, tables, [(i, j, grid) for (i, j), grid in grids.items()])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents; a dozen numbers for each reach the driver."""
    ship_package(docs.sparkSession)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                rows = batch.slice(first, len(texts))
                values = pa.array(text_statistics(texts).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("place"), rows.column("label"), values], names=["place", "label", "features"])

    sample = labelled_sample(docs, labels, label, sample_rows).mapInArrow(statistics, "place long, label int, features array<double>")
    rows = sorted((r["place"], r["label"], r["features"]) for r in sample.collect())
    features = np.array([f for _, _, f in rows]).reshape(len(rows), -1)
    return fit_additive(features, np.array([y for _, y, _ in rows], dtype=float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; a null text scores as an empty one."""

    def scorer() -> Callable[[list[bytes]], np.ndarray]:
        return lambda texts: model.scores(text_statistics(texts))

    return score_texts(docs, scorer)
