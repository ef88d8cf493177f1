"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are the presence of hashed words, word pairs and skip-grams.  The
optimiser keeps a learning rate for every coordinate and its L1 term leaves
most weights at zero, so the model is a short list of buckets and weights that
is sent to the workers with the scoring code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vultus.llm.labelled import SAMPLE_ROWS, labelled_sample, score_texts
from vultus.llm.text_batches import text_slices
from vultus.llm.text_features import hashed_grams
from vultus.session import ship_package

BITS = 18


@dataclass
class LinearModel:
    """Sparse weights of hashed features."""

    bits: int
    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        """Function from texts to scores, with the weights laid out for look-up."""
        table = np.zeros(1 << self.bits, dtype=np.float32)
        table[self.buckets] = self.weights

        def scores(texts: list[bytes]) -> np.ndarray:
            buckets, owner = hashed_grams(texts, self.bits)
            used = np.flatnonzero(table[buckets])
            present = np.unique(owner[used] << self.bits | buckets[used])
            total = np.bincount(present >> self.bits, weights=table[present & ((1 << self.bits) - 1)], minlength=len(texts))
            return 1 / (1 + np.exp(-np.clip(total + self.bias, -35, 35)))

        return scores


def fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    bits: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
    passes: int = 4,
    seed: int = 7,
) -> LinearModel:
    """Fit on one array of distinct buckets per row; the bias is a coordinate without L1.

    Without rows the model has no weights and scores every text 0.25.
    """
    if not rows:
        return LinearModel(bits, -1.1, np.zeros(0, np.int64), np.zeros(0, np.float32))
    size = 1 << bits
    z, n = np.zeros(size), np.zeros(size)
    z_bias = n_bias = 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            z_at, n_at = z[at], n[at]
            root = np.sqrt(n_at)
            w = np.where(np.abs(z_at) > l1, (np.sign(z_at) * l1 - z_at) / ((beta + root) / alpha + l2), 0.0)
            bias = -z_bias / ((beta + n_bias**0.5) / alpha)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            grown = n_at + g * g
            z[at] = z_at + g - (np.sqrt(grown) - root) / alpha * w
            n[at] = grown
            z_bias += g - ((n_bias + g * g) ** 0.5 - n_bias**0.5) / alpha * bias
            n_bias += g * g
    w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    kept = np.flatnonzero(w)
    return LinearModel(bits, -z_bias / ((beta + n_bias**0.5) / alpha), kept, w[kept].astype(np.float32))


def distinct_grams(texts: list[bytes], bits: int) -> list[np.ndarray]:
    """Sorted distinct buckets of each text."""
    buckets, owner = hashed_grams(texts, bits)
    present = np.unique(owner << bits | buckets)
    return np.split((present & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(present >> bits, np.arange(1, len(texts))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS, bits: int = BITS) -> LinearModel:
    """Fit on at most ``sample_rows`` labelled documents; only the non-zero weights reach the driver.

    Features are made where the texts are; the learner is sequential, so it
    runs in one task over the bounded sample.
    """
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                rows = batch.slice(first, len(texts))
                packed = pa.array([r.tobytes() for r in distinct_grams(texts, bits)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("place"), rows.column("label"), packed], names=["place", "label", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["place"], r["label"], r["grams"]) for b in batches for r in b.to_pylist()))
        model = fit_ftrl([np.frombuffer(g, np.int32) for _, _, g in rows], np.array([y for _, y, _ in rows]), bits)
        yield pa.RecordBatch.from_pydict(
            {"bias": [float(model.bias)], "buckets": [model.buckets.tolist()], "weights": [model.weights.tolist()]},
            schema=pa.schema([("bias", pa.float64()), ("buckets", pa.list_(pa.int64())), ("weights", pa.list_(pa.float32()))]),
        )

    grams = labelled_sample(docs, labels, label, sample_rows).mapInArrow(features, "place long, label int, grams binary")
    row = grams.repartition(1).mapInArrow(fit, "bias double, buckets array<long>, weights array<float>").first()
    return LinearModel(bits, row["bias"], np.array(row["buckets"], np.int64), np.array(row["weights"], np.float32))


def toxicity_scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; an empty or null text gets the score of a text without known words."""
    return score_texts(docs, model.scorer)
