"""Links, components and names behind the gallery checks, against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from vultus.operators import matching as M


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Points along a slowly turning direction (a long chain), a tight bundle, strangers and a zero vector."""
    turn = np.arange(30) * 0.5
    chain = np.stack([np.cos(turn / 5), np.sin(turn / 5), *np.zeros((6, 30))], axis=1)
    random = np.random.default_rng(4)
    return np.concatenate([chain, [0, 0, 5, 0, 0, 0, 0, 0] + random.normal(0, 0.1, (20, 8)), np.eye(8)[4:], np.zeros((1, 8))])


@pytest.fixture(scope="module")
def rows(spark, vectors):
    return spark.createDataFrame([(i, i % 3, v.tolist()) for i, v in enumerate(vectors)], "id long, label int, embedding array<double>")


def similarities(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(norm > 0, norm, 1)[:, None]
    return unit @ unit.T


@pytest.mark.parametrize("strategy", ["broadcast", "cells"])
def test_ignored_label_leaves_other_labels(rows, vectors, strategy):
    found = M.top_k_neighbours(rows, rows, 1, "id", gallery_id="id", strategy=strategy, block_rows=9, ignored_label="label").collect()
    keys, label = np.round(similarities(vectors), 9), np.arange(len(vectors)) % 3
    keys[label[:, None] == label] = -np.inf
    assert {r["probe_id"]: r["gallery_id"] for r in found} == dict(enumerate(keys.argmax(axis=1).tolist()))
    same = rows.where("label = 0")
    assert M.top_k_neighbours(same, same, 1, "id", gallery_id="id", strategy=strategy, ignored_label="label").count() == 0
