"""Cells around pivots: which vectors meet, and which never do."""

from __future__ import annotations

import numpy as np
import pytest

from vultus.operators import matching as M
from vultus.operators.pivot_cells import PivotCells


@pytest.fixture(scope="module")
def groups(spark):
    """600 vectors in 12 tight groups that lie far apart, and one zero vector."""
    random = np.random.default_rng(8)
    centres = np.linalg.qr(random.standard_normal((32, 12)))[0].T
    vectors = {i: (centres[i % 12] + 0.02 * random.standard_normal(32)) * random.uniform(0.5, 3) for i in range(600)} | {600: np.zeros(32)}
    return vectors, spark.createDataFrame([(i, i % 12, v.tolist()) for i, v in vectors.items()], "id long, label int, embedding array<double>")


def test_far_groups_never_meet(groups):
    vectors, table = groups
    cells = PivotCells.of(table, "embedding", cell_rows=40)
    unit = np.array([v / max(np.linalg.norm(v), 1e-12) for v in vectors.values()])
    home = cells.home(unit, np.arange(len(unit)))
    reached = cells.gaps(unit) <= np.arccos(0.6)
    assert np.bincount(home).max() <= 80 and len(cells.pivots) > 12
    near = np.round(1 - unit @ unit.T, 9) <= 0.4
    assert reached[:, home][near].all()  # whoever is near is met
    assert reached[:600].mean() < 0.25  # and a vector visits few cells besides those of its group


def test_links_and_pairs_equal_comparing_all(groups):
    vectors, table = groups
    v = np.array(list(vectors.values()))
    unit = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)
    near = np.triu(np.round(1 - unit @ unit.T, 9) <= 0.4, 1)
    pairs = {tuple(r) for r in M.similar_pairs(table, 0.4, cell_rows=40).collect()}
    assert pairs == set(zip(*(x.tolist() for x in np.nonzero(near))))
    links = M.similar_links(table, 0.4, cell_rows=40).collect()
    group = {i: i for i in vectors}
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert all(group[i] == (i % 12 if i < 600 else i) for i in vectors) and len(links) < 4000 < len(pairs)


def test_second_round_visits_few_cells(spark, groups, monkeypatch):
    vectors, table = groups
    visits = []
    deal = M.visit_groups
    monkeypatch.setattr(M, "visit_groups", lambda members, visitors, rows: visits.append(visitors.count()) or deal(members, visitors, rows))
    found = M.top_k_neighbours(table, table, 3, "id", gallery_id="id", strategy="cells", block_rows=40).collect()
    expected = M.top_k_neighbours(table, table, 3, "id", gallery_id="id", strategy="broadcast").collect()
    key = lambda r: (r["probe_id"], r["rank"], r["gallery_id"])
    assert sorted(map(key, found)) == sorted(map(key, expected))
    cells = len(PivotCells.of(table, "embedding", cell_rows=40).pivot)
    assert visits[0] == 601 and visits[1] < 0.2 * 601 * cells
