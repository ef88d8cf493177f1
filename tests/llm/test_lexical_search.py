"""Ranked search against scoring every document, and the grid's pruning."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter

import numpy as np
import pytest

from vultus.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(UPPER)))


def ranking(docs: dict, items: dict, k: int) -> set[tuple]:
    counts = {i: terms(t) for i, t in docs.items()}
    length = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(1 for x in length.values() if x), sum(length.values())
    frequency = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = {}
        for i, c in counts.items():
            discount = 75 + 25 * length[i] * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
            scores[i] = sum(q * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * discount)) for t, q in terms(text).items())
        best = sorted((-s, i) for i, s in scores.items() if s > 0 and i is not None)[:k]
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return out


@pytest.fixture(scope="module")
def docs() -> dict:
    """Invented texts with ties, accents, nulls, no terms, a very long one and copies."""
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "STOP"]
    share = 1 / np.arange(1, len(words) + 1)
    texts = {i: " ".join(random.choice(words, random.integers(1, 80), p=share / share.sum())) for i in range(900)}
    return texts | {900 + i: texts[7] for i in range(60)} | {1000: None, 1001: " ... ", 1002: "", 1003: ", ".join(words * 2000), None: texts[3]}


ITEMS = {1: "w3 w4 w200, W200 été!", 2: None, 3: "unknown", 4: "", 5: "stop the w1", 6: "w0", 7: " ".join(f"w{i}" for i in range(300))}


@pytest.mark.parametrize("shard_cells, query_bytes", [(2_000_000, 8 << 20), (3000, 20)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, docs, shard_cells, query_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", shard_cells)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id long, text string, n long, terms string").repartition(4)
    items = spark.createDataFrame([*ITEMS.items(), (1, ITEMS[1])], "item_id long, text string")
    found = lexical_search.ranked_search(table, items).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == ranking(docs, ITEMS, 20)
    assert lexical_search.ranked_search(table.where("false"), items).count() == 0
    assert lexical_search.ranked_search(table, items.where("false")).count() == 0


def test_ranges_that_cannot_win_stay_closed(monkeypatch):
    random = np.random.default_rng(2)
    n_terms, n_docs = 64, 1 << 14
    cells = np.unique(random.integers(0, n_terms * n_docs, 60_000))
    term, document = cells // n_docs, cells % n_docs
    value = np.where(document // 300 == 7, 1000, 1) * random.integers(1, 50, len(cells))
    grid = lexical_search.Grid(term, document, value, n_terms, n_docs)
    opened = []
    monkeypatch.setattr(lexical_search, "heappop", lambda ranges: opened.append(1) or heapq.heappop(ranges))
    scores = np.zeros(n_docs, np.int64)
    asked, times = np.array([3, 9, 40]), np.array([1, 2, 1])
    for t, q in zip(asked, times):
        np.add.at(scores, document[term == t], q * value[term == t])
    best = np.lexsort((np.arange(n_docs), -scores))[:10]
    found, reached = grid.best(asked, times, 10)
    assert found.tolist() == best.tolist() and reached.tolist() == scores[best].tolist()
    assert len(opened) < 100  # of 127 ranges; the rest fall below the tenth best
