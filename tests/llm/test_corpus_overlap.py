"""Text that another source held earlier, against a plain search for every string."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vultus.llm import substring_dedup
from vultus.llm.corpus_overlap import earliest_elsewhere, held_elsewhere, held_of_texts
from vultus.llm.substring_dedup import Block

SCHEMA = "doc_id long, text string, source string, row string, id long, name string"


def plain_overlap(rows: list[tuple], size: int) -> dict:
    """Bytes and bytes held earlier of every source, string by string."""
    out: dict = {}
    holders: dict[bytes, set] = {}
    texts = [(i, (t or "").encode(), s) for i, t, s in rows]
    for i, t, s in texts:
        for at in range(len(t) - size + 1):
            holders.setdefault(t[at : at + size], set()).add((i, s))
    for i, t, s in texts:
        held = bytearray(len(t))
        for at in range(len(t) - size + 1):
            if any(j < i and other != s for j, other in holders[t[at : at + size]]):
                held[at : at + size] = b"\1" * size
        total = out.setdefault(s, [0, 0])
        total[0] += len(t)
        total[1] += sum(held)
    return {s: tuple(v) for s, v in out.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents of four sources, one of them null, that share passages within and across sources."""
    random = np.random.default_rng(4)
    text = lambda n: "".join(random.choice(list("abcdé "), n))
    passages = [text(n) for n in (20, 49, 50, 51, 90, 300)]
    made = []
    for i in range(60):
        parts = [text(random.integers(5, 60)), *random.choice(passages, random.integers(0, 4)), text(random.integers(5, 60))]
        made.append((i * 3 % 61, "".join(parts), [None, "a", "b", "c"][int(random.integers(4))]))
    same = [(70 + i, passages[5], "d") for i in range(5)]
    return [*made, *same, (80, None, "empty"), (81, "", "empty"), (82, "short", "c"), (83, made[0][1], "a"), (83, made[0][1], "b"), made[7]]


@pytest.mark.parametrize(("size", "full"), [(50, 1 << 20), (50, 4), (12, 1 << 20), (5, 1 << 20)])
def test_overlap_equals_plain_search(spark, rows, size, full, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 64 << 10)  # several blocks
    docs = spark.createDataFrame([(*r, "r", 0, "n") for r in rows], SCHEMA).repartition(4)
    found = {r["source"]: r for r in held_elsewhere(docs, size, full_label=full).collect()}
    assert {s: (r["n_bytes"], r["held_bytes"]) for s, r in found.items()} == plain_overlap(rows, size)
    assert found["empty"]["share"] is None and found["d"]["share"] == found["d"]["held_bytes"] / found["d"]["n_bytes"]


def test_overlap_of_an_empty_table(spark):
    assert held_elsewhere(spark.createDataFrame([], SCHEMA)).count() == 0


def test_earliest_place_in_another_source():
    """Five one-string stretches: the first source looks past its own copies."""
    found = earliest_elsewhere(b"abcabcabcabcxyz", np.arange(0, 15, 3), np.ones(5, np.int64), np.array([4, 2, 7, 9, 1]), np.array([0, 0, 1, 0, 1]), 3)
    assert found.tolist() == [7, 7, 2, 7, np.iinfo(np.int64).max]


def test_many_texts_are_measured_in_little_memory():
    """Made-up letters in 200 texts: beyond the block itself, only one text's places are in memory."""
    letters = np.random.default_rng(1).integers(97, 123, (200, 10_000), np.uint8)
    rows = pa.table({"row": np.arange(200), "id": np.arange(200), "text": [x.tobytes().decode() for x in letters], "source": np.zeros(200, np.int64)})
    block = Block.of(rows, 4)
    earliest = np.zeros(int(block.count.sum()), np.int64)
    tracemalloc.start()
    held = held_of_texts(block, earliest, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held == [0, *[10_000] * 199] and peak < 2 * 200 * 10_000
