"""Searches in stored blocks: the same rows as comparing everyone, moved only once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vultus.operators import matching as M
from vultus.operators import vector_blocks as B


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up vectors without structure, some of them copies, and a zero vector."""
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 16))
    vectors[200:240], vectors[299] = vectors[:40] * 2, 0
    return spark.createDataFrame([(i, i % 5, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<float>")


@pytest.mark.parametrize("k", [1, 4, 400])
@pytest.mark.parametrize("ignored", [None, "label"])
def test_blocks_rank_like_a_whole_gallery(rows, k, ignored):
    found, expected = (M.top_k_neighbours(rows, rows, k, strategy=s, block_rows=23, ignored_label=ignored).collect() for s in ("blocks", "broadcast"))
    key = lambda r: (r["probe_id"], r["rank"], r["gallery_id"], r["gallery_label"], round(r["similarity"], 9) + 0.0)
    assert sorted(map(key, found)) == sorted(map(key, expected))


def test_large_galleries_are_stored_once(rows, monkeypatch):
    """A gallery above the broadcast limit is dealt to blocks, and no row is copied for the rows it meets."""
    stored, keep = [], B.in_blocks

    def store(*args):
        blocks = keep(*args)
        stored.append(sum(B.from_bytes(r["block"]).num_rows for r in blocks.collect()))
        return blocks

    monkeypatch.setattr(M, "in_blocks", store)
    assert M.top_k_neighbours(rows, rows, 1, broadcast_bytes=1000, block_rows=10).count() == 300
    assert M.similar_links(rows.withColumnRenamed("vec_id", "id"), 0.01, cell_rows=10).count() == 40
    assert stored == [300, 300, 300]


def test_no_vectors_reach_the_driver(rows, monkeypatch):
    """A gallery above the broadcast limit may hold long vectors, of which even a sample is too much for the driver."""

    def refuse(self):
        raise AssertionError("vectors were collected")

    monkeypatch.setattr(type(rows), "toArrow", refuse)
    assert M.top_k_neighbours(rows, rows, 1, broadcast_bytes=1000, block_rows=100).count() == 300


def test_vectors_of_probes_are_derived_once(spark, rows):
    """Probes are counted without their vectors, which may be costly to read and move."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<float>")
    def derived(vector):
        seen.add(1)
        return vector

    probes = rows.select("vec_id", derived("embedding").alias("embedding"))
    assert M.top_k_neighbours(probes, rows, 1, broadcast_bytes=1000).count() == 300
    assert seen.value == 300
