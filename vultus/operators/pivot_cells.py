"""Exact searches among vectors by angle, with cells around pivots.

Pivots are far-apart vectors of a sample.  Every vector belongs to its nearest
pivot, and each pivot's vectors are parted by their angle to it, in rings.  Angles
obey the triangle inequality: a vector whose angle to the pivot differs from a
ring's by more than a radius has no vector within that radius in the ring.  So it
is only sent to the cells it can reach, not to all.

How much this saves depends on the data: tight groups far apart never meet, while
vectors without any structure still meet in all cells.  Cells of bounded size and
visitors in groups of bounded size keep every task small either way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.session import ship_package

CELL_ROWS = 8192
SAMPLE_ROWS = 8192
MOST_PIVOTS = 512
RINGS = 64
SLACK = 1e-6


def vector_matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1) if rows else np.zeros((0, 0))


def unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    return m / np.where(norms > 0, norms, 1.0)[:, None]


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of a sample, each the farthest from those before it."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < count:
        at = int(np.argmin(nearest))
        if nearest[at] > 1 - 1e-9:
            break
        chosen.append(at)
        nearest = np.maximum(nearest, sample @ sample[at])
    return sample[chosen]


@dataclass
class PivotCells:
    """Cells as (pivot, least and greatest angle to it); a ring with too many rows has several equal cells, dealt by id."""

    pivots: np.ndarray
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray  # by pivot and bin of the angle: the first cell, and how many there are
    parts: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, vec: str, cell_rows: int = CELL_ROWS) -> PivotCells | None:
        """Cells for ``rows(id, vec)``, a stored table of equally long vectors; None if it is empty."""
        ship_package(rows.sparkSession)
        sample = rows.select(F.col(vec).alias("v")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        if not sample.num_rows:
            return None
        total = rows.count()
        pivots = far_apart(unit_rows(vector_matrix(sample["v"], sample.num_rows)), int(min(MOST_PIVOTS, max(1, 8 * total // cell_rows))))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(pivots) * RINGS, np.int64)
            for batch in batches:
                nearest, angle = _nearest(pivots, unit_rows(vector_matrix(batch.column(0), batch.num_rows)))
                seen += np.bincount(nearest * RINGS + _bin(angle), minlength=len(seen))
            held = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"place": held, "rows": seen[held]})

        sizes = np.zeros(len(pivots) * RINGS, np.int64)
        for place, held in rows.select(vec).mapInArrow(count, "place long, rows long").groupBy("place").sum("rows").collect():
            sizes[place] = held
        first, parts = np.zeros((2, len(sizes)), np.int64)
        cells: list[tuple[int, float, float]] = []
        for p in range(len(pivots)):
            bins = np.arange(p * RINGS, (p + 1) * RINGS)
            start = 0
            while start < RINGS:  # neighbouring bins share a cell while they fit
                stop = start + 1
                while stop < RINGS and sizes[bins[start : stop + 1]].sum() <= cell_rows:
                    stop += 1
                held = int(sizes[bins[start:stop]].sum())
                first[bins[start:stop]], parts[bins[start:stop]] = len(cells), max(1, -(-held // cell_rows))
                filled = np.flatnonzero(sizes[bins[start:stop]]) + start
                low, high = (filled[0], filled[-1] + 1) if held else (RINGS**2, 0)  # nothing reaches an empty cell
                cells += [(p, low * np.pi / RINGS, high * np.pi / RINGS)] * max(1, -(-held // cell_rows))
                start = stop
        pivot, low, high = zip(*cells, strict=True)
        return cls(pivots, np.array(pivot), np.array(low), np.array(high), first, parts)

    def home(self, unit: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The cell of every vector."""
        nearest, angle = _nearest(self.pivots, unit)
        place = nearest * RINGS + _bin(angle)
        return self.first[place] + ids % self.parts[place]

    def nearest_cell(self, unit: np.ndarray) -> np.ndarray:
        """The filled cell of least gap, and among those the one with the nearest pivot."""
        angle = np.arccos(np.clip(unit @ self.pivots.T, -1, 1))[:, self.pivot]
        return (10 * self.gaps(unit) + angle).argmin(axis=1)

    def gaps(self, unit: np.ndarray) -> np.ndarray:
        """For every vector and cell an angle that no vector of the cell is nearer than."""
        angle = np.arccos(np.clip(unit @ self.pivots.T, -1, 1))[:, self.pivot]
        return np.maximum(np.maximum(angle - self.high, self.low - angle) - SLACK, 0)


def _nearest(pivots: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(unit):
        return np.zeros(0, np.int64), np.zeros(0)
    likeness = unit @ pivots.T
    nearest = likeness.argmax(axis=1)
    return nearest, np.arccos(np.clip(likeness[np.arange(len(unit)), nearest], -1, 1))


def _bin(angle: np.ndarray) -> np.ndarray:
    return np.minimum((angle * RINGS / np.pi).astype(np.int64), RINGS - 1)


def routed(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``rows`` copied to every cell that ``cells`` (a row of flags for each row) marks, as column ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, cell = np.nonzero(cells(batch))
                for at in range(0, len(row), 4096):
                    part = batch.take(pa.array(row[at : at + 4096]))
                    yield pa.RecordBatch.from_arrays([pa.array(cell[at : at + 4096].astype(np.int32)), *part.columns], names=["cell", *part.schema.names])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"cell int, {kinds}")


def own_columns(df: DataFrame) -> DataFrame:
    """``df`` with columns that Spark can tell from those of other tables made from the same one, as a cogroup needs."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def visit_groups(members: DataFrame, visitors: DataFrame, group_rows: int = CELL_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides with column ``part``: a cell's visitors in groups of bounded size, and its members copied to each group.

    A cell without visitors keeps one copy of its members.
    """
    groups = visitors.groupBy("cell").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts"))  # one row a cell
    dealt = visitors.join(F.broadcast(groups), "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    copied = members.join(F.broadcast(groups), "cell", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    return own_columns(copied.drop("parts")), own_columns(dealt)
