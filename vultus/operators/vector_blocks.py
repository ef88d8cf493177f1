"""Vectors in stored blocks, so that all of two tables can meet without being shuffled to each other.

Comparing everyone with everyone by copying rows to groups moves data that grows
with the square of the tables.  Here each table is dealt once to blocks of bounded
size, one stored row each.  A task holds one block of the one side and reads the
other side's blocks one after another, so it needs room for two, and only results
are moved afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.session import ensure_checkpoint_dir, ship_package

BLOCK_BYTES = 8 << 20


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all()


def rows_per_block(length: int | None) -> int:
    """How many vectors of this length fit ``BLOCK_BYTES`` in single precision."""
    return max(1, BLOCK_BYTES // (4 * max(length or 1, 1)))


def in_blocks(rows: DataFrame, vec: str, block_rows: int | None = None, prepare: Callable[[pa.Table], pa.Table] | None = None) -> DataFrame:
    """``rows`` dealt evenly to stored blocks of about ``block_rows``, by default :func:`rows_per_block` of the longest vector.

    With ``block_rows`` the rows are counted without their vectors.  ``prepare`` may add columns to a whole block before it is stored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ship_package(rows.sparkSession)
    longest = [] if block_rows else [F.max(F.size(vec))]
    count, *length = rows.agg(F.count(F.lit(1)), *longest).first()
    block_rows = block_rows or rows_per_block(*length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            yield pa.RecordBatch.from_pydict({"block": pa.array([to_bytes(prepare(table) if prepare else table)], pa.binary())})

    return rows.repartition(max(1, -(-count // block_rows))).mapInArrow(pack, "block binary").checkpoint()


def blocks_by(rows: DataFrame, column: str, count: int) -> DataFrame:
    """``rows`` in stored blocks, one for each of the ``count`` values of ``column``."""
    ensure_checkpoint_dir(rows.sparkSession)
    ship_package(rows.sparkSession)
    pack = lambda table: pa.table({"block": pa.array([to_bytes(table)], pa.binary())})
    return rows.repartition(count, column).groupBy(column).applyInArrow(pack, "block binary").checkpoint()


def meet(left: DataFrame, right: DataFrame, work: Callable[[pa.Table, Iterable[pa.Table]], pa.Table], schema: str) -> DataFrame:
    """Rows of ``work(block of left, blocks of right)``, stored.

    Each block of ``left`` meets all of ``right`` in one task, or in several
    that share the blocks of ``right`` if there would be fewer tasks than cores.
    """
    spark = left.sparkSession
    tasks = -(-2 * spark.sparkContext.defaultParallelism // max(left.rdd.getNumPartitions(), 1))

    def run(pairs: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        for own, group in groupby(pairs, lambda pair: pair[0][0]):
            yield (to_bytes(work(from_bytes(own), (from_bytes(other[0]) for _, other in group))),)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield from from_bytes(data.as_buffer()).to_batches(max_chunksize=65536)

    met = left.rdd.cartesian(right.rdd.coalesce(tasks)).mapPartitions(run)
    return spark.createDataFrame(met, "found binary", verifySchema=False).checkpoint().mapInArrow(unpack, schema)
