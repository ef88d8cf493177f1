"""One-to-many row maps over Arrow batches.

``mapInArrow`` hands each Python worker a stream of record batches, so the
per-row work (image decoding, NumPy kernels, model calls) runs on the
executors, batch by batch, with no shuffle and no driver round trip.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vultus.session import ship_package

RowFn = Callable[[dict], Iterable[dict]]


PYTHON_PARTITIONS_CONF = "spark.vultus.pythonPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as ``spark.vultus.pythonPartitions`` says, if it is set.

    A small table in one file is one partition, and per-row Python work on it
    one task.  Set it to the number of cores for such tables and leave it unset
    for large ones, which have partitions enough and would only be shuffled.
    """
    wanted = df.sparkSession.conf.get(PYTHON_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df


def flat_map_rows(df: DataFrame, fn: RowFn, schema: StructType | str) -> DataFrame:
    """Apply ``fn(row) -> iterable of output rows`` to every row, on the executors."""
    return flat_map_batches(df, lambda rows: chain.from_iterable(map(fn, rows)), schema)


def flat_map_batches(df: DataFrame, fn: Callable[[list[dict]], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Apply ``fn(rows) -> iterable of output rows`` to the rows of every Arrow batch, on the executors."""
    ship_package(df.sparkSession)
    out_schema = _as_struct(df, schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(fn(batch.to_pylist()))
            if out:
                yield pa.RecordBatch.from_pydict({n: [o.get(n) for o in out] for n in names}, schema=arrow_schema)

    return spread(df).mapInArrow(run, out_schema)


def _as_struct(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)
