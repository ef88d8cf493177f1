"""Folds over the rows of a key in order, with one row in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vultus.session import ship_package


class Fold(Protocol):
    def add(self, row: dict[str, Any]) -> None: ...

    def result(self) -> tuple: ...


def fold_in_order(rows: DataFrame, key: str, order: list[str], fold: Callable[[], Fold], schema: str) -> DataFrame:
    """One row per key: the key and the values of ``fold()`` after all rows of the key, in order.

    ``schema`` names the values.  Spark sorts the rows, on disk where needed, and
    they pass one by one, so a key of any size takes no more memory than another.
    A null key is a key like any other.
    """
    ship_package(rows.sparkSession)
    out = StructType([rows.schema[key], *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row[key] != now:
                    if state is not None:
                        done.append((now, *state.result()))
                    now, state = row[key], fold()
                state.add(row)
            if done:
                yield _batch(done, arrow)
        if state is not None:
            yield _batch([(now, *state.result())], arrow)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, out)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
