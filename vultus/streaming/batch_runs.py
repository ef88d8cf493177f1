"""A table that a stream adds to batch by batch and that is merged when read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vultus.session import path_exists


class BatchRuns:
    """Partial results of batches, kept in runs of consecutive batches.

    A batch writes only its own rows.  Whenever ``fold`` runs of one length are
    complete they are merged into a longer one, so a row is rewritten a few
    times at most, however long the stream lives, and a reader finds few runs.
    ``merge`` must give the same whether rows are merged at once or in steps.
    A batch that is replayed replaces its own runs, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], fold: int = 16):
        self.spark, self.path, self.schema, self.merge, self.fold = spark, path, schema, merge, fold

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the merged ``rows`` of a batch; batches count from 0 without gaps."""
        self._write(rows, batch_id, 1)
        length = self.fold
        while (batch_id + 1) % length == 0:
            first, part = batch_id + 1 - length, length // self.fold
            self._write(self._rows([(at, part) for at in range(first, first + length, part)]), first, length)
            length *= self.fold

    def batch(self, batch_id: int) -> DataFrame:
        """The merged rows of one batch, read back from its files."""
        return self._rows([(batch_id, 1)])

    def read(self) -> DataFrame:
        """The merged rows of all complete batches."""
        runs = self.runs()
        return self.merge(self._rows(runs)) if runs else self.spark.createDataFrame([], self.schema)

    def runs(self) -> list[tuple[int, int]]:
        """First batch and length of the longest complete runs that cover all batches."""
        lengths = [1]
        while path_exists(self.spark, f"{self.path}/{lengths[0] * self.fold}"):
            lengths.insert(0, lengths[0] * self.fold)
        found, at = [], 0
        while True:
            length = next((n for n in lengths if at % n == 0 and path_exists(self.spark, f"{self._run(at, n)}/_SUCCESS")), None)
            if length is None:
                return found
            found.append((at, length))
            at += length

    def _run(self, first: int, length: int) -> str:
        return f"{self.path}/{length}/{first}"

    def _rows(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[self._run(*run) for run in runs])

    def _write(self, rows: DataFrame, first: int, length: int) -> None:
        self.merge(rows).write.mode("overwrite").parquet(self._run(first, length))
