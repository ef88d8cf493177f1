"""Intermediate tables in the cluster's shared checkpoint folder.

A step that is read more than once, or that ends a long lineage, is written as
Parquet and read back: the work runs once, survives lost executors, and later
plans see its true size (so Spark itself decides what is small enough to
broadcast).  The tables are deleted when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vultus.session import checkpoint_dir, output_root


class Scratch:
    """Tables written by one job under a folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        root = checkpoint_dir(spark) or output_root(spark)
        self.root = f"{root.rstrip('/')}/vultus-scratch/{job}-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back from its files."""
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        if not self._paths:
            files, root = self._files(self.root)
            files.deleteOnExit(root)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        """Delete a table that :meth:`save` returned and nothing reads any more."""
        path = self._paths.pop(id(df), None)
        if path is not None:
            files, target = self._files(path)
            files.delete(target, True)

    def _files(self, path: str) -> tuple:
        """The file system of a path, and the path as it takes it."""
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(context._jsc.hadoopConfiguration()), target
