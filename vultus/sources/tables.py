"""Named input tables of a data folder.

A data folder holds one Parquet dataset per table: ``subjects``,
``face_files``, ``face_vectors``, ``scene_frames``, ``detections`` and
``probe_predictions``.  Jobs read them through :func:`read_table` so that
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "subjects",
    "face_files",
    "face_vectors",
    "scene_frames",
    "detections",
    "probe_predictions",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).face_vectors``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
