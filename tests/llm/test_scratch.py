"""Intermediate tables last as long as the application."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
import os, sys
from pyspark.sql import SparkSession
from vultus.llm.scratch import Scratch
settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
scratch = Scratch(spark, "test")
first, second = scratch.save(spark.range(3)), scratch.save(spark.range(4))
scratch.drop(first)
print("rows", second.count(), "tables", len(os.listdir(scratch.root)))
"""


def test_tables_are_deleted_when_the_application_ends(tmp_path):
    kept = tmp_path / "kept.txt"
    kept.write_text("not made by the job")
    done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], capture_output=True, text=True, timeout=120, env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    assert "rows 4 tables 1" in done.stdout, done.stderr[-2000:]
    assert os.listdir(tmp_path / "vultus-scratch") == [] and kept.exists()
