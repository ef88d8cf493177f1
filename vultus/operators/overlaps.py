"""Boxes of a scene that cover the same place, and which of them to keep."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vultus.session import ensure_checkpoint_dir


def overlap(a: Column, b: Column) -> Column:
    """Area two boxes (structs with x1, y1, x2, y2) share, divided by the area they cover together, rounded to 9 places."""
    side = lambda lo, hi: F.greatest(F.least(a[hi], b[hi]) - F.greatest(a[lo], b[lo]), F.lit(0.0))
    shared = side("x1", "x2") * side("y1", "y2")
    area = lambda box: (box["x2"] - box["x1"]) * (box["y2"] - box["y1"])
    return F.round(shared / (area(a) + area(b) - shared), 9)


def overlapping_pairs(boxes: DataFrame, min_overlap: float) -> DataFrame:
    """``a, b`` (a before b by ``place``) of the boxes of one scene that overlap enough.

    ``boxes`` has ``scene_id, place, x1, y1, x2, y2``.  They meet on grids whose
    cells double in size: a box lies on the grid of its own size and on the next
    coarser ones, as far as a box that overlaps it enough can be larger, and there
    in at most four cells.  A pair is told in the cell that holds the first corner
    of what it shares, on the grid of its larger box.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    width, height = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    sized = lambda x: (x > 0) & (x < float("inf")) & ~F.isnan(x)
    box = F.struct("x1", "y1", "x2", "y2").alias("box")
    level = F.floor(F.log2(F.greatest(width, height))).cast("int").alias("level")
    solid = boxes.where(sized(width) & sized(height)).select("scene_id", "place", box, level)
    wider = ceil(log2(1 / (min_overlap - 1e-9)))
    dealt = solid.withColumn("grid", F.explode(F.sequence("level", F.col("level") + wider)))
    cell = lambda x: F.floor(x / F.pow(F.lit(2.0), F.col("grid") + 1))
    for axis in "xy":
        dealt = dealt.withColumn(axis, F.explode(F.sequence(cell(F.col(f"box.{axis}1")), cell(F.col(f"box.{axis}2")))))
    side = lambda name: dealt.select("scene_id", "grid", "x", "y", F.struct("place", "box", "level").alias(name))
    met = side("a").join(side("b"), ["scene_id", "grid", "x", "y"]).where("a.place < b.place")
    corner = lambda axis: cell(F.greatest(F.col(f"a.box.{axis}1"), F.col(f"b.box.{axis}1"))) == F.col(axis)
    told = (F.col("grid") == F.greatest("a.level", "b.level")) & corner("x") & corner("y")
    return met.where(told & (overlap(F.col("a.box"), F.col("b.box")) >= min_overlap)).select(F.col("a.place").alias("a"), F.col("b.place").alias("b"))


def suppressed(pairs: DataFrame) -> DataFrame:
    """``b, a``: every element that goes if all are taken in order and one goes when a kept one before it is its neighbour.

    ``pairs(a, b)`` names neighbours, a before b; the ``a`` returned is the first kept
    neighbour.  Each pass settles all elements whose earlier neighbours are settled,
    so there are as many passes as the longest chain of neighbours needs.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    every = pairs.checkpoint()
    left, gone = every, every.select("b").limit(0)
    while not left.isEmpty():
        # What has no neighbour before it stays, and its neighbours go.
        stays = left.select("a").distinct().join(left.select(F.col("b").alias("a")).distinct(), "a", "left_anti")
        new = left.join(stays, "a").select("b").distinct().checkpoint()
        gone = gone.unionByName(new)
        left = left.join(new, "b", "left_anti").join(new.select(F.col("b").alias("a")), "a", "left_anti").select("a", "b").checkpoint()
    gone = gone.checkpoint()
    return every.join(gone, "b").join(gone.select(F.col("b").alias("a")), "a", "left_anti").groupBy("b").agg(F.min("a").alias("a"))


def merge_detections(dets: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """One detection for each face that several detections report: the best by score, with the number merged into it.

    A scene's detections are taken by score, then id; one that overlaps a kept one
    enough is merged into the first such, and otherwise kept.  NaN scores come last.
    """
    ranked = dets.withColumn("place", F.struct(F.isnan("score").alias("unsure"), F.when(F.isnan("score"), 0.0).otherwise(-F.col("score")).alias("rank"), "det_id"))
    merged = suppressed(overlapping_pairs(ranked, min_overlap)).select(F.col("b.det_id").alias("det_id"), F.col("a.det_id").alias("into"))
    placed = dets.select("det_id", "detector").join(merged, "det_id", "left").withColumn("into", F.coalesce("into", "det_id"))
    counts = placed.groupBy(F.col("into").alias("det_id")).agg(F.count("*").alias("n_boxes"), F.countDistinct("detector").alias("n_detectors"))
    return dets.select("det_id", "scene_id", "x1", "y1", "x2", "y2", "score").join(counts, "det_id")
