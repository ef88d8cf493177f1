"""Work done once, exact decisions at the edges, and stream state that survives odd batches."""

from __future__ import annotations

import hashlib
import shutil

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vultus.operators import scenes
from vultus.operators.arrow_map import flat_map_rows
from vultus.plans import scene_synthesis
from vultus.streaming import scene_stream
from vultus.streaming.batch_runs import BatchRuns


def test_row_maps_run_the_work_above_them_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    upstream = spark.range(100).mapInArrow(count, "id long").groupBy("id").count()
    assert flat_map_rows(upstream, lambda r: [{"id": r["id"]}], "id long").count() == 100
    assert seen.value == 100


def test_boxes_far_outside_the_int_range_are_empty(spark):
    sizes = spark.createDataFrame([(1, 80, 80)], "scene_id long, width int, height int")
    boxes = [(1, 1e10, 0.0, 2e10, 9.0), (1, -2e10, 0.0, -1e10, 9.0), (1, -1e10, -1e10, 1e10, 1e10), (1, 2.9, 3.9, 5.9, 6.9)]
    found = scenes.clamp_boxes(spark.createDataFrame(boxes, "scene_id long, x1 double, y1 double, x2 double, y2 double"), sizes)
    assert [r["box_status"] for r in found.orderBy(F.abs("x1").desc(), "x1").collect()].count("empty_crop") == 2
    assert {tuple(r) for r in found.where("box_status = 'ok'").select("cx1", "cy1", "cx2", "cy2").collect()} == {(0, 0, 80, 80), (2, 3, 5, 6)}


def test_streams_accept_a_first_batch_without_boxes_and_a_replaced_table(spark, data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("detections", "face_vectors"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    frames = spark.read.parquet(f"{data_root}/sf0.01/scene_frames.parquet")
    boxes = spark.read.parquet(f"{folder}/detections.parquet").select("scene_id").distinct()

    def put(rows) -> None:
        (folder / "scene_frames.parquet").unlink(missing_ok=True)
        rows.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "new"))
        shutil.copy(next((tmp_path / "new").glob("part-*.parquet")), folder / "scene_frames.parquet")

    put(frames.join(boxes, "scene_id", "left_anti").select(*frames.columns))
    assert scene_stream.stream_identify(spark, str(folder)).count() == 0
    before = scene_stream.scene_ingest_stream(spark, str(folder)).count()
    put(frames)
    assert scene_stream.scene_ingest_stream(spark, str(folder)).count() == frames.select("scene_id").distinct().count() > before
    assert scene_stream.stream_identify(spark, str(folder)).count() > 0


def test_a_batch_writes_only_its_own_rows_and_runs_are_folded(spark, tmp_path):
    runs = BatchRuns(spark, str(tmp_path), "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold=3)
    assert runs.read().count() == 0
    for batch in range(11):
        rows = spark.range(1000 if batch == 0 else 2).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
        runs.add(rows, batch)
        if batch == 4:
            runs.add(rows, batch)  # replayed after a failure
    assert spark.read.parquet(f"{tmp_path}/1/10").count() == 2
    assert runs.runs() == [(0, 9), (9, 1), (10, 1)]
    assert {r["n"]: r["count"] for r in runs.read().groupBy("n").count().collect()} == {11: 2, 1: 998}


def test_scenes_lose_replayed_copies_without_a_shuffle_of_pixels(spark, data_root, tmp_path):
    frames = spark.read.parquet(f"{data_root}/odd/scene_frames.parquet")
    once = scenes.first_copies(frames, str(tmp_path / "replays"))
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    assert once.count() == frames.select("scene_id").distinct().count() < frames.count()


def test_crops_are_cut_where_the_frames_are(spark, data_root, tmp_path):
    frames, dets = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("scene_frames", "detections"))
    once = scenes.first_copies(frames, str(tmp_path / "replays"))
    crops = scenes.crop_regions(once, dets, store=str(tmp_path / "boxes"))
    assert "Exchange hashpartitioning" not in crops._jdf.queryExecution().executedPlan().toString()
    shuffled = scenes.crop_regions(scenes.distinct_scenes(frames, "image"), dets)
    assert sorted(crops.collect()) == sorted(shuffled.collect()) != []


def test_only_different_dots_that_touch_the_frame_are_drawn(spark):
    """A made-up blank frame of 20 by 10 with repeated, outer and far landmarks."""
    frames = spark.createDataFrame([(1, (10, 20))], "scene_id long, image struct<height int, width int>")
    points = [(3.7, 4.0), (3.2, 4.9), (-4.0, 0.0), (-5.0, 0.0), (23.0, 13.0), (24.0, 5.0), (5.0, 900.0)]
    dets = spark.createDataFrame([(1, points), (1, points), (1, None), (2, points)], "scene_id long, landmarks array<struct<x double, y double>>")
    (row,) = scene_synthesis.visible_dots(frames, dets).collect()
    assert sorted(map(tuple, row.dots)) == [(-4, 0), (3, 4), (23, 13)]
