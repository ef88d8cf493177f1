"""Crowd-scene synthesis and annotation.

``plan_scenes`` samples which face images go into each synthetic crowd scene
and where; the plan is the ground truth of the scenes ``compose_scenes``
renders.  ``annotate_images`` draws boxes, landmark dots and captions on
copies of scene frames.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import pgm
from vultus.operators import imaging as IM
from vultus.operators import scenes as S
from vultus.operators.ranking import global_position
from vultus.session import ensure_checkpoint_dir, job_dir, ship_package
from vultus.sources.tables import Tables

GREEN = (0, 255, 0)
RED = (0, 0, 255)
DOT_RADIUS = 4


def _hash_int(*cols) -> F.Column:
    return F.xxhash64(*cols)


def plan(images: DataFrame, n_scenes: int = 50, canvas: int = 800, seed: int = 42, max_faces: int = 10) -> DataFrame:
    """Scene plan over an images table (path, label, width, height).

    Images get a dense index in a seeded hash order (no single-task
    window).  Each scene draws a count in 1..min(max_faces, N) and a start
    index; its images are the next ``count`` indices modulo N, hence
    distinct.  Offsets are seeded hashes in [0, max(1, canvas - size)].  The
    same seed gives the same plan on any cluster or partitioning.
    """
    spark = images.sparkSession
    seed_lit = F.lit(int(seed))
    indexed = global_position(
        images.withColumn("_h", _hash_int(seed_lit, F.col("path"))), [F.col("_h").asc(), F.col("path").asc()], "idx"
    ).withColumn("idx", F.col("idx") - 1)
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], "scene_no int, paste_order int, path string, label int, x int, y int")
    top = min(max_faces, n)
    scenes = spark.range(n_scenes).select(F.col("id").cast("int").alias("scene_no"))
    counts = scenes.select(
        "scene_no",
        (F.pmod(_hash_int(seed_lit, F.col("scene_no"), F.lit("count")), F.lit(top)) + 1).alias("count"),
        F.pmod(_hash_int(seed_lit, F.col("scene_no"), F.lit("start")), F.lit(n)).alias("start"),
    )
    slots = counts.select(
        "scene_no", "start", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("paste_order")
    ).withColumn("idx", F.pmod(F.col("start") + F.col("paste_order") - 1, F.lit(n)))
    chosen = slots.join(indexed.select("idx", "path", "label", "width", "height"), "idx")
    span_x = F.greatest(F.lit(1), F.lit(canvas) - F.col("width")) + 1
    span_y = F.greatest(F.lit(1), F.lit(canvas) - F.col("height")) + 1
    return chosen.select(
        "scene_no",
        F.col("paste_order").cast("int"),
        "path",
        "label",
        F.pmod(_hash_int(seed_lit, F.col("scene_no"), F.col("paste_order"), F.lit("x")), span_x).cast("int").alias("x"),
        F.pmod(_hash_int(seed_lit, F.col("scene_no"), F.col("paste_order"), F.lit("y")), span_y).cast("int").alias("y"),
    )


def decodable_images(files: DataFrame) -> DataFrame:
    """Path, label and size of every decodable image; kept, so that sorting them does not decode the images again."""
    ensure_checkpoint_dir(files.sparkSession)
    scanned = IM.scan_images(files).where(F.col("error").isNull())
    return scanned.select("path", "label", "width", "height").checkpoint()


def plan_scenes(spark: SparkSession, folder: str, n_scenes: int = 50, canvas: int = 800, seed: int = 42) -> DataFrame:
    """Sample a crowd-scene plan: 1 to 10 distinct face images per scene at seeded offsets."""
    return plan(decodable_images(Tables(spark, folder).face_files), n_scenes, canvas, seed)


def render(placements: DataFrame, files: DataFrame, canvas: int = 800) -> DataFrame:
    """Paste each scene's images on a white BGR canvas in paste order (later ones on top).

    Grouped by scene (at most ten images per group); pixels come from the
    file table by an equi-join on path.
    """
    ship_package(placements.sparkSession)
    rows = placements.join(files.select("path", "content"), "path")
    schema = "scene_no int, n_images int, height int, width int, channels int, pixel_sum bigint, data binary"

    def paint(pdf: pd.DataFrame) -> pd.DataFrame:
        img = np.full((canvas, canvas, 3), 255, dtype=np.uint8)
        for r in pdf.sort_values("paste_order").itertuples():
            px, _err = pgm.decode(r.content)
            if px is None:
                continue
            h = max(0, min(px.shape[0], canvas - r.y))
            w = max(0, min(px.shape[1], canvas - r.x))
            img[r.y : r.y + h, r.x : r.x + w, :] = px[:h, :w, None]
        return pd.DataFrame(
            {
                "scene_no": [int(pdf["scene_no"].iloc[0])],
                "n_images": [len(pdf)],
                "height": [canvas],
                "width": [canvas],
                "channels": [3],
                "pixel_sum": [int(img.astype(np.int64).sum())],
                "data": [img.tobytes()],
            }
        )

    return rows.groupBy("scene_no").applyInPandas(paint, schema)


def compose_scenes(spark: SparkSession, folder: str, n_scenes: int = 50, canvas: int = 800, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Render the planned scenes; writes them with pixels and returns their summaries."""
    files = Tables(spark, folder).face_files
    placements = plan(decodable_images(files), n_scenes, canvas, seed)
    target = out_dir or job_dir(spark, "compose_scenes", folder)
    render(placements, files, canvas).write.mode("overwrite").parquet(f"{target}/scenes")
    return spark.read.parquet(f"{target}/scenes").drop("data")


def _draw_box(img: np.ndarray, x1: int, y1: int, x2: int, y2: int, colour, thickness: int = 2) -> None:
    h, w = img.shape[:2]
    x1, x2 = max(0, x1), min(w, x2)
    y1, y2 = max(0, y1), min(h, y2)
    if x2 <= x1 or y2 <= y1:
        return
    t = thickness
    img[y1 : min(y2, y1 + t), x1:x2] = colour
    img[max(y1, y2 - t) : y2, x1:x2] = colour
    img[y1:y2, x1 : min(x2, x1 + t)] = colour
    img[y1:y2, max(x1, x2 - t) : x2] = colour


def _draw_dot(img: np.ndarray, cx: int, cy: int, colour, radius: int = DOT_RADIUS) -> None:
    h, w = img.shape[:2]
    yy, xx = np.ogrid[:h, :w]
    img[(yy - cy) ** 2 + (xx - cx) ** 2 <= radius * radius] = colour


def visible_dots(frames: DataFrame, dets: DataFrame) -> DataFrame:
    """``scene_id, dots``: the different landmark dots that touch each frame, so never more than it has room for."""
    points = dets.where(F.col("landmarks").isNotNull()).select("scene_id", F.explode("landmarks").alias("p"))
    points = points.select("scene_id", F.col("p.x").cast("int").alias("x"), F.col("p.y").cast("int").alias("y"))
    near = lambda at, size: F.col(at).between(-DOT_RADIUS, F.col(size) + DOT_RADIUS - 1)
    seen = points.join(S.scene_sizes(frames), "scene_id").where(near("x", "width") & near("y", "height"))
    return seen.groupBy("scene_id").agg(F.collect_set(F.struct("x", "y")).alias("dots"))


def annotate(frames: DataFrame, dets: DataFrame, identities: DataFrame, store: str | None = None) -> DataFrame:
    """Annotated copy of every well-formed scene with its boxes, dots and captions.

    Captions are the identity of ok boxes, else ``Face_i``; landmark dots come
    from every detection of the scene that has landmarks.  ``frames`` holds each
    scene once; what to draw is kept in ``store``, if given.
    """
    boxes = identities.groupBy("scene_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("face_no", "x1", "y1", "x2", "y2", F.coalesce("identity", "face_label").alias("caption"))
            )
        ).alias("boxes")
    )
    marks = boxes.join(visible_dots(frames, dets), "scene_id", "full")
    joined = S.with_marks(frames.where(S.well_formed()).select("scene_id", "image"), marks, store, "left")
    schema = "scene_id bigint, n_boxes int, captions array<string>, pixel_sum bigint, image struct<height:int,width:int,channels:int,data:binary>"

    from vultus.operators.arrow_map import flat_map_rows

    def fn(row):
        px = S.pixels_of(row["image"])
        img = np.array(px if px.ndim == 3 else np.repeat(px[..., None], 3, axis=2), dtype=np.uint8, copy=True)
        captions = []
        for b in row["boxes"] or []:
            if b["x1"] is not None:
                _draw_box(img, b["x1"], b["y1"], b["x2"], b["y2"], GREEN)
            captions.append(b["caption"])
        for d in row["dots"] or []:
            _draw_dot(img, d["x"], d["y"], RED)
        yield {
            "scene_id": row["scene_id"],
            "n_boxes": len(captions),
            "captions": captions,
            "pixel_sum": int(img.astype(np.int64).sum()),
            "image": {"height": img.shape[0], "width": img.shape[1], "channels": 3, "data": img.tobytes()},
        }

    return flat_map_rows(joined, fn, schema)


def annotate_images(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Annotated copies of the scene frames; writes them and returns their summaries."""
    t = Tables(spark, folder)
    ident = S.identify_scene_faces(t.scene_frames, t.detections, t.face_vectors)
    target = out_dir or job_dir(spark, "annotate_images", folder)
    frames = S.first_copies(t.scene_frames, f"{target}/replays")
    annotate(frames, t.detections, ident, f"{target}/marks").write.mode("overwrite").parquet(f"{target}/annotated")
    return spark.read.parquet(f"{target}/annotated").drop("image")
