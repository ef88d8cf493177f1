"""Who is in view of each camera, since when, and who has left, from arriving scene frames.

A batch names the faces of its scenes and stores one small row per scene: whom it
shows.  Sessions are runs of a camera's scenes that show a person, so they are
derived from these rows when read.  A late frame may split a session or join two;
since it only adds a row in its place, the next reading is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.operators import matching as M
from vultus.operators import scenes as S
from vultus.operators.ranking import grouped_position
from vultus.operators.tracks import scenes_in_order
from vultus.session import job_dir
from vultus.sources.tables import Tables, table_path
from vultus.streaming.batch_runs import BatchRuns
from vultus.streaming.scene_stream import _run, _source_state, frames_stream

SIGHTING_SCHEMA = "scene_id bigint, camera_id string, captured_at timestamp, subjects array<bigint>"


def sightings(frames: DataFrame, dets: DataFrame, face_vectors: DataFrame, gallery: DataFrame | M.ShippedGallery, min_similarity: float = S.MIN_SIMILARITY) -> DataFrame:
    """One row per scene with faces: its camera, its time and the subjects it shows, none if all are strangers."""
    scenes = S.distinct_scenes(frames.where(F.col("captured_at").isNotNull() & S.has_image()), "camera_id", "captured_at")
    faces = S.match_scene_faces(frames, dets, face_vectors, gallery=gallery).where("cropped and has_vector")
    subject = F.when(F.round("confidence", 9) >= min_similarity, F.col("label") + F.lit(1).cast("bigint"))
    shown = faces.groupBy("scene_id").agg(F.sort_array(F.collect_set(subject)).alias("subjects"))
    return scenes.join(shown, "scene_id")


def sessions(seen: DataFrame) -> DataFrame:
    """Longest unbroken runs of a camera's scenes that show a subject, and when the first scene without them was taken."""
    placed = scenes_in_order(seen)
    shown = placed.select("camera_id", "place", "scene_id", "captured_at", F.explode("subjects").alias("subject_no"))
    # Along a run both the scene's place and the number of the sighting grow by one, so their difference stays.
    numbered = grouped_position(shown, ["camera_id", "subject_no"], ["place"], "sighting")
    runs = numbered.groupBy("camera_id", "subject_no", (F.col("place") - F.col("sighting")).alias("run")).agg(
        F.min_by("scene_id", "place").alias("first_scene_id"),
        F.min("captured_at").alias("entered_at"),
        F.max("captured_at").alias("last_seen_at"),
        F.count("*").alias("n_scenes"),
        (F.max("place") + 1).alias("place"),
    )
    following = placed.select("camera_id", "place", F.col("captured_at").alias("left_at"))
    return runs.join(following, ["camera_id", "place"], "left").select(
        "camera_id", "subject_no", "first_scene_id", "entered_at", "last_seen_at", "left_at", "n_scenes"
    )


def stored_sightings(spark: SparkSession, target: str) -> BatchRuns:
    """The sightings of a stream that writes to ``target``."""
    return BatchRuns(spark, f"{target}/sightings", SIGHTING_SCHEMA, lambda rows: rows.dropDuplicates(["scene_id"]))


def presence_sessions(spark: SparkSession, folder: str, source: str | None = None, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow who is in view of each camera as frames arrive, and return all sessions so far.

    A stopped job resumes from its checkpoint under ``out_dir``.  ``left_at`` is
    null while the person is in view.
    """
    t = Tables(spark, folder)
    source = source or table_path(folder, "scene_frames")
    target = out_dir or job_dir(spark, "presence_sessions", source, folder, _source_state(spark, source))
    detections, face_vectors = t.detections, t.face_vectors
    M.enrolled_vectors(face_vectors).write.mode("overwrite").parquet(f"{target}/gallery")
    gallery = M.ship_gallery(spark.read.parquet(f"{target}/gallery"))
    seen = stored_sightings(spark, target)

    def add(batch: DataFrame, batch_id: int) -> None:
        frames = S.without_pixels(batch)
        boxes = detections.join(frames.select("scene_id"), "scene_id", "left_semi")
        seen.add(sightings(frames, boxes, face_vectors, gallery), batch_id)

    _run(frames_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add), f"{target}/consumed")
    return sessions(seen.read())
