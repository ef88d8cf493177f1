"""Reports on what the cameras sent and whom they saw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.operators import scenes as S
from vultus.plans.scene_run import default_run_time, run_ids
from vultus.sources.tables import Tables


def camera_activity(spark: SparkSession, folder: str, threshold: float = S.FACE_THRESHOLD) -> DataFrame:
    """Per camera and hour of arrival: scenes, scenes with faces, replayed frames and median lag.

    Shows cameras that went silent, see nobody, send frames twice or deliver
    late.  Hours without a scene have no row; scenes without a capture time
    don't count for the lag.
    """
    t = Tables(spark, folder)
    lag = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    scenes = t.scene_frames.groupBy("scene_id").agg(
        F.min("camera_id").alias("camera_id"), F.min("ingested_at").alias("ingested_at"), F.min(lag).alias("lag"), F.count("*").alias("n")
    )
    faces = S.qualifying(t.detections, threshold).select("scene_id", F.lit(1).alias("face")).distinct()
    return (
        scenes.join(faces, "scene_id", "left")
        .groupBy("camera_id", C.utc_hour("ingested_at").alias("hour"))
        .agg(
            F.count("*").alias("n_scenes"),
            F.count("face").alias("n_with_faces"),
            F.sum(F.col("n") - 1).alias("n_replayed"),
            (F.median("lag") / 1e6).alias("median_lag_seconds"),
        )
    )


def attendance_log(spark: SparkSession, folder: str, min_similarity: float = S.MIN_SIMILARITY) -> DataFrame:
    """Per subject and UTC day of capture: when first and last seen, in how many scenes, on how many cameras."""
    t = Tables(spark, folder)
    frames = t.scene_frames.where(F.col("captured_at").isNotNull() & S.has_image())
    faces = S.match_scene_faces(frames, t.detections, t.face_vectors)
    seen = faces.where(F.round("confidence", 9) >= min_similarity).select("scene_id", "label").distinct()
    return (
        seen.join(S.distinct_scenes(frames, "camera_id", "captured_at"), "scene_id")
        .groupBy((F.col("label") + F.lit(1).cast("bigint")).alias("subject_no"), C.utc_day("captured_at").alias("day"))
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count("*").alias("n_scenes"),
            F.countDistinct("camera_id").alias("n_cameras"),
        )
    )


def scene_run_summary(
    spark: SparkSession, folder: str, run_time: dt.datetime | None = None, min_similarity: float = S.MIN_SIMILARITY
) -> DataFrame:
    """Per identification run: faces detected, cropped, identified and Unknown, and their mean confidence.

    Runs without faces have a row too.  Without a gallery every confidence is 0.
    """
    t = Tables(spark, folder)
    ids = run_ids(t.scene_frames, run_time or default_run_time(t.scene_frames))
    faces = S.match_scene_faces(t.scene_frames, t.detections, t.face_vectors)
    faces = faces.withColumn("confidence", F.when(F.col("has_vector"), F.coalesce("confidence", F.lit(0.0))))
    return (
        ids.join(faces, "scene_id", "left")
        .groupBy("run_id")
        .agg(
            F.count("det_id").alias("n_detected"),
            F.count_if("cropped").alias("n_cropped"),
            F.count_if(F.col("confidence") >= min_similarity).alias("n_identified"),
            F.count_if(F.col("confidence") < min_similarity).alias("n_unknown"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
