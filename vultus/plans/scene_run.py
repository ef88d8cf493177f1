"""Scene jobs: detection tables, crops and per-scene identification runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.operators import matching as M
from vultus.operators import scenes as S
from vultus.session import job_dir
from vultus.sources.tables import Tables

STAGES = ("detected", "cropped", "identified", "labelled")


def _by_run(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by their output folder so each run folder gets one file.

    A run is one scene, so a folder holds a bounded number of rows; without
    the clustering every task would write a small file into every folder.
    The partition count is explicit so that adaptive execution does not merge
    all folders into one writing task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def scene_scan(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scenes table, one row per scene; writes it with the pixels as binary."""
    target = out_dir or job_dir(spark, "scene_scan", folder)
    frames = S.first_copies(Tables(spark, folder).scene_frames, f"{target}/replays")
    S.scan_scenes(frames, keep_pixels=True).write.mode("overwrite").parquet(f"{target}/scenes")
    return spark.read.parquet(f"{target}/scenes").drop("image")


def convert_color(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed scene frame as one-channel grey (BGR weighted in fixed point); pixel sums."""
    return S.convert_color(Tables(spark, folder).scene_frames)


def best_detection(spark: SparkSession, folder: str, threshold: float = S.FACE_THRESHOLD) -> DataFrame:
    """Highest-scoring detection per scene at or above ``threshold`` (NaN never qualifies), ties to the lower id."""
    return S.best_detection(Tables(spark, folder).detections, threshold)


def number_faces(spark: SparkSession, folder: str, detector: str = S.DEFAULT_DETECTOR) -> DataFrame:
    """Face numbers Face_1..n of each scene's boxes from one detector, left to right, before any box is dropped."""
    return S.number_faces(Tables(spark, folder).detections, detector).select("det_id", "scene_id", "face_no", "face_label")


def box_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection's integer box clamped to its frame, with its status."""
    t = Tables(spark, folder)
    c = S.clamp_boxes(t.detections, S.scene_sizes(t.scene_frames), "left")
    return c.select(
        "det_id",
        "scene_id",
        F.col("cx1").alias("x1"),
        F.col("cy1").alias("y1"),
        F.col("cx2").alias("x2"),
        F.col("cy2").alias("y2"),
        F.col("box_status").alias("status"),
    )


def fallback_geometry(spark: SparkSession, folder: str, threshold: float = S.FACE_THRESHOLD) -> DataFrame:
    """Per scene, the best detection's integer box and landmarks, or an estimated box and five points."""
    t = Tables(spark, folder)
    return S.fallback_geometry(t.scene_frames, t.detections, threshold)


def landmark_table(spark: SparkSession, folder: str) -> DataFrame:
    """Five named integer landmark points and the integer box of every detection with landmarks."""
    return S.landmark_rows(Tables(spark, folder).detections)


def crop_regions(spark: SparkSession, folder: str, detector: str = S.DEFAULT_DETECTOR, out_dir: str | None = None) -> DataFrame:
    """Crop statistics of every non-empty box; writes the crops table with pixels."""
    t = Tables(spark, folder)
    target = out_dir or job_dir(spark, "crop_regions", folder)
    frames = S.first_copies(t.scene_frames, f"{target}/replays")
    crops = S.crop_regions(frames, t.detections, detector, keep_pixels=True, store=f"{target}/boxes")
    crops.write.mode("overwrite").parquet(f"{target}/crops")
    return spark.read.parquet(f"{target}/crops").drop("pixels")


def label_detections(spark: SparkSession, folder: str, min_similarity: float = S.MIN_SIMILARITY) -> DataFrame:
    """Identity of every numbered box (all scenes), null with status no_identity without a valid crop vector."""
    t = Tables(spark, folder)
    fv = t.face_vectors
    own = t.detections.where(F.col("detector") == S.DEFAULT_DETECTOR)
    boxes = S.number_faces(own, None)
    crops = S.crop_vector_per_detection(fv.join(own.select("det_id"), "det_id", "left_semi"))
    named = S.name_faces(crops, M.enrolled_vectors(fv), min_similarity)
    j = boxes.join(named, "det_id", "left")
    ok = F.col("identity").isNotNull()
    return j.select(
        "scene_id",
        "face_no",
        "det_id",
        "identity",
        "confidence",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_identity")).alias("status"),
    )


def scene_identities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.identify_scene_faces(t.scene_frames, t.detections, t.face_vectors)


def default_run_time(frames: DataFrame) -> dt.datetime:
    """Latest arrival time in the frames (UTC): a reproducible run time for batch reruns."""
    micros = frames.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros or 0)


def run_stamp(run_time: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of the run time in UTC (a naive time is taken as UTC)."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc)
    return run_time.strftime("%Y%m%d_%H%M%S")


def run_ids(frames: DataFrame, run_time: dt.datetime) -> DataFrame:
    """scene_id and run_id 'run_<stem>_<yyyyMMdd_HHmmss>' of every scene with an image.

    The stamp is formatted once in UTC, so it does not depend on the session's
    time zone.
    """
    scenes = S.distinct_scenes(frames.where(S.has_image()), "path")
    stamp = F.lit(run_stamp(run_time))
    return scenes.select("scene_id", F.concat(F.lit("run_"), C.file_stem("path"), F.lit("_"), stamp).alias("run_id"))


def identify_scenes(
    spark: SparkSession, folder: str, run_time: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Name every box of every scene; write identities by run, mappings and rosters.

    Outputs (under ``out_dir``): ``table`` with all identities, which is also
    returned, ``identities`` partitioned by run_id,
    ``mappings`` with one JSON file per scene in its run folder, and
    ``roster`` - the latest roster per camera, replacing the previous one.
    """
    t = Tables(spark, folder)
    frames = t.scene_frames
    found = S.identify_scene_faces(frames, t.detections, t.face_vectors)
    target = out_dir or job_dir(spark, "identify_scenes", folder)
    found.write.mode("overwrite").parquet(f"{target}/table")
    stored = spark.read.schema(found.schema).parquet(f"{target}/table")
    run_time = run_time or default_run_time(frames)
    ids = run_ids(frames, run_time)
    _by_run(stored.join(ids, "scene_id"), "run_id").write.mode("overwrite").partitionBy("run_id").parquet(f"{target}/identities")
    maps = S.scene_mappings(stored).join(ids, "scene_id")
    _by_run(maps.select("run_id", "mapping"), "run_id").write.mode("overwrite").partitionBy("run_id").text(f"{target}/mappings")
    S.latest_rosters(stored, frames).write.mode("overwrite").parquet(f"{target}/roster")
    return stored


def mapping_export(spark: SparkSession, folder: str, run_time: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """One JSON mapping per scene, written as one file per scene into its run folder."""
    t = Tables(spark, folder)
    frames = t.scene_frames
    found = S.scene_mappings(S.identify_scene_faces(frames, t.detections, t.face_vectors))
    target = out_dir or job_dir(spark, "mapping_export", folder)
    # stored once, so that neither the export nor the caller searches again
    found.write.mode("overwrite").parquet(f"{target}/table")
    maps = spark.read.schema(found.schema).parquet(f"{target}/table")
    ids = run_ids(frames, run_time or default_run_time(frames))
    _by_run(maps.join(ids, "scene_id").select("run_id", "mapping"), "run_id").write.mode("overwrite").partitionBy("run_id").text(
        f"{target}/mappings"
    )
    return maps


def latest_roster(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Latest roster per camera; the written roster table replaces the previous one."""
    t = Tables(spark, folder)
    roster = S.latest_rosters(S.identify_scene_faces(t.scene_frames, t.detections, t.face_vectors), t.scene_frames)
    target = out_dir or job_dir(spark, "latest_roster", folder)
    roster.write.mode("overwrite").parquet(f"{target}/roster")
    return spark.read.parquet(f"{target}/roster")


def run_outputs(spark: SparkSession, folder: str, run_time: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Per scene and stage, the number of items a run files under its run_id.

    Writes one table per stage, partitioned by run_id.
    """
    t = Tables(spark, folder)
    frames = t.scene_frames
    ids = run_ids(frames, run_time or default_run_time(frames))
    boxes = S.clamp_boxes(S.number_faces(t.detections), S.scene_sizes(frames), "inner")
    counts = boxes.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n_boxes"), F.sum((F.col("box_status") == "ok").cast("int")).alias("n_ok")
    )
    per_scene = ids.join(counts, "scene_id", "left").fillna(0, ["n_boxes", "n_ok"])
    stage_counts = F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.col("n_boxes" if s in ("detected", "labelled") else "n_ok").cast("bigint").alias("n_items"))
            for s in STAGES
        ]
    )
    out = per_scene.select("run_id", "scene_id", F.explode(stage_counts).alias("s")).select(
        "run_id", "scene_id", "s.stage", "s.n_items"
    )
    target = out_dir or job_dir(spark, "run_outputs", folder)
    _by_run(out, "stage", "run_id").write.mode("overwrite").partitionBy("stage", "run_id").parquet(f"{target}/stages")
    # The counts are cheap to derive again; listing one folder per run to read
    # them back would cost more than recomputing them.
    return out
