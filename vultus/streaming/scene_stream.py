"""Structured Streaming jobs over arriving scene frames.

Both jobs read the frames with ``readStream`` and process each micro-batch in
``foreachBatch``; the stream checkpoint records which input was consumed, so a
stopped job resumes where it left off.  Every write of a batch replaces that
batch's own output, so a batch replayed after a failure never double counts.

* :func:`scene_ingest_stream` keeps one row per scene_id.  A batch stores the
  aggregate of its own scenes and readers merge the batches
  (:class:`vultus.streaming.batch_runs.BatchRuns`), so the cost of a batch
  follows the batch and not the history.
* :func:`stream_identify` names the faces of each batch's scenes against a
  gallery fixed at start, writes them by batch, and stores each batch's latest
  roster per camera in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.operators import matching as M
from vultus.operators import scenes as S
from vultus.session import job_dir
from vultus.sources.tables import Tables, table_path
from vultus.streaming.batch_runs import BatchRuns

SCENE_SCHEMA = "scene_id bigint, camera_id string, captured_at timestamp, ingested_at timestamp, n_copies bigint"
ROSTER_SCHEMA = "camera_id string, scene_id bigint, captured_at timestamp, names array<struct<position: int, name: string>>"
IDENTITY_SCHEMA = (
    "scene_id bigint, face_no int, face_label string, det_id bigint, x1 int, y1 int, x2 int, y2 int, "
    "identity string, confidence double, status string"
)


def frames_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the scene-frame Parquet files at ``source``.

    ``source`` is a folder that new frame files arrive in, or a single
    Parquet file; a file is streamed as its folder restricted to that name,
    since a file stream always watches a folder.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _watched(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _watched(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """(folder to watch, file-name filter or None) for a stream over ``source``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# --- exactly-once scene ingest ---------------------------------------------------------


def merge_scenes(rows: DataFrame) -> DataFrame:
    """One row per scene of rows that each stand for ``n_copies`` arrivals."""
    return rows.groupBy("scene_id").agg(
        F.first("camera_id", ignorenulls=True).alias("camera_id"),
        F.first("captured_at", ignorenulls=True).alias("captured_at"),
        F.min("ingested_at").alias("ingested_at"),
        F.sum("n_copies").alias("n_copies"),
    )


def stored_scenes(spark: SparkSession, target: str) -> BatchRuns:
    """The scenes table of a stream that writes to ``target``."""
    return BatchRuns(spark, f"{target}/scenes", SCENE_SCHEMA, merge_scenes)


def _source_state(spark: SparkSession, source: str) -> str:
    """Length and time of a source that is one file, so that a replaced file starts a stream of its own."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    state = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return f"{state.getLen()}-{state.getModificationTime()}" if state.isFile() else ""


def read_scenes(spark: SparkSession, target: str) -> DataFrame:
    """The merged scenes table with each frame's arrival lag in whole seconds."""
    lag = F.when(
        F.col("captured_at").isNotNull(),
        F.expr("(unix_micros(ingested_at) - unix_micros(captured_at)) div 1000000"),
    )
    return stored_scenes(spark, target).read().withColumn("lag_seconds", lag.cast("bigint"))


def scene_ingest_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the scene frames as a stream into a scenes table, exactly once per arrival."""
    source = source or table_path(folder, "scene_frames")
    target = out_dir or job_dir(spark, "scene_ingest_stream", source, _source_state(spark, source))
    frames = frames_stream(spark, source, max_files_per_trigger).select(
        "scene_id", "camera_id", "captured_at", "ingested_at"
    )
    arrivals = frames.withColumn("n_copies", F.lit(1).cast("bigint"))
    scenes = stored_scenes(spark, target)
    _run(arrivals.writeStream.foreachBatch(scenes.add), f"{target}/consumed")
    return read_scenes(spark, target)


# --- streaming identification -------------------------------------------------------------


def identify_batch(
    batch: DataFrame,
    batch_id: int,
    detections: DataFrame,
    face_vectors: DataFrame,
    gallery: DataFrame | M.ShippedGallery,
    target: str,
) -> None:
    """Identify one batch's scenes, replace the batch's output, then store its latest rosters.

    Only the boxes of the batch's scenes are numbered and matched.
    """
    spark = batch.sparkSession
    frames = S.without_pixels(batch).persist()
    try:
        boxes = detections.join(frames.select("scene_id"), "scene_id", "left_semi")
        identities = stored_identities(spark, target)
        identities.add(S.identify_scene_faces(frames, boxes, face_vectors, gallery), batch_id)
        rosters = (
            S.latest_rosters(identities.batch(batch_id), frames)
            .join(S.distinct_scenes(frames, "captured_at"), "scene_id")
            .groupBy("camera_id", "scene_id", "captured_at")
            .agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("names"))
        )
        stored_rosters(spark, target).add(rosters, batch_id)
    finally:
        frames.unpersist()


def stored_identities(spark: SparkSession, target: str) -> BatchRuns:
    """The identified faces of a stream that writes to ``target``."""
    return BatchRuns(spark, f"{target}/identities", IDENTITY_SCHEMA, lambda rows: rows.dropDuplicates(["scene_id", "face_no"]))


def latest_per_camera(rosters: DataFrame) -> DataFrame:
    """Each camera's roster of the scene captured last."""
    latest = F.max_by(F.struct("scene_id", "captured_at", "names"), F.struct("captured_at", "scene_id"))
    return rosters.groupBy("camera_id").agg(latest.alias("s")).select("camera_id", "s.*")


def stored_rosters(spark: SparkSession, target: str) -> BatchRuns:
    """The rosters of a stream that writes to ``target``."""
    return BatchRuns(spark, f"{target}/rosters", ROSTER_SCHEMA, latest_per_camera)


def read_identities(spark: SparkSession, target: str) -> DataFrame:
    """All identified faces; a scene processed in several batches appears once."""
    return stored_identities(spark, target).read()


def read_rosters(spark: SparkSession, target: str) -> DataFrame:
    """The latest roster per camera, one row per name in face order."""
    r = stored_rosters(spark, target).read()
    return r.select("camera_id", "scene_id", F.explode("names").alias("n")).select(
        "camera_id", "scene_id", F.col("n.position").alias("position"), F.col("n.name").alias("name")
    )


def stream_identify(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Identify faces in scene frames as they arrive; equals the batch identification at the end."""
    t = Tables(spark, folder)
    source = source or table_path(folder, "scene_frames")
    target = out_dir or job_dir(spark, "stream_identify", source, folder, _source_state(spark, source))
    detections = t.detections
    face_vectors = t.face_vectors
    # the gallery is fixed when the stream starts: written and sent to the
    # executors once, so that no micro-batch reads the embedding store again
    M.enrolled_vectors(face_vectors).write.mode("overwrite").parquet(f"{target}/gallery")
    gallery = M.ship_gallery(spark.read.parquet(f"{target}/gallery"))
    frames = frames_stream(spark, source, max_files_per_trigger)
    _run(
        frames.writeStream.foreachBatch(
            lambda df, bid: identify_batch(df, bid, detections, face_vectors, gallery, target)
        ),
        f"{target}/consumed",
    )
    return read_identities(spark, target)
