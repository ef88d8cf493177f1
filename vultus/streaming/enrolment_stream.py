"""Enrolment of face images as they arrive: each new photo of a subject is embedded once.

A batch sets files aside that do not decode, embeds contents that neither the
store nor an earlier batch holds, and notes which path brought which content.
Every write replaces the batch's own output, so a batch that is repeated after a
stop counts once and loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.functions import pgm
from vultus.operators import inference as INF
from vultus.operators import matching as M
from vultus.operators.arrow_map import flat_map_rows
from vultus.session import job_dir, path_exists
from vultus.sources.tables import Tables, table_path
from vultus.streaming.batch_runs import BatchRuns
from vultus.streaming.scene_stream import _run, _source_state, frames_stream

PHOTO_SCHEMA = "label int, content_hash string, path string"


def stored_photos(spark: SparkSession, target: str) -> BatchRuns:
    """Which path brought which content, for a stream that writes to ``target``."""
    return BatchRuns(spark, f"{target}/photos", PHOTO_SCHEMA, lambda rows: rows.distinct())


def stored_vectors(spark: SparkSession, target: str) -> DataFrame | None:
    """Vectors that the stream has embedded, with the batch that did; None before the first."""
    path = f"{target}/vectors"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(INF.EMBED_SCHEMA + ", batch_id bigint").parquet(path)


def enrol_batch(batch: DataFrame, batch_id: int, known: DataFrame, model_factory: Callable[[], object], target: str) -> None:
    """Quarantine, embed and note one batch of files; ``known`` holds content hashes that need no vector."""
    spark = batch.sparkSession
    images = batch.where(C.is_image_path("path")).select("path", "content", F.md5("content").alias("content_hash"))

    def check(row: dict):
        error = pgm.decode(row["content"])[1]
        if error is not None:
            yield {"path": row["path"], "content_hash": row["content_hash"], "error": error}

    aside, schema = f"{target}/quarantine/batch_id={batch_id}", "path string, content_hash string, error string"
    flat_map_rows(images, check, schema).distinct().write.mode("overwrite").parquet(aside)
    good = images.join(spark.read.schema(schema).parquet(aside), ["path", "content_hash"], "left_anti")

    earlier = stored_vectors(spark, target)
    if earlier is not None:
        known = known.unionByName(earlier.where(F.col("batch_id") < batch_id).select("content_hash"))
    new = good.join(known, "content_hash", "left_anti").dropDuplicates(["content_hash"])
    INF.embed_files(new, model_factory).write.mode("overwrite").parquet(f"{target}/vectors/batch_id={batch_id}")
    photo = good.select((C.image_subject_no("path") - 1).cast("int").alias("label"), "content_hash", "path")
    stored_photos(spark, target).add(photo, batch_id)


def enrolment_stream(
    spark: SparkSession,
    folder: str,
    model_factory: Callable[[], object],
    model_id: str = M.CURRENT_MODEL,
    source: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrol arriving photos and return every content per subject, the paths that brought it, and whether its vector was there before."""
    source = source or table_path(folder, "face_files")
    target = out_dir or job_dir(spark, "enrolment_stream", source, folder, model_id, _source_state(spark, source))
    stored = Tables(spark, folder).face_vectors.where((F.col("model_id") == model_id) & F.col("content_hash").isNotNull()).select("content_hash").distinct()
    files = frames_stream(spark, source, max_files_per_trigger)
    _run(files.writeStream.foreachBatch(lambda df, i: enrol_batch(df, i, stored, model_factory, target)), f"{target}/consumed")
    photos = stored_photos(spark, target).read().groupBy("label", "content_hash").agg(F.count("*").alias("n_files"), F.min("path").alias("path"))
    reused = stored.withColumn("reused", F.lit(True))
    return photos.join(reused, "content_hash", "left").select("label", "content_hash", "n_files", "path", F.coalesce("reused", F.lit(False)).alias("reused"))
