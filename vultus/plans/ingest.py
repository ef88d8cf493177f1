"""Ingest jobs over the labelled image collection (``face_files``) and the roster.

The file table is what a recursive ``binaryFile`` listing gives: path,
modification time, length and content.  :func:`vultus.sources.folders.read_face_folder`
builds it from a real folder; every job below works on the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.functions import pgm
from vultus.operators import imaging as IM
from vultus.operators.arrow_map import flat_map_rows
from vultus.operators.ranking import global_position
from vultus.plans.reports import write_csv
from vultus.session import job_dir
from vultus.sources.tables import Tables

# Error kinds of an undecodable image file.
ERRORS = ("empty", "truncated", "unreadable")


def image_folder_scan(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Images table, one row per labelled image file, decoded and labelled.

    Writes ``images`` (decoded pixels as binary) and ``quarantine`` (the
    undecodable files with their error) and returns the images table without
    pixels.
    """
    files = Tables(spark, folder).face_files
    scanned = IM.scan_images(files, keep_pixels=True)
    target = out_dir or job_dir(spark, "image_folder_scan", folder)
    scanned.write.mode("overwrite").parquet(f"{target}/images")
    images = spark.read.parquet(f"{target}/images")
    images.where(F.col("error").isNotNull()).select("path", "label", "image_no", "error").write.mode(
        "overwrite"
    ).parquet(f"{target}/quarantine")
    return images.drop("pixels")


def normalized_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable labelled image at native size as intensities in [0, 1]: sum and maximum per image."""
    return IM.normalized_pixels(Tables(spark, folder).face_files)


def manifest(files: DataFrame) -> DataFrame:
    """Listing of every file with root, folder, name, depth and subject number."""
    rel = C.relative_path("path")
    parts = F.split(rel, "/")
    depth = (F.size(parts) - 1).cast("int")
    folder = F.when(depth >= 1, F.element_at(parts, 1))
    subject = F.when(folder.rlike("^s[0-9]+$"), F.substring(folder, 2, 1 << 20).try_cast("int"))
    return files.select(
        "path",
        C.collection_root("path").alias("root"),
        folder.alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        subject.alias("subject_no"),
        depth.alias("depth"),
        "length",
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in listing order: folders by subject number, file names as plain text."""
    m = manifest(Tables(spark, folder).face_files)
    order = [
        F.col("root").asc(),
        F.col("subject_no").asc_nulls_last(),
        F.col("folder").asc(),
        F.col("file_name").asc(),
        F.col("path").asc(),
    ]
    ranked = global_position(m, order)
    return ranked.select("path", "position", "folder", "file_name", "subject_no", "depth", "length")


def _file_status(files: DataFrame) -> DataFrame:
    """path, root, folder and status ok / unreadable / missing_file of every labelled image file."""
    decoded = IM.decode_files(IM.image_files(files).where(F.col("length") > 0), keep_pixels=False)
    status = (
        files.select("path", "length")
        .join(decoded.select("path", "error"), "path", "left")
        .select(
            "path",
            F.when(F.col("length") == 0, F.lit("missing_file"))
            .when(F.col("error").isNull() & (F.col("length") > 0), F.lit("ok"))
            .otherwise(F.lit("unreadable"))
            .alias("status"),
        )
    )
    return status


def ingest_audit(spark: SparkSession, folder: str, images_per_subject: int = 10, out_dir: str | None = None) -> DataFrame:
    """Status of every expected subject-by-image cell: ok, unreadable, missing_file or missing_folder."""
    t = Tables(spark, folder)
    files = t.face_files.select("path", "length", "content")
    m = manifest(files.select("path", "length"))
    folders = m.where(F.col("depth") >= 1).select("root", "folder").distinct()
    grid = t.subjects.select(
        "subject_no", F.explode(F.sequence(F.lit(1), F.lit(images_per_subject))).alias("image_no")
    ).withColumn("folder", F.concat(F.lit("s"), F.col("subject_no").cast("string")))
    cells = grid.join(folders, "folder", "left").withColumn(
        "expected", F.concat_ws("/", "root", "folder", F.concat(F.col("image_no").cast("string"), F.lit(".pgm")))
    )
    status = _file_status(IM.image_files(files))
    rank = (
        F.when(F.col("root").isNull(), F.lit(9))
        .when(F.col("status") == "ok", F.lit(0))
        .when(F.col("status") == "unreadable", F.lit(1))
        .otherwise(F.lit(2))
    )
    scored = cells.join(status, cells.expected == status.path, "left").select("subject_no", "image_no", rank.alias("r"))
    names = F.element_at(
        F.array(F.lit("ok"), F.lit("unreadable"), F.lit("missing_file")), F.least(F.col("r"), F.lit(2)) + 1
    )
    audit = scored.groupBy("subject_no", "image_no").agg(F.min("r").alias("r")).select(
        "subject_no",
        F.col("image_no").cast("int"),
        F.when(F.col("r") == 9, F.lit("missing_folder")).otherwise(names).alias("status"),
    )
    target = out_dir or job_dir(spark, "ingest_audit", folder)
    audit.write.mode("overwrite").parquet(f"{target}/audit")
    return spark.read.parquet(f"{target}/audit")


def class_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Image files per subject class (absent classes count 0); writes the class table as CSV."""
    t = Tables(spark, folder)
    pgm = t.face_files.select(
        "path", F.regexp_extract("path", r"/s([0-9]+)/[^/]*\.pgm$", 1).alias("digits")
    ).where(F.col("digits") != "")
    counts = pgm.groupBy("digits").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("first_path"))
    subj = t.subjects.select("subject_no", F.col("subject_no").cast("string").alias("digits"))
    table = subj.join(counts, "digits", "left").select(
        F.col("subject_no").cast("bigint").alias("class_no"),
        F.concat(F.lit("s"), F.col("subject_no").cast("string")).alias("subject_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("image_count"),
        F.regexp_extract("first_path", r"^(.*)/[^/]*$", 1).alias("folder_path"),
    )
    table = table.withColumn("folder_path", F.when(F.col("image_count") > 0, F.col("folder_path")))
    target = out_dir or job_dir(spark, "class_counts", folder)
    write_csv(table.orderBy("class_no"), f"{target}/class_table")
    return table


def class_exemplars(spark: SparkSession, folder: str, ncols: int = 5) -> DataFrame:
    """Image number 1 of each class, placed on a sample grid of ``ncols`` columns."""
    t = Tables(spark, folder)
    firsts = t.face_files.where(F.col("path").rlike(r"/s[0-9]+/1\.pgm$")).select(
        "path", F.regexp_extract("path", r"/s([0-9]+)/1\.pgm$", 1).alias("digits"), "content"
    )
    decoded = IM.scan_images(firsts.select("path", "content", F.lit(0).alias("length")), keep_pixels=False).where(
        F.col("error").isNull()
    )
    good = firsts.select("path", "digits").join(decoded.select("path", "height", "width", "pixel_sum"), "path")
    best = good.groupBy("digits").agg(F.min_by(F.struct("path", "height", "width", "pixel_sum"), "path").alias("b"))
    subj = t.subjects.select("subject_no", F.col("subject_no").cast("string").alias("digits"))
    slots = global_position(subj, [F.col("subject_no").asc()], "slot")
    return slots.join(best, "digits", "left").select(
        "subject_no",
        F.col("slot").cast("int").alias("slot"),
        F.floor((F.col("slot") - 1) / ncols).cast("int").alias("grid_row"),
        F.pmod(F.col("slot") - 1, F.lit(ncols)).cast("int").alias("grid_col"),
        F.col("b.path").alias("path"),
        F.col("b.height").alias("height"),
        F.col("b.width").alias("width"),
        F.col("b.pixel_sum").alias("pixel_sum"),
    )


def loaded_images(files: DataFrame) -> DataFrame:
    """``path, subject_no, content_hash`` of every decodable labelled image file, from one reading of the contents."""
    labelled = IM.image_files(files).select(
        "path", C.image_subject_no("path").cast("bigint").alias("subject_no"), F.md5("content").alias("content_hash"), "content"
    )

    def decodable(row):
        if pgm.decode(row["content"])[0] is not None:
            yield row

    return flat_map_rows(labelled, decodable, "path string, subject_no bigint, content_hash string")


def detection_coverage(spark: SparkSession, folder: str, model_id: str = "embedder_v2") -> DataFrame:
    """Images loaded, images whose stored vector came from a detected face, and distinct classes."""
    t = Tables(spark, folder)
    loaded = loaded_images(t.face_files)
    detected = t.face_vectors.where((F.col("model_id") == model_id) & (F.col("source") == "detected")).select(
        "path", "content_hash"
    )
    flagged = loaded.join(
        detected.distinct().withColumn("_hit", F.lit(True)), ["path", "content_hash"], "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("images_loaded"),
        F.count("_hit").cast("bigint").alias("with_face"),
        F.countDistinct("subject_no").cast("bigint").alias("n_classes"),
    ).select(
        "images_loaded",
        "with_face",
        "n_classes",
        F.coalesce(F.try_divide(F.col("with_face").cast("double"), F.col("images_loaded")), F.lit(0.0)).alias("face_rate"),
    )
