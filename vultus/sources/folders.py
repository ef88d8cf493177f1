"""Readers that turn folders of image files into the input tables.

* :func:`read_face_folder` lists a labelled collection (``.../s{n}/{j}.pgm``
  and whatever else lies there) with Spark's binary file source, giving the
  ``face_files`` shape: ``path``, ``modification_time``, ``length``,
  ``content``.  Files are read by the executors; nothing passes the driver.
* :func:`read_scene_folder` decodes JPEG, PNG and other formats that Spark's
  image source reads into the ``scene_frames`` shape, with the pixels as a
  row-major BGR ``image`` struct.  Unreadable files are kept with a null
  image, as the scene jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_face_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as ``path, modification_time, length, content``.

    ``glob`` optionally restricts file names (for example ``*.pgm``); by
    default every file is listed so that an audit can report stray files.
    The binary file source skips empty files, so an audit sees them as
    missing, the same status a zero-length file gets.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_scene_folder(spark: SparkSession, root: str, camera_id: str | None = None) -> DataFrame:
    """Scene frames decoded by Spark's image source, in the ``scene_frames`` shape.

    ``scene_id`` is a 64-bit hash of the path, so re-reading a folder gives
    the same ids; ``captured_at`` and ``ingested_at`` are the file's
    modification time (the folder carries no capture time).  Files the image
    source cannot decode get a null ``image``.
    """
    images = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("image.origin").alias("path"), "image")
    )
    times = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        "path", F.col("modificationTime").alias("modification_time")
    )
    decoded = F.col("image.data").isNotNull() & (F.col("image.height") > 0) & (F.col("image.width") > 0)
    image = F.when(
        decoded,
        F.struct(
            F.col("image.height").alias("height"),
            F.col("image.width").alias("width"),
            F.col("image.nChannels").alias("channels"),
            F.col("image.data").alias("data"),
        ),
    )
    return images.join(times, "path", "left").select(
        F.xxhash64("path").alias("scene_id"),
        F.lit(camera_id).cast("string").alias("camera_id"),
        F.col("modification_time").alias("captured_at"),
        F.col("modification_time").alias("ingested_at"),
        "path",
        image.alias("image"),
    )
