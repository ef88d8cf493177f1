"""Image jobs over every decodable image of the collection's file table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import kernels as K
from vultus.operators import imaging as IM
from vultus.session import ensure_checkpoint_dir
from vultus.sources.tables import Tables


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).face_files


def intensity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """256-level counts of every decodable image (stage 'before')."""
    return IM.intensity_histogram(_files(spark, folder))


def clahe_histogram(spark: SparkSession, folder: str, clip_limit: float = 2.0, grid: int = 8) -> DataFrame:
    """256-level counts of every decodable image before and after CLAHE."""
    stages = {"before": None, "after": lambda px: K.clahe(px, clip_limit, grid)}
    return IM.staged_histograms(_files(spark, folder), stages)


def pixel_histogram(spark: SparkSession, folder: str, n_bins: int = 100) -> DataFrame:
    """Histogram of all pixel values of the collection in ``n_bins`` equal bins.

    Per-image level counts are summed into 256 rows first, so no pixel is
    ever exploded; values are divided by 255 when the largest exceeds 1.
    """
    counts = IM.level_counts(_files(spark, folder))
    levels = (
        counts.select(F.posexplode("counts").alias("level", "n"))
        .groupBy("level")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
    )
    # at most 256 rows, kept so that the range and the bins decode the images once
    ensure_checkpoint_dir(spark)
    levels = levels.checkpoint()
    ext = levels.agg(F.min("level").alias("lo"), F.max("level").alias("hi")).first()
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    if ext["lo"] is None:
        empty = bins.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
        return empty.withColumn("count", F.lit(0).cast("bigint"))
    scale = 255.0 if ext["hi"] > 1 else 1.0
    lo, hi = ext["lo"] / scale, ext["hi"] / scale
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / n_bins
    x = F.col("level") / F.lit(scale)
    raw = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(n_bins - 1))
    down = F.when((x < F.lit(lo) + raw * F.lit(width)) & (raw > 0), raw - 1).otherwise(raw)
    idx = F.when((x >= F.lit(lo) + (down + 1) * F.lit(width)) & (down < n_bins - 1), down + 1).otherwise(down)
    per_bin = levels.select(idx.cast("int").alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("count"))
    return bins.join(per_bin, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def equalize_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram-equalise every decodable image (halves to even); sizes and pixel sums of the results."""
    return IM.equalize_histogram(_files(spark, folder))


def gaussian_blur(spark: SparkSession, folder: str) -> DataFrame:
    """Blur every decodable image with the 5 x 5 binomial kernel, mirrored borders; pixel sums of the results."""
    return IM.gaussian_blur(_files(spark, folder))


def median_filter(spark: SparkSession, folder: str) -> DataFrame:
    """3 x 3 median of every decodable image, edge pixels repeated outward; pixel sums of the results."""
    return IM.median_filter(_files(spark, folder))


def unsharp_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Sharpen every decodable image as 1.5 pixel - 0.5 blur (9 x 9 Gaussian, sigma 10); mean result pixel."""
    return IM.unsharp_mask(_files(spark, folder))


def filter_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Equalisation, blur, median and sharpening, each applied to the original image: before and after means."""
    return IM.filter_bank(_files(spark, folder))


def resize_images(spark: SparkSession, folder: str, height: int = 160, width: int = 160) -> DataFrame:
    """Bilinear resize of every decodable image to ``height`` x ``width``, aspect ratio ignored; mean pixel."""
    return IM.resize_images(_files(spark, folder), height, width)


def fourier_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Centred log-magnitude spectrum 20 ln(|DFT| + 1) of every decodable image: sum, maximum and centre value."""
    return IM.fourier_spectrum(_files(spark, folder))


def clahe(spark: SparkSession, folder: str, clip_limit: float = 2.0, grid: int = 8) -> DataFrame:
    """CLAHE of every decodable image: sizes, pixel sums and before/after means."""
    return IM.clahe(_files(spark, folder), clip_limit, grid).drop("pixels", "counts_after")


def canny_edges(spark: SparkSession, folder: str, low: float = 50.0, high: float = 150.0) -> DataFrame:
    """Edge count of every decodable image (the map itself stays in the ``edges`` column of the operator)."""
    return IM.canny_edges(_files(spark, folder), low, high).drop("edges")


def hog_features(spark: SparkSession, folder: str) -> DataFrame:
    """HOG descriptor of every decodable image: length and vector."""
    return IM.hog_features(_files(spark, folder))
