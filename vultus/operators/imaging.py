"""Image-table jobs: decode, filter and measure every image of a table.

Each job is a single Arrow map over the file table: the file bytes are
decoded and processed on the executor that reads them, and only small
per-image results (sizes, sums, histograms, feature vectors) or the encoded
result image leave the task.  There is no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.functions import kernels as K
from vultus.functions import pgm
from vultus.operators.arrow_map import flat_map_rows

FILTERS = ("histogram_eq", "gaussian", "median", "sharpen")

FILTER_KERNELS = {
    "histogram_eq": K.equalize,
    "gaussian": K.gaussian5,
    "median": K.median3,
    "sharpen": K.unsharp,
}


def _weighted_sum(px: np.ndarray) -> int:
    flat = px.ravel().astype(np.int64)
    return int(flat @ np.arange(1, flat.size + 1, dtype=np.int64))


def pixel_sums(px: np.ndarray) -> tuple[int, int]:
    """Sum of the pixel bytes and sum of byte times (row-major index + 1)."""
    return int(px.astype(np.int64).sum()), _weighted_sum(px)


def _decoded(row: dict):
    return pgm.decode(row["content"])


# --- decoding ----------------------------------------------------------------

DECODED_SCHEMA = "path string, height int, width int, pixels binary, error string"


def decode_files(files: DataFrame, keep_pixels: bool = True) -> DataFrame:
    """Decode the ``content`` of a file table as binary PGM.

    One row per input row: ``path``, ``height``, ``width``, the row-major
    ``pixels`` (when ``keep_pixels``) and ``error`` (``empty``, ``truncated``,
    ``unreadable`` or null).
    """

    def fn(row):
        px, err = _decoded(row)
        if px is None:
            yield {"path": row["path"], "error": err}
        else:
            yield {
                "path": row["path"],
                "height": px.shape[0],
                "width": px.shape[1],
                "pixels": px.tobytes() if keep_pixels else None,
                "error": None,
            }

    return flat_map_rows(files.select("path", "content"), fn, DECODED_SCHEMA)


def image_files(files: DataFrame) -> DataFrame:
    """Rows of a file table whose path names a labelled image ``.../s{n}/{j}.pgm``."""
    return files.where(C.is_image_path("path"))


def scan_images(files: DataFrame, keep_pixels: bool = False) -> DataFrame:
    """Images table: one row per labelled image file, decoded and labelled.

    Columns: path, label (n - 1), image_no (j), height, width, pixel_sum,
    pixel_wsum, error, and ``pixels`` when ``keep_pixels``.
    """
    labelled = image_files(files).select(
        "path",
        (C.image_subject_no("path") - 1).cast("int").alias("label"),
        C.image_no("path").cast("int").alias("image_no"),
        "content",
    )
    pix = ", pixels binary" if keep_pixels else ""
    schema = (
        "path string, label int, image_no int, height int, width int, "
        f"pixel_sum bigint, pixel_wsum bigint, error string{pix}"
    )

    def fn(row):
        px, err = _decoded(row)
        out = {"path": row["path"], "label": row["label"], "image_no": row["image_no"], "error": err}
        if px is not None:
            s, ws = pixel_sums(px)
            out.update(height=px.shape[0], width=px.shape[1], pixel_sum=s, pixel_wsum=ws)
            if keep_pixels:
                out["pixels"] = px.tobytes()
        yield out

    return flat_map_rows(labelled, fn, schema)


def decodable(files: DataFrame, kernel, schema: str, image_paths_only: bool = False) -> DataFrame:
    """Run ``kernel(path, pixels) -> iterable of rows`` on every decodable PGM file."""
    src = image_files(files) if image_paths_only else files

    def fn(row):
        px, err = _decoded(row)
        if px is not None:
            yield from kernel(row["path"], px)

    return flat_map_rows(src.select("path", "content"), fn, schema)


# --- jobs over decodable images ----------------------------------------------

SUMS_SCHEMA = "path string, height int, width int, pixel_sum bigint, pixel_wsum bigint"


def filtered_sums(files: DataFrame, image_kernel) -> DataFrame:
    """Sizes and pixel sums of ``image_kernel`` applied to every decodable image."""

    def k(path, px):
        out = image_kernel(px)
        s, ws = pixel_sums(out)
        yield {"path": path, "height": out.shape[0], "width": out.shape[1], "pixel_sum": s, "pixel_wsum": ws}

    return decodable(files, k, SUMS_SCHEMA)


def equalize_histogram(files: DataFrame) -> DataFrame:
    return filtered_sums(files, K.equalize)


def gaussian_blur(files: DataFrame) -> DataFrame:
    return filtered_sums(files, K.gaussian5)


def median_filter(files: DataFrame) -> DataFrame:
    return filtered_sums(files, K.median3)


def unsharp_mask(files: DataFrame) -> DataFrame:
    def k(path, px):
        out = K.unsharp(px)
        yield {"path": path, "height": out.shape[0], "width": out.shape[1], "mean_value": float(out.mean())}

    return decodable(files, k, "path string, height int, width int, mean_value double")


def resize_images(files: DataFrame, height: int = 160, width: int = 160) -> DataFrame:
    def k(path, px):
        out = K.resize_bilinear(px, height, width)
        yield {"path": path, "height": out.shape[0], "width": out.shape[1], "mean_value": float(out.mean())}

    return decodable(files, k, "path string, height int, width int, mean_value double")


def filter_bank(files: DataFrame, filters=FILTERS) -> DataFrame:
    """Each filter applied to the original image: before and after mean per file."""

    def k(path, px):
        before = float(px.mean())
        for name in filters:
            yield {"path": path, "filter": name, "before_mean": before, "after_mean": float(FILTER_KERNELS[name](px).mean())}

    return decodable(files, k, "path string, filter string, before_mean double, after_mean double")


def normalized_pixels(files: DataFrame) -> DataFrame:
    """Native-size float intensities byte / 255, reported as their sum and maximum."""
    labelled = image_files(files)

    def k(path, px):
        v = px.astype(np.float32) / np.float32(255.0)
        yield {"path": path, "height": px.shape[0], "width": px.shape[1], "value_sum": float(v.astype(np.float64).sum()), "value_max": float(v.max())}

    out = decodable(labelled, k, "path string, height int, width int, value_sum double, value_max double")
    return out.select(
        "path", (C.image_subject_no("path") - 1).cast("int").alias("label"), "height", "width", "value_sum", "value_max"
    )


def fourier_spectrum(files: DataFrame) -> DataFrame:
    def k(path, px):
        spec = K.log_spectrum(px)
        h, w = px.shape
        yield {
            "path": path,
            "height": h,
            "width": w,
            "spectrum_sum": float(spec.sum()),
            "spectrum_max": float(spec.max()),
            "centre_value": float(spec[h // 2, w // 2]),
        }

    return decodable(
        files, k, "path string, height int, width int, spectrum_sum double, spectrum_max double, centre_value double"
    )


def level_counts(files: DataFrame) -> DataFrame:
    """256 intensity counts per decodable image, as one array per file."""

    def k(path, px):
        yield {"path": path, "height": px.shape[0], "width": px.shape[1], "counts": np.bincount(px.ravel(), minlength=256).tolist()}

    return decodable(files, k, "path string, height int, width int, counts array<bigint>")


def intensity_histogram(files: DataFrame, stage: str = "before") -> DataFrame:
    """One row per file and level 0..255, zero counts included."""
    return level_counts(files).select("path", F.lit(stage).alias("stage"), F.posexplode("counts").alias("level", "count")).select(
        "path", "stage", F.col("level").cast("int"), F.col("count").cast("bigint")
    )


def staged_histograms(files: DataFrame, stages: dict) -> DataFrame:
    """Level counts of every decodable image under several named pixel maps, in one pass.

    ``stages`` maps a stage name to a function of the pixels (``None`` for
    the image as it is); each file is decoded once and yields one 256-count
    array per stage.
    """
    names = list(stages)

    def k(path, px):
        for name in names:
            fn = stages[name]
            out = px if fn is None else fn(px)
            yield {"path": path, "stage": name, "counts": np.bincount(out.ravel(), minlength=256).tolist()}

    counts = decodable(files, k, "path string, stage string, counts array<bigint>")
    return counts.select("path", "stage", F.posexplode("counts").alias("level", "count")).select(
        "path", "stage", F.col("level").cast("int"), F.col("count").cast("bigint")
    )


def clahe(files: DataFrame, clip_limit: float = 2.0, grid: int = 8) -> DataFrame:
    """CLAHE result per image: size, pixel sums, mean and the 256-level histogram after."""

    def k(path, px):
        out = K.clahe(px, clip_limit, grid)
        s, ws = pixel_sums(out)
        yield {
            "path": path,
            "height": out.shape[0],
            "width": out.shape[1],
            "pixel_sum": s,
            "pixel_wsum": ws,
            "mean_before": float(px.mean()),
            "mean_after": float(out.mean()),
            "counts_after": np.bincount(out.ravel(), minlength=256).tolist(),
            "pixels": out.tobytes(),
        }

    return decodable(
        files,
        k,
        "path string, height int, width int, pixel_sum bigint, pixel_wsum bigint, mean_before double, "
        "mean_after double, counts_after array<bigint>, pixels binary",
    )


def canny_edges(files: DataFrame, low: float = 50.0, high: float = 150.0) -> DataFrame:
    """Edge map (255 on edges) and edge count per image."""

    def k(path, px):
        e = K.canny(px, low, high)
        yield {"path": path, "height": e.shape[0], "width": e.shape[1], "edge_count": int((e > 0).sum()), "edges": e.tobytes()}

    return decodable(files, k, "path string, height int, width int, edge_count bigint, edges binary")


def hog_features(files: DataFrame, cell: int = 8, block: int = 2, orientations: int = 9) -> DataFrame:
    """HOG vector per image, usable as an embedding column."""

    def k(path, px):
        v = K.hog(px, cell, block, orientations)
        yield {"path": path, "height": px.shape[0], "width": px.shape[1], "n_features": int(v.size), "features": v.tolist()}

    return decodable(files, k, "path string, height int, width int, n_features int, features array<float>")


def pixel_vectors(files: DataFrame, height: int = 56, width: int = 46) -> DataFrame:
    """Raw-pixel feature vector per labelled image, resized to one common size."""

    def k(path, px):
        r = K.resize_bilinear(px, height, width)
        yield {"path": path, "features": (r.astype(np.float32).ravel() / np.float32(255.0)).tolist()}

    return decodable(files, k, "path string, features array<float>", image_paths_only=True)


def hog_vectors(files: DataFrame, height: int = 112, width: int = 92) -> DataFrame:
    """HOG feature vector per labelled image, after resizing to one common size."""

    def k(path, px):
        r = K.resize_bilinear(px, height, width)
        yield {"path": path, "features": K.hog(r).tolist()}

    return decodable(files, k, "path string, features array<float>", image_paths_only=True)
