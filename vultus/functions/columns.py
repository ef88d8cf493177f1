"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expression of a labelled image file: ``.../s{n}/{j}.pgm`` (case matters).
IMAGE_PATH_RE = r"/s([0-9]+)/([0-9]+)\.pgm$"

# Five landmark names, in the order a keypoint detector stores them.
LANDMARK_NAMES = ["L-Eye", "R-Eye", "Nose", "L-Mouth", "R-Mouth"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- vectors -----------------------------------------------------------------


def valid_vector(c: str | Column, dim: int | None = 512) -> Column:
    """Not null, the expected length (when ``dim`` is given), and every component finite."""
    v = col(c)
    cond = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if dim is not None:
        cond = cond & (F.size(v) == F.lit(dim))
    return cond


def l2_norm(c: str | Column) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(
        F.aggregate(col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def unit_vector(c: str | Column, eps: float = 1e-8) -> Column:
    """``c / (norm(c) + eps)`` element-wise, as float; a zero vector stays zero.

    The norm is the accumulator handed to ``aggregate``'s finishing lambda,
    so it is computed once per row even after Catalyst merges projections
    (a norm column referenced inside ``transform`` would be recomputed for
    every element).
    """
    v = col(c)
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(v, lambda x: (x.cast("double") / (F.sqrt(acc) + F.lit(eps))).cast("float")),
    )


def direction(c: str | Column) -> Column:
    """The vector scaled to unit length in double; a zero vector stays zero."""
    v = col(c)
    return F.aggregate(
        v,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(v, lambda x: F.when(acc > 0, x.cast("double") / F.sqrt(acc)).otherwise(F.lit(0.0))),
    )


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two vectors of doubles."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


# --- names -------------------------------------------------------------------


def subject_name(label: str | Column) -> Column:
    """Label n-1 shown as the folder name ``s{n}``."""
    return F.concat(F.lit("s"), (col(label) + 1).cast("string"))


def face_label(face_no: str | Column) -> Column:
    return F.concat(F.lit("Face_"), col(face_no).cast("string"))


# --- times ----------------------------------------------------------------------


def utc_hour(time: str | Column) -> Column:
    """Full UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(time)) / 3600) * 3600)


def utc_day(time: str | Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(time)) / 86400).cast("int"))


# --- paths -------------------------------------------------------------------


def image_subject_no(path: str | Column) -> Column:
    """Subject number n of a ``.../s{n}/{j}.pgm`` path, else null."""
    return _positive(F.regexp_extract(col(path), IMAGE_PATH_RE, 1))


def image_no(path: str | Column) -> Column:
    """Image number j of a ``.../s{n}/{j}.pgm`` path, else null."""
    return _positive(F.regexp_extract(col(path), IMAGE_PATH_RE, 2))


def is_image_path(path: str | Column) -> Column:
    return image_subject_no(path).isNotNull() & image_no(path).isNotNull()


def _positive(digits: Column) -> Column:
    n = F.when(digits != "", digits).try_cast("bigint")
    return F.when(n > 0, n)


def collection_root(path: str | Column) -> Column:
    """Path up to and including the batch folder (third segment after ``file:/``)."""
    return F.regexp_extract(col(path), r"^([^/]*/+[^/]+/[^/]+/[^/]+)", 1)


def relative_path(path: str | Column) -> Column:
    """Rest of the path after the collection root and its slash."""
    p = col(path)
    return F.substr(p, F.length(collection_root(p)) + 2)


def file_stem(path: str | Column) -> Column:
    """File name of a path without its last extension."""
    name = F.regexp_extract(col(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def within_int(c: str | Column) -> Column:
    """Double moved into the int range, so that a far coordinate stays far; NaN stays NaN."""
    v = col(c)
    return F.when(F.isnan(v), v).otherwise(F.greatest(F.lit(-2147483648.0), F.least(F.lit(2147483647.0), v)))


def truncate_int(c: str | Column) -> Column:
    """Double truncated toward zero to int (NaN and out-of-range give null)."""
    v = col(c)
    return F.when(~F.isnan(v), v).try_cast("int")
